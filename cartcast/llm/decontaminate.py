"""Find benchmark passages in training documents by spaced seeds.

A seed hashes some of the words of a window and ignores the others at fixed
places, so a passage is still found when words in it were replaced. Every hit
is then verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.bottom_k import let

#: Word places of a window that count (1) and that are ignored (0).
MASKS = ("1101100111", "1110010111")
SPAN = len(MASKS[0])
#: Words compared around a hit, and the share of them that has to agree.
CONTEXT, AGREE = 20, 0.8
#: An unbroken run of so many equal words is enough, whatever stands around it.
RUN = 13
#: Shorter items are common phrases, so only a document that says nothing else is a copy of one.
PHRASE = 5
#: Benchmark windows that are broadcast at once (about 300 bytes each).
BLOCK = 1 << 17


def normal_words(text: Column) -> Column:
    """Hashes of the lower-case words without punctuation; none for null or wordless texts."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(words: Column, at: Column) -> list[Column]:
    """One hash per mask of the window of words that starts at ``at``."""
    return [F.xxhash64(F.lit(m), *(F.get(words, at + k) for k in range(SPAN) if mask[k] == "1"))
            for m, mask in enumerate(MASKS)]


def _starts(words: Column) -> Column:
    """Where whole windows start; empty for texts with fewer words."""
    return F.slice(F.sequence(F.lit(0), F.size(words)), 1, F.greatest(F.size(words) - SPAN + 1, F.lit(0)))


def _longest_run(equal: Column) -> Column:
    """The most neighbouring trues in an array."""
    step = lambda run, same: F.when(same, F.struct((run["now"] + 1).alias("now"), F.greatest(run["best"], run["now"] + 1).alias("best"))).otherwise(
        F.struct(F.lit(0).alias("now"), run["best"].alias("best")))
    return F.aggregate(equal, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), step, lambda run: run["best"])


def _short_items(texts: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Pairs for items that no seed fits into, by their whole sequence of words.

    The documents are read once more for each length that occurs.
    """
    short = items.where(F.size("words").between(1, SPAN - 1)).select(
        "item", F.size("words").alias("n"), F.xxhash64("words").alias("sequence")).distinct()
    found = []
    for n in sorted(r.n for r in short.select("n").distinct().collect()):
        def sequences(words: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))), lambda at: at + n - 1 <= F.size(words))
            return F.when((F.size(words) == n) | F.lit(n >= PHRASE), F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, n)))))

        held = texts.select("id", F.explode(let(normal_words(F.col("doc_text")), sequences)).alias("sequence"))
        found.append(held.join(short.where(F.col("n") == n), "sequence").select("id", "item", F.lit(1.0).alias("agreement")))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it has a passage.

    A pair is returned once, with ``agreement``, the best share of equal words
    in ``CONTEXT`` aligned words of the item (the whole item if it is
    shorter). It is at least ``AGREE``, or ``RUN`` neighbouring words of them
    are equal. Case and punctuation do not count.

    An item of fewer than ``SPAN`` words is found where all of it stands, one
    of fewer than ``PHRASE`` words only where nothing else does. Items and
    documents without words, nulls among them, match nothing, and rows with a
    null id are not reported. Repeated rows give one pair. Other columns are
    not read.

    All windows of all documents are looked up in blocks of benchmark windows
    of bounded size, so only the hits are shuffled, with the texts that they
    are verified on; a benchmark larger than a block takes one more pass for
    each.
    """
    whole = benchmark.select(F.col(item_col).alias("item"), normal_words(F.col(item_text_col)).alias("words"))
    items = whole.select("item", "words", F.explode(_starts(F.col("words"))).alias("at"))
    length = F.least(F.size("words"), F.lit(CONTEXT))
    start = F.greatest(F.least(F.col("at") - F.floor((length - SPAN) / 2), F.size("words") - length), F.lit(0)).cast("int")
    items = items.select("item", (F.col("at") - start).alias("lead"), F.slice("words", start + 1, length).alias("context"),
                         F.explode(F.array(*_seeds(F.col("words"), F.col("at")))).alias("seed")).distinct()
    blocks = max(1, -(-items.count() // BLOCK))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("doc_text"))
    # The words are bound once per text; lambdas would split it anew for every window.
    seeds = let(normal_words(F.col("doc_text")), lambda words: F.flatten(F.array(*(
        F.transform(_starts(words), lambda at: _seeds(words, at)[m]) for m in range(len(MASKS))))))
    windows = texts.select("id", seeds.alias("seeds")).select(
        "id", (F.size("seeds") / len(MASKS)).cast("int").alias("windows"), F.posexplode("seeds").alias("place", "seed"))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("seed", F.lit("block")), F.lit(blocks)) == block)
        found.append(windows.join(F.broadcast(part), "seed"))
    hits = reduce(DataFrame.unionByName, found).select(
        "id", "item", "context", (F.col("place") % F.col("windows") - F.col("lead")).alias("from")).distinct()
    hits = hits.groupBy("id").agg(F.collect_set(F.struct("item", "context", "from")).alias("hits"))
    same = lambda words, hit: F.transform(hit["context"], lambda word, k: F.get(words, hit["from"] + k).eqNullSafe(word))
    verified = texts.join(hits, "id").select("id", let(normal_words(F.col("doc_text")), lambda words: F.transform(
        "hits", lambda hit: let(same(words, hit), lambda equal: F.struct(
            hit["item"].alias("item"), (F.size(F.filter(equal, lambda x: x)) / F.size(equal)).alias("agreement"), _longest_run(equal).alias("run"))))
    ).alias("hits")).select("id", F.inline("hits")).where((F.col("agreement") >= AGREE) | (F.col("run") >= RUN))
    verified = reduce(DataFrame.unionByName, [verified.select("id", "item", "agreement"), *_short_items(texts.where("id IS NOT NULL"), whole)])
    return verified.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("agreement").alias("agreement"))
