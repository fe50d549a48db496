"""Cross-entropy difference between a target and a background language model.

Both are bigram models over the same words, counted on the target texts and on
all texts. A document's score is the mean over its words of the background
model's log probability less the target model's: low scores read like the
target.

Every word and pair of words of the whole collection is counted, so the counts
are far too many for one machine. Documents are handled in chunks and counts in
slices, both of bounded size: a chunk sends each slice the words and pairs that
belong there, and gets their totals back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.wordhash import mix, words

#: Bytes of text whose documents one task scores at once, and bytes of text
#: that add a slice of the counts.
CHUNK_BYTES, SLICE_BYTES = 1 << 23, 1 << 25
#: Strength of the background's word frequencies in the target's, and of words in pairs.
PRIOR = 8.0

#: Stand for the start of a text and for the number of all words.
_START, _ALL = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _entries(texts: pa.Array, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, the distinct entries to count, and where each occurrence stands.

    Occurrences are all words, then all pairs, then the start and the total. An
    entry has its slice in the upper half and 32 bits of its hash in the lower.
    """
    runs = list(words(texts)) or [(0, np.empty(0, np.uint64), np.zeros(1, np.int64))]
    sizes = np.concatenate([np.diff(offsets) for _, _, offsets in runs])
    hashes = np.concatenate([found for _, found, _ in runs])
    pairs = mix(_before(hashes, sizes, _START) + hashes * np.uint64(3))
    keys = np.concatenate([hashes, pairs, [_START, _ALL]])
    entries = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(slices) << np.uint64(32) | keys >> np.uint64(32)
    order = np.argsort(entries)
    entries = entries[order]
    new = np.concatenate(([True], entries[1:] != entries[:-1]))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return sizes, entries[new], place


def _documents(chunk: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a chunk, and 1 for those that the chunk's other rows name as target texts."""
    docs, named = chunk.filter(pc.invert(chunk["names_target"])), chunk.filter(chunk["names_target"])
    return docs, pc.is_in(docs["id"], value_set=named["id"].combine_chunks()).to_numpy().astype(float)


def _before(values: np.ndarray, sizes: np.ndarray, start) -> np.ndarray:
    """The value of the word before each word; ``start`` for the first of a text."""
    out = np.roll(values, 1)
    out[(np.cumsum(sizes) - sizes)[sizes > 0]] = start
    return out


def _count(slices: int):
    """One row per slice with the entries of a chunk and how often they occur."""
    def count(chunk: pa.Table) -> pa.Table:
        docs, chosen = _documents(chunk)
        sizes, entries, place = _entries(docs["text"], slices)
        counts = []
        for of_texts in (np.ones(len(sizes)), chosen):
            of_words = np.repeat(of_texts, sizes)
            weights = np.concatenate([of_words, of_words, [of_texts[sizes > 0].sum(), of_words.sum()]])
            counts.append(np.bincount(place, weights, len(entries)).astype(np.float32))
        part = (entries >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        ends = pa.array(np.append(starts, len(part)).astype(np.int32))
        keys = (entries & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
        return pa.table({
            "chunk": pa.array(np.full(len(starts), chunk["chunk"][0].as_py())), "slice": pa.array(part[starts]),
            **{name: pa.ListArray.from_arrays(ends, pa.array(values)) for name, values in (
                ("entry", keys), ("background", counts[0]), ("target", counts[1]))}})
    return count


def _total(rows: pa.Table) -> pa.Table:
    """Replace each chunk's own counts of one slice by those of all chunks."""
    lists = {name: rows[name].combine_chunks() for name in ("entry", "background", "target")}
    flat = {name: values.flatten().to_numpy() for name, values in lists.items()}
    order = np.argsort(flat["entry"])
    entries = flat["entry"][order]
    starts = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
    repeats = np.diff(np.append(starts, len(entries)))
    ends = pa.array(np.concatenate(([0], np.cumsum(lists["entry"].value_lengths().to_numpy()))).astype(np.int32))
    out = {"chunk": rows["chunk"], "slice": rows["slice"]}
    for name in ("background", "target"):
        values = np.empty(len(order), np.float32)
        values[order] = np.repeat(np.add.reduceat(flat[name][order].astype(float), starts), repeats)
        out[name] = pa.ListArray.from_arrays(ends, pa.array(values))
    return pa.table(out)


def _score(slices: int):
    """Losses of a chunk's documents, given the totals of its entries."""
    def score(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        docs, chosen = _documents(chunk)
        sizes, _, place = _entries(docs["text"], slices)
        n = int(sizes.sum())
        word, pair, before = place[:n], place[n : 2 * n], _before(place[:n], sizes, place[-2])
        totals = totals.sort_by("slice")
        background, target = (totals[name].combine_chunks().flatten().to_numpy().astype(float) for name in ("background", "target"))
        # A word is judged by all others: its own occurrence is taken off the counts.
        own = np.repeat(chosen, sizes)
        common = (background[word] - 0.5) / background[place[-1]]
        alone = (target[word] - own + PRIOR * common) / (target[place[-1]] - own + PRIOR)
        losses = []
        for counts, less, back in ((target, own, alone), (background, 1.0, common)):
            loss = -np.log((counts[pair] - less + PRIOR * back) / (counts[before] - less + PRIOR))
            summed = np.concatenate(([0.0], np.cumsum(loss)))
            ends = np.cumsum(sizes)
            losses.append((summed[ends] - summed[ends - sizes]) / np.maximum(sizes, 1))
        return pa.table({"id": docs["id"], "n_words": pa.array(sizes.astype(np.int64)), "target_loss": pa.array(losses[0]),
                         "background_loss": pa.array(losses[1]), "difference": pa.array(losses[0] - losses[1])})
    return score


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row: its id, ``n_words``, both losses per word and their difference.

    All rows train the background model, those whose id is in ``targets`` also
    the target model. ``difference`` is the target model's loss less the
    background's: negative for texts that read more like the target. Without
    any target text both models nearly agree.

    Texts without words, nulls among them, have no words to lose on: all three
    are 0. Rows with a null id are never target texts; rows of one id are
    handled together. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Several groups for every task, so that tasks get even shares of small inputs too.
    least = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks, slices = size // CHUNK_BYTES + least, size // SLICE_BYTES + least
    # Target ids travel beside the texts, which are so shuffled once and not for a join as well.
    named = targets.select(F.col(id_col).cast(rows.schema["id"].dataType).alias("id"), F.lit(None).cast("string").alias("text"))
    chunked = rows.withColumn("names_target", F.lit(False)).unionByName(
        named.where("id IS NOT NULL").withColumn("names_target", F.lit(True)))
    chunked = chunked.withColumn("chunk", F.pmod(F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id")), F.lit(chunks)))
    counted = chunked.groupBy("chunk").applyInArrow(
        _count(slices), "chunk bigint, slice bigint, entry array<int>, background array<float>, target array<float>")
    totals = counted.groupBy("slice").applyInArrow(
        _total, "chunk bigint, slice bigint, background array<float>, target array<float>")
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, target_loss double, "
              "background_loss double, difference double")
    return chunked.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(_score(slices), schema).withColumnRenamed("id", id_col)
