"""Remove lines that many sites share.

A line counts as boilerplate by the number of distinct sites it stands on.
HyperLogLog sketches estimate the sites of all lines at once; only lines that
may have enough are counted exactly. A document copied to many sites isn't
boilerplate, so only one document of each group of near-duplicates is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.minmax_dedup import near_duplicates
from cartcast.session import discard, materialize

#: Registers of a sketch as a power of two, and the relative error that an
#: estimate may have (four standard errors).
REGISTERS, MARGIN = 10, 0.14
#: Bytes up to which a line may repeat by chance, and the sites that are enough
#: for long lines, which don't.
SHORT, FEW_SITES = 20, 3
#: Parts that the rows of a very common line are dealt into.
SALTS = 16
BLANKS = " \t\r\x0b\f"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def _hash(line: Column) -> Column:
    """Equal for lines that differ in surrounding blanks only."""
    return F.xxhash64(_trimmed(line))


def _sites_needed(size: Column, min_sites: int) -> Column:
    """``min_sites`` for lines of few bytes, fewer in proportion for longer ones."""
    needed = F.ceil(F.lit(min_sites * SHORT) / F.greatest(size, F.lit(1)))
    return F.least(F.lit(min_sites), F.greatest(F.lit(FEW_SITES), needed)).cast("int")


def shared_lines(docs: DataFrame, min_sites: int, key_col: str, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Hashes of the lines that enough sites share: ``line, sites``.

    Lines of up to ``SHORT`` bytes need ``min_sites`` sites. The number falls
    with a line's length, down to ``FEW_SITES``, as long lines don't repeat by
    chance. Texts that share 80% of their five-word shingles are copies of one
    document, which counts at one site only. ``key_col`` tells rows apart.
    """
    placed = docs.where(F.col(site_col).isNotNull()).select(
        F.col(key_col).alias("key"), F.xxhash64(site_col).alias("site"), F.col(text_col).alias("text"))
    groups = near_duplicates(placed, width=5, percent=80, id_col="key")
    # Strings are told apart by hashing, structs by comparing each with each.
    lines = placed.select("key", "site", F.transform(F.array_distinct(F.transform(_lines(F.col("text")), _trimmed)), lambda line: F.struct(
        F.xxhash64(line).alias("line"), F.octet_length(line).alias("size"))).alias("lines"))
    counted = lines.join(groups.where("NOT kept").select("key"), "key", "left_anti").select("site", F.inline("lines")).select(
        "site", "line", _sites_needed(F.col("size"), min_sites).alias("needed"))
    # Distinct rows first, so no task ever holds all rows of a line.
    spread = materialize(counted.where(F.col("line") != _hash(F.lit(""))).distinct(), "line-sites")
    likely = spread.groupBy("line", "needed").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", REGISTERS)).alias("about"))
    likely = likely.where(F.col("about") >= F.col("needed") * (1 - MARGIN)).select("line")
    exact = spread.join(likely, "line", "left_semi").groupBy("line", "needed").agg(F.count("*").alias("sites"))
    found = materialize(exact.where("sites >= needed").select("line", "sites"), "shared-lines")
    discard(spread)
    return found


def remove_shared_lines(docs: DataFrame, min_sites: int, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source", key_col: str | None = None) -> DataFrame:
    """Every row's id, its ``text`` without shared lines, and ``n_removed``.

    See :func:`shared_lines` for what is removed. Blank lines never are. Texts
    without shared lines, empty ones and nulls come back unchanged; a text of
    shared lines only becomes empty. Shared lines stay where the pages that
    hold them say so little else that they are near-duplicates. Rows without a
    site are cleaned but don't count. Null and repeated ids are ordinary rows.
    Other columns are not read. ``key_col`` may name a whole number that tells
    rows apart; without it, rows are numbered and stored first.
    """
    key = F.col(key_col) if key_col else F.monotonically_increasing_id()
    rows = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    rows = rows if key_col else materialize(rows, "rows")
    shared = shared_lines(rows, min_sites, "key", site_col="site").select(
        "line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    held = rows.select("key", F.pmod("key", F.lit(SALTS)).cast("int").alias("salt"), F.explode(
        F.array_distinct(F.transform(_lines(F.col("text")), _hash))).alias("line"))
    hits = held.join(shared, ["line", "salt"]).groupBy("key").agg(F.collect_set("line").alias("shared"))
    cleaned = rows.join(hits, "key", "left").withColumn("lines", F.when(F.col("shared").isNotNull(), _lines(F.col("text"))))
    cleaned = cleaned.withColumn("kept", F.filter("lines", lambda line: ~F.array_contains("shared", _hash(line))))
    return cleaned.select(
        F.col("id").alias(id_col), F.when(F.col("shared").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        F.when(F.col("shared").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).alias("n_removed"))
