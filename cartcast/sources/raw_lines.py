"""Import of raw CSV exports, given as a table of their lines.

A line table has ``file`` (the file's name) and ``line`` (its text, one
character from 0 to 255 per byte, so that no encoding can break the import).
:func:`csv_file_lines` reads one from files. Fields are split at commas
without quoting; blanks around them don't count, and empty text and ``NULL``
are null. Lines that can't be read or break a rule go to a quarantine table
with the reason; headers are left out. No line ends the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartcast.functions.encoding import AGE_LOWER_BOUNDS, null_marker_to_null, recode
from cartcast.functions.timeframe import day_of
from cartcast.sources.ingest import ACTION_COLUMNS, action_checks, first_failure
from cartcast.sources.tables import ACTION_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA, USER_SCHEMA

# The age bands as their GBK bytes look when each is taken for one character.
GBK_AGE_BANDS = [(band.encode("gbk").decode("latin-1"), band) for band, _ in AGE_LOWER_BOUNDS]

DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def csv_file_lines(spark: SparkSession, paths) -> DataFrame:
    """The line table of CSV files or of folders of them; blank lines are left out."""
    # No field separator or quote that the files could hold, so a row is a whole line.
    raw = spark.read.schema("line string").options(encoding="ISO-8859-1", sep="\x01", quote="").csv(paths)
    return raw.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), "line")


def _value(text: Column, kind: T.DataType) -> Column:
    """A field's text as a value of its column, null if it isn't one."""
    if isinstance(kind, T.StringType):
        return recode(text, GBK_AGE_BANDS)
    if isinstance(kind, T.DoubleType):
        return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text).try_cast(kind)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(rf"^{DAY}\z"), text).try_cast(kind)
    if isinstance(kind, T.TimestampNTZType):
        return F.when(text.rlike(rf"^{DAY} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"), text).try_cast(kind)
    return F.regexp_extract(text, r"^(-?[0-9]+)(\.0+)?\z", 1).try_cast(kind)


def read_fields(lines: DataFrame, schema: T.StructType, checks: list[tuple[Column, str]]) -> DataFrame:
    """``file, line``, the typed fields and ``reason``, which is null for valid lines."""
    header = ",".join(schema.fieldNames())
    texts = F.transform(F.split("line", ",", -1), lambda text: null_marker_to_null(F.trim(text)))
    rows = lines.where(~F.col("line").eqNullSafe(header)).select("file", "line", texts.alias("texts"))
    rows = rows.select("*", *(_value(F.get("texts", F.lit(k)), f.dataType).alias(f.name) for k, f in enumerate(schema)))
    readable = [(F.size("texts") == len(schema), "wrong number of fields")] + [
        (F.get("texts", F.lit(k)).isNull() | F.col(name).isNotNull(), f"malformed {name}")
        for k, name in enumerate(schema.fieldNames())]
    return rows.withColumn("reason", first_failure(readable + checks)).drop("texts")


def import_actions(lines: DataFrame, path: str) -> DataFrame:
    """Store the action log of all lines by day and return it; repeats are kept.

    One pass writes both parts of the table at ``path``: the log under
    ``rejected=false`` and the quarantined lines under ``rejected=true``. A
    rerun replaces the whole table.
    """
    rows = read_fields(lines, ACTION_SCHEMA, action_checks()).withColumn("rejected", F.col("reason").isNotNull())
    rows = rows.withColumn("day", F.when(~F.col("rejected"), day_of(F.col("time"))))
    rows = rows.withColumn("line", F.when(F.col("rejected"), F.col("line")))
    # Each day is gathered into few files; adaptive execution splits large days.
    rows.hint("rebalance", F.col("rejected"), F.col("day")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("rejected", "day").parquet(path)
    stored = lines.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where(~F.col("rejected")).select(*ACTION_COLUMNS, "day")


def _import_keyed(lines: DataFrame, schema: T.StructType, keys: list[str], checks: list[tuple[Column, str]],
                  quarantine_path: str) -> DataFrame:
    """One row per key. Lines that read the same count once; if they differ, all are quarantined."""
    rows = read_fields(lines, schema, checks)
    valid = rows.where(F.col("reason").isNull())
    rest = F.struct(*(c for c in schema.fieldNames() if c not in keys))
    found = valid.groupBy(*keys).agg(F.min(rest).alias("low"), F.max(rest).alias("high"))
    same = F.col("low").eqNullSafe(F.col("high"))
    differing = valid.join(found.where(~same).select(*keys), keys, "left_semi").withColumn(
        "reason", F.lit("differs from another line of the same " + " and ".join(keys)))
    rows.where(F.col("reason").isNotNull()).unionByName(differing).write.mode("overwrite").parquet(quarantine_path)
    return found.where(same).select(*keys, "low.*").select(*schema.fieldNames())


def _present(*names: str) -> list[tuple[Column, str]]:
    return [(F.col(name).isNotNull(), f"missing {name}") for name in names]


def import_users(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """User profiles from lines in GBK; all fields but the id may be null."""
    return _import_keyed(lines, USER_SCHEMA, ["user_id"], _present("user_id") + [
        (F.col("sex").isNull() | F.col("sex").between(0, 2), "sex outside 0-2"),
        (F.col("user_lv_cd").isNull() | F.col("user_lv_cd").between(1, 5), "user_lv_cd outside 1-5"),
    ], quarantine_path)


def import_products(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """The catalogue; no field may be null, unknown attributes are -1."""
    return _import_keyed(lines, PRODUCT_SCHEMA, ["sku_id"], _present(*PRODUCT_SCHEMA.fieldNames()) + [
        (F.col("a1").isin(-1, 1, 2, 3), "a1 outside -1, 1, 2, 3"),
        (F.col("a2").isin(-1, 1, 2), "a2 outside -1, 1, 2"),
        (F.col("a3").isin(-1, 1, 2), "a3 outside -1, 1, 2"),
    ], quarantine_path)


def import_reviews(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Review snapshots, one row per day and item; no field may be null."""
    return _import_keyed(lines, REVIEW_SCHEMA, ["dt", "sku_id"], _present(*REVIEW_SCHEMA.fieldNames()) + [
        (F.col("comment_num").between(0, 4), "comment_num outside 0-4"),
        (F.col("has_bad_comment").between(0, 1), "has_bad_comment outside 0-1"),
        (F.col("bad_comment_rate").between(0, 1), "bad_comment_rate outside 0-1"),
    ], quarantine_path)


_FIELDS_SQL = """
WITH texts AS (
  SELECT [CASE WHEN trim(x) <> '' AND upper(trim(x)) <> 'NULL' THEN trim(x) END FOR x IN string_split(line, ',')] AS t
  FROM csv_lines WHERE file LIKE '{file}' AND line <> '{header}'
), fields AS (
  SELECT t, [CASE WHEN regexp_full_match(x, '-?[0-9]+(\\.0+)?') THEN TRY_CAST(split_part(x, '.', 1) AS BIGINT) END FOR x IN t] AS n
  FROM texts WHERE len(t) = {fields}
)
"""

# DuckDB statement of the imported action log.
IMPORT_ACTIONS_SQL = _FIELDS_SQL.format(file="action_%", header="user_id,sku_id,time,model_id,type,cate,brand", fields=7) + """
SELECT n[1] AS user_id, n[2] AS sku_id, TRY_CAST(t[3] AS TIMESTAMP) AS time, n[4]::INT AS model_id, n[5]::INT AS type,
       n[6]::INT AS cate, n[7]::INT AS brand, TRY_CAST(t[3] AS TIMESTAMP)::DATE AS day
FROM fields
WHERE n[1] IS NOT NULL AND n[2] IS NOT NULL AND (t[4] IS NULL OR n[4] IS NOT NULL) AND n[5] BETWEEN 1 AND 6
  AND n[6] IS NOT NULL AND n[7] IS NOT NULL
  AND regexp_full_match(t[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_CAST(t[3] AS TIMESTAMP) >= TIMESTAMP '2016-02-01' AND TRY_CAST(t[3] AS TIMESTAMP) < TIMESTAMP '2016-04-16'
"""

# DuckDB statement of the imported users; the age bands are compared as GBK bytes.
IMPORT_USERS_SQL = _FIELDS_SQL.format(file="user.csv", header="user_id,age,sex,user_lv_cd,user_reg_tm", fields=5) + """
, bands(raw, age) AS (VALUES ('-1', '-1'), ('15ËêÒÔÏÂ', '15岁以下'), ('16-25Ëê', '16-25岁'), ('26-35Ëê', '26-35岁'),
                             ('36-45Ëê', '36-45岁'), ('46-55Ëê', '46-55岁'), ('56ËêÒÔÉÏ', '56岁以上')),
valid AS (
  SELECT DISTINCT n[1] AS user_id, age, n[3]::INT AS sex, n[4]::INT AS user_lv_cd, TRY_CAST(t[5] AS DATE) AS user_reg_tm
  FROM fields LEFT JOIN bands ON t[2] = raw
  WHERE n[1] IS NOT NULL AND (t[2] IS NULL OR age IS NOT NULL) AND (t[3] IS NULL OR coalesce(n[3] BETWEEN 0 AND 2, false))
    AND (t[4] IS NULL OR coalesce(n[4] BETWEEN 1 AND 5, false))
    AND (t[5] IS NULL OR (regexp_full_match(t[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t[5] AS DATE) IS NOT NULL))
)
SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY user_id) = 1
"""

# DuckDB statement of the imported catalogue.
IMPORT_PRODUCTS_SQL = _FIELDS_SQL.format(file="product.csv", header="sku_id,a1,a2,a3,cate,brand", fields=6) + """
, valid AS (
  SELECT DISTINCT n[1] AS sku_id, n[2]::INT AS a1, n[3]::INT AS a2, n[4]::INT AS a3, n[5]::INT AS cate, n[6]::INT AS brand
  FROM fields
  WHERE n[1] IS NOT NULL AND n[2] IN (-1, 1, 2, 3) AND n[3] IN (-1, 1, 2) AND n[4] IN (-1, 1, 2)
    AND n[5] IS NOT NULL AND n[6] IS NOT NULL
)
SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY sku_id) = 1
"""

# DuckDB statement of the imported review snapshots.
IMPORT_REVIEWS_SQL = _FIELDS_SQL.format(
    file="comment.csv", header="dt,sku_id,comment_num,has_bad_comment,bad_comment_rate", fields=5) + """
, valid AS (
  SELECT DISTINCT TRY_CAST(t[1] AS DATE) AS dt, n[2] AS sku_id, n[3]::INT AS comment_num, n[4]::INT AS has_bad_comment,
         TRY_CAST(t[5] AS DOUBLE) AS bad_comment_rate
  FROM fields
  WHERE regexp_full_match(t[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(t[1] AS DATE) IS NOT NULL
    AND n[2] IS NOT NULL AND n[3] BETWEEN 0 AND 4 AND n[4] BETWEEN 0 AND 1
    AND regexp_full_match(t[5], '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(t[5] AS DOUBLE) BETWEEN 0 AND 1
)
SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY dt, sku_id) = 1
"""
