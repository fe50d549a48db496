"""Recodings of user and action attributes as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.settings import ACTION_TYPES, DEFAULT_SETTINGS

# Lower bound in years of each stored age band, used by the exploration.
AGE_LOWER_BOUNDS = (
    ("-1", -1), ("15岁以下", 0), ("16-25岁", 16), ("26-35岁", 26),
    ("36-45岁", 36), ("46-55岁", 46), ("56岁以上", 56),
)


def recode(col: Column, pairs, default=None) -> Column:
    """Map each ``before`` value to its ``after`` value; others to ``default``.

    Matching is exact on the stored value. Built as one CASE expression so it
    stays in whole-stage codegen.
    """
    expr = None
    for before, after in pairs:
        cond = col == F.lit(before)
        expr = F.when(cond, F.lit(after)) if expr is None else expr.when(cond, F.lit(after))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def age_code(col: Column, settings=DEFAULT_SETTINGS) -> Column:
    """Age band to the ordinal model input; null or unknown text gives -1."""
    return recode(col, settings.age_codes, -1).cast("int")


def sex_code(col: Column, settings=DEFAULT_SETTINGS) -> Column:
    """Sex 0/1/2 to -1/0/1 by default; null or other values give -1."""
    return recode(col, settings.sex_codes, -1).cast("int")


def age_lower_bound(col: Column) -> Column:
    """Age band to its lower bound in years; unknown text gives null."""
    return recode(col, AGE_LOWER_BOUNDS).cast("int")


def type_indicator(type_col: Column, k: int) -> Column:
    """1 when the action is of type ``k``, else 0 (null type gives 0)."""
    return F.when(type_col == F.lit(k), F.lit(1)).otherwise(F.lit(0))


def one_hot_columns(type_col: Column, types=ACTION_TYPES) -> list[Column]:
    return [type_indicator(type_col, k).alias(f"action_{k}") for k in types]


def null_marker_to_null(col: Column) -> Column:
    """Empty text, white space only and any-case ``NULL`` become null."""
    trimmed = F.trim(col)
    return F.when(col.isNull() | (trimmed == "") | (F.upper(trimmed) == "NULL"), F.lit(None)).otherwise(col)
