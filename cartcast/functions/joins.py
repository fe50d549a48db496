"""Joins in which null keys match each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``rows`` with the columns of the matching rows of ``facts``; a null key is a value like any other."""
    facts = facts.withColumnsRenamed({k: f"{k}_of_facts" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of_facts")) for k in keys]
    return rows.join(facts, same, how).drop(*(f"{k}_of_facts" for k in keys))
