"""Purchase prediction on Spark.

Turns a shopping site's action log, user table, product catalogue and review
snapshots into point-in-time features, labels, a boosted-tree model, one
recommended item per likely buyer and backtest scores. Every step is a lazy
DataFrame-to-DataFrame function; cut-off dates travel as a ``cutoff`` column so
one cut-off and many share one code path.
"""

from cartcast.settings import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
