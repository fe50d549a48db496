"""Settings that the job would otherwise hard-code.

The defaults reproduce the original competition set-up: history from
2016-02-01, look-back windows of 15, 3, 2 and 1 days, a five-day label
horizon, cut-offs stepping back five days, category 8 as the target and a
purchase threshold of 0.04.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import asdict, dataclass, field, replace

# Action types of the log: 1 view, 2 add to cart, 3 remove from cart,
# 4 order, 5 follow, 6 click.
ACTION_TYPES = (1, 2, 3, 4, 5, 6)
ORDER_TYPE = 4
# Conversion ratios divide orders by each of the other types.
RATIO_TYPES = (1, 2, 3, 5, 6)

KEYS = ("user_id", "sku_id", "cate", "brand")


def to_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value) -> dt.datetime:
    """Accept a ``date``, a ``datetime`` or ISO text and return a naive ``datetime``."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class GbtSettings:
    """Boosted-tree settings; names as in MLlib, original values."""

    max_iter: int = 110
    max_depth: int = 6
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    min_instances_per_node: int = 12
    min_info_gain: float = 0.0
    seed: int = 0


@dataclass(frozen=True)
class Settings:
    """Everything that shapes features, labels, picks and scores."""

    history_start: dt.date = dt.date(2016, 2, 1)
    windows: tuple[int, ...] = (15, 3, 2, 1)
    horizon_days: int = 5
    step_days: int = 5
    target_cate: int = 8
    threshold: float = 0.04
    # "any": one or more orders label a pair 1; "exactly_one" reproduces the
    # original behaviour that labels repeat buyers 0.
    label_mode: str = "any"
    # Recoding of user attributes used as model inputs.
    age_codes: tuple[tuple[str, int], ...] = (
        ("-1", -1), ("15岁以下", 0), ("16-25岁", 1), ("26-35岁", 2),
        ("36-45岁", 3), ("46-55岁", 4), ("56岁以上", 5),
    )
    sex_codes: tuple[tuple[int, int], ...] = ((0, -1), (1, 0), (2, 1))
    # Fills for candidates without a user profile row.
    missing_user_fill: tuple[int, int, int] = (-1, -1, 1)
    split_seed: int = 0
    validation_share: float = 0.2
    gbt: GbtSettings = field(default_factory=GbtSettings)

    @property
    def longest_window(self) -> int:
        return max(self.windows)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def feature_fingerprint(self) -> str:
        """Stable digest of the settings that change a feature table."""
        payload = {
            "history_start": self.history_start.isoformat(),
            "windows": list(self.windows),
            "horizon_days": self.horizon_days,
            "label_mode": self.label_mode,
            "age_codes": [list(p) for p in self.age_codes],
            "sex_codes": [list(p) for p in self.sex_codes],
            "missing_user_fill": list(self.missing_user_fill),
        }
        text = json.dumps(payload, sort_keys=True, ensure_ascii=False)
        return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]

    def describe(self) -> dict:
        out = asdict(self)
        out["history_start"] = self.history_start.isoformat()
        return out


DEFAULT_SETTINGS = Settings()


def cutoff_series(end, count: int, step_days: int) -> list[dt.date]:
    """``count`` cut-offs from ``end`` stepping back ``step_days`` days."""
    end = to_date(end)
    return [end - dt.timedelta(days=step_days * i) for i in range(count)]
