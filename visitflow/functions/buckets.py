"""Visit-duration and step-count buckets and their rounded shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration buckets: label, lowest and highest whole second (inclusive; None = open).
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step buckets: label, lowest and highest step count (inclusive; None = open).
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def visit_column(label: str) -> str:
    return f"visit_length_{label}"


def step_column(label: str) -> str:
    return f"step_length_{label}"


def _in_bucket(value: str, lo: int, hi: int | None) -> str:
    return f"`{value}` BETWEEN {lo} AND {hi}" if hi is not None else f"`{value}` >= {lo}"


def _counter(value: str, lo: int, hi: int | None, name: str) -> Column:
    # One SQL expression per counter keeps plan construction to one call each.
    return F.expr(f"count_if({_in_bucket(value, lo, hi)})").alias(name)


def visit_count_columns(visit_length: str = "visit_length") -> list[Column]:
    """Aggregate columns counting sessions per duration bucket; 0 or NULL in none."""
    return [_counter(visit_length, lo, hi, visit_column(label)) for label, lo, hi in VISIT_BUCKETS]


def step_count_columns(step_length: str = "step_length") -> list[Column]:
    """Aggregate columns counting sessions per step bucket."""
    return [_counter(step_length, lo, hi, step_column(label)) for label, lo, hi in STEP_BUCKETS]


def bucket_count_columns(
    visit_length: str = "visit_length", step_length: str = "step_length"
) -> list[Column]:
    """All 15 bucket counters, named after their bucket."""
    return visit_count_columns(visit_length) + step_count_columns(step_length)


def share(n: Column, total: Column) -> Column:
    """n/total rounded half up to two decimals, in exact integer arithmetic.

    ``floor((200n + total) / (2 total)) / 100``; 0.0 when total is 0.
    """
    num = F.lit(200) * n + total
    den = F.lit(2) * total
    rounded = F.when(den > 0, F.floor(num / den))
    return F.coalesce(rounded / F.lit(100.0), F.lit(0.0)).cast("double")


def share_columns(total: str = "session_count") -> list[Column]:
    """The 15 ``*_ratio`` columns from the bucket counts of ``bucket_count_columns``.

    Each share is ``floor((200n + t) / (2t)) / 100`` with 0.0 for ``t = 0``,
    written as one SQL expression per column.
    """
    labels = [visit_column(lb) for lb, _, _ in VISIT_BUCKETS]
    labels += [step_column(lb) for lb, _, _ in STEP_BUCKETS]
    t = f"`{total}`"
    return [
        F.expr(
            f"CAST(CASE WHEN {t} > 0 THEN floor((200 * `{c}` + {t}) / (2 * {t})) / 100.0"
            " ELSE 0.0 END AS DOUBLE)"
        ).alias(f"{c}_ratio")
        for c in labels
    ]


def ratio_column_names() -> list[str]:
    names = [f"{visit_column(lb)}_ratio" for lb, _, _ in VISIT_BUCKETS]
    return names + [f"{step_column(lb)}_ratio" for lb, _, _ in STEP_BUCKETS]
