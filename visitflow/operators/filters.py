"""Audience, keyword and category filters on enriched session rows.

Each condition takes its parameter as a Column, so the same rule serves a
single request (parameters as literals, which Catalyst folds away when unset)
and many requests at once (parameters as fields of a list of requests).
Matching is exact: case, spaces and Unicode form all count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def age_condition(age: Column, lo: Column, hi: Column) -> Column:
    """Inclusive age range, applied only when both bounds are set."""
    return lo.isNull() | hi.isNull() | age.between(lo, hi)


def value_in_condition(value: Column, values: Column) -> Column:
    """The value is one of the listed values; an unset or empty list passes all."""
    return values.isNull() | (F.size(values) == 0) | F.array_contains(values, value)


def equals_condition(value: Column, expected: Column) -> Column:
    """Exact equality with one value; an unset value passes all."""
    return expected.isNull() | (value == expected)


def overlap_condition(present: Column, wanted: Column) -> Column:
    """The session's set shares an element with the wanted list."""
    return wanted.isNull() | (F.size(wanted) == 0) | F.arrays_overlap(present, wanted)


def _strings(values: Sequence[str] | None) -> Column:
    if not values:
        return F.lit(None).cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def _ids(values: Sequence[int] | None) -> Column:
    if not values:
        return F.lit(None).cast("array<bigint>")
    return F.array(*[F.lit(int(v)).cast("bigint") for v in values])


def _int(value: int | None) -> Column:
    return F.lit(None).cast("int") if value is None else F.lit(int(value))


def filter_age(sessions: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Sessions whose user's age is in [lo, hi]; all sessions unless both are set."""
    return sessions.where(age_condition(F.col("age"), _int(lo), _int(hi)))


def filter_professionals(sessions: DataFrame, values: Sequence[str] | None) -> DataFrame:
    """Sessions whose user's profession is exactly one of ``values``."""
    return sessions.where(value_in_condition(F.col("professional"), _strings(values)))


def filter_cities(sessions: DataFrame, values: Sequence[str] | None) -> DataFrame:
    """Sessions whose user's city is exactly one of ``values``."""
    return sessions.where(value_in_condition(F.col("city"), _strings(values)))


def filter_sex(sessions: DataFrame, value: str | None) -> DataFrame:
    """Sessions whose user's sex equals ``value`` exactly (never split on commas)."""
    expected = F.lit(None).cast("string") if value is None else F.lit(value)
    return sessions.where(equals_condition(F.col("sex"), expected))


def filter_keywords(sessions: DataFrame, values: Sequence[str] | None) -> DataFrame:
    """Sessions that searched at least one of ``values``, by whole-keyword match."""
    return sessions.where(overlap_condition(F.col("search_keywords"), _strings(values)))


def filter_categories(sessions: DataFrame, ids: Sequence[int] | None) -> DataFrame:
    """Sessions that clicked at least one of ``ids``; orders and payments don't count."""
    return sessions.where(overlap_condition(F.col("click_category_ids"), _ids(ids)))


def task_condition(request: Column) -> Column:
    """All six filters, reading each parameter from a field of a request.

    The request is a struct with ``start_age``, ``end_age``, ``professionals``,
    ``cities``, ``sex``, ``keywords`` and ``category_ids``; unset parameters are
    NULL.
    """
    p = request.getField
    return (
        age_condition(F.col("age"), p("start_age"), p("end_age"))
        & value_in_condition(F.col("professional"), p("professionals"))
        & value_in_condition(F.col("city"), p("cities"))
        & equals_condition(F.col("sex"), p("sex"))
        & overlap_condition(F.col("search_keywords"), p("keywords"))
        & overlap_condition(F.col("click_category_ids"), p("category_ids"))
    )


def filter_sessions(sessions: DataFrame, params: dict) -> DataFrame:
    """All six filters of one request, from its decoded parameters.

    ``params`` holds the decoded columns of a task row (``start_age``,
    ``end_age``, ``professionals``, ``cities``, ``sex``, ``keywords``,
    ``category_ids``); missing or None parameters pass every session.
    Catalyst merges the conditions into one filter.
    """
    get = params.get
    out = filter_age(sessions, get("start_age"), get("end_age"))
    out = filter_professionals(out, get("professionals"))
    out = filter_cities(out, get("cities"))
    out = filter_sex(out, get("sex"))
    out = filter_keywords(out, get("keywords"))
    return filter_categories(out, get("category_ids"))
