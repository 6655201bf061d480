"""Typing and date-range selection of the raw action log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions.parsing import (
    is_valid_date_text,
    parse_date,
    parse_id_list,
    parse_time,
)
from visitflow.sources.schemas import ACTION_COLUMNS, LIST_COLUMNS


def normalize_actions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type the raw log, one output row per input row (copies kept).

    ``date`` and ``action_time`` become a date and a ``timestamp_ntz`` (NULL
    when invalid), an empty search keyword becomes NULL, and each comma list
    becomes an id array with invalid tokens dropped. Columns to ``keep`` stay as
    they are.
    """
    cols = {
        "date": parse_date("date"),
        "action_time": parse_time("action_time"),
        "search_keyword": F.nullif(F.col("search_keyword"), F.lit("")),
    }
    cols.update({c: parse_id_list(c) for c in LIST_COLUMNS})
    return raw.select(
        *[cols[c].alias(c) if c in cols else F.col(c) for c in ACTION_COLUMNS], *keep
    )


def _iso(d: dt.date | str | None) -> str | None:
    if d is None:
        return None
    if isinstance(d, str):
        return dt.date.fromisoformat(d).isoformat()
    return d.isoformat()


def actions_in_date_range(
    raw: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str | None,
    date_col: str = "date",
) -> DataFrame:
    """Raw actions whose delivery ``date`` lies in [start, end], columns unchanged.

    Only the stored date decides: a late row counts on its delivery day, and a
    session crossing a bound keeps only its in-range rows. A NULL or invalid
    date fails any set bound; a missing bound is open on that side.

    The bounds are compared as ISO text so that the predicate reaches the
    Parquet scan (row-group statistics and partition pruning); for valid
    ``yyyy-MM-dd`` text the text order is the calendar order.
    """
    lo, hi = _iso(start), _iso(end)
    c = F.col(date_col)
    if lo is None and hi is None:
        return raw
    cond = is_valid_date_text(c)
    if lo is not None:
        cond = (c >= F.lit(lo)) & cond
    if hi is not None:
        cond = (c <= F.lit(hi)) & cond
    return raw.where(cond)
