"""Parsing of the raw text columns of the action log.

All parsing is expressed with JVM built-ins (regular expressions, ``try_cast``
and higher-order array functions) so it stays inside whole-stage codegen and
never fails a job on a dirty value: anything that does not parse becomes NULL
or is dropped from its list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day as stored: four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An action time: 'yyyy-MM-dd H:mm:ss', the hour with one or two digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
# A list token: optional sign, then ASCII digits only.
TOKEN_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date_text(c: Column | str) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` calendar date, else false or NULL."""
    c = _col(c)
    return c.rlike(DATE_PATTERN) & c.try_cast("date").isNotNull()


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL unless it is a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_time(c: Column | str) -> Column:
    """Action time text to ``timestamp_ntz``.

    Accepts 'yyyy-MM-dd H:mm:ss' with a one- or two-digit hour 0-23, minute and
    second 00-59 and a real calendar date; anything else is NULL. The value has
    no zone, so results never depend on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def valid_id_token(token: Column) -> Column:
    """The bigint value of one list token, or NULL when the token is not an id.

    The token is trimmed of spaces; it must be an optional sign and ASCII digits
    that fit in 64 bits.
    """
    t = F.trim(token)
    return F.when(t.rlike(TOKEN_PATTERN), t.try_cast("bigint"))


def parse_id_list(c: Column | str) -> Column:
    """Comma list text to ``array<bigint>``, in order with repeats.

    Invalid tokens (empty, signs alone, decimals, non-ASCII digits, overflow)
    are dropped; NULL stays NULL and a list with no valid token is empty.
    """
    c = _col(c)
    ids = F.transform(F.split(c, ","), valid_id_token)
    return F.when(c.isNotNull(), F.filter(ids, lambda x: x.isNotNull()))


def has_bad_token(c: Column | str) -> Column:
    """True when a list is the empty string or holds a token that parsing drops."""
    c = _col(c)
    bad = F.exists(F.split(c, ","), lambda t: valid_id_token(t).isNull())
    return F.coalesce(bad, F.lit(False))
