"""Column expressions shared by the operators: parsing, bucketing, shares."""

from visitflow.functions.buckets import (
    STEP_BUCKETS,
    VISIT_BUCKETS,
    bucket_count_columns,
    share,
    share_columns,
)
from visitflow.functions.parsing import (
    has_bad_token,
    is_valid_date_text,
    parse_date,
    parse_id_list,
    parse_time,
    valid_id_token,
)

__all__ = [
    "STEP_BUCKETS",
    "VISIT_BUCKETS",
    "bucket_count_columns",
    "has_bad_token",
    "is_valid_date_text",
    "parse_date",
    "parse_id_list",
    "parse_time",
    "share",
    "share_columns",
    "valid_id_token",
]
