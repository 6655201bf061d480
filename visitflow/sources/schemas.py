"""Declared schemas of the input tables and of the typed action table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_IDS = T.ArrayType(T.LongType())

# The raw action log: one row per search, click, order or payment.
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", _S),
        T.StructField("user_id", _L),
        T.StructField("session_id", _S),
        T.StructField("page_id", _L),
        T.StructField("action_time", _S),
        T.StructField("search_keyword", _S),
        T.StructField("click_category_id", _L),
        T.StructField("click_product_id", _L),
        T.StructField("order_category_ids", _S),
        T.StructField("order_product_ids", _S),
        T.StructField("pay_category_ids", _S),
        T.StructField("pay_product_ids", _S),
    ]
)

ACTION_COLUMNS = [f.name for f in ACTION_SCHEMA.fields]
LIST_COLUMNS = [
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
]

# The action log after typing: dates, times and id arrays.
NORMALIZED_ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", _L),
        T.StructField("session_id", _S),
        T.StructField("page_id", _L),
        T.StructField("action_time", T.TimestampNTZType()),
        T.StructField("search_keyword", _S),
        T.StructField("click_category_id", _L),
        T.StructField("click_product_id", _L),
        T.StructField("order_category_ids", _IDS),
        T.StructField("order_product_ids", _IDS),
        T.StructField("pay_category_ids", _IDS),
        T.StructField("pay_product_ids", _IDS),
    ]
)

# The user dimension.
USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", _L),
        T.StructField("username", _S),
        T.StructField("name", _S),
        T.StructField("age", _I),
        T.StructField("professional", _S),
        T.StructField("city", _S),
        T.StructField("sex", _S),
    ]
)

# Analysis requests; task_param is a JSON object of string arrays.
TASK_SCHEMA = T.StructType(
    [
        T.StructField("task_id", _L),
        T.StructField("task_name", _S),
        T.StructField("create_time", _S),
        T.StructField("start_time", _S),
        T.StructField("finish_time", _S),
        T.StructField("task_type", _S),
        T.StructField("task_status", _S),
        T.StructField("task_param", _S),
    ]
)


class SchemaMismatch(ValueError):
    """A table does not carry the columns and types it is declared with."""


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Raise unless ``df`` has every declared column with its declared type.

    Only the schema is inspected (for Parquet, the file footers), so a bad
    table is rejected before any row is read or written. Returns ``df``
    projected to the declared columns in declared order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])
