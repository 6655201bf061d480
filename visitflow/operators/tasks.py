"""Decoding of analysis requests.

``task_param`` is a JSON object whose values are arrays of strings; only
element 0 of each array counts, and list parameters are comma lists inside
that element. Decoding is a projection over the task table, so any number of
tasks decode in one pass and the result can be joined to data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.parsing import parse_date, valid_id_token

# JSON keys of task_param and the decoded column each one feeds.
PARAM_KEYS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
}

DECODED_COLUMNS = [
    "start_date",
    "end_date",
    "start_age",
    "end_age",
    "professionals",
    "cities",
    "sex",
    "keywords",
    "category_ids",
]

# Error codes, checked in this order; NULL means the task is usable.
NO_PARAM = "no_param"  # task_param is NULL
BAD_JSON = "bad_json"  # not parseable, or not a JSON object
BAD_DATE = "bad_date"  # a set date is not a valid yyyy-MM-dd day
BAD_AGE = "bad_age"  # a set age is not an integer

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def json_object(text: Column) -> Column:
    """The members of one strict JSON object; NULL for anything else.

    The parser passes over what follows a complete value. So the text is read
    both as the only element of an array and as the only member of an object: a
    text that closes one of them early is invalid inside the other.
    """
    options = {"allowSingleQuotes": "false"}
    members = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", options)
    member = F.from_json(F.concat(F.lit('{"only":'), text, F.lit("}")), "map<string,string>", options)
    return F.when((F.size(members) == 1) & (F.size(member) == 1), F.get(members, 0))


def _first(params: Column, key: str) -> Column:
    """Element 0 of the array under ``key``; NULL for missing, null, [] or [""]."""
    values = F.from_json(F.try_element_at(params, F.lit(key)), "array<string>")
    return F.nullif(F.get(values, 0), F.lit(""))


def _text_list(text: Column) -> Column:
    return F.filter(F.split(text, ","), lambda t: t != F.lit(""))


def _id_list(text: Column) -> Column:
    ids = F.transform(F.split(text, ","), valid_id_token)
    return F.filter(ids, lambda x: x.isNotNull())


def _age(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def decode_task_params(tasks: DataFrame) -> DataFrame:
    """One row per task: typed filter parameters and an ``error`` code.

    Keys are case-sensitive and unknown keys are ignored. With an error every
    decoded column is NULL. Decoding runs in stages that refer to the previous
    stage's columns by name, so the JSON is parsed once per task.
    """
    parsed = tasks.select(
        "task_id",
        F.col("task_param").isNull().alias("_missing"),
        json_object(F.col("task_param")).alias("_params"),
    )
    raw = parsed.select(
        "task_id",
        "_missing",
        F.col("_params").isNull().alias("_not_object"),
        *[_first(F.col("_params"), key).alias(f"_raw_{col}") for key, col in PARAM_KEYS.items()],
    )

    def r(col: str) -> Column:
        return F.col(f"_raw_{col}")

    typed = raw.select(
        "task_id",
        "_missing",
        "_not_object",
        *[r(c) for c in ("start_date", "end_date", "start_age", "end_age")],
        parse_date(r("start_date")).alias("start_date"),
        parse_date(r("end_date")).alias("end_date"),
        _age(r("start_age")).alias("start_age"),
        _age(r("end_age")).alias("end_age"),
        _text_list(r("professionals")).alias("professionals"),
        _text_list(r("cities")).alias("cities"),
        r("sex").alias("sex"),
        _text_list(r("keywords")).alias("keywords"),
        _id_list(r("category_ids")).alias("category_ids"),
    )

    def bad(col: str) -> Column:
        return r(col).isNotNull() & F.col(col).isNull()

    error = (
        F.when(F.col("_missing"), F.lit(NO_PARAM))
        .when(F.col("_not_object"), F.lit(BAD_JSON))
        .when(bad("start_date") | bad("end_date"), F.lit(BAD_DATE))
        .when(bad("start_age") | bad("end_age"), F.lit(BAD_AGE))
    )
    with_error = typed.select("task_id", *DECODED_COLUMNS, error.alias("error"))
    ok = F.col("error").isNull()
    return with_error.select(
        "task_id",
        *[F.when(ok, F.col(c)).alias(c) for c in DECODED_COLUMNS],
        "error",
    )
