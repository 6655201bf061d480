"""Input that nearly parses, and requests and categories in large numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import table_folder
from visitflow import reports
from visitflow.functions.parsing import parse_date, parse_id_list, parse_time
from visitflow.operators.approx import approx_heavy_hitter_categories
from visitflow.operators.tasks import decode_task_params


def test_text_that_ends_in_a_newline_is_invalid(spark):
    row = spark.range(1).select(
        parse_date(F.lit("2024-03-01\n")), parse_time(F.lit("2024-03-01 10:00:00\n")), parse_id_list(F.lit("12\n,7"))
    ).first()
    assert tuple(row) == (None, None, [7])


def test_task_parameters_are_one_strict_json_object(spark):
    texts = ['{"sex":["male"]}', '{"sex":["male"]} x', '{"sex":["male"]}{"sex":["male"]}', "{'sex':['male']}", "[]", '{"a":["1"]},{"b":["2"]}', "{}", '{"sex":["f"]}] junk', '{"sex":["f"]}]', '{"sex":["f"]}}', '{"sex":["f"]}, "more":{"a":["1"]}']
    tasks = spark.createDataFrame(list(enumerate(texts)), "task_id long, task_param string")
    errors = {r["task_id"]: r["error"] for r in decode_task_params(tasks).collect()}
    assert errors == {0: None, 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: None} | dict.fromkeys(range(7, 11), "bad_json")


def test_every_heavy_category_is_found(spark):
    clicks = spark.range(20_000).select(F.lit("s").alias("session_id"), (F.col("id") % 2000).alias("click_category_id"))
    found = approx_heavy_hitter_categories(clicks, share=0.0005)
    assert found.count() == 2000 and found.agg(F.min("click_count")).first()[0] == 10


def test_quarantine_holds_each_unusable_task_once(spark, scratch):
    folder = table_folder("odd")
    decoded = reports.decode_task_params(spark, folder).where("error is not null").select("task_id", "error")
    for _ in range(2):
        found = reports.task_quarantine(spark, folder, scratch)
        assert sorted(found.collect()) == sorted(decoded.collect())


def test_page_flow_reports_only_usable_requests(spark):
    folder = table_folder("sf0.001")
    found = reports.page_flow_conversion(spark, folder)
    assert found.where("step is not null").select("taskid").distinct().count() > 5
    bad = spark.read.parquet(f"{folder}/page_flow_task.parquet").transform(decode_task_params).where("error is not null")
    assert found.join(bad, found.taskid == bad.task_id).count() == 0
