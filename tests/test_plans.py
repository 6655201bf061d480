"""Physical plans: pushed filters, pruned columns, no Python evaluation."""

from __future__ import annotations

import pytest

from tests.conftest import table_folder
from visitflow import reports

FOLDER = table_folder("sf0.001")
BATCH_REPORTS = [
    "task_top_categories",
    "task_session_sample",
    "task_session_details",
    "aggregate_sessions",
    "session_stats",
    "top_categories_by_city",
    "top_sessions_per_category",
    "action_log_quality_by_date",
    "approx_heavy_hitter_categories",
    "page_flow_conversion",
]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_evaluation(spark, capsys, name):
    text = plan_text(getattr(reports, name)(spark, FOLDER), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_task_date_range_reaches_the_scan(spark, capsys):
    text = plan_text(reports.task_top_categories(spark, FOLDER, task_id=3), capsys)
    assert "GreaterThanOrEqual(date,2024-03-10)" in text
    assert "LessThanOrEqual(date,2024-03-16)" in text


def test_columns_are_pruned(spark, capsys):
    text = plan_text(reports.category_click_counts(spark, FOLDER), capsys)
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("search_keyword" not in line for line in scan)


def test_top_k_is_cut_before_the_shuffle(spark, capsys):
    text = plan_text(reports.top_sessions_per_category(spark, FOLDER), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text
    text = plan_text(reports.top_categories(spark, FOLDER), capsys)
    assert "TakeOrderedAndProject" in text


def test_many_tasks_scan_the_log_as_often_as_one(spark, capsys):
    def scans(df):
        text = plan_text(df, capsys)
        return sum(
            1 for line in text.splitlines()
            if line.startswith("Location") and "user_visit_action" in line
        )

    one = scans(reports.task_top_categories(spark, FOLDER, task_id=1))
    many = scans(reports.multi_task_top_categories(spark, FOLDER))
    assert one == many == 2
