"""The command line runs a request and the streaming ingest end to end."""

from __future__ import annotations

from tests.conftest import table_folder
from visitflow.__main__ import main


def test_run_task_and_stream_ingest(spark, scratch, capsys):
    folder = table_folder("sf0.001")
    args = [
        "--actions", f"{folder}/user_visit_action.parquet",
        "--users", f"{folder}/user_info.parquet",
        "--tasks", f"{folder}/analysis_task.parquet",
        "--out", f"{scratch}/results",
    ]
    assert main(["run-task", *args, "--task-id", "2"]) == 0
    assert '"taskid": 2' in capsys.readouterr().out
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{folder}/user_visit_action.parquet").repartition(3).write.parquet(landing)
    assert main(["stream-ingest", "--source", landing, "--out", f"{scratch}/stream", "--max-files", "1"]) == 0
    rows = spark.read.parquet(f"{folder}/user_visit_action.parquet").where("session_id IS NOT NULL").count()
    assert f'"rows": {rows}' in capsys.readouterr().out
