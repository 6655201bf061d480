"""Command line: run analysis requests over catalog tables or Parquet paths.

    python -m visitflow run-task --actions A --users U --tasks T --task-id 3 --out ROOT
    python -m visitflow run-all  --actions A --users U --tasks T --out ROOT
    python -m visitflow run-database-task --url jdbc:... --task-id 3 [--driver CLASS]
    python -m visitflow load-actions --actions A --out ROOT
    python -m visitflow stream-ingest --source DIR --out ROOT [--max-files N]

Sources are catalog table names or Parquet paths. Results are written under
ROOT as ``<table>/taskid=<id>``. ``run-database-task`` takes the request from a
database, reads actions and users from Hive tables (outside local runs) and
appends its results to the same database; user and password come from the url or
from the environment variables DATABASE_USER and DATABASE_PASSWORD.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from visitflow.plans import jobs
from visitflow.session import get_session
from visitflow.sources import read_actions, read_tasks, read_users
from visitflow.sources.loaders import load_action_log
from visitflow.streaming.jobs import stream_ingest_actions


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="visitflow")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run-task", "run-all"):
        p = sub.add_parser(name)
        p.add_argument("--actions", required=True)
        p.add_argument("--users", required=True)
        p.add_argument("--tasks", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--master")
        if name == "run-task":
            p.add_argument("--task-id", type=int, required=True)
    p = sub.add_parser("run-database-task")
    p.add_argument("--url", required=True)
    p.add_argument("--task-id", type=int, required=True)
    p.add_argument("--driver")
    p.add_argument("--actions", default="user_visit_action")
    p.add_argument("--users", default="user_info")
    p.add_argument("--master")
    p = sub.add_parser("load-actions")
    p.add_argument("--actions", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--master")
    p = sub.add_parser("stream-ingest")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--max-files", type=int)
    p.add_argument("--master")
    args = parser.parse_args(argv)

    hive = args.command == "run-database-task" and not (args.master or "").startswith("local")
    spark = get_session(master=args.master, hive=hive)
    if args.command == "run-database-task":
        given = {"driver": args.driver, "user": os.environ.get("DATABASE_USER"), "password": os.environ.get("DATABASE_PASSWORD")}
        properties = {k: v for k, v in given.items() if v}
        jobs.run_database_task(spark, args.url, args.task_id, args.actions, args.users, properties=properties)
        return 0
    if args.command == "stream-ingest":
        out = args.out.rstrip("/")
        table = stream_ingest_actions(
            spark, args.source, f"{out}/user_visit_action", f"{out}/quarantine", f"{out}/_work",
            args.max_files,
        )
        print(json.dumps({"rows": table.count()}))
        return 0
    actions = read_actions(spark, args.actions)
    if args.command == "load-actions":
        result = load_action_log(actions, f"{args.out}/user_visit_action", f"{args.out}/quarantine")
        print(json.dumps({"quarantined": result.quarantined}))
        return 0
    users, tasks = read_users(spark, args.users), read_tasks(spark, args.tasks)
    if args.command == "run-task":
        stats = jobs.run_session_task(actions, users, tasks, args.task_id, args.out)
    else:
        stats = jobs.run_all_tasks(actions, users, tasks, args.out)
    for row in stats.collect():
        print(json.dumps(row.asDict(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
