"""One or many analysis requests, planned together over shared scans of the log.

The typed action log is first reduced to partial roll-ups per (session,
delivery day). Each partial goes to every distinct date range that holds its
day, however many requests share the range, and is merged per (range, session):
exactly the sessions that the clipped range gives. Requests then pick their
sessions from their range by their filters. A session stays one row with a list
of the requests that picked it, as long as they see the same days of it, and
category counts are joined only for sessions that were picked. One request is a task table of one row, so a
single request and a batch share one code path, and a batch scans the log no
more often than a single request does.

Scale notes:

* Only the distinct date ranges of the tasks reach the driver. Their union is
  pushed to the Parquet scan as text bounds on the stored ``date`` column.
* A crawler session becomes one partial per map task and day.
* Raw rows are joined back only for results that list actions. For the
  sampled and top sessions the id set is bounded by
  ``tasks * (sample_size + top_n * sessions_per_category)`` and broadcast.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.operators.actions import actions_in_date_range, normalize_actions
from visitflow.operators.categories import (
    COUNT_COLUMNS,
    session_category_counts,
    top_categories,
    top_sessions,
)
from visitflow.operators.filters import task_condition
from visitflow.operators.sampling import hourly_session_counts, sample_quotas, sample_sessions
from visitflow.operators.sessions import (
    ENRICHED_COLUMNS,
    SESSION_COLUMNS,
    enrich_sessions,
    merge_session_partials,
    session_day_partials,
)
from visitflow.operators.stats import bucket_counts, shares_from_counts
from visitflow.operators.tasks import DECODED_COLUMNS, decode_task_params
from visitflow.plans.storage import literal_table
from visitflow.sources.schemas import ACTION_COLUMNS
from visitflow.plans.formats import (
    format_category_stats,
    format_details,
    format_sample,
    format_stats,
    format_top_categories,
    format_top_sessions,
)

TASK_KEY = ["taskid"]


class TaskError(ValueError):
    """An analysis request is unknown or its parameters are unusable."""


@dataclass(frozen=True)
class DateBounds:
    """The union of the date ranges of a set of tasks; None is open."""

    start: dt.date | None
    end: dt.date | None


def task_bounds(rows: list) -> DateBounds:
    """The union of the date ranges of the given task rows."""
    starts = [r["start_date"] for r in rows]
    ends = [r["end_date"] for r in rows]
    lo = None if not starts or None in starts else min(starts)
    hi = None if not ends or None in ends else max(ends)
    return DateBounds(lo, hi)


def _in_task_range(date: Column) -> Column:
    lo, hi = F.col("_t_start"), F.col("_t_end")
    return (lo.isNull() | (date >= lo)) & (hi.isNull() | (date <= hi))


class TaskPlan:
    """Lazy results of a set of usable tasks over one action log and user table.

    ``tasks`` holds decoded, usable tasks with a ``taskid`` column (see
    ``usable_task_table``), materialized if decoding them again is costly.
    Every result is keyed by ``taskid``.
    """

    def __init__(
        self,
        raw_actions: DataFrame,
        users: DataFrame,
        tasks: DataFrame,
        sample_size: int = 100,
        seed: int = 42,
        top_n: int = 10,
        sessions_per_category: int = 10,
    ):
        ranges = tasks.select("start_date", "end_date").distinct().collect()
        self.bounds = task_bounds(ranges)
        text = [{"span": i, "first": str(r["start_date"] or ""), "last": str(r["end_date"] or "")} for i, r in enumerate(ranges)]
        spans = F.from_json(F.lit(json.dumps(text)), "array<struct<span:int,first:string,last:string>>")
        self.spans = F.transform(
            spans,
            lambda s: F.struct(s["span"].alias("span"), s["first"].try_cast("date").alias("first"), s["last"].try_cast("date").alias("last")),
        )
        self.raw_actions = raw_actions
        self.users = users
        self.tasks = tasks
        self.sample_size = sample_size
        self.seed = seed
        self.top_n = top_n
        self.sessions_per_category = sessions_per_category

    # -- inputs ---------------------------------------------------------------

    @cached_property
    def actions(self) -> DataFrame:
        """Typed actions with a session id, in the union of the task ranges."""
        pushed = actions_in_date_range(self.raw_actions, self.bounds.start, self.bounds.end)
        return normalize_actions(pushed).where(F.col("session_id").isNotNull())

    @cached_property
    def ranges(self) -> DataFrame:
        return self.tasks.select(
            "taskid",
            F.col("start_date").alias("_t_start"),
            F.col("end_date").alias("_t_end"),
        )

    def _in_spans(self, partials: DataFrame) -> DataFrame:
        """Partials keyed by delivery day, once for every distinct date range that holds it."""
        day = F.col("date")
        holds = F.filter(
            self.spans,
            lambda s: (s["first"].isNull() | (day >= s["first"])) & (s["last"].isNull() | (day <= s["last"])),
        )
        return partials.withColumn("_span", F.explode(F.transform(holds, lambda s: s["span"])))

    def actions_of(self, ids: DataFrame, bounded: bool = False) -> DataFrame:
        """The in-range actions of the given (taskid, session_id) pairs, copies kept.

        ``bounded`` marks an id set of proven small size, which is broadcast;
        otherwise the join shuffles on the session id and adaptive execution
        splits a skewed session's partition.
        """
        keyed = ids.select("taskid", F.col("session_id").alias("_sid")).join(
            self.ranges, "taskid"
        )
        if bounded:
            keyed = F.broadcast(keyed)
        cond = (F.col("session_id") == F.col("_sid")) & _in_task_range(F.col("date"))
        return self.actions.join(keyed, cond).select("taskid", *ACTION_COLUMNS)

    @cached_property
    def selected(self) -> DataFrame:
        """Sessions that requests select, each with all its requests in ``taskids``.

        Requests whose ranges hold the same days of a session share one row of
        it, so that shuffles grow with the sessions and not with the requests.
        ``_t_start`` and ``_t_end`` bound the days that the row is about.
        """
        # Everything up to the user join groups by session, within these parts.
        partials = self._in_spans(session_day_partials(self.actions).repartition("session_id"))
        rolled = merge_session_partials(partials, ["_span"], [F.array_sort(F.collect_list("date")).alias("_days")])
        same = rolled.groupBy(*SESSION_COLUMNS, "_days").agg(F.collect_list("_span").alias("_spans"))
        enriched = enrich_sessions(same, self.users)
        own = F.filter(
            self.spans,
            lambda s: s["first"].eqNullSafe(F.col("start_date")) & s["last"].eqNullSafe(F.col("end_date")),
        )
        requests = self.tasks.groupBy(own[0]["span"].alias("_span")).agg(
            F.collect_list(F.struct("taskid", *DECODED_COLUMNS)).alias("_requests")
        )
        fitting = F.transform(F.filter("_requests", task_condition), lambda r: r["taskid"])
        found = (
            enriched.withColumn("_span", F.explode("_spans"))
            .join(F.broadcast(requests), "_span")
            .withColumn("_fitting", fitting)
            .where(F.size("_fitting") > 0)
            .groupBy(*ENRICHED_COLUMNS, "_days")
            .agg(F.flatten(F.collect_list("_fitting")).alias("taskids"), F.min("_span").alias("_span"))
        )
        span = F.get(self.spans, F.col("_span"))
        return found.select("taskids", *ENRICHED_COLUMNS, span["first"].alias("_t_start"), span["last"].alias("_t_end"))

    def _of_selected(self, rows: DataFrame) -> DataFrame:
        """Rows with a session id and a delivery day, with the ``taskids`` that select them."""
        chosen = self.selected.select("taskids", F.col("session_id").alias("_sid"), "_t_start", "_t_end")
        in_task = (F.col("session_id") == F.col("_sid")) & _in_task_range(F.col("date"))
        return rows.join(chosen, in_task).select("taskids", *rows.columns)

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions each task selects: clipped to its range, enriched, filtered."""
        return self.selected.select(F.explode("taskids").alias("taskid"), *ENRICHED_COLUMNS)

    @cached_property
    def selected_categories(self) -> DataFrame:
        """Clicks, orders and payments per (selected session, category), with the ``taskids``."""
        per_day = session_category_counts(self.actions, ["date"])
        return self._of_selected(per_day).groupBy("taskids", "session_id", "category_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
        )

    @cached_property
    def session_categories(self) -> DataFrame:
        """Clicks, orders and payments per (task, selected session, category)."""
        return self.selected_categories.select(
            F.explode("taskids").alias("taskid"), "session_id", "category_id", *COUNT_COLUMNS
        )

    # -- results ----------------------------------------------------------------

    @cached_property
    def session_actions(self) -> DataFrame:
        """Every in-range action of the selected sessions, copies kept."""
        return self.shared_actions.select(F.explode("taskids").alias("taskid"), *ACTION_COLUMNS)

    @cached_property
    def shared_actions(self) -> DataFrame:
        """The rows of ``session_actions``, once for all ``taskids`` that see the same days of a session."""
        return self._of_selected(self.actions)

    @cached_property
    def stats(self) -> DataFrame:
        """One row per task: session count and the 15 bucket shares."""
        counts = bucket_counts(self.sessions, TASK_KEY)
        count_cols = [c for c in counts.columns if c != "taskid"]
        every_task = self.tasks.select("taskid").join(counts, "taskid", "left")
        filled = every_task.select(
            "taskid", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in count_cols]
        )
        return shares_from_counts(filled, TASK_KEY)

    @cached_property
    def hourly(self) -> DataFrame:
        return hourly_session_counts(self.sessions, TASK_KEY)

    @cached_property
    def quotas(self) -> DataFrame:
        return sample_quotas(self.hourly, self.sample_size, TASK_KEY)

    @cached_property
    def sample(self) -> DataFrame:
        """Seeded, traffic-proportional sample of each task's sessions."""
        return sample_sessions(self.sessions, self.sample_size, self.seed, TASK_KEY)

    @cached_property
    def category_stats(self) -> DataFrame:
        """Counts of every category the selected sessions touched, per task."""
        return self.session_categories.groupBy("taskid", "category_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
        )

    @cached_property
    def top_categories(self) -> DataFrame:
        return top_categories(self.category_stats, self.top_n, TASK_KEY)

    @cached_property
    def top_sessions(self) -> DataFrame:
        """The most-clicking sessions of each of a task's top categories."""
        top = self.top_categories.select("taskid", "category_id")
        clicks = (
            self.session_categories.where(F.col("click_count") > 0)
            .select("taskid", "category_id", "session_id", "click_count")
            .join(F.broadcast(top), ["taskid", "category_id"], "left_semi")
        )
        return top_sessions(clicks, self.sessions_per_category, TASK_KEY)

    @cached_property
    def reported_sessions(self) -> DataFrame:
        """Ids of sampled and top sessions, each (task, session) once."""
        ids = self.sample.select("taskid", "session_id").unionByName(
            self.top_sessions.select("taskid", "session_id")
        )
        return ids.distinct()

    @cached_property
    def details(self) -> DataFrame:
        """Every in-range action of the sampled and top sessions, each row once."""
        return self.actions_of(self.reported_sessions, bounded=True)

    def result_table(self, name: str) -> DataFrame:
        """One of the five result tables in its stored column layout."""
        builders = {
            "session_aggr_stat": lambda: format_stats(self.stats),
            "session_random_extract": lambda: format_sample(self.sample),
            "session_detail": lambda: format_details(self.details),
            "top10_category": lambda: format_top_categories(self.top_categories),
            "top10_session": lambda: format_top_sessions(self.top_sessions),
        }
        return builders[name]()

    def result_tables(self) -> dict[str, DataFrame]:
        """The five result tables in their stored column layout."""
        names = [
            "session_aggr_stat",
            "session_random_extract",
            "session_detail",
            "top10_category",
            "top10_session",
        ]
        return {name: self.result_table(name) for name in names}

    def formatted_category_stats(self) -> DataFrame:
        return format_category_stats(self.category_stats)


def usable_task_table(decoded: DataFrame) -> DataFrame:
    """Decoded tasks without an error, keyed by ``taskid``."""
    return (
        decoded.where(F.col("error").isNull())
        .select(F.col("task_id").alias("taskid"), *DECODED_COLUMNS)
    )


def single_task(tasks: DataFrame, task_id: int) -> DataFrame:
    """The decoded row of one task as a one-row task table; raises if unusable.

    Only this one decoded row is brought to the driver, to check it.
    """
    decoded = decode_task_params(tasks.where(F.col("task_id") == F.lit(task_id)))
    rows = decoded.collect()
    if not rows:
        raise TaskError(f"unknown task {task_id}")
    if len(rows) > 1:
        raise TaskError(f"task id {task_id} is not unique")
    if rows[0]["error"] is not None:
        raise TaskError(f"task {task_id} has unusable parameters: {rows[0]['error']}")
    local = literal_table(tasks.sparkSession, rows, decoded.schema)
    return usable_task_table(local)


def plan_task(
    raw_actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int, **options
) -> TaskPlan:
    """The plan of one task, by id, from the raw task table."""
    return TaskPlan(raw_actions, users, single_task(tasks, task_id), **options)
