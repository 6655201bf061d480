"""Page-to-page conversion along a page flow, for requests of type ``page``.

A transition is a pair of consecutive actions of one session, in time order
(ties by page id), with a valid time and a page id. The conversion rate of a
step ``a -> b`` is the number of ``a -> b`` transitions over the number of
views of ``a``. A request names its flow in ``targetPageFlow`` (element 0, a
comma list of page ids); a request without one reports every observed step.

Consecutive rows are found without gathering a whole session into one task:
rows are ordered within (session, hour) slices, and the step between two
slices is found from each slice's first and last row, so a crawler session
spanning the whole log is split into one small group per active hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.parsing import valid_id_token
from visitflow.operators.tasks import decode_task_params, json_object


def page_transitions(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, session_id, from_page, to_page)`` for consecutive page views."""
    keys = list(keys)
    views = actions.where(
        F.col("session_id").isNotNull()
        & F.col("action_time").isNotNull()
        & F.col("page_id").isNotNull()
    ).select(
        *keys,
        "session_id",
        "page_id",
        "action_time",
        F.date_trunc("hour", "action_time").alias("_slice"),
    )
    order = [F.col("action_time"), F.col("page_id")]
    in_slice = Window.partitionBy(*keys, "session_id", "_slice").orderBy(*order)
    inner = views.select(
        *keys,
        "session_id",
        F.lag("page_id").over(in_slice).alias("from_page"),
        F.col("page_id").alias("to_page"),
    ).where(F.col("from_page").isNotNull())
    ends = views.groupBy(*keys, "session_id", "_slice").agg(
        F.min_by("page_id", F.struct(*order)).alias("first_page"),
        F.max_by("page_id", F.struct(*order)).alias("last_page"),
    )
    across = Window.partitionBy(*keys, "session_id").orderBy("_slice")
    boundary = ends.select(
        *keys,
        "session_id",
        F.lag("last_page").over(across).alias("from_page"),
        F.col("first_page").alias("to_page"),
    ).where(F.col("from_page").isNotNull())
    return inner.unionByName(boundary)


def page_flow_conversion(plan_actions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Conversion per step of each page request's flow.

    ``plan_actions`` are the in-range actions of the selected sessions, tagged
    with ``taskid``, or with a list ``taskids`` of all requests that see the same
    actions of the session (as a task plan produces both); ``tasks`` is the raw
    task table. Columns: taskid, step (1-based for a named flow, NULL otherwise),
    from_page, to_page, from_views, transitions, conversion_rate (rounded half
    up to two decimals, exactly).
    """
    usable = page_tasks(tasks).where(F.col("error").isNull()).select("task_id")
    flows = tasks.join(usable, "task_id", "left_semi").select(
        F.col("task_id").alias("taskid"),
        F.get(
            F.from_json(
                F.try_element_at(
                    json_object(F.col("task_param")), F.lit("targetPageFlow")
                ),
                "array<string>",
            ),
            0,
        ).alias("_flow"),
    )
    flows = flows.select(
        "taskid",
        F.filter(F.transform(F.split("_flow", ","), valid_id_token), lambda x: x.isNotNull()).alias(
            "flow"
        ),
    )
    steps_named = flows.where(F.size("flow") >= 2).select(
        "taskid",
        F.posexplode(F.arrays_zip(F.slice("flow", 1, F.size("flow") - 1), F.slice("flow", 2, F.size("flow")))).alias("pos", "pair"),
    ).select(
        "taskid",
        (F.col("pos") + 1).alias("step"),
        F.col("pair.0").cast("bigint").alias("from_page"),
        F.col("pair.1").cast("bigint").alias("to_page"),
    )
    open_tasks = flows.where(F.col("flow").isNull() | (F.size("flow") < 2)).select("taskid")

    if "taskids" not in plan_actions.columns:
        plan_actions = plan_actions.withColumn("taskids", F.array("taskid"))

    def per_task(rows: DataFrame, pages: list[str], count: str) -> DataFrame:
        """Rows counted for each list of requests first, then for each request."""
        shared = rows.groupBy("taskids", *pages).agg(F.count("*").alias("n"))
        single = shared.select(F.explode("taskids").alias("taskid"), *pages, "n")
        return single.join(flows.select("taskid"), "taskid", "left_semi").groupBy("taskid", *pages).agg(F.sum("n").alias(count))

    transitions = per_task(page_transitions(plan_actions, ["taskids"]), ["from_page", "to_page"], "transitions")
    viewed = plan_actions.where(F.col("page_id").isNotNull()).withColumn("from_page", F.col("page_id"))
    views = per_task(viewed, ["from_page"], "from_views")

    named = steps_named.join(transitions, ["taskid", "from_page", "to_page"], "left")
    observed = transitions.join(open_tasks, "taskid", "left_semi").withColumn(
        "step", F.lit(None).cast("int")
    )
    steps = named.unionByName(observed.select(*named.columns))
    with_views = steps.join(views, ["taskid", "from_page"], "left")
    n = F.coalesce(F.col("transitions"), F.lit(0))
    v = F.coalesce(F.col("from_views"), F.lit(0))
    rate = F.when(v > 0, F.floor((F.lit(200) * n + v) / (F.lit(2) * v)) / F.lit(100.0))
    return with_views.select(
        "taskid",
        F.col("step").cast("int").alias("step"),
        "from_page",
        "to_page",
        v.cast("bigint").alias("from_views"),
        n.cast("bigint").alias("transitions"),
        F.coalesce(rate, F.lit(0.0)).cast("double").alias("conversion_rate"),
    )


def page_tasks(tasks: DataFrame) -> DataFrame:
    """Usable requests of type ``page``, decoded."""
    decoded = decode_task_params(tasks)
    page = tasks.where(F.col("task_type") == F.lit("page")).select("task_id")
    return decoded.join(page, "task_id", "left_semi")
