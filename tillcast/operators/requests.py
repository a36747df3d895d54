"""Validate and score forecast requests, each with its own market, date, horizon and plan."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.forecasters import (
    Forecaster,
    segmented_history_rejection_reason,
)
from tillcast.operators.runs import (
    context_rejection_reason,
    cut,
    history_rows,
    judged_plan,
    plan_rejection_reason,
)
from tillcast.operators.skew import salted_join
from tillcast.rules import OK, SEGMENTED, TOTAL


def apply_request_defaults(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the requests with `horizon` and `plan`, defaulting to a single flagged day."""
    return requests.selectExpr(
        "request_id",
        "market_id",
        "forecaster",
        "as_of",
        "coalesce(n_days, 1) AS horizon",
        "coalesce(planned_flags, array(true)) AS plan",
        *extra_cols,
    )


def validate_request_runs(
    requests: DataFrame, series: DataFrame, repartition: bool = False
) -> DataFrame:
    """Convert deduplicated requests into runs with `history_rows` and a validation `status`.

    `series` must have segments. Each series is split once per requested date, and only the contexts
    are joined to the requests. The join is salted to spread heavily requested dates across tasks.

    Requests are small but CPU-intensive rows, so size-based partitioning leaves cores idle.
    Set `repartition` to validate and return the runs in a fixed number of partitions.
    """
    is_total, is_segmented = (
        F.col("forecaster").eqNullSafe(name) for name in (TOTAL, SEGMENTED)
    )
    join_key = F.struct("market_id", "as_of").alias("start")
    request_keys_df = requests.groupBy("market_id", "as_of").agg(
        F.bool_or(is_segmented).alias("by_segment")
    )
    required_cols = {
        "days": F.coalesce("days", F.array()),
        "segment_days": F.when(F.col("by_segment"), F.col("segment_days")),
    }
    contexts_df = cut(
        request_keys_df.join(series, "market_id", "left").withColumns(required_cols)
    ).select(
        join_key, history_rows().alias("history_rows"), "context", "segment_contexts"
    )
    segmented_rejection_reason = segmented_history_rejection_reason(
        F.col("history_rows")
    )
    status = F.coalesce(
        F.when(F.isnull("as_of") | ~(is_total | is_segmented), "bad_request"),
        plan_rejection_reason(),
        F.when(is_total, context_rejection_reason()).otherwise(
            segmented_rejection_reason
        ),
        F.lit(OK),
    )
    runs = salted_join(
        requests.select("*", join_key), contexts_df, "start", "request_id"
    )
    if repartition:
        num_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs = runs.repartition(num_partitions, "request_id")
    return runs.withColumn("status", status).drop("start")


def predict_for_requests(
    forecasters: Iterable[Forecaster], only: Column | None = None
) -> Column:
    """Return predictions from the forecaster each validated request names, or null if rejected.

    If `only` is given, score only the requests that match that condition.
    """
    plan = judged_plan() if only is None else F.when(only, judged_plan())
    return F.coalesce(
        *[
            forecaster.predictions(F.when(F.col("forecaster") == forecaster.name, plan))
            for forecaster in forecasters
        ]
    )
