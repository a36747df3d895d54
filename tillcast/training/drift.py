"""Monitor the tree model for error drift and promote a warm-started challenger if it does better.

Each review uses only rows loaded before its date, so the result does not depend on when it runs.
Lags are row-based: they use the preceding rows regardless of gaps between dates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import build_error_metrics
from tillcast.functions.days import days_from
from tillcast.models.trees import TreeEnsemble
from tillcast.operators.lags import examples
from tillcast.operators.rollup import pack_days, pack_series
from tillcast.operators.scoring import model_output
from tillcast.operators.tails import is_pending_on
from tillcast.rules import LAGS, MARKET_KEY, REPORTING_DAY, TOTAL
from tillcast.sources.day_store import DayStore, RecentDaysStore
from tillcast.sources.model_store import ModelStore
from tillcast.sources.settings import load_trees, parse_tree_ensemble
from tillcast.sources.workspace import run_concurrently
from tillcast.training.boosting import repartition_for_training
from tillcast.training.continuation import UpdateSettings, continue_boosting

FIRST_VERSION = 1
KEPT = "kept"
REFUSED = "refused"
PROMOTED = "promoted"

# One in this many of a challenger's examples is held out for early stopping.
HELD_OUT_ONE_IN = 5

REVIEW_SCHEMA = (
    "review_date date, recent_rows bigint, train_rows bigint, stored_error double,"
    " live_error double, usual_error double, challenger_error double, decision string,"
    " model_version int"
)


@dataclass(frozen=True)
class DriftPolicy:
    """Review schedule, drift threshold and retraining settings.

    Reviews run every `period` days, aligned to `anchor`, and each evaluates the preceding period.
    Drift is detected when the live error exceeds the baseline by more than the relative
    `tolerance`. Scoring, warm-start training and serving all use `lag_offset`.
    """

    period: int = 14
    tolerance: float = 0.25
    settings: UpdateSettings = UpdateSettings(
        replace(UpdateSettings.stage, n_trees=2), 0.03
    )
    anchor: date = REPORTING_DAY
    lag_offset: int = 0

    def next_review(self, day: Column) -> Column:
        """Return the first review date after `day`."""
        days_since_review = F.pmod(F.datediff(day, F.lit(self.anchor)), self.period)
        return F.date_add(day, self.period - days_since_review)


class DriftReview(NamedTuple):
    """The result of one review, including the model version served afterwards.

    `recent_rows` counts examples in the review period and `train_rows` counts older ones. Errors
    are the WAPE on the recent examples for the first version (`stored_error`), the serving version
    (`live_error`) and the challenger. `usual_error` is the baseline: the median of previous live
    errors.
    """

    review_date: date
    recent_rows: int
    train_rows: int
    stored_error: float
    live_error: float
    usual_error: float | None
    challenger_error: float | None
    decision: str
    model_version: int


class DriftMonitor:
    """Runs drift reviews against a day store and saves promoted models to a model store."""

    def __init__(self, days: DayStore, model_store: ModelStore, policy: DriftPolicy):
        self.spark = days.spark
        self.days = days
        self.store = model_store
        self.policy = policy
        self.lead_in = LAGS + policy.lag_offset
        self.tails = RecentDaysStore(days, policy.period + self.lead_in)

    def review_dates(self, after: date | None) -> list[date]:
        """Return review dates later than `after` by which data for their period had been loaded."""
        review_date = self.policy.next_review(F.col("report_date"))
        on_time_loads = self.days.loads().filter(F.col("load_date") < review_date)
        on_time_loads = (
            on_time_loads.filter(F.col("report_date") >= after)
            if after
            else on_time_loads
        )
        # Some sources use the maximum date as a sentinel for unknown dates. No review can follow it.
        dates = (
            on_time_loads.filter(review_date <= date.max).select(review_date).distinct()
        )
        return sorted(day for (day,) in dates.collect())

    def reviews(self, previous_reviews: Sequence[DriftReview]) -> Iterator[DriftReview]:
        """Run and yield the reviews due after `previous_reviews`, skipping periods with no revenue.

        The first version scores all periods in one pass. Later versions score only those they serve.
        """
        history = list(previous_reviews)
        if not (
            due_dates := self.review_dates(history[-1].review_date if history else None)
        ):
            return
        snapshots, train_rows = run_concurrently(
            self.spark,
            partial(self.tails.known_on, due_dates),
            partial(self._older_examples, due_dates),
        )
        recent = examples(snapshots, ["known_on"], self.policy.lag_offset)
        recent = recent.filter(
            F.datediff("known_on", "report_date") <= self.policy.period
        )
        stored_errors = _errors(load_trees(self.store.load(FIRST_VERSION)), recent)
        for day in sorted(stored_errors):
            version = history[-1].model_version if history else FIRST_VERSION
            period_examples = recent.filter(F.col("known_on") == day)
            live_errors = stored_errors
            if version != FIRST_VERSION:
                live_errors = _errors(
                    load_trees(self.store.load(version)), period_examples
                )
            (recent_rows, stored_error), (_, live_error) = (
                stored_errors[day],
                live_errors[day],
            )
            baseline_error = (
                median(review.live_error for review in history) if history else None
            )
            date_and_counts = day, recent_rows, train_rows[day]
            review = DriftReview(
                *date_and_counts,
                stored_error,
                live_error,
                baseline_error,
                None,
                KEPT,
                version,
            )
            if (
                history
                and review.train_rows
                and live_error > (1 + self.policy.tolerance) * baseline_error
            ):
                review = self._challenge(review, history, period_examples)
            history.append(review)
            yield review

    def _challenge(
        self,
        review: DriftReview,
        previous_reviews: Sequence[DriftReview],
        recent: DataFrame,
    ) -> DriftReview:
        """Warm-start a challenger on unseen older days; promote it if it beats the serving model."""
        day = review.review_date
        promotion_dates = [
            previous.review_date
            for previous in previous_reviews
            if previous.decision == PROMOTED
        ]
        series = self._unseen_days(day, max(promotion_dates, default=None))
        unseen_examples = examples(
            repartition_for_training(series, review.train_rows),
            lag_offset=self.policy.lag_offset,
        )

        serving_model = self.store.load(review.model_version)
        is_validation = (
            F.pmod(F.xxhash64(*MARKET_KEY, "report_date"), HELD_OUT_ONE_IN) == 0
        )
        result = continue_boosting(
            load_trees(serving_model),
            unseen_examples,
            is_validation,
            self.policy.settings,
        )
        if not result.added_trees:
            return review._replace(challenger_error=review.live_error, decision=REFUSED)
        nodes = result.nodes(serving_model.read("tree_nodes"))
        _, error = _errors(parse_tree_ensemble(nodes), recent)[day]
        if error >= review.live_error:
            return review._replace(challenger_error=error, decision=REFUSED)
        version = review.model_version + 1
        self.store.save(
            trees=nodes, lag_offsets={TOTAL: self.policy.lag_offset}, number=version
        )
        return review._replace(
            challenger_error=error, decision=PROMOTED, model_version=version
        )

    def _unseen_days(self, day: date, promoted_on: date | None) -> DataFrame:
        """Return the series before the review period, as of `day`, minus days already trained on.

        The last promotion's snapshot contains its review period and the preceding lags, so each
        challenger aggregates only the loads since then instead of the full history.
        """
        period = timedelta(self.policy.period)
        is_before_period = F.col("report_date") < day - period
        loads = self.days.loads().filter(F.col("load_date") < day)
        if promoted_on is None:
            return pack_series(loads.filter(is_before_period))
        snapshot_days = self.tails.known_on([promoted_on]).select(
            *MARKET_KEY, F.inline("days")
        )
        new_loads = loads.filter(is_pending_on(promoted_on)).select(
            snapshot_days.columns
        )
        series = pack_series(snapshot_days.union(new_loads).filter(is_before_period))
        start = F.lit(promoted_on - period)
        return series.withColumn("days", days_from(F.col("days"), start, self.lead_in))

    def _older_examples(self, dates: Sequence[date]) -> dict[date, int]:
        """Count examples available to each review from before its period. No revenue is read."""
        first_loads = (
            self.days.loads()
            .groupBy(*MARKET_KEY, "report_date")
            .agg(
                F.min("load_date").alias("loaded"),
                F.min(F.when(F.isnotnull("flag"), F.col("load_date"))).alias("flagged"),
            )
        )
        # An example needs a non-null flag on its own row and on every preceding row used as a lag.
        example_count_sql = f"""aggregate(
            filter(days, day -> day.loaded < review_date
                            AND day.report_date < review_date - {self.policy.period}),
            (0 AS streak, 0 AS total),
            (so_far, day) -> IF(
                day.flagged < review_date,
                (so_far.streak + 1 AS streak,
                 so_far.total + int(so_far.streak >= {self.lead_in}) AS total),
                (0 AS streak, so_far.total AS total))).total"""
        series_by_review = pack_days(first_loads).withColumn(
            "review_date", F.explode(F.lit(list(dates)))
        )
        return dict(
            series_by_review.groupBy("review_date")
            .agg(F.sum(F.expr(example_count_sql)))
            .collect()
        )


def _errors(trees: TreeEnsemble, recent: DataFrame) -> dict[date, tuple[int, float]]:
    """Return the example count and WAPE per `known_on` date, omitting dates with no revenue."""
    scored = recent.withColumn("prediction", model_output(trees, "x"))
    errors = (
        scored.groupBy("known_on").agg(*build_error_metrics("pairs", "wape")).dropna()
    )
    return {day: (n_examples, error) for day, n_examples, error in errors.collect()}
