"""Build headline metrics, chart data and email messages from forecast runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, last_n, last_element
from tillcast.functions.dates import forecast_date
from tillcast.functions.text import fill_template, two_decimals
from tillcast.operators.skew import salted_join
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY, WEEK

NUMERIC_COLUMNS = (
    "today",
    "tomorrow",
    "week",
    "base_date",
    "base_revenue",
    "change_pct",
)

# Report template placeholders, the email subject prefix and the fallback text for a null metric.
TEXT_COLUMNS = (
    "prediction_day_1",
    "prediction_day_2",
    "weekly_revenue",
    "percentage_change",
)
SUBJECT_PREFIX = "Rapport du "
NOT_AVAILABLE = "n/a"

MILLION = 1e6

OUTBOX_SCHEMA = (
    "as_of date, recipient_id bigint, market_id bigint, email string, sender string,"
    " subject string, body string"
)


def first_days() -> dict[str, Column]:
    """Derive `today`, `tomorrow` and the `week` total (up to seven steps) from `predictions`."""
    week_total = F.when(
        F.size("predictions") > 0, array_sum(F.slice("predictions", 1, WEEK))
    )
    return {
        "today": F.get("predictions", 0),
        "tomorrow": F.get("predictions", 1),
        "week": week_total,
    }


def recent_actuals() -> Column:
    """Return a run's latest 31 days, up to and including `as_of`."""
    as_of_day = F.expr("filter(slice(upcoming, 1, 1), day -> day.report_date = as_of)")
    return last_n(F.concat("context", as_of_day), CONTEXT_DAYS)


def add_headline_metrics(runs: DataFrame, actuals: Column | None = None) -> DataFrame:
    """Add each run's headline metrics as `NUMERIC_COLUMNS` and formatted `TEXT_COLUMNS`.

    Today's percentage change is relative to the last element of `actuals`. By default that is the
    as-of day itself when it has rows; pass the run's `context` to compare with the previous day.
    """
    base_day = last_element(recent_actuals() if actuals is None else actuals)
    metrics_df = runs.withColumns({**first_days(), "base": base_day}).selectExpr(
        "*",
        "base.report_date AS base_date",
        "base.revenue AS base_revenue",
        "(try_divide(today, double(base.revenue)) - 1) * 100 AS change_pct",
    )
    amounts_in_millions = [
        F.col(name) / MILLION for name in ("today", "tomorrow", "week")
    ]
    formatted_cols = map(two_decimals, [*amounts_in_millions, F.col("change_pct")])
    return metrics_df.withColumns(dict(zip(TEXT_COLUMNS, formatted_cols))).drop("base")


def build_chart_points(runs: DataFrame, keys: Sequence[str] = MARKET_KEY) -> DataFrame:
    """Build chart data for accepted runs: recent actuals followed by the dated forecast."""

    def build_point(kind: str, chart_date: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            chart_date.alias("chart_date"),
            amount.alias("amount"),
        )

    actual_points = F.transform(
        recent_actuals(),
        lambda day: build_point("actual", day.report_date, day.revenue.cast("double")),
    )
    forecast_points = F.transform(
        "predictions",
        lambda amount, i: build_point("forecast", forecast_date(i + 1), amount),
    )
    return runs.select(
        *keys, F.inline(F.concat(actual_points, forecast_points)), "as_of"
    )


def subject() -> Column:
    return F.concat(F.lit(SUBJECT_PREFIX), F.col("as_of").cast("string")).alias(
        "subject"
    )


def body(template: str) -> Column:
    """Render the template with the row's formatted metrics."""
    substitutions = {
        name: F.coalesce(name, F.lit(NOT_AVAILABLE)) for name in TEXT_COLUMNS
    }
    return fill_template(template, substitutions).alias("body")


def has_email() -> Column:
    """Check that a recipient's `email` is not null, empty or only spaces."""
    return F.expr("coalesce(trim(email), '') != ''")


def join_recipients(
    metrics: DataFrame, recipients: DataFrame, *numeric_cols: str
) -> DataFrame:
    """Join each report to the recipients in its market that have an email address.

    The result includes `TEXT_COLUMNS` and any `numeric_cols`. Only these small metric columns are
    shuffled; the much larger message body is rendered after the join.
    """
    reports_df = metrics.select("market_id", "as_of", *TEXT_COLUMNS, *numeric_cols)
    return salted_join(
        recipients.filter(has_email()), reports_df, "market_id", "recipient_id"
    )


def compose_messages(
    recipient_reports: DataFrame, sender: str, template: str, *numeric_cols: str
) -> DataFrame:
    """Build outbox rows from recipients joined with their report's `as_of` and `TEXT_COLUMNS`."""
    return recipient_reports.select(
        "as_of",
        "recipient_id",
        "market_id",
        *numeric_cols,
        "email",
        F.lit(sender).alias("sender"),
        subject(),
        body(template),
    )
