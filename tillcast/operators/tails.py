"""Tails: point-in-time snapshots of each market's most recent days.

Late-arriving rows can update a day but never delete it. A day that has aged out of a tail therefore
never re-enters it, and each tail can be built incrementally from the previous one and newer loads.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import MONEY_TYPE
from tillcast.functions.arrays import last_n
from tillcast.operators.rollup import roll_up_days
from tillcast.rules import MARKET_KEY

DAY_COLUMNS = ("report_date", "revenue", "flag", "row_seq")


def is_pending_on(day: date) -> Column:
    """Return whether a row is loaded or dated on or after `day`, and so is not in its snapshot."""
    return (F.col("load_date") >= day) | (F.col("report_date") >= day)


def advance_tails(
    previous_tails: DataFrame, loads: DataFrame, dates: Sequence[date], depth: int
) -> DataFrame:
    """Apply new `loads` to `previous_tails` to build a snapshot for each `known_on` date.

    `dates` must be ascending. Each load is shuffled once regardless of the number of dates: it is
    assigned to the first snapshot that includes it, and each state of a day is valid until the next.
    """
    known_after = F.greatest("load_date", "report_date")
    valid_from = F.size(
        F.filter(F.lit(list(dates)), lambda day: day <= known_after)
    ).alias("since")
    existing = previous_tails.select(
        *MARKET_KEY, F.inline("days"), F.lit(0).alias("since")
    )
    incoming = loads.filter(~is_pending_on(dates[-1])).select(
        *MARKET_KEY, *DAY_COLUMNS, valid_from
    )
    changes = existing.unionByName(incoming).repartition(*MARKET_KEY)
    changes = roll_up_days(changes, [*MARKET_KEY, "since"], row_seq=F.min("row_seq"))

    running_window = Window.partitionBy(*MARKET_KEY, "report_date").orderBy("since")
    day = F.struct(
        "report_date",
        F.sum("revenue").over(running_window).cast(MONEY_TYPE).alias("revenue"),
        F.min_by("flag", "row_seq").over(running_window).alias("flag"),
        F.min("row_seq").over(running_window).alias("row_seq"),
    )
    valid_to = F.lead("since", default=len(dates)).over(running_window)
    state = F.struct(day.alias("day"), "since", valid_to.alias("until")).alias("state")
    states = changes.select(*MARKET_KEY, state).groupBy(*MARKET_KEY)
    states = states.agg(F.sort_array(F.collect_list("state")).alias("states"))

    versions = states.select(
        "*", F.posexplode(F.lit(list(dates))).alias("version", "known_on")
    )
    active = F.expr(
        "filter(states, state -> state.since <= version AND version < state.until)"
    )
    non_empty = versions.filter("array_min(states.since) <= version")
    return non_empty.select(
        *MARKET_KEY, last_n(active["day"], depth).alias("days"), "known_on"
    )
