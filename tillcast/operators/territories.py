"""Lookups against the markets dimension table."""

from pyspark.sql import DataFrame

UNKNOWN_TERRITORY = "unknown"


def with_territory(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add `market_name` and `territory`, defaulting null or unmatched territories to `unknown`.

    The dimension table grows with the number of markets, so Spark decides by its size whether to
    broadcast it. Reduce `df` to a bounded number of rows per market first.
    """
    return df.join(markets, "market_id", "left").fillna(
        {"territory": UNKNOWN_TERRITORY}
    )
