"""Map subscription types to segments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SegmentMap:
    """Mapping from each segment to its subscription types.

    The lookup uses an expression instead of a join because the data is heavily skewed: a few types
    account for nearly all rows.
    """

    types: Mapping[str, Sequence[int]]

    @property
    def names(self) -> list[str]:
        return list(self.types)

    def holds(self, segment: str) -> Column:
        """Return whether a row's subscription type belongs to the segment."""
        return F.col("subscription_type").isin(list(self.types[segment]))

    def segment(self, subscription_type: str = "subscription_type") -> Column:
        """Return the segment for a subscription type, or null if the type is null or unmapped."""
        code = F.col(subscription_type)
        return F.coalesce(
            *[F.when(code.isin(list(t)), name) for name, t in self.types.items()]
        )

    def name_at(self, index: Column | str) -> Column:
        """Return the segment name for a 0-based index into an array with one entry per segment."""
        return F.get(F.lit(self.names), index)

    def assign(self, facts: DataFrame) -> DataFrame:
        """Filter to facts with a mapped subscription type and add the `segment` column."""
        mapped_types = [code for codes in self.types.values() for code in codes]
        mapped_facts = facts.filter(F.col("subscription_type").isin(mapped_types))
        return mapped_facts.withColumn("segment", self.segment())

    def in_order(self, models: Mapping[str, object]) -> list:
        """Return each segment's model in `names` order, raising ValueError if any is missing."""
        if missing := [name for name in self.names if name not in models]:
            raise ValueError(f"segments without a network or scalers: {missing}")
        return [models[name] for name in self.names]
