"""Source options that filter a dataset to one variant."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

Choice = str | Sequence[str] | None


@dataclass(frozen=True)
class Variant:
    """Dataset filters. Each option is a single value, a sequence of values, or None for no filter."""

    s_type: Choice = None
    positions: Choice = None
    stat_type: Choice = None
    level: Choice = None
    frequency: Choice = None

    def select(self, df: DataFrame) -> DataFrame:
        """Return rows that exactly match every set option. Filters are pushed down to the scan."""
        filters = {
            "season_type": self.s_type,
            "position": self.positions,
            "stat_type": self.stat_type,
            "level": self.level,
            "frequency": self.frequency,
        }
        for name, allowed in filters.items():
            if allowed is not None:
                values = [allowed] if isinstance(allowed, str) else list(allowed)
                df = df.filter(col(name).isin(values))
        return df
