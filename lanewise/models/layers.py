"""A dataset and its derived models, exposed as lazily evaluated DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.models import gold, silver
from lanewise.sources.dataset import Dataset


class Layers(Dataset):
    """Silver and gold layers computed from the raw records, for jobs that need no persisted tables."""

    def measurements(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the measurements of all loaded batches, including the extra columns in ``keep``."""
        return silver.measurements(self.records, self.ledger, keep=keep)

    def facts(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the latest version of each measurement."""
        return gold.hourly_facts(self.measurements(keep), keep=keep)

    def total_hours(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the full-hour total traffic facts with a non-null site."""
        return gold.total_hours(self.facts(keep))

    def traffic_hours(self) -> DataFrame:
        """Return ``total_hours`` combined with hourly data from the densely measured corridors."""
        return gold.traffic_hours(self.facts(), self.corridor_hours)

    def daily_total(self) -> DataFrame:
        """Return the daily aggregates of total traffic."""
        return gold.daily_total(self.facts())
