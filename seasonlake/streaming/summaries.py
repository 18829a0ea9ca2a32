"""Summary tables maintained by stateful streaming aggregations.

Spark keeps the aggregates in state and emits only the keys updated by each micro-batch. Only those
rows are appended, so write cost scales with the changes and no existing file is rewritten. Each
aggregate includes a monotonically increasing count, so a key's latest version has the highest count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnan, isnull, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from seasonlake.operators.upsert import get_latest_versions
from seasonlake.sinks.lake import WRITE_PARTITION_COLUMNS, LakeTable
from seasonlake.streaming.deliveries import start_stream


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary table in which each ``key`` is versioned by the ``count`` column."""

    key: tuple[str, ...]
    count: str

    def follow(
        self, aggregated_df: DataFrame, table: LakeTable, every: str | None
    ) -> StreamingQuery:
        """Append updates from the streaming aggregation ``aggregated_df`` to ``table``."""

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            table.put_delivery(
                updates_df.hint("rebalance"), batch_id, WRITE_PARTITION_COLUMNS
            )

        return start_stream(aggregated_df, table, write_batch, "update", every)

    def read(self, table: LakeTable) -> DataFrame:
        """Return the latest version of each key."""
        return get_latest_versions(table.read(), self.key, [self.count])

    def compact(self, table: LakeTable) -> None:
        """Rewrite the table with only the latest versions. Run this while the stream is stopped."""
        table.recover()
        table.rewrite(self.read(table))


INJURY_STATUS = SummarySpec(("player_id",), "n_reports")
DAILY_PLAYS = SummarySpec(("play_day", "posteam"), "n_rows")


def track_injury_status(
    reports_df: DataFrame, table: LakeTable, every: str | None = None
) -> StreamingQuery:
    """Maintain ``INJURY_STATUS``: each player's latest status, even with out-of-order reports."""
    latest_report = F.max(struct("date_modified", "report_status"))
    status_df = (
        reports_df.filter(col("date_modified").isNotNull() & (col("player_id") != ""))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("n_reports"),
            F.min("date_modified").alias("first_reported"),
            latest_report["date_modified"].alias("last_reported"),
            latest_report["report_status"].alias("report_status"),
        )
    )
    return INJURY_STATUS.follow(status_df, table, every)


def count_daily_plays(
    plays_df: DataFrame, table: LakeTable, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_PLAYS``: counts per event date and possession team, including late rows."""
    counts_df = (
        plays_df.filter(col("time_of_day").isNotNull() & (col("posteam") != ""))
        .groupBy(to_date("time_of_day").alias("play_day"), "posteam")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(col("touchdown") == 1).alias("n_touchdowns"),
            count_if(isnull("yards_gained") | isnan("yards_gained")).alias(
                "n_missing_yards"
            ),
            F.max("time_of_day").alias("last_play_at"),
        )
    )
    return DAILY_PLAYS.follow(counts_df, table, every)
