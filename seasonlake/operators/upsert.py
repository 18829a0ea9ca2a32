"""Tables that keep one version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from seasonlake.conventions import SEASON_COLUMN
from seasonlake.functions.names import column
from seasonlake.operators.batches import union_keeping_first_types
from seasonlake.sinks.lake import LakeTable


def get_latest_versions(
    rows: DataFrame, key: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """The version of each key that ranks highest by ``rank_by``, where null ranks lowest.

    The remaining columns break ties, so the order of the rows never matters. As an aggregate
    rather than a window, this reduces a key with very many versions before the shuffle.
    """
    ranked = [
        *rank_by,
        *(name for name in rows.columns if name not in (*key, *rank_by)),
    ]
    version = struct(*map(column, ranked))
    winners = rows.groupBy(*map(column, key)).agg(F.max(version).alias("_winner"))
    return winners.select(
        *(column(n) if n in key else col("_winner")[n].alias(n) for n in rows.columns)
    )


def upsert(
    table: LakeTable,
    delivery: DataFrame,
    key: Sequence[str],
    rank_by: Sequence[str],
    partition_by: str,
) -> None:
    """Merge ``delivery`` into ``table``: insert new keys, and keep the higher version of others.

    Only the partitions that the delivery touches are read, and written anew beside the old ones.
    ``partition_by`` must follow from the key. Its values are gathered, as the catalog needs each of
    them anyway. Merging a delivery again changes nothing, also after a stop at any point.
    """
    versions = delivery
    if table.exists():
        table.recover()
        partition = column(partition_by)
        touched = [
            value for (value,) in delivery.select(partition).distinct().collect()
        ]
        is_touched = partition.isin([value for value in touched if value is not None])
        if None in touched:
            is_touched |= partition.isNull()
        versions = union_keeping_first_types(
            [table.read().filter(is_touched), delivery]
        )
    winners = get_latest_versions(versions, key, rank_by)
    table.put_partitions(winners.hint("rebalance", partition_by), [partition_by])


def merge_injury_reports(table: LakeTable, reports: DataFrame) -> None:
    """Keep the newest report per player and week. Reports without a player are left out."""
    upsert(
        table,
        reports.filter(col("player_id") != ""),
        key=("player_id", SEASON_COLUMN, "week"),
        rank_by=("date_modified", "report_status", "practice_status", "primary_injury"),
        partition_by=SEASON_COLUMN,
    )
