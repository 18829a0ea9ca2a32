"""Entity resolution for the player id registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from seasonlake.functions.values import null_if_empty
from seasonlake.operators.components import connected_components
from seasonlake.operators.joins import join_lookup
from seasonlake.sources.files import read_table

ID_COLUMNS = ("player_id", "ref_id", "media_id")


def resolve_identities(registry: DataFrame) -> DataFrame:
    """Group registry entries into connected components linked by shared ids.

    ``group_id`` is the smallest ``registry_id`` in the component. ``n_player_ids`` above one
    suggests that an id was assigned to the wrong person. Entries that share an id are linked only
    to the first of them, which keeps the number of edges linear.
    """
    id_columns = [col(name).cast("string").alias(name) for name in ID_COLUMNS]
    ids = registry.unpivot("registry_id", id_columns, "system", "id").filter(
        col("id") != ""
    )
    shared_ids = (
        ids.groupBy("system", "id")
        .agg(F.min("registry_id").alias("first_entry"), count("*").alias("n_entries"))
        .filter(col("n_entries") > 1)
    )
    edges = join_lookup(ids, shared_ids, ["system", "id"], "inner").select(
        "registry_id", "first_entry"
    )
    roots = connected_components(edges).toDF("registry_id", "root")

    entries = join_lookup(registry, roots, ["registry_id"]).select(
        "registry_id", coalesce("root", "registry_id").alias("group_id"), "player_id"
    )
    group_stats = entries.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct(null_if_empty("player_id")).alias("n_player_ids"),
    )
    return join_lookup(entries.drop("player_id"), group_stats, ["group_id"])


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the source registry by person so that datasets with different ids can be joined."""
    return resolve_identities(read_table(spark, data_dir, "player_ids"))
