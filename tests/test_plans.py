"""Tests for the physical plan properties that determine performance at scale."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seasonlake.analytics.players import roster_stints, top_weekly_performances
from seasonlake.analytics.plays import team_season_efficiency
from seasonlake.conventions import DEFAULT_SEASONS
from seasonlake.jobs.scans import scan_one_season, scan_variant
from seasonlake.operators import loads
from seasonlake.operators.history import read_latest_loads
from seasonlake.operators.joins import join_lookup
from seasonlake.plans.presets import delivered_datasets
from seasonlake.quality.feeds import snapshot_changes
from seasonlake.quality.profiles import approx_frequent_values, value_drift_by_season
from seasonlake.quality.schema_drift import infer_batch_schemas
from seasonlake.session import create_isolated_session, shared_folder
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.tables import TableSource
from tests.support import (
    T1,
    T2,
    make_failing_df,
    list_data_files,
    get_source_data_dir,
    get_physical_plan,
    make_season_source,
)


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


@pytest.fixture
def verbose(spark):
    return create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    )


@pytest.mark.parametrize("key", ["pbp_data", "depth_charts"])
def test_backfill_plan_has_one_scan_one_rebalance_and_no_python_udfs(
    verbose, table, key
):
    source = delivered_datasets(verbose, get_source_data_dir("sf0.001"))[key].source
    batches = source.batches(DEFAULT_SEASONS)
    plan = get_physical_plan(
        loads.prepare_rows_for_write(source, batches, table.schema(), T1)
    )
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[[^\]]*season", plan)
    assert (
        plan.count("Exchange") == plan.count("REBALANCE") == 1 and "Python" not in plan
    )


def test_backfill_writes_one_file_per_small_season_and_splits_skewed_season(
    spark, lake
):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    )
    interleaved_df = session.range(600_000, numPartitions=40).selectExpr(
        "int(IF(id % 3 > 0, 0, id % 26)) AS season", "xxhash64(id) AS noise"
    )
    table = open_isolated_lake(session, lake.root).table("games")
    loads.backfill(TableSource(interleaved_df), table, range(26), T1)
    file_counts = Counter(path.parent.name for path in list_data_files(table))
    assert 2 < file_counts["season=0"] == max(file_counts.values()) < 20

    # Spark splits whole shuffle partitions, so seasons that hash to the skewed partition are also split.
    n_partitions = session.conf.get("spark.sql.shuffle.partitions")
    non_skewed_filter = (
        f"pmod(hash(int(id)), {n_partitions}) != pmod(hash(0), {n_partitions})"
    )
    assert [
        file_counts[f"season={row.id}"]
        for row in session.range(26).filter(non_skewed_filter).collect()
    ] == [1] * 22


def test_backfill_skips_shuffle_when_input_is_clustered_by_season(spark, table):
    plays_df = spark.range(600_000, numPartitions=3).selectExpr(
        "int(id div 300000) AS season", "id"
    )
    source = TableSource(plays_df)
    batches = loads.backfill(source, table, range(2), T1)
    assert "Exchange" not in get_physical_plan(
        loads.prepare_rows_for_write(source, batches, table.schema(), T1)
    )
    assert Counter(path.parent.name for path in list_data_files(table)) == {
        "season=0": 2,
        "season=1": 2,
    }
    assert table.read().count() == 600_000
    assert plays_df.exceptAll(table.read().select("season", "id")).isEmpty()


def test_batch_schema_inference_does_not_scan_existing_target_columns(spark):
    df = make_failing_df(spark).selectExpr("1 AS season", "id", "'x' AS added")
    (batch,) = TableSource(df).batches([1], df.drop("added").schema)
    assert (batch.schema.names, batch.n_rows) == (["season", "id", "added"], 100)


def test_variant_scan_pushes_down_filters_and_prunes_columns(verbose):
    plan = get_physical_plan(scan_variant(verbose, get_source_data_dir("sf0.001")))
    assert "EqualTo(season_type,REG)" in plan and "EqualTo(position,WR)" in plan
    assert "passing_yards" not in plan


@pytest.mark.parametrize("job", [scan_one_season, infer_batch_schemas])
def test_json_line_is_parsed_once(spark, job):
    assert (
        get_physical_plan(job(spark, get_source_data_dir("sf0.001"))).count("from_json")
        == 1
    )


def test_csv_line_is_split_once(spark):
    plan = get_physical_plan(snapshot_changes(spark, get_source_data_dir("sf0.001")))
    assert plan.count("regexp_extract_all") == plan.count("FileScan")


def test_read_latest_loads_uses_partition_pruning(table, frame):
    for run_time in (T1, T2):
        loads.backfill(
            make_season_source({1: frame("id int", (1,))}), table, [1], run_time
        )
    plan = get_physical_plan(read_latest_loads(table))
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan
    assert "Exchange" not in plan


def test_join_lookup_uses_skew_join_with_aggregated_lookup(spark):
    session = create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        },
    )
    facts_df = session.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id < 30000, 0, id) AS k"
    )
    lookup_df = facts_df.groupBy("k").agg(F.max("id").alias("most"))
    assert "skew=true" not in get_final_plan(facts_df.join(lookup_df, "k", "left"))
    assert "skew=true" in get_final_plan(join_lookup(facts_df, lookup_df, ["k"]))


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = get_physical_plan(
        top_weekly_performances(spark, get_source_data_dir("sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_roster_stints_shuffles_once_to_aggregate_and_once_by_player(spark):
    assert (
        get_physical_plan(roster_stints(spark, get_source_data_dir("sf0.001"))).count(
            "Exchange"
        )
        == 2
    )


def test_play_descriptions_are_not_shuffled(spark):
    plan = get_physical_plan(
        team_season_efficiency(spark, get_source_data_dir("sf0.001"))
    )
    assert not re.search(r"(Exchange|Aggregate).*play_desc", plan)


@pytest.mark.parametrize("job", [approx_frequent_values, value_drift_by_season])
def test_counts_and_totals_share_one_scan(spark, job):
    assert (
        get_final_plan(job(spark, get_source_data_dir("sf0.001"))).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_does_not_fall_back_to_local_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_does_not_set_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
        and not checkpoint_dirs
    )
