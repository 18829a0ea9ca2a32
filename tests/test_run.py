"""End-to-end loader tests for the Python API and the CLI."""

import dataclasses
import time

import pytest

from seasonlake import (
    Dataset,
    Mode,
    RunStopped,
    TableSource,
    Variant,
    delivered_datasets,
    folder_datasets,
    run_loader,
)
from seasonlake.cli import main
from seasonlake.operators.reload import compare_seasons
from seasonlake.operators.reports import count_by_run
from seasonlake.plans.run import select_datasets
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.files import write_files
from tests.support import (
    T1,
    T2,
    T3,
    collect_row_counts,
    list_data_files,
    get_source_data_dir,
    make_row_counts,
    make_season_source,
)


def raise_source_error():
    raise OSError("the source is down")


@pytest.fixture
def datasets(frame):
    games_source = TableSource(
        frame("season int, id bigint", (1998, 1), (1999, 2), (2024, 3), (2025, 4))
    )
    return [
        Dataset("team_desc", "teams", Mode.SNAPSHOT, games_source),
        Dataset("games", "games", Mode.PERIODIC, games_source),
        Dataset("ids", "ids", Mode.SNAPSHOT, TableSource(frame("id int", (1,)))),
    ]


@pytest.fixture(params=["lake", "database"])
def target(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("fails", [False, True])
def test_read_ahead_datasets_are_written_concurrently_but_committed_in_order(
    spark, lake, frame, datasets, fails
):
    run_loader(lake, datasets, seasons=[1999], run_time=T1)
    staging = lake.table("games").staging()
    ids_table = lake.table("ids")
    initial_counts = collect_row_counts(count_by_run(spark, lake.tables()))
    initial_files = list_data_files(ids_table)
    observed_states = []

    def read_teams_with_delay():
        deadline = time.monotonic() + 60
        while not (
            list_data_files(staging) and list_data_files(ids_table) - initial_files
        ):
            assert time.monotonic() < deadline
            time.sleep(0.1)
        time.sleep(2)
        observed_states.append(
            (collect_row_counts(count_by_run(spark, lake.tables())), staging.exists())
        )
        return raise_source_error() if fails else frame("id int", (7,))

    slow_dataset = dataclasses.replace(
        datasets[0], source=TableSource(read_teams_with_delay)
    )
    empty_dataset = Dataset("empty", "empty", Mode.PERIODIC, make_season_source({}))
    read_ahead_datasets = [
        dataclasses.replace(dataset, read_ahead=True)
        for dataset in (slow_dataset, empty_dataset, *datasets[1:])
    ]
    if fails:
        with pytest.raises(RunStopped, match="'team_desc'"):
            run_loader(lake, read_ahead_datasets, seasons=[2024], run_time=T2)
    else:
        run_loader(lake, read_ahead_datasets, seasons=[2024], run_time=T2)
    updated_counts = make_row_counts(
        ("teams", T2, 1), ("games", T1, 1), ("games", T2, 1), ("ids", T2, 1)
    )
    assert observed_states == [(initial_counts, False)] and staging.exists() != fails
    assert collect_row_counts(count_by_run(spark, lake.tables())) == (
        initial_counts if fails else updated_counts
    )


def test_dataset_can_read_table_loaded_in_same_run(lake, datasets):
    downstream_dataset = Dataset(
        "copy", "copy", Mode.SNAPSHOT, TableSource(lake.table("ids").read)
    )
    run_loader(
        lake,
        [dataclasses.replace(datasets[2], read_ahead=True), downstream_dataset],
        run_time=T1,
    )
    assert collect_row_counts(lake.table("copy").read()) == make_row_counts((1, T1))


def test_incremental_load_computes_batch_metadata_once(lake, frame, monkeypatch):
    source = TableSource(
        frame("season int, old int, new int", (2023, 1, None), (2024, None, 2))
    )
    game_datasets = [Dataset("games", "games", Mode.PERIODIC, source)]
    original_batches = source.batches
    calls = []
    run_loader(lake, game_datasets, seasons=[2023], run_time=T1)
    monkeypatch.setattr(
        source, "batches", lambda *args: calls.append(args) or original_batches(*args)
    )
    run_loader(lake, game_datasets, seasons=[2024], run_time=T2)
    assert len(calls) == 1
    assert collect_row_counts(lake.table("games").staging().read()) == make_row_counts(
        (2024, 2, T2)
    )
    assert collect_row_counts(
        lake.table("games").read(), "old", "new"
    ) == make_row_counts((1, None), (None, 2))


def test_skipped_datasets_are_not_read(lake, datasets):
    skipped_datasets = [
        Dataset(mode.value, mode.value, mode, TableSource(raise_source_error))
        for mode in Mode
    ]
    run_loader(
        lake,
        [*skipped_datasets, *datasets],
        exclude="snapshot",
        seasons=(),
        namespace="other",
    )
    assert [table.name for table in lake.tables("other")] == ["ids", "teams"]


@pytest.mark.parametrize(
    ("pick", "exclude", "chosen"),
    [
        ("all", (), ["team_desc", "games", "ids"]),
        (["ids", "team_desc"], (), ["team_desc", "ids"]),
        ("all", ["games", "ids"], ["team_desc"]),
        ("games", "games", []),
    ],
)
def test_exclude_overrides_pick_and_dataset_order_is_preserved(
    datasets, pick, exclude, chosen
):
    assert [
        dataset.key for dataset in select_datasets(datasets, pick, exclude)
    ] == chosen


def test_select_datasets_rejects_unknown_keys_and_duplicate_tables(datasets):
    for selection in ({"pick": "teams"}, {"exclude": "games,ids"}):
        with pytest.raises(ValueError, match="unknown datasets"):
            select_datasets(datasets, **selection)
    with pytest.raises(ValueError, match="share a key or a table"):
        select_datasets([*datasets, dataclasses.replace(datasets[1], key="more_games")])


def test_options_apply_per_dataset(lake, frame):
    ratings_df = frame(
        "season int, level string, x double", (1999, "a", 0.5), (1999, "b", 1.0)
    )
    source = TableSource(ratings_df)
    default_dataset = Dataset("plain", "plain", Mode.PERIODIC, source)
    variant_dataset = Dataset(
        "narrow", "narrow", Mode.PERIODIC, source, Variant(level="a"), downcast=True
    )
    run_loader(lake, [default_dataset, variant_dataset])
    loaded_dfs = [lake.table(name).read().select("x") for name in ("plain", "narrow")]
    assert [(df.dtypes[0][1], df.count()) for df in loaded_dfs] == [
        ("double", 2),
        ("float", 1),
    ]
    assert compare_seasons(variant_dataset, lake.table("narrow"), [1999]) == [
        (1999, 1, 1, "unchanged")
    ]


def test_dataset_parses_mode_string_and_rejects_invalid_mode():
    assert (
        Dataset("games", "games", "periodic", TableSource(raise_source_error)).mode
        is Mode.PERIODIC
    )
    with pytest.raises(ValueError, match="yearly"):
        Dataset("games", "games", "yearly", TableSource(raise_source_error))


def test_resumed_run_detects_loaded_seasons_missing_from_catalog(spark, lake, datasets):
    run_loader(lake, datasets, pick="games", seasons=[1998], run_time=T1)
    isolated_lake = open_isolated_lake(spark, lake.root)
    run_loader(isolated_lake, datasets, pick="games", seasons=[1999], run_time=T2)
    run_loader(lake, datasets, pick="games", run_time=T3, resume_from=T2)
    assert lake.table("games").loads() == [(T1, 1998), (T2, 1999), (T3, 2024)]


def test_presets_read_sources_lazily(spark):
    presets = delivered_datasets(spark, "nowhere").values()
    assert [sum(dataset.mode is mode for dataset in presets) for mode in Mode] == [
        10,
        9,
    ]
    assert not any(dataset.downcast for dataset in presets)


def test_presets_load_from_source_folders(spark, lake, frame, tmp_path):
    ratings_df = frame(
        "level string, frequency string", ("nfl", "weekly"), ("nfl", "season")
    )
    write_files(ratings_df, f"{tmp_path}/qbr", "json")
    write_files(frame("play_id int", (1,)), f"{tmp_path}/pbp_data/season=2020", "json")
    presets = folder_datasets(spark, str(tmp_path), "json").values()
    run_loader(lake, presets, pick=["pbp_data", "qbr_nfl", "qbr_college"], run_time=T1)
    assert collect_row_counts(count_by_run(spark, lake.tables())) == make_row_counts(
        ("pbp", T1, 1), ("qbr_nfl", T1, 1)
    )


def test_cli_loads_selected_datasets_into_lake(lake, capsys):
    location_args = ["--source", get_source_data_dir("sf0.001"), "--lake", lake.root]
    dataset_args = [
        "--pick",
        "schedules",
        "team_desc",
        "--exclude",
        "team_desc",
        "--namespace",
        "cli",
    ]
    season_args = ["--first-season", "2022", "--end-season", "2024"]
    assert (
        main(
            [
                *location_args,
                *dataset_args,
                *season_args,
                "--catalog-prefix",
                lake.catalog_prefix,
            ]
        )
        == 0
    )
    (table,) = lake.tables("cli")
    assert [load.season for load in table.loads()] == [2022, 2023]
    assert "schedules" in capsys.readouterr().out


def test_cli_logs_resume_instructions_on_failure(lake, tmp_path, caplog):
    assert main(["--source", str(tmp_path / "nothing"), "--lake", lake.root]) == 1
    assert "--resume-from" in caplog.text and "pbp_data" in caplog.text


def test_cli_preserves_values_when_loading_csv_folders(lake, tmp_path):
    csv_by_folder = {
        "schedules/season=2020": "gametime,wind,week\n17:00,4,1\n",
        "schedules/season=2021": "gametime,wind,week\n13:00,-,2\n",
        "player_ids": "ref_id,zip,draft_year\n71,0071,2001\n",
    }
    for folder, content in csv_by_folder.items():
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "part.csv").write_text(content)
    location_args = [
        "--source",
        str(tmp_path),
        "--lake",
        lake.root,
        "--catalog-prefix",
        lake.catalog_prefix,
    ]
    format_args = [
        "--folders",
        "csv",
        "--null-marker",
        "-",
        "--column-types",
        "schedules",
        "week string",
    ]
    assert (
        main([*location_args, *format_args, "--pick", "schedules", "player_ids"]) == 0
    )
    games_df = lake.table("schedules").read()
    assert collect_row_counts(games_df, "gametime", "wind", "week") == make_row_counts(
        ("17:00", 4, "1"), ("13:00", None, "2")
    )
    assert collect_row_counts(
        lake.table("player_ids").read().drop("_date_loaded")
    ) == make_row_counts(("71", "0071", 2001))
