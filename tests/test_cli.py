import pytest

from tests.support import assert_matches_sql, collect_sorted_tuples
from trilane import queries
from trilane.cli import main
from trilane.plans.overall.duckdb_sql import ALL_FEEDS_LOAD
from trilane.sources.store import open_store
from trilane.sources.tables import SCHEMAS


def test_failed_feed_does_not_block_others_and_recovers_on_next_load(
    spark, data_dir, landing, store_dir, capsys
):
    source_dir = data_dir("sf0.001")
    landing.copy(source_dir, *(name for name in SCHEMAS if name != "air_states"))
    path_args = ["--input", landing.dir, "--store", store_dir]
    with pytest.raises(SystemExit, match="1"):
        main(["load", *path_args])
    assert "no table air_states" in capsys.readouterr().err
    road_store = open_store(spark, store_dir, "road")
    ship_store = open_store(spark, store_dir, "ship")
    sighting_dirs_before = road_store.snapshot().folders("road_sightings")
    weather_dirs_before = ship_store.snapshot().folders("destination_weather")
    assert road_store.read("responses_files").count() == 1

    row_counts = queries.all_feeds_load(
        spark, landing.copy(source_dir, "air_states").dir, store_dir
    )
    expected_sql = f"SELECT table_name, n_after FROM ({ALL_FEEDS_LOAD})"
    assert_matches_sql(row_counts.drop("n_before"), source_dir, expected_sql)
    assert road_store.snapshot().folders("road_sightings") == sighting_dirs_before
    assert ship_store.snapshot().folders("destination_weather") == weather_dirs_before

    main(["compact", "--store", store_dir, "--feeds", "road"])
    assert f"{store_dir}/road/road_runs/" in capsys.readouterr().out
    assert len(road_store.snapshot().folders("road_runs")) == 1

    for query in (queries.road_event_episodes, queries.ship_daily_distance):
        assert query(spark, store_dir).count() > query(spark, source_dir).count()

    main(["pages", *path_args])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout
        for name in ("air_page/metrics", "road_page/headline", "ship_page/cards")
    )


def test_rejects_concurrent_load_of_same_feed(spark, data_dir, store_dir, capsys):
    with open_store(spark, store_dir, "air").exclusive(), pytest.raises(
        SystemExit, match="1"
    ):
        main(
            [
                "load",
                "--input",
                data_dir("sf0.001"),
                "--store",
                store_dir,
                "--feeds",
                "air",
            ]
        )
    assert "another load is active" in capsys.readouterr().err


def test_query_accepts_parameters_and_writes_result(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = data_dir("sf0.001")
    main(
        [
            "query",
            "air_count_series",
            "--input",
            input_dir,
            "--set",
            "threshold=0",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_dir)
    ) == collect_sorted_tuples(queries.air_count_series(spark, input_dir, 0))


def test_rejects_unknown_query_parameter(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "ship_cards", "--input", "anywhere", "--set", "colour=red"])
    assert "ship_cards takes no colour" in capsys.readouterr().err


def test_lists_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == queries.__all__
