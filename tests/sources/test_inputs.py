import json
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import at, square, collect_sorted_tuples
from trilane.plans.air.airlines import load_airline_csv
from trilane.sources.lookups import read_airlines, read_borders
from trilane.sources.scratch import shared_folder
from trilane.sources.tables import MissingInput, read_table


def test_reads_json_lines_with_declared_schema(spark, tmp_path):
    record = {
        "state_id": 1,
        "observed_at": "2025-10-24T12:00:00Z",
        "squawk": "0042",
        "other": 1,
    }
    (tmp_path / "air_states.json").write_text(json.dumps(record))
    states = read_table(spark, str(tmp_path), "air_states")
    assert collect_sorted_tuples(
        states, "state_id", "observed_at", "squawk", "icao24"
    ) == [(1, at(), "0042", None)]


def test_missing_table_raises_unless_optional(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "flight_history", optional=True).isEmpty()
    with pytest.raises(MissingInput, match="flight_history"):
        read_table(spark, str(tmp_path), "flight_history")


def test_airline_csv_preserves_special_characters_and_whitespace(spark, tmp_path):
    path = tmp_path / "airlines.csv"
    path.write_text(
        "Name,IATA,ICAO,Callsign,Country,Active\n"
        '"Süd ""Air"", Ltd",,SDA, padded ,\\N,Y\n'
        '"two\nlines","",SDA,N/A,,N\n'
        "no code,,,,,\n",
        encoding="utf-8",
    )
    assert collect_sorted_tuples(load_airline_csv(spark, str(path))) == [
        ("ADAC Luftrettung", None, "CHX", None, "Germany", None, 1),
        ('Süd "Air", Ltd', None, "SDA", " padded ", "\\N", "Y", 2),
        ("no code", None, None, None, None, None, None),
        ("two\nlines", None, "SDA", "N/A", None, "N", 2),
    ]


def test_rejects_airline_csv_with_mismatched_header(spark, tmp_path):
    path = tmp_path / "airlines.csv"
    path.write_text("Name,ICAO,IATA,Callsign,Country,Active\nAir,SDA,SD,,,\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_airlines(spark, str(tmp_path)).collect()


def test_reads_geojson_polygons_as_borders(spark, tmp_path):
    vertices = [[vertex["lon"], vertex["lat"]] for vertex in square(0, 1, 2.5, 3)]
    geometries = {
        "Polygon": [vertices],
        "MultiPolygon": [[vertices], [vertices]],
        "Point": [1, 2],
    }
    features = [
        {
            "properties": {"NAME": geometry_type},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
        for geometry_type, coordinates in geometries.items()
    ]
    path = tmp_path / "country_borders.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    polygon = [square(0, 1, 2.5, 3)]
    assert collect_sorted_tuples(read_borders(spark, str(tmp_path))) == [
        ("MultiPolygon", [polygon, polygon]),
        ("Polygon", [polygon]),
    ]


def mock_cluster_session(conf):
    """Return a mock cluster session whose context has no checkpoint directory yet."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=lambda path: checkpoint_dirs.append(
            f"{path}/{len(checkpoint_dirs)}"
        ),
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_follows_checkpoint_dir_config():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    assert shared_folder(session) == shared_folder(session) == "hdfs:///scratch/1"
    session.conf["spark.checkpoint.dir"] = "hdfs:///other"
    assert shared_folder(session) == "hdfs:///other/2"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))
