"""Tests for file format round trips and atomic table writes."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from jamhouse.session import get_shared_folder
from jamhouse.sources import seeds
from jamhouse.sources.files import CSV, JSON, PARQUET
from jamhouse.sources.folders import Folder
from jamhouse.sources.inputs import Inputs
from jamhouse.sources.tables import Table
from tests import builders
from tests.support import assert_same_rows, inject_failure, values

TEXTS = [
    "",
    None,
    " a ",
    'Rue "A", B',
    "a\\",
    'a\\"b',
    "un\ndeux",
    "un\r\ndeux",
    "#c",
    "é\N{AUTOMOBILE}",
    '""',
    "null",
]
TEXTS.append("\uffff")


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path / "une table"), partition_by="part")
    partitioned_table.append(make_range_df(spark, 0, 30), step=1)
    return partitioned_table


def make_range_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("id", "id div 10 AS part")


@pytest.mark.parametrize(
    "file_format", [CSV, JSON, PARQUET], ids=lambda file_format: file_format.source
)
def test_edge_case_values_round_trip(strained, tmp_path, file_format):
    df = strained.createDataFrame(
        [
            (i, text, i / 7 or None, datetime(2024, 3, 31, 2, 30))
            for i, text in enumerate(TEXTS)
        ],
        "id long, name string, ratio double, ts timestamp_ntz",
    )
    target_table = Table(strained, str(tmp_path), file_format=file_format)
    target_table.replace(df)
    assert_same_rows(target_table.read(), df)


def test_writer_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        CSV.writer(spark.range(1)).save(str(tmp_path))


def test_missing_input_columns_are_read_as_null(spark, tmp_path):
    pq.write_table(
        builders.edges.table({}).drop(["lanes", "road_name"]),
        tmp_path / "road_edges.parquet",
    )
    assert Inputs(spark, str(tmp_path)).road_edges.select(
        "u", "lanes", "road_name"
    ).collect() == [(1, None, None)]


def test_read_fails_until_table_is_created(spark, tmp_path):
    empty_table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        empty_table.read()
    assert empty_table.create(spark.range(1).schema).read().dtypes == [("id", "bigint")]


def test_append_adds_rows_and_merges_version_metadata(spark, table):
    table.append(make_range_df(spark, 25, 35), other=2)
    assert table.read().count() == 40
    assert values(table.read(after_version=1), "id") == list(range(25, 35))
    assert values(table.read([0, 3]), "id") == [*range(10), *range(30, 35)]
    assert table.version().notes == {"step": 1, "other": 2}


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id < 5"))
    assert (snapshot_df.count(), table.read().count()) == (30, 5)


def test_replace_partitions_preserves_other_partitions(spark, table):
    untouched_files = table.read([0]).inputFiles()
    table.replace_partitions(make_range_df(spark, 10, 12), [1, 2])
    assert values(table.read(), "id") == list(range(12))
    assert table.read([0]).inputFiles() == untouched_files
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=1",
        "part=2",
    ]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    initial_version = table.version()
    with pytest.raises(PySparkException, match="made up"):
        table.replace(inject_failure(make_range_df(spark, 0, 5)), step=2)
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(make_range_df(spark, 5, 15), [1])
    with pytest.raises(ValueError, match="do not match"):
        table.append(make_range_df(spark, 0, 5).selectExpr("int(id)", "part"))
    assert table.version() == initial_version
    assert table.read().count() == 30


def test_publish_fails_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_seed_data_has_expected_values(spark):
    vehicles_df = seeds.build_vehicle_seeds(spark)
    events_df = seeds.build_event_seeds(spark)
    sensors_df = seeds.build_sensor_seeds(spark)
    assert values(vehicles_df.where("code_vehicule = 'INCONNU'"), "id_vehicule") == [10]
    assert values(
        events_df.where("est_evenement_normal OR coefficient_impact >= 2.5"),
        "id_evenement",
    ) == [1, 7, 15]
    assert values(sensors_df, "id_capteur", "fiabilite_pct") == [
        (1, 90),
        (2, 95),
        (3, 85),
        (4, 50),
    ]
