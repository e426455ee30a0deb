"""Tests for landing file discovery, schema alignment and table storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from meterlake.session import temporary_settings, filter_unset_settings
from meterlake.sources import storage
from meterlake.sources.deliveries import find_landing_files, require_landing_files
from meterlake.sources.schemas import SchemaError, align_schemas
from meterlake.sources.tables import Table, TableNotFoundError, VersionedTable


def make_failing_df(spark):
    return spark.range(4).selectExpr("IF(id < 3, id, raise_error('stopped')) AS id")


def test_landing_files_are_filtered_by_service_and_year(spark, landing):
    for name in [
        "yellow_tripdata_2023-02.parquet",
        "yellow_tripdata_2023_01.parquet",
        "yellow_tripdata_2023-01 (1).parquet",
        "yellow_tripdata_2023-03.parquet.tmp",
        "yellow_tripdata_2022-12.parquet",
        "yellow_reissue_2023-02.parquet",
        "green_tripdata_2023-01.parquet",
    ]:
        Path(landing, name).touch()
    found = [
        (file.service, file.year, file.month)
        for file in find_landing_files(spark, landing)
    ]
    assert found == [
        ("yellow", "2023", "01"),
        ("yellow", "2023", "02"),
        ("yellow", "", ""),
    ]
    with pytest.raises(FileNotFoundError, match="green_tripdata_2022"):
        require_landing_files(spark, landing, "green", 2022)


def test_align_schemas_widens_only_int_bigint_and_float(spark):
    first_df = spark.sql(
        "SELECT 1 AS `a.b`, 2L AS Fee, float(0.3) AS c, 4S AS d, 5.5 AS e, 'x' AS f"
    )
    second_df = spark.sql("SELECT 7 AS `new one`, 2.5D AS FEE")
    first_df, second_df = align_schemas([first_df, second_df])
    assert first_df.schema.simpleString() == (
        "struct<a.b:double,Fee:double,c:double,d:smallint,e:decimal(2,1),f:string,new one:double>"
    )
    assert first_df.first().c == 0.30000001192092896
    assert second_df.dtypes == first_df.dtypes
    assert second_df.first() == (None, 2.5, None, None, None, None, 7.0)


def test_align_schemas_reports_type_conflict_after_widening(spark):
    with pytest.raises(SchemaError, match="fee is both double and string"):
        align_schemas([spark.sql("SELECT 1 AS fee"), spark.sql("SELECT '1' AS Fee")])


def test_partition_values_round_trip(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ("month",))
    table.overwrite(spark.sql("SELECT * FROM VALUES ('01', 1), ('', 2) AS (month, id)"))
    assert sorted(table.read().collect()) == [("", 2), ("01", 1)]


def test_partially_written_table_cannot_be_read(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.overwrite(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.overwrite(make_failing_df(spark))
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_overwrite_preserves_current_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    for row_count in (1, 2, 3):
        table.overwrite(spark.range(row_count))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.overwrite(make_failing_df(spark))
    assert (table.versions(), table.read().count()) == ([3], 3)
    assert table.overwrite(table.read().filter("id > 0")) == 4
    assert table.read().count() == 2


def test_version_retention_limits_directory_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), history=1)
    for row_count in range(1, 12):
        table.overwrite(spark.range(row_count, numPartitions=1))
    assert table.versions() == [10, 11]
    assert table.read(10).count() == 10
    assert len(list((tmp_path / "table").iterdir())) == 3
    with pytest.raises(TableNotFoundError, match="not 9"):
        table.read(9)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = storage.create_scratch_dir(spark)
    second_dir = storage.create_scratch_dir(spark)
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_write_record_overwrites_existing_record(spark, tmp_path):
    path = str(tmp_path / "deep" / "record.json")
    storage.write_record(spark, path, {"year": "año"})
    storage.write_record(spark, path, {"year": 2023})
    assert storage.read_json_record(spark, path) == {"year": 2023}


def test_temporary_settings_are_reverted_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    assert filter_unset_settings(spark, settings) == {
        "spark.sql.files.maxRecordsPerFile": "7"
    }
    with pytest.raises(OSError), temporary_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["3", "7"]
        raise OSError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
