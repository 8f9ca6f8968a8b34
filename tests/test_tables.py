"""Tests for table consistency under failed and concurrent writes, and for scratch space on shared storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from broadsheet.sources import scratch
from broadsheet.sources.tables import Table
from tests.builders import counted_files, make_df, collect_sorted_rows, settings

SCHEMA = "id BIGINT, day INT"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(
        spark, str(tmp_path / "table"), SCHEMA, partition_by="day", key_column="id"
    )


def test_new_table_is_empty_with_declared_schema(open_table):
    table = open_table()
    assert table.read().dtypes == [("id", "bigint"), ("day", "int")]
    assert (collect_sorted_rows(table.read()), table.has_rows(), table.last_key) == (
        [],
        False,
        0,
    )


def test_replace_partitions_clears_listed_partitions_and_preserves_other_files(
    spark, open_table
):
    open_table().append(make_df(spark, SCHEMA, [(1, 1), (2, 2), (3, 3), (9, None)]))
    untouched_files = open_table().read([1]).inputFiles()
    open_table().replace_partitions([2, 3, None], make_df(spark, SCHEMA, [(5, 2)]))
    assert collect_sorted_rows(open_table().read()) == [(1, 1), (5, 2)]
    assert open_table().read([1]).inputFiles() == untouched_files
    assert open_table().last_key == 9
    unused_dirs = [Path(path).name for path in open_table().unused_folders()]
    assert unused_dirs == ["day=2", "day=3", "day=__HIVE_DEFAULT_PARTITION__"]


def test_count_scans_only_files_without_cached_row_counts(spark, open_table):
    open_table().append(make_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    table = open_table()
    existing_files = set(table.read([2]).inputFiles())
    table.append(make_df(spark, SCHEMA, [(3, 2), (3, 2), (None, None)]))
    with counted_files() as scanned_files:
        assert table.count([2, None]) == 4
    assert scanned_files == existing_files
    assert (table.count(), table.count([None]), table.count([7])) == (5, 1, 0)
    table.replace_partitions([2], make_df(spark, SCHEMA, [(4, 2)]))
    assert table.count() == 3
    table.overwrite(make_df(spark, SCHEMA, []))
    assert table.count() == 0


def test_overwriting_table_from_itself_keeps_earlier_snapshot_readable(
    spark, open_table
):
    table = open_table()
    table.append(make_df(spark, SCHEMA, [(1, None)]))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, None)],
        [(2, None)],
    )
    assert [Path(path).name[:8] for path in table.unused_folders()] == ["write=v1"]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    open_table().append(make_df(spark, SCHEMA, [(1, 1)]))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id", "1 AS day"
    )
    with pytest.raises(Exception, match="lost"):
        open_table().overwrite(failing_df)
    assert collect_sorted_rows(open_table().read()) == [(1, 1)]


def test_append_raises_on_missing_column(spark, open_table):
    with pytest.raises(ValueError, match="day"):
        open_table().append(spark.range(1))


def test_empty_append_does_not_create_version(spark, open_table):
    open_table().append(make_df(spark, SCHEMA, [(1, 1)]))
    assert open_table().append(make_df(spark, SCHEMA, [])) == 0
    assert open_table().version == 1


def test_stale_writer_fails_after_concurrent_commit(spark, open_table):
    stale_table = open_table()
    stale_df = stale_table.read()
    open_table().append(make_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(FileExistsError):
        stale_table.overwrite(stale_df.unionByName(make_df(spark, SCHEMA, [(2, 2)])))
    assert collect_sorted_rows(open_table().read()) == [(1, 1)]


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_CONF: str(tmp_path)}):
            assert all(
                str(tmp_path) in file
                for file in scratch.materialize(spark.range(3)).inputFiles()
            )


def test_temporary_copy_collects_metrics_and_is_deleted_on_exit(spark):
    with scratch.temporary(
        spark.range(3), ids=F.collect_set("id"), nothing=F.max(F.lit(None))
    ) as (temp_df, metrics):
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert (sorted(metrics["ids"]), metrics["nothing"]) == ([0, 1, 2], None)
        assert all(file.exists() for file in files)
    assert not files[0].parent.exists()


def test_scratch_space_requires_shared_directory_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_folder(mock_spark, "step")
