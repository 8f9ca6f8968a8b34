"""Streams give the same tables however their input is cut, even if a batch fails halfway and is run again."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from broadsheet.sources.files import FileSource, open_prior_snapshot
from broadsheet.sources.schemas import IMPRESSION_LOG_SCHEMA
from broadsheet.streaming import loads, monitors, sql
from broadsheet.streaming.runner import Inbox
from broadsheet.timeline import PRIOR_SNAPSHOT_AT
from broadsheet.warehouse import views
from broadsheet.warehouse import sql as warehouse_sql
from broadsheet.warehouse.articles import build_activity, build_article_dimension
from broadsheet.warehouse.layout import Warehouse
from tests.builders import article, make_df, read, collect_sorted_rows, write_tables
from tests.comparison import assert_matches_sql
from tests.failures import failing_write


@pytest.fixture
def source(spark, awkward_dir):
    return FileSource(spark, awkward_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_crash(spark, awkward_dir, folder, tmp_path):
    """Stream a table as three files. The second fails at a write, and a restart takes it again, then the third."""

    def run(table: str, order: str | None, start, crash_at: str) -> None:
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        rows = rows.sort_by(order) if order else rows
        inbox = Inbox(
            spark,
            str(tmp_path / "inbox"),
            str(tmp_path / "progress"),
            files_per_batch=1,
        )
        Path(inbox.folder).mkdir()

        def deliver(number: int) -> None:
            path = f"{inbox.folder}/{number}.parquet"
            size = rows.num_rows // 3 + 1
            pq.write_table(rows.slice(number * size, size), path)
            os.utime(path, (number, number))

        deliver(0)
        start(inbox).awaitTermination()
        deliver(1)
        deliver(2)
        with failing_write(folder, crash_at), pytest.raises(
            StreamingQueryException, match="lost the write"
        ):
            start(inbox).awaitTermination()
        start(inbox).awaitTermination()

    return run


def test_reads_reach_the_mart_once(spark, run_with_crash, source, folder, awkward_dir):
    build_article_dimension(Warehouse(spark, folder), source, PRIOR_SNAPSHOT_AT)
    run_with_crash(
        "raw_impressions",
        "row_id",
        lambda inbox: loads.stream_reads(inbox, source, folder),
        "mart/mart_article",
    )
    warehouse = Warehouse(spark, folder)
    intermediate = warehouse.int_impressions.read()
    assert_matches_sql(
        warehouse.mart_article.read().toArrow(),
        sql.STREAM_IMPRESSIONS_TO_MART,
        awkward_dir,
    )
    assert_matches_sql(
        intermediate.toArrow(), warehouse_sql.INT_IMPRESSIONS_UPSERT, awkward_dir
    )
    placed = [
        collect_sorted_rows(table.read(), "impression_id")
        for table in (warehouse.fact_impression, warehouse.rejected_impressions)
    ]
    assert sorted(placed[0] + placed[1]) == collect_sorted_rows(
        intermediate, "impression_id"
    )


def test_article_versions_reach_the_dimension(
    spark, run_with_crash, source, folder, awkward_dir
):
    run_with_crash(
        "raw_articles",
        "row_id",
        lambda inbox: loads.stream_articles(inbox, source, folder),
        "gold/dim_article",
    )
    warehouse = Warehouse(spark, folder)
    assert_matches_sql(
        views.read_articles_with_ids(warehouse).toArrow(),
        sql.STREAM_ARTICLE_CHANGES,
        awkward_dir,
    )
    keys = ("article_key", "author_key", "is_deleted")
    assert collect_sorted_rows(
        warehouse.fact_activity.read(), *keys
    ) == collect_sorted_rows(warehouse.dim_article.read(), *keys)


def test_logged_deletes_are_flagged_in_both_tables(
    spark, run_with_crash, source, folder, awkward_dir
):
    build_activity(
        Warehouse(spark, folder),
        open_prior_snapshot(spark, awkward_dir),
        PRIOR_SNAPSHOT_AT,
    )
    run_with_crash(
        "article_deleted",
        "deleted_at",
        lambda inbox: loads.stream_deletes(inbox, source, folder),
        "gold/dim_article",
    )
    states = views.read_delete_states(Warehouse(spark, folder))
    assert_matches_sql(states.toArrow(), sql.STREAM_DELETE_LOG, awkward_dir)
    assert states.where("is_deleted != activity_is_deleted").isEmpty()


def test_hourly_counts_take_each_read_once(
    spark, run_with_crash, source, folder, awkward_dir
):
    def start(inbox):
        return monitors.stream_read_counts(inbox, source, folder)

    run_with_crash("raw_impressions", "row_id", start, "monitors/hourly_reads")
    assert_matches_sql(
        Warehouse(spark, folder).hourly_reads.read().toArrow(),
        sql.STREAM_HOURLY_READS,
        awkward_dir,
    )


def test_searching_only_the_dates_of_a_batch_finds_repeats_that_keep_their_time(
    spark, source, folder, tmp_path
):
    inbox = Inbox(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "progress"),
        repeats_keep_time=True,
    )
    first = read("i1", row_id=1)
    repeat = read("i1", row_id=2, read_duration_sec=5)
    other = read("i2", row_id=3)
    for delivery in ([first], [repeat, other]):
        make_df(spark, IMPRESSION_LOG_SCHEMA, delivery).write.parquet(
            inbox.folder, mode="append"
        )
        monitors.stream_read_counts(inbox, source, folder).awaitTermination()
    assert collect_sorted_rows(
        Warehouse(spark, folder).hourly_reads.read(),
        "total_reads",
        "total_duration_sec",
    ) == [(2, 120)]


def test_a_batch_finds_its_repeats_by_key_and_opens_no_other_date(
    spark, folder, tmp_path
):
    people = {"authors": [{"author_id": "au1"}], "readers": [{"reader_id": "r1"}]}
    source = FileSource(
        spark, write_tables(tmp_path / "source", articles=[article("a1")], **people)
    )
    build_article_dimension(Warehouse(spark, folder), source, PRIOR_SNAPSHOT_AT)

    def deliver(*reads) -> Warehouse:
        make_df(spark, IMPRESSION_LOG_SCHEMA, reads).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        for stream in (loads.stream_reads, monitors.stream_read_counts):
            inbox = Inbox(
                spark, str(tmp_path / "inbox"), str(tmp_path / stream.__name__)
            )
            stream(inbox, source, folder).awaitTermination()
        return Warehouse(spark, folder)

    before = deliver(
        read("same", row_id=1),
        read("moved", "2024-01-04", row_id=2),
        read("old", "2024-01-01", row_id=3),
    )
    intermediate_files = set(before.int_impressions.read().inputFiles())
    # Damaged on purpose: a stream that opens one of these files fails.
    untouched = {
        file: file.read_bytes()
        for file in Path(folder).rglob("*date_key=20240101/*.parquet")
    }
    for file in untouched:
        file.write_bytes(b"not parquet")
    after = deliver(read("same", row_id=4), read("moved", "2024-01-09", row_id=5))
    for file, content in untouched.items():
        file.write_bytes(content)

    assert len(untouched) == 4
    assert set(after.int_impressions.read().inputFiles()) == intermediate_files
    once_each = [(20240101, 1), (20240103, 1), (20240104, 1)]
    assert (
        collect_sorted_rows(after.mart_article.read(), "read_date_key", "total_reads")
        == once_each
    )
    assert (
        collect_sorted_rows(after.hourly_reads.read(), "date_key", "total_reads")
        == once_each
    )


def test_feed_quality_takes_each_page_once_in_any_order(
    spark, run_with_crash, folder, awkward_dir
):
    run_with_crash(
        "feed_pages",
        None,
        lambda inbox: monitors.stream_page_counts(inbox, folder),
        "monitors/hourly_feed_quality",
    )
    assert_matches_sql(
        Warehouse(spark, folder).hourly_feed_quality.read().toArrow(),
        sql.STREAM_FEED_QUALITY,
        awkward_dir,
    )
