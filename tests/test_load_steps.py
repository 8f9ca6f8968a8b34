"""Tests for individual load steps: key generation, idempotency and write isolation."""

from broadsheet.session import run_concurrently
from broadsheet.sources.files import FileSource
from broadsheet.sources.schemas import IMPRESSIONS_SCHEMA, IMPRESSION_LOG_SCHEMA
from broadsheet.warehouse import queries, raw
from broadsheet.warehouse.layout import FEED_JOB, HOURLY_JOB, Warehouse
from broadsheet.warehouse.mart import rebuild_mart, refresh_mart
from broadsheet.warehouse.star import VirtualStarSchema
from broadsheet.warehouse.watermarks import (
    all_watermarks,
    read_watermarks,
    set_watermarks,
)
from tests.builders import (
    article,
    parse_utc,
    make_df,
    read,
    collect_sorted_rows,
    write_tables,
)

AS_OF = parse_utc("2024-01-31")


def test_extract_logs_batch_once_with_higher_row_ids_and_keeps_staging_on_empty_batch(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    log = warehouse.raw_impressions
    staging = warehouse.stg_impressions
    same_batch_id_row = read(
        "i1", row_id=500, extracted_at=AS_OF, batch_id="20240131000000"
    )
    raw.import_log(log, make_df(spark, IMPRESSION_LOG_SCHEMA, [same_batch_id_row]))
    batch_df = make_df(spark, IMPRESSIONS_SCHEMA, [read("i1"), read("i2")])

    assert raw.extract(log, staging, batch_df, AS_OF) == 2
    logged_rows = collect_sorted_rows(log.read(), "row_id", "impression_id")
    assert logged_rows[0] == (500, "i1")
    assert len({row_id for row_id, _ in logged_rows}) == 3

    assert raw.extract(log, staging, batch_df, AS_OF) == 2
    assert (
        raw.extract(
            log,
            staging,
            make_df(spark, IMPRESSIONS_SCHEMA, []),
            parse_utc("2024-02-01"),
        )
        == 0
    )
    assert collect_sorted_rows(log.read(), "row_id", "impression_id") == logged_rows
    assert collect_sorted_rows(staging.read()) == collect_sorted_rows(batch_df)


def test_second_load_preserves_surrogate_keys_and_assigns_higher_keys_to_new_ids(
    spark, awkward_dir
):
    rows = collect_sorted_rows(
        queries.surrogate_key_assignment(spark, awkward_dir),
        "is_new",
        "first_key",
        "reader_key",
    )
    existing_keys, new_keys = (
        [key for is_new, _, key in rows if is_new == flag] for flag in (False, True)
    )
    assert existing_keys == [first_key for is_new, first_key, _ in rows if not is_new]
    assert min(new_keys) > max(existing_keys)


def test_refresh_mart_drops_date_partition_without_facts(spark, tmp_path):
    tables = {"authors": [{"author_id": "au1"}], "articles": [article("a1")]}
    tables["article_impressions"] = [read("i1", "2024-01-03"), read("i2", "2024-01-04")]
    with_reader = FileSource(
        spark,
        write_tables(tmp_path / "before", readers=[{"reader_id": "r1"}], **tables),
    )
    without_reader = FileSource(spark, write_tables(tmp_path / "after", **tables))

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rebuild_mart(warehouse, AS_OF, VirtualStarSchema(with_reader))
    refresh_mart(warehouse, [20240103], AS_OF, VirtualStarSchema(without_reader))
    assert collect_sorted_rows(warehouse.mart_article.read(), "read_date_key") == [
        (20240104,)
    ]


def test_watermarks_have_default_and_concurrent_jobs_use_separate_paths(
    spark, tmp_path
):
    hourly, feed = (
        Warehouse(spark, str(tmp_path)).watermarks[job]
        for job in (HOURLY_JOB, FEED_JOB)
    )
    precise_timestamp = parse_utc("2024-01-15T01:02:03.000004")
    assert read_watermarks(hourly.read(), HOURLY_JOB, ["articles"]) == {
        "articles": parse_utc("2016-01-01")
    }
    run_concurrently(
        spark,
        lambda: set_watermarks(
            feed, FEED_JOB, {"articles": AS_OF, "reads": AS_OF}, AS_OF
        ),
        lambda: set_watermarks(
            hourly, HOURLY_JOB, {"articles": precise_timestamp}, AS_OF
        ),
    )
    watermarks_df = all_watermarks(Warehouse(spark, str(tmp_path)))
    assert hourly.path != feed.path
    assert read_watermarks(watermarks_df, FEED_JOB, ["articles"]) == {"articles": AS_OF}
    assert read_watermarks(watermarks_df, HOURLY_JOB, ["articles", "reads"]) == {
        "articles": precise_timestamp,
        "reads": parse_utc("2016-01-01"),
    }
