"""Batch job tests on a small, hand-verifiable warehouse: results, idempotency and failure recovery."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from shutil import copytree
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.errors import AnalysisException

from broadsheet.audits.constraints import check_star
from broadsheet.operators.merge import with_defaults
from broadsheet.plans.backfill import run_backfill
from broadsheet.plans.delete_sync import run_delete_sync
from broadsheet.plans.increment import run_increment
from broadsheet.plans.maintenance import run_compaction, run_retry
from broadsheet.sources.files import FileSource
from broadsheet.sources.schemas import IMPRESSION_LOG_SCHEMA
from broadsheet.warehouse import views
from broadsheet.warehouse.enrich import AUDIT_COLUMNS
from broadsheet.warehouse.layout import HOURLY_JOB, Warehouse
from broadsheet.warehouse.publishing import PUBLISHED_TABLES, Publication
from broadsheet.warehouse.star import MaterializedStarSchema
from tests.builders import (
    article,
    parse_utc,
    counted_files,
    make_df,
    read,
    collect_sorted_rows,
    write_tables,
)
from tests.failures import SimulatedWriteError, failing_write

START = parse_utc("2023-11-15")
HANDOVER = parse_utc("2024-01-15")
NEXT_RUN = parse_utc("2024-01-16")

AUTHORS = [{"author_id": "au1", "author_province": "Jakarta"}, {"author_id": "au2"}]
READERS = [
    {"reader_id": reader_id, "reader_province": "Bali", "membership_type": "free"}
    for reader_id in ("r1", "r2")
]
ARTICLES = [
    article(
        "a1",
        content="one two\nthree",
        created_at=parse_utc("2023-12-31T17:00"),
        published_at=parse_utc("2024-01-02T16:59"),
    ),
    article(
        "a2",
        author_id="au2",
        content=None,
        created_at=parse_utc("2024-01-02T11:00"),
        published_at=parse_utc("2024-01-02T10:00"),
    ),
    article("a3", author_id=None),
    article("gone", "2023-11-01"),
]
READS = [
    read("i0", "2023-11-02"),
    read("i1", device_type="Mobile-Android", read_duration_sec=100),
    read("i2", device_type="mobile tablet", read_duration_sec=0, is_completed=False),
    read("i3", reader_id="r2", read_duration_sec=None, is_completed=None),
    read(
        "i4",
        article_id="a2",
        reader_id="r2",
        author_id="au2",
        device_type="smart-tv",
        read_duration_sec=45,
    ),
    read("i5", article_id="a3"),
    read("i6", reader_id=None),
    read("early", "2024-01-10", article_id="new"),
]


@pytest.fixture(scope="module")
def first_source(spark, tmp_path_factory):
    tables = {
        "authors": AUTHORS,
        "readers": READERS,
        "articles": ARTICLES,
        "article_impressions": READS,
    }
    return FileSource(spark, write_tables(tmp_path_factory.mktemp("first"), **tables))


@pytest.fixture(scope="module")
def later_source(spark, tmp_path_factory):
    """Next-day source with an article update, insert and hard delete, a reader upgrade, new reads and one late read."""
    updated_article = ARTICLES[0] | {
        "category": "mom",
        "author_id": "au2",
        "updated_at": HANDOVER,
    }
    new_reads = [
        read("i7", "2024-01-15"),
        read("i8", "2024-01-15T05:00", article_id="new"),
        read("i9", "2024-01-16"),
    ]
    tables = {
        "authors": AUTHORS,
        "readers": [
            READERS[0] | {"membership_type": "premium", "reader_province": "Aceh"},
            READERS[1],
        ],
        "articles": [
            updated_article,
            *ARTICLES[1:3],
            article("new", "2024-01-15T03:00"),
        ],
        "article_impressions": [
            *READS,
            *new_reads,
            read("lost", "2024-01-15", reader_id="?"),
            read("late", "2024-01-14T23:00"),
        ],
    }
    return FileSource(spark, write_tables(tmp_path_factory.mktemp("later"), **tables))


@pytest.fixture(scope="module")
def backfilled(spark, first_source, tmp_path_factory) -> Warehouse:
    folder = str(tmp_path_factory.mktemp("backfilled"))
    assert run_backfill(first_source, folder, START, HANDOVER)
    return Warehouse(spark, folder)


@pytest.fixture(scope="module")
def incremented(spark, backfilled, later_source, tmp_path_factory) -> Warehouse:
    folder = copy_warehouse(backfilled, tmp_path_factory.mktemp("incremented"))
    run_increment(later_source, folder, NEXT_RUN)
    return Warehouse(spark, folder)


def copy_warehouse(warehouse: Warehouse, parent_dir: Path) -> str:
    return str(copytree(warehouse.folder, parent_dir / "warehouse"))


def content(warehouse: Warehouse) -> dict[str, list]:
    """Collect each table's rows, excluding unreferenced surrogate keys and control tables other than watermarks."""
    tables = {
        name: table
        for name, table in warehouse.tables.items()
        if table.has_rows() and "control/" not in name
    }
    tables |= warehouse.watermarks
    return {
        name: collect_sorted_rows(table.read().drop("row_id", "activity_key"))
        for name, table in tables.items()
    }


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: table.version for name, table in warehouse.tables.items()}


def test_backfill_builds_expected_mart(backfilled):
    common_values = (date(2024, 1, 3), 20240103, "news")
    assert collect_sorted_rows(
        backfilled.mart_article.read([20240103]).drop(*AUDIT_COLUMNS)
    ) == [
        (
            *common_values,
            "Jakarta",
            "Bali",
            "mobile",
            "app",
            "free",
            3,
            1,
            2,
            Decimal("50.00"),
            1,
            Decimal("0.3333"),
        ),
        (
            *common_values,
            None,
            "Bali",
            "desktop",
            "app",
            "free",
            1,
            1,
            1,
            Decimal("45.00"),
            1,
            Decimal("1.0000"),
        ),
    ]


def test_backfill_populates_all_layers_from_start_of_month(backfilled):
    columns = (
        "article_id",
        "word_count",
        "content_length",
        "days_to_publish",
        "created_date_key",
        "published_date_key",
    )
    assert collect_sorted_rows(views.read_activity_with_ids(backfilled), *columns) == [
        ("a1", 3, 13, 1, 20240101, 20240102),
        ("a2", 0, 0, -1, 20240102, 20240102),
        ("gone", 2, 7, 1, 20240101, 20240102),
    ]
    rejected = collect_sorted_rows(
        backfilled.rejected_impressions.read(), "impression_id", "reason"
    )
    assert rejected == [
        ("early", "no_article"),
        ("i5", "no_article"),
        ("i6", "no_reader"),
    ]
    assert collect_sorted_rows(
        backfilled.raw_impressions.read().groupBy("batch_id").count()
    ) == [("202311", 1), ("202401", 7)]
    assert collect_sorted_rows(
        backfilled.watermarks[HOURLY_JOB].read(), "last_updated_at"
    ) == [(HANDOVER,), (HANDOVER,)]


def test_backfill_resumed_after_stop_and_failure_matches_clean_run(
    spark, first_source, backfilled, tmp_path
):
    folder = str(tmp_path)
    assert not run_backfill(
        first_source, folder, START, HANDOVER, stop_at=parse_utc("2023-12-01")
    )
    stopped = Warehouse(spark, folder)
    assert collect_sorted_rows(stopped.fact_impression.read(), "impression_id") == [
        ("i0",)
    ]
    assert (stopped.watermarks[HOURLY_JOB].version, stopped.mart_article.version) == (
        0,
        0,
    )

    with failing_write(folder, "gold/fact_article_impression"), pytest.raises(
        SimulatedWriteError
    ):
        run_backfill(first_source, folder, START, HANDOVER)
    assert Warehouse(spark, folder).watermarks[HOURLY_JOB].version == 0

    assert run_backfill(first_source, folder, START, HANDOVER, months_per_step=1)
    resumed = Warehouse(spark, folder)
    assert content(resumed) == content(backfilled)
    assert resumed.dim_article.version == 1


def test_increment_preserves_keys_insert_only_columns_and_creation_times(
    backfilled, incremented
):
    stable_columns = ("article_id", "article_key", "author_key", "dw_created_at")
    assert collect_sorted_rows(
        incremented.dim_article.read().where("article_id != 'new'"), *stable_columns
    ) == collect_sorted_rows(backfilled.dim_article.read(), *stable_columns)
    updated_df = incremented.dim_article.read().where("dw_updated_at > dw_created_at")
    assert collect_sorted_rows(updated_df, "article_id", "category") == [("a1", "mom")]
    readers = collect_sorted_rows(
        incremented.dim_reader.read(),
        "reader_id",
        "reader_province",
        "membership_type",
        *AUDIT_COLUMNS,
    )
    assert readers == [
        ("r1", "Bali", "premium", HANDOVER, NEXT_RUN),
        ("r2", "Bali", "free", HANDOVER, HANDOVER),
    ]


def test_increment_rewrites_only_affected_date_partitions(backfilled, incremented):
    for name in (
        "mart/mart_article",
        "gold/fact_article_impression",
        "intermediate/article_impressions",
    ):
        before, after = (
            {
                file.partition(name)[2]
                for file in warehouse.tables[name].read().inputFiles()
            }
            for warehouse in (backfilled, incremented)
        )
        assert before < after
        assert all("read_date_key=20240115" in file for file in after - before)
    assert collect_sorted_rows(incremented.load_runs.read()) == [
        (NEXT_RUN, 2, 3, 4, 2, 1, 1, NEXT_RUN, NEXT_RUN)
    ]


@pytest.mark.parametrize(
    "table",
    [
        "raw/stg_articles",
        "intermediate/articles",
        "gold/fact_article_activity",
        "quarantine/impressions",
        "control/watermarks/hourly_load",
    ],
)
def test_increment_can_be_rerun_after_write_failure(
    spark, later_source, backfilled, incremented, tmp_path, table
):
    folder = copy_warehouse(backfilled, tmp_path)
    with failing_write(folder, table), pytest.raises(SimulatedWriteError):
        run_increment(later_source, folder, NEXT_RUN)
    assert (
        Warehouse(spark, folder).watermarks[HOURLY_JOB].version
        == backfilled.watermarks[HOURLY_JOB].version
    )
    run_increment(later_source, folder, NEXT_RUN)
    assert content(Warehouse(spark, folder)) == content(incremented)


def test_increment_does_not_rescan_its_output_for_row_counts(
    spark, backfilled, tmp_path
):
    reads = [
        read(impression_id, "2024-01-15", read_date=date(2024, 1, 3))
        for impression_id in ("i1", "i5", "i7", "i7", None)
    ]
    tables = {
        "authors": AUTHORS,
        "readers": READERS,
        "articles": [article("new", "2024-01-15")],
    }
    source = FileSource(
        spark, write_tables(tmp_path / "source", article_impressions=reads, **tables)
    )
    folder = copy_warehouse(backfilled, tmp_path)
    existing_files = set(Path(folder).rglob("*.parquet"))
    with counted_files() as scanned_files:
        summary = run_increment(source, folder, NEXT_RUN)
    assert (
        summary.reads_extracted,
        summary.dim_articles,
        summary.facts_added,
        summary.reads_rejected,
    ) == (5, 4, 3, 1)
    assert {Path(urlparse(file).path) for file in scanned_files} <= existing_files


def test_branch_with_empty_batch_writes_nothing_and_keeps_watermark(
    spark, later_source, incremented, tmp_path
):
    folder = copy_warehouse(incremented, tmp_path)
    summary = run_increment(later_source, folder, parse_utc("2024-01-17"))
    assert (summary.article_watermark, summary.read_watermark) == (
        NEXT_RUN,
        parse_utc("2024-01-17"),
    )
    before = get_table_versions(incremented)
    after = get_table_versions(Warehouse(spark, folder))
    assert all(
        after[name] == before[name]
        for name in before
        if name.endswith(("articles", "dim_article", "activity"))
    )


def test_rerunning_completed_increment_writes_nothing(
    spark, later_source, incremented, tmp_path
):
    folder = copy_warehouse(incremented, tmp_path)
    run_increment(later_source, folder, NEXT_RUN, lookback=timedelta(days=2))
    assert get_table_versions(Warehouse(spark, folder)) == get_table_versions(
        incremented
    )


def test_lookback_loads_late_arriving_read(spark, later_source, incremented, tmp_path):
    folder = copy_warehouse(incremented, tmp_path)
    assert (
        run_increment(
            later_source, folder, parse_utc("2024-01-17"), lookback=timedelta(days=2)
        ).facts_added
        == 2
    )
    facts = collect_sorted_rows(
        Warehouse(spark, folder).fact_impression.read(), "impression_id"
    )
    assert facts == sorted(
        [
            *collect_sorted_rows(incremented.fact_impression.read(), "impression_id"),
            ("i9",),
            ("late",),
        ]
    )


def test_increment_loads_arbitrarily_late_reads_from_delivery_log(
    spark, backfilled, tmp_path
):
    late_reads = [
        read("five weeks", "2023-12-11"),
        read("wrong clock", "1970-01-01"),
        read("stray", reader_id="?"),
    ]
    tables = {
        "authors": AUTHORS,
        "readers": READERS,
        "articles": ARTICLES,
        "article_impressions": READS + late_reads,
    }
    source = FileSource(spark, write_tables(tmp_path / "source", **tables))
    folder = copy_warehouse(backfilled, tmp_path)
    log_metadata = {"extracted_at": parse_utc("2024-01-15T09:00")}
    deliveries_df = make_df(
        spark,
        IMPRESSION_LOG_SCHEMA,
        [row | log_metadata for row in late_reads + READS[:2]],
    )
    summary = run_increment(source, folder, NEXT_RUN, deliveries=deliveries_df)
    assert (summary.reads_extracted, summary.facts_added, summary.reads_rejected) == (
        5,
        2,
        1,
    )
    assert collect_sorted_rows(
        Warehouse(spark, folder).mart_article.read([20231211]), "total_reads"
    ) == [(1,)]


def test_increment_writes_content_only_for_changed_articles(
    spark, backfilled, incremented
):
    before, after = (
        {*Path(w.folder).rglob("*.parquet")} for w in (backfilled, incremented)
    )
    new_files = [
        str(file)
        for file in after
        if backfilled.folder / file.relative_to(incremented.folder) not in before
    ]
    ids_sql = f"SELECT DISTINCT id FROM read_parquet({new_files}, union_by_name = true, hive_partitioning = false)"
    assert sorted(
        duckdb.connect().execute(f"{ids_sql} WHERE content IS NOT NULL").fetchall()
    ) == [("a1",), ("new",)]
    assert collect_sorted_rows(
        views.read_articles_with_content(incremented), "id", "content"
    ) == [
        ("a1", "one two\nthree"),
        ("a2", None),
        ("a3", "one two"),
        ("gone", "one two"),
        ("new", "one two"),
    ]


def test_increment_reads_each_source_table_once(
    spark, later_source, backfilled, tmp_path, monkeypatch
):
    scan_counters = {}
    original_read = later_source.read

    def read_with_counter(table: str):
        counter = scan_counters.setdefault(table, spark.sparkContext.accumulator(0))
        df = original_read(table)
        return df.mapInArrow(
            lambda batches: (counter.add(1) or batch for batch in batches), df.schema
        )

    monkeypatch.setattr(later_source, "read", read_with_counter)
    run_increment(later_source, copy_warehouse(backfilled, tmp_path), NEXT_RUN)
    assert {table: counter.value for table, counter in scan_counters.items()} == {
        "articles": 1,
        "article_impressions": 1,
        "authors": 1,
        "readers": 1,
    }


def test_published_files_match_warehouse_after_two_increments(
    spark, later_source, backfilled, tmp_path
):
    folder = copy_warehouse(backfilled, tmp_path)
    publication = Publication(spark, str(tmp_path / "plain"))
    for as_of in (NEXT_RUN, parse_utc("2024-01-17")):
        run_increment(later_source, folder, as_of)
        publication.publish(folder)
    for name, table_path in PUBLISHED_TABLES.items():
        published_df = spark.read.parquet(str(tmp_path / "plain" / name))
        assert collect_sorted_rows(published_df) == collect_sorted_rows(
            Warehouse(spark, folder).tables[table_path].read()
        )
    total_reads_sql = (
        f"SELECT sum(total_reads) FROM '{tmp_path}/plain/mart_article/*.parquet'"
    )
    assert duckdb.connect().execute(total_reads_sql).fetchall() == [(8,)]
    with pytest.raises(AnalysisException, match="already exists"):
        Publication(spark, str(tmp_path / "plain")).publish(folder)


def test_republish_copies_only_new_rows_and_replaces_stale_or_corrupt_tables(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    publish_dir = tmp_path / "plain"
    publication = Publication(spark, str(publish_dir))

    def make_batch(table, ddl: str, *rows):
        return with_defaults(make_df(spark, ddl, rows), table.read(), {})

    def list_files(name: str) -> set[Path]:
        return set((publish_dir / name).glob("*.parquet"))

    fact = warehouse.fact_impression
    mart = warehouse.mart_article
    readers = warehouse.dim_reader
    reads_ddl = "impression_id STRING, read_date DATE"
    fact.append(make_batch(fact, reads_ddl, ("i1", date(2024, 1, 3)), (None, None)))
    mart.append(make_batch(mart, "read_date_key INT", (20240103,), (20240104,)))
    readers.append(make_batch(readers, "reader_id STRING", ("r1",)))
    publication.publish(warehouse.folder)
    initial_files = {name: list_files(name) for name in PUBLISHED_TABLES}

    fact.append(make_batch(fact, reads_ddl, ("i1", date(2024, 1, 3)), (None, None)))
    mart.replace_partitions([20240104], make_batch(mart, "read_date_key INT"))
    warehouse.dim_author.append(
        make_batch(warehouse.dim_author, "author_id STRING", ("au1",))
    )
    (publish_dir / "dim_reader" / "stray.parquet").write_bytes(
        max(list_files("dim_reader")).read_bytes()
    )
    publication.publish(warehouse.folder)

    assert initial_files["fact_article_impression"] < list_files(
        "fact_article_impression"
    )
    assert initial_files["dim_date"] == list_files("dim_date")
    for name, table_path in PUBLISHED_TABLES.items():
        assert collect_sorted_rows(publication.read(name)) == collect_sorted_rows(
            warehouse.tables[table_path].read()
        )


@pytest.mark.parametrize(
    "table",
    [
        "control/stale_mart_dates",
        "gold/fact_article_impression",
        "quarantine/impressions",
        "mart/mart_article",
    ],
)
def test_retry_recovers_from_write_failure_on_next_run(
    spark, incremented, tmp_path, table
):
    folder = copy_warehouse(incremented, tmp_path)
    with failing_write(folder, table), pytest.raises(SimulatedWriteError):
        run_retry(spark, folder, parse_utc("2024-01-17"))
    run_retry(spark, folder, parse_utc("2024-01-18"))
    warehouse = Warehouse(spark, folder)
    mart_reads = sum(
        reads
        for (reads,) in collect_sorted_rows(
            warehouse.mart_article.read(), "total_reads"
        )
    )
    assert mart_reads == warehouse.fact_impression.read().count() == 8
    assert warehouse.rejected_impressions.read().count() == 3
    assert not warehouse.stale_mart_dates.has_rows()


def test_retry_loads_read_for_late_arriving_article(spark, incremented, tmp_path):
    folder = copy_warehouse(incremented, tmp_path)
    assert run_retry(spark, folder, parse_utc("2024-01-17")).added == 1
    warehouse = Warehouse(spark, folder)
    assert collect_sorted_rows(
        warehouse.rejected_impressions.read(), "impression_id"
    ) == [("i5",), ("i6",), ("lost",)]
    assert collect_sorted_rows(
        MaterializedStarSchema(warehouse, [20240110]).reads("article"),
        "impression_id",
        "article_id",
    ) == [("early", "new")]
    assert collect_sorted_rows(
        warehouse.mart_article.read([20240110]), "total_reads"
    ) == [(1,)]


def test_delete_sync_recovers_from_failure_and_is_idempotent(
    spark, later_source, incremented, tmp_path
):
    folder = copy_warehouse(incremented, tmp_path)
    as_of = parse_utc("2024-01-17")
    with failing_write(folder, "gold/dim_article"), pytest.raises(SimulatedWriteError):
        run_delete_sync(later_source, folder, as_of)
    assert run_delete_sync(later_source, folder, as_of) == 1

    synced = Warehouse(spark, folder)
    assert collect_sorted_rows(
        views.read_delete_states(synced).where("is_deleted")
    ) == [("gone", True, as_of, True, True)]
    for table in (synced.dim_article, synced.fact_activity):
        assert collect_sorted_rows(table.read(), "dw_updated_at").count((as_of,)) == 1
    changed_tables = {
        name
        for name, version in get_table_versions(synced).items()
        if version != get_table_versions(incremented)[name]
    }
    assert changed_tables == {"gold/dim_article", "gold/fact_article_activity"}

    assert run_delete_sync(later_source, folder, parse_utc("2024-01-18")) == 0
    assert get_table_versions(Warehouse(spark, folder)) == get_table_versions(synced)


def test_compaction_merges_folders_and_star_check_detects_duplicate_facts(
    spark, incremented, tmp_path
):
    assert collect_sorted_rows(check_star(incremented)) == []
    folder = copy_warehouse(incremented, tmp_path)
    fact = Warehouse(spark, folder).fact_impression
    fact.append(fact.read([20240115]))
    assert run_compaction(spark, folder, max_writes=1) == {
        "intermediate/texts": 1,
        "intermediate/articles": 1,
        "gold/fact_article_impression": 1,
    }

    compacted = Warehouse(spark, folder)
    assert (
        compacted.fact_impression.partitions()
        == incremented.fact_impression.partitions()
    )
    assert collect_sorted_rows(compacted.fact_impression.read()) == collect_sorted_rows(
        fact.read()
    )
    assert collect_sorted_rows(check_star(compacted)) == [
        ("fact_impression", "impression_id", "duplicate", 4)
    ]
