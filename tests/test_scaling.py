"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from broadsheet.feed.pages import extract_saved_stories
from broadsheet.feed.quality import apply_quality_gate
from broadsheet.feed.stories import flatten
from broadsheet.operators.joins import skew_aware_join
from broadsheet.operators.merge import upsert, with_defaults
from broadsheet.plans.queries import warehouse_export
from broadsheet.reports.editorial import author_output_and_reach
from broadsheet.session import DIMENSION_BROADCAST_CONF
from broadsheet.sources.files import FileSource
from broadsheet.sources.schemas import IMPRESSIONS_SCHEMA
from broadsheet.sources.scratch import Scratch
from broadsheet.sources.tables import Table
from broadsheet.timeline import CURRENT_SNAPSHOT_AT, PRIOR_SNAPSHOT_AT
from broadsheet.warehouse.articles import prepare_source_articles
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.mart import mart_rows
from broadsheet.warehouse.raw import changed_articles, extract_late_reads, reads_between
from broadsheet.warehouse.reads import (
    FactLoadResult,
    append_facts,
    load_reads,
    merge_intermediate_reads,
    resolve_keys,
)
from broadsheet.warehouse.rules import BACKFILL_RULES, HOURLY_RULES
from broadsheet.warehouse.star import VirtualStarSchema, MaterializedStarSchema
from tests.builders import (
    article,
    parse_utc,
    make_df,
    get_physical_plan,
    read,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    write_tables,
)

# Simulate large tables on small data: disable auto-broadcast and lower the skew threshold to one kilobyte.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def source(spark, awkward_dir):
    return FileSource(spark, awkward_dir)


@pytest.mark.parametrize(
    ("extract", "column"),
    [(changed_articles, "updated_at"), (reads_between, "read_at")],
)
def test_extraction_pushes_down_time_range_filter(spark, source, extract, column):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_physical_plan(
            extract(source, PRIOR_SNAPSHOT_AT, CURRENT_SNAPSHOT_AT)
        ).partition("PushedFilters")[2]
    assert f"GreaterThanOrEqual({column}" in pushed_filters
    assert f"LessThan({column}" in pushed_filters


def test_mart_refresh_pushes_down_date_filter(spark, source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            mart_rows(VirtualStarSchema(source).on_dates([20240115, 20240116]))
        )
    assert re.search(
        r"PushedFilters: \[.*In\(read_date, \[2024-01-15,2024-01-16\]\)", plan
    )


def test_article_preparation_does_not_shuffle_content(spark, source):
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        articles_df = prepare_source_articles(
            Warehouse.scratch(spark), source, CURRENT_SNAPSHOT_AT
        )
        with redirect_stdout(StringIO()) as plan:
            articles_df.explain("formatted")
    shuffle_columns = re.findall(r"\d\) Exchange\nInput (.*)", plan.getvalue())
    assert any("word_count#" in columns for columns in shuffle_columns)
    assert not any("content#" in columns for columns in shuffle_columns)
    assert "content" not in articles_df.columns


def test_mart_prunes_article_text_columns(source):
    plan = get_physical_plan(mart_rows(VirtualStarSchema(source)))
    assert "content#" not in plan
    assert "title#" not in plan


@pytest.mark.parametrize("report", [mart_rows, author_output_and_reach])
def test_skew_join_applies_to_article_author_and_reader_keys(spark, source, report):
    reads_df = source.read("article_impressions").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20)))
    )
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        result_df = report(VirtualStarSchema(source, reads_df.repartition(8)))
        result_df.collect()
    for key in ("article_key", "author_key", "reader_key"):
        assert f"Join(skew=true) [{key}#" in get_physical_plan(result_df)


def test_skew_aware_join_splits_hot_key_when_joining_own_aggregate(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, LARGE_SCALE_SPARK_CONF):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_small_batch_upsert_does_not_shuffle_target_table(spark):
    target_df = spark.range(10**9).selectExpr("id", "id AS fixed", "id AS changing")
    batch_df = spark.range(10).selectExpr("id", "0L AS fixed", "0L AS changing")
    plan_lines = get_physical_plan(
        upsert(target_df, batch_df, ["id"], ["changing"])
    ).splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if f"Range (0, {10**9}" in line
    ]
    assert len(scan_indices) == 2
    for scan_index in scan_indices:
        consumer = next(
            line
            for line in reversed(plan_lines[:scan_index])
            if "Join" in line or "Exchange" in line
        )
        assert "BroadcastHashJoin" in consumer


def get_shuffle_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return re.findall(r"\d\) Exchange\nInput (.*)", plan.getvalue())


def test_late_read_extraction_with_many_arrivals_does_not_shuffle_full_rows(
    spark, tmp_path
):
    source = FileSource(
        spark, write_tables(tmp_path, article_impressions=[read("7"), read("on time")])
    )
    arrivals_df = spark.range(20_000).selectExpr("string(id) AS impression_id")
    arrivals_df = arrivals_df.withColumn("extracted_at", F.lit(parse_utc("2024-01-20")))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), Scratch() as scratch:
        late_df = extract_late_reads(source, arrivals_df, PRIOR_SNAPSHOT_AT, scratch)
        assert not any(
            "device_type#" in columns for columns in get_shuffle_columns(late_df)
        )
        assert collect_sorted_rows(late_df, "impression_id") == [("7",)]


def test_resolve_keys_shuffles_reads_only_when_dimensions_exceed_broadcast_limit(
    spark, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    for name, natural_key in {"article": "a1", "reader": "r1", "author": "au1"}.items():
        table = warehouse.tables[f"gold/dim_{name}"]
        dim_df = spark.sql(
            f"SELECT '{natural_key}' AS {name}_id, 1000000L AS {name}_key"
        )
        table.overwrite(with_defaults(dim_df, table.read(), {}))
    source_dir = write_tables(
        tmp_path, article_impressions=[read("i1"), read("i2", reader_id="r2")]
    )
    reads_df = FileSource(spark, source_dir).read("article_impressions")
    for limit, expected_shuffles in (("1000", 0), ("10", 3)):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "1",
                DIMENSION_BROADCAST_CONF: limit,
            },
        ):
            resolved_df = resolve_keys(reads_df, MaterializedStarSchema(warehouse))
            assert (
                sum(
                    "impression_id#" in columns
                    for columns in get_shuffle_columns(resolved_df)
                )
                == expected_shuffles
            )
            assert collect_sorted_rows(resolved_df, "reader_key", "reason") == [
                (1_000_000, None),
                (None, "no_reader"),
            ]


def test_quality_gate_does_not_shuffle_story_content(spark, source):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ), Scratch() as scratch:
        validated_df = apply_quality_gate(
            scratch.table(flatten(extract_saved_stories(source.read("feed_pages"))))
        )
        assert not any(
            "content#" in columns for columns in get_shuffle_columns(validated_df)
        )


def test_merging_batch_with_few_duplicates_into_large_table_does_not_shuffle_full_rows(
    spark, monkeypatch
):
    warehouse = Warehouse.scratch(spark)
    shuffle_columns = []
    table = warehouse.int_impressions
    original_replace = warehouse.int_impressions.replace_partitions

    def merge_batch(ids):
        batch_df = make_df(spark, IMPRESSIONS_SCHEMA, [read(f"i{i}") for i in ids])
        batch_df = batch_df.withColumn("impression_id", F.sha2("impression_id", 256))
        merge_intermediate_reads(
            warehouse, batch_df, CURRENT_SNAPSHOT_AT, BACKFILL_RULES
        )

    def replace_spy(partitions, rows):
        shuffle_columns.extend(get_shuffle_columns(rows))
        return original_replace(partitions, rows)

    merge_batch(range(2000))
    monkeypatch.setattr(table, "replace_partitions", replace_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        merge_batch(range(1999, 2100))
    assert not any("platform#" in columns for columns in shuffle_columns)
    assert table.read().count() == 2100


def test_export_does_not_shuffle_reads_when_dimensions_fit_in_memory(spark, tmp_path):
    exported_df = warehouse_export(spark, write_tables(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert not any(
            "impression_id#" in columns for columns in get_shuffle_columns(exported_df)
        )


def test_mart_avoids_expand_and_scales_partitions_with_read_count(
    spark, source, monkeypatch
):
    expected = collect_sorted_rows(mart_rows(VirtualStarSchema(source)))
    read_count = source.read("article_impressions").count()
    assert "Expand" not in get_physical_plan(mart_rows(VirtualStarSchema(source)))
    monkeypatch.setattr("broadsheet.warehouse.mart.READS_PER_TASK", read_count // 6)
    mart_df = mart_rows(VirtualStarSchema(source))
    assert mart_df.rdd.getNumPartitions() > 6
    assert collect_sorted_rows(mart_df) == expected


def test_partitioned_write_does_not_sort_rows(spark, tmp_path):
    session = Warehouse.scratch(spark.newSession()).spark
    session.sql("SELECT 0L AS id, 'first' AS load_id").write.parquet(
        f"{tmp_path}/log", partitionBy="load_id"
    )
    session.read.parquet(f"{tmp_path}/log").createTempView("log")
    plan = session.sql(
        "EXPLAIN INSERT INTO log SELECT id, string(id % 3) FROM range(9)"
    ).first()[0]
    assert "InsertIntoHadoopFsRelationCommand" in plan
    assert "Sort [" not in plan


def test_resolve_keys_assigns_rejection_reasons_without_shuffling_reads(
    spark, tmp_path
):
    id_overrides = [
        {},
        {"article_id": "a2"},
        {"reader_id": None},
        {"author_id": "au2"},
        {"reader_id": "twice"},
    ]
    source_dir = write_tables(
        tmp_path,
        articles=[article("a1")],
        authors=[{"author_id": "au1"}],
        readers=[
            {"reader_id": reader_id} for reader_id in ("r1", "twice", "twice", None)
        ],
        article_impressions=[
            read(f"i{i}", **overrides) for i, overrides in enumerate(id_overrides)
        ],
    )
    source = FileSource(spark, source_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        resolved_df = resolve_keys(
            source.read("article_impressions"), VirtualStarSchema(source)
        )
        assert get_shuffle_columns(resolved_df) == []
    expected = [
        ("i0", None),
        ("i1", "no_article"),
        ("i2", "no_reader"),
        ("i3", "no_author"),
        ("i4", None),
        ("i4", None),
    ]
    assert collect_sorted_rows(resolved_df, "impression_id", "reason") == expected


@pytest.fixture
def warehouse(spark):
    """Return a warehouse seeded with one article, one reader and one author."""
    warehouse = Warehouse.scratch(spark)
    for name, natural_key in {"article": "a1", "reader": "r1", "author": "au1"}.items():
        table = warehouse.tables[f"gold/dim_{name}"]
        dim_df = spark.sql(
            f"SELECT '{natural_key}' AS {name}_id, 1000000L AS {name}_key"
        )
        table.overwrite(with_defaults(dim_df, table.read(), {}))
    return warehouse


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Record the path and plan of each Parquet write in the session, with auto-broadcast effectively disabled."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if writer._spark is spark:
            plans.append((path, writer._df._jdf.queryExecution().executedPlan()))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield plans


def find_shuffle_exchanges(plan) -> list:
    """Return all shuffle exchange nodes in a physical plan."""
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    child_exchanges = [
        find_shuffle_exchanges(plan.children().apply(i))
        for i in range(plan.children().size())
    ]
    return sum(child_exchanges, [plan] if plan.nodeName() == "Exchange" else [])


def load_batch(warehouse, source_dir, reads) -> FactLoadResult:
    batch_df = FileSource(
        warehouse.spark, write_tables(source_dir, article_impressions=reads)
    ).read("article_impressions")
    return load_reads(warehouse, batch_df, CURRENT_SNAPSHOT_AT, HOURLY_RULES, None)


def test_replayed_batch_is_filtered_to_new_reads_before_shuffle(
    warehouse, written_plans, tmp_path
):
    reads = [read(f"i{i}") for i in range(20)] + [
        read("held", reader_id="r2"),
        read(None),
    ]
    assert load_batch(warehouse, tmp_path / "first", reads) == FactLoadResult(
        added=21, rejected=1
    )
    written_plans.clear()
    assert load_batch(
        warehouse, tmp_path / "again", [*reads, read("new")]
    ) == FactLoadResult(added=2, rejected=1)
    exchanges = [
        exchange
        for _, plan in written_plans
        for exchange in find_shuffle_exchanges(plan)
    ]
    full_row_shuffles = [
        str(exchange) for exchange in exchanges if "platform#" in str(exchange.output())
    ]
    batch_shuffles = [
        plan
        for plan in full_row_shuffles
        if re.search(r"FileScan .*platform#.*/again/", plan)
    ]
    assert batch_shuffles
    assert all(
        re.search("BroadcastHashJoin .*LeftSemi", plan) for plan in batch_shuffles
    )
    assert (
        warehouse.int_impressions.read().count(),
        warehouse.fact_impression.read().count(),
    ) == (24, 23)
    assert collect_sorted_rows(
        warehouse.rejected_impressions.read(), "impression_id"
    ) == [("held",)]


def test_derived_read_columns_are_written_but_not_shuffled(
    warehouse, written_plans, tmp_path
):
    load_batch(warehouse, tmp_path, [read("i1")])
    shuffle_columns = [
        str(exchange.output())
        for _, plan in written_plans
        for exchange in find_shuffle_exchanges(plan)
    ]
    assert any("platform#" in columns for columns in shuffle_columns)
    assert not any(
        "hour_of_day#" in columns or "device_class#" in columns
        for columns in shuffle_columns
    )
    for table in (warehouse.int_impressions, warehouse.fact_impression):
        assert collect_sorted_rows(
            table.read(), "hour_of_day", "device_class", "read_duration_min"
        ) == [(8, "mobile", 1)]


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_tables_use_zstd_compression_unless_overridden(spark, chosen, codec):
    table = Warehouse.scratch(spark).stg_impressions
    with settings(spark, chosen):
        table.overwrite(make_df(spark, IMPRESSIONS_SCHEMA, [read("i1")]).coalesce(1))
    (file,) = table.read().inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec


def test_large_batch_is_deduplicated_against_small_table_with_broadcast_join(
    warehouse, written_plans, tmp_path
):
    load_batch(
        warehouse,
        tmp_path / "first",
        [read("i0"), read("i1", reader_id="r2"), read("stays", reader_id="r2")],
    )
    written_plans.clear()
    reads = [read(f"i{i}") for i in range(50)]
    assert load_batch(warehouse, tmp_path / "large", reads) == FactLoadResult(
        added=48, rejected=1
    )
    exchanges = [
        exchange
        for _, plan in written_plans
        for exchange in find_shuffle_exchanges(plan)
    ]
    id_shuffles = [
        str(exchange) for exchange in exchanges if exchange.output().size() == 1
    ]
    assert all("BroadcastHashJoin" in plan for plan in id_shuffles if "/large/" in plan)
    assert (
        warehouse.int_impressions.read().count(),
        warehouse.fact_impression.read().count(),
    ) == (51, 49)
    quarantined_rows = collect_sorted_rows(
        warehouse.rejected_impressions.read(), "impression_id", "reader_id"
    )
    assert quarantined_rows == [("i1", "r2"), ("stays", "r2")]


@pytest.mark.parametrize(("facts", "rejected"), [(3, 2), (3, 0), (0, 2), (0, 0)])
def test_fact_and_quarantine_writes_scan_only_their_own_rows(
    warehouse, monkeypatch, facts, rejected
):
    scanned_row_counts = {}

    def write_spy(table, df, path):
        scanned_row_counts[table.path] = count_scanned_rows(df)
        return original_write(table, df, path)

    original_write = Table._write_files
    monkeypatch.setattr(Table, "_write_files", write_spy)
    reads = [read(None), read("twice"), read("twice")][:facts]
    reads += [read("no reader", reader_id=None), read("no article", article_id="a2")][
        :rejected
    ]
    batch_df = make_df(warehouse.spark, IMPRESSIONS_SCHEMA, reads).coalesce(1)
    assert append_facts(warehouse, batch_df, CURRENT_SNAPSHOT_AT) == FactLoadResult(
        facts, rejected
    )
    for table, expected_count in (
        (warehouse.fact_impression, facts),
        (warehouse.rejected_impressions, rejected),
    ):
        assert scanned_row_counts[table.path] == table.read().count() == expected_count


def test_single_batch_lookup_finds_existing_facts_and_quarantined_reads(
    warehouse, written_plans, tmp_path
):
    load_batch(
        warehouse,
        tmp_path / "first",
        [read("fact"), read("held", reader_id="r2"), read(None, reader_id=None)],
    )
    reads = [
        read(impression_id) for impression_id in ("fact", "fact", "held", "new", None)
    ]
    batch_source = FileSource(
        warehouse.spark, write_tables(tmp_path / "again", article_impressions=reads)
    )
    written_plans.clear()
    assert append_facts(
        warehouse, batch_source.read("article_impressions"), CURRENT_SNAPSHOT_AT
    ) == FactLoadResult(added=2, rejected=1)
    assert sum("/again/" in str(plan) for _, plan in written_plans) == 2
    assert collect_sorted_rows(warehouse.fact_impression.read(), "impression_id") == [
        ("fact",),
        ("new",),
        (None,),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.rejected_impressions.read(), "impression_id", "reader_id"
    )
    assert quarantined_rows == [("held", "r2"), (None, None)]
