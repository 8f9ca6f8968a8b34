"""Tests for feed parsing, the quality gate and ingestion. All responses are synthetic, some deliberately malformed."""

import pytest

from broadsheet.feed import quality
from broadsheet.feed.pages import (
    distinct_pages,
    explode_page_entries,
    get_scanned_stories,
    compute_run_extents,
    extract_saved_stories,
)
from broadsheet.feed.stories import deduplicate_entries, flatten, extract_new_stories
from broadsheet.plans.cycle import run_cycle
from broadsheet.plans.feed_ingest import FeedIngestResult, run_feed_ingest
from broadsheet.sources.base import Source
from broadsheet.sources.files import EditableSource, FileSource
from broadsheet.sources.schemas import ARTICLES_SCHEMA, FEED_PAGES_SCHEMA
from broadsheet.warehouse.layout import FEED_JOB, Warehouse
from tests.builders import (
    article,
    parse_utc,
    make_df,
    page,
    get_physical_plan,
    make_feed_response,
    collect_sorted_rows,
    story,
    write_tables,
)
from tests.failures import SimulatedWriteError, failing_write

SINCE = parse_utc("2024-01-21")
BEFORE_CUTOFF = "2024-01-20T23:59:59Z"


def test_run_ends_at_empty_page_missing_cursor_or_page_limit(spark):
    pages = [
        *[
            page("empty", 1, story("a")),
            page("empty", 2, body=make_feed_response()),
            page("empty", 3, story("b")),
        ],
        *[
            page("no cursor", 1, story("a"), story("")),
            page("no cursor", 2, story("b")),
        ],
        *[page("blank cursor", 1, story(" ")), page("blank cursor", 2, story("b"))],
        *[page("long", page_no, story(str(page_no))) for page_no in (9, 2, 2, 5, 7)],
    ]
    entries = explode_page_entries(
        distinct_pages(make_df(spark, FEED_PAGES_SCHEMA, pages))
    )
    runs = compute_run_extents(entries, max_pages=3)
    expected_extents = [
        ("blank cursor", 2, 2, 0),
        ("empty", 3, 2, 0),
        ("long", 4, 7, 1),
        ("no cursor", 2, 1, 0),
    ]
    assert (
        collect_sorted_rows(runs, "run_id", "pages", "last_page", "pages_cut")
        == expected_extents
    )
    assert collect_sorted_rows(
        flatten(get_scanned_stories(entries, runs)), "run_id", "id"
    ) == [
        *[("blank cursor", "b"), ("blank cursor", None), ("empty", "a")],
        *[
            ("long", "2"),
            ("long", "5"),
            ("long", "7"),
            ("no cursor", "a"),
            ("no cursor", None),
        ],
    ]


def test_deduplicates_pages_and_parses_body_once(spark, samples):
    pages = [
        page("run", 1, story(None), story("a"), story("a")),
        page("run", 2, body="cut off {"),
    ] * 2
    entries = deduplicate_entries(make_df(spark, FEED_PAGES_SCHEMA, pages)).select(
        "page_no", "pos", "id", "ends_run"
    )
    assert entries.orderBy("page_no", "pos").collect() == [
        (1, None, None, False),
        (1, 0, None, False),
        (1, 1, "a", False),
        (2, None, None, True),
    ]
    plan = get_physical_plan(
        deduplicate_entries(
            FileSource(spark, str(samples / "sf0.001")).read("feed_pages")
        )
    )
    assert plan.count("regexp_replace(body") == 1


def test_malformed_edge_or_field_does_not_affect_valid_data(spark):
    malformed_story = story(
        "b", author=[{"id": 1}], isPrivate={"x": True}, statistic="many", source="web"
    )
    body = make_feed_response(
        7,
        {"story": {}},
        {"story": {"kind": "ad"}},
        None,
        {"story": "text"},
        {"story": malformed_story},
    )
    stories = flatten(
        extract_saved_stories(
            make_df(spark, FEED_PAGES_SCHEMA, [page("run", 1, body=body)])
        )
    )
    assert collect_sorted_rows(
        stories, "pos", "id", "author_id", "is_private", "like_count", "source"
    ) == [
        (2, None, None, False, 0, None),
        (5, "b", None, False, 0, "web"),
    ]


def test_body_must_be_single_json_object_to_yield_stories(spark):
    valid_body = make_feed_response({"story": story("a")})
    bodies = [
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
        f" {valid_body}\n",
    ]
    pages = make_df(
        spark,
        FEED_PAGES_SCHEMA,
        [page("run", page_no, body=body) for page_no, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(extract_saved_stories(pages), "page_no") == [
        (len(bodies) - 1,)
    ]


def test_json_numeric_literals_are_preserved_verbatim(spark):
    body = make_feed_response(
        {"story": {"id": "ID", "slug": "SLUG", "title": 'say "a": 1.50,'}}
    )
    pages = [page("run", 1, body=body.replace('"ID"', "1.50").replace('"SLUG"', "1e3"))]
    stories = flatten(extract_saved_stories(make_df(spark, FEED_PAGES_SCHEMA, pages)))
    assert collect_sorted_rows(stories, "id", "slug", "title") == [
        ("1.50", "1e3", 'say "a": 1.50,')
    ]


def test_run_ends_at_first_non_duplicate_story_older_than_cutoff(spark):
    stories = [
        story("new"),
        story("undated", None),
        story("new", BEFORE_CUTOFF),
        story("equal", "2024-01-21"),
        story("old", BEFORE_CUTOFF),
    ]
    pages = make_df(
        spark,
        FEED_PAGES_SCHEMA,
        [page("run", 1, *stories), page("run", 2, story("newer"))],
    )
    assert collect_sorted_rows(extract_new_stories(pages, SINCE), "id") == [
        ("equal",),
        ("new",),
        ("undated",),
    ]
    assert extract_new_stories(pages, None).count() == 5


def test_quality_gate_allows_20_percent_failure_rate_and_empty_runs(spark):
    def make_page(failures: int) -> dict:
        return page(
            f"{failures} of 5",
            1,
            *[story(str(n), title=None if n < failures else "Title") for n in range(5)],
        )

    pages = make_df(
        spark, FEED_PAGES_SCHEMA, [make_page(1), make_page(2), page("empty", 1)]
    )
    summary = quality.summarize_runs(
        quality.apply_quality_gate(extract_new_stories(pages, SINCE)),
        compute_run_extents(deduplicate_entries(pages)),
    )
    assert collect_sorted_rows(
        summary, "run_id", "failure_rate", "aborted", "loaded"
    ) == [
        ("1 of 5", 0.2, False, 4),
        ("2 of 5", 0.4, True, 0),
        ("empty", 0.0, False, 0),
    ]
    assert collect_sorted_rows(
        summary.where("total = 0"), "run_at", "last_scraped_at"
    ) == [(parse_utc("2024-01-23"), None)]


def test_quality_report_upsert_overwrites_flags_for_existing_key(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for feed_page in (
        page("first", 1, story("a", title=None), story("b", title=None)),
        page("second", 1, story("a")),
    ):
        quality.merge_quality_report(
            warehouse,
            quality.apply_quality_gate(
                extract_new_stories(
                    make_df(spark, FEED_PAGES_SCHEMA, [feed_page]), SINCE
                )
            ),
        )
    assert collect_sorted_rows(warehouse.dq_report.read(), "article_id", "dq_ok") == [
        ("a", True),
        ("b", False),
    ]


def test_ingest_reports_aborted_run_loads_valid_runs_and_is_idempotent(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    base_source = FileSource(
        spark,
        write_tables(tmp_path / "source", articles=[article("known", author_id="au9")]),
    )
    source = EditableSource(base_source, str(tmp_path / "edits"))
    good_page = page(
        "good",
        1,
        story("known", title="Edited"),
        story(None),
        story("fresh"),
        scraped_at="2024-01-23",
    )
    bad_page = page(
        "bad", 1, story("spoilt", title=" "), story("innocent"), scraped_at="2024-01-24"
    )
    pages = make_df(spark, FEED_PAGES_SCHEMA, [good_page, bad_page, good_page])

    with failing_write(warehouse_dir, "control/watermarks/feed_ingest"), pytest.raises(
        SimulatedWriteError
    ):
        run_feed_ingest(pages, source, warehouse_dir)
    assert run_feed_ingest(pages, source, warehouse_dir) == FeedIngestResult(
        0, 0, 0, 0, 0, 0
    )

    assert collect_sorted_rows(
        source.read("articles"), "id", "title", "author_id", "updated_at"
    ) == [
        ("fresh", "Title", "au1", None),
        ("known", "Edited", "au9", parse_utc("2024-01-23")),
    ]
    assert collect_sorted_rows(
        source.read("authors"), "author_id", "follower_count", "joined_at"
    ) == [("au1", 0, parse_utc("2024-01-23"))]
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted_rows(
        warehouse.watermarks[FEED_JOB].read(), "last_updated_at"
    ) == [(parse_utc("2024-01-23"),)]
    assert collect_sorted_rows(
        warehouse.feed_runs.read(),
        "run_id",
        "total",
        "failed",
        "without_id",
        "loaded",
        "aborted",
    ) == [
        ("bad", 2, 1, 0, 0, True),
        ("good", 3, 0, 1, 2, False),
    ]
    assert collect_sorted_rows(
        warehouse.mart_dq_daily.read(), "total_scraped", "total_failed"
    ) == [(2, 0), (2, 1)]
    expected_rejections = [
        ("innocent", "run_aborted"),
        ("spoilt", "missing_title"),
        (None, "missing_id"),
    ]
    assert (
        collect_sorted_rows(warehouse.rejected_stories.read(), "id", "reason")
        == expected_rejections
    )


def test_ingesting_run_in_two_batches_matches_single_batch(spark, tmp_path):
    """One run's first page fails the quality gate on its own; the other's advances the watermark past its second page."""
    first_batch = [
        page("mended", 1, story("a", title=None), story("b")),
        page("sound", 1, story("x"), story("y")),
    ]
    second_batch = [
        page("mended", 2, *map(story, "cde")),
        page("sound", 2, story("y", title="Repeat"), story("z")),
    ]
    base_source = FileSource(
        spark, write_tables(tmp_path / "source", articles=[article("y")])
    )

    def ingest_and_collect(scenario: str, *batches) -> dict:
        source = EditableSource(base_source, str(tmp_path / scenario / "edits"))
        warehouse_dir = str(tmp_path / scenario / "warehouse")
        for pages in batches:
            run_feed_ingest(
                make_df(spark, FEED_PAGES_SCHEMA, pages), source, warehouse_dir
            )
        warehouse_tables = {
            name: table.read()
            for name, table in Warehouse(spark, warehouse_dir).tables.items()
            if table.has_rows()
        }
        source_tables = {name: source.read(name) for name in ("articles", "authors")}
        return {
            name: collect_sorted_rows(df)
            for name, df in (warehouse_tables | source_tables).items()
        }

    two_batch_tables = ingest_and_collect("two", first_batch, second_batch)
    assert [row[0] for row in two_batch_tables["articles"]] == list("bcdexyz")
    assert two_batch_tables == ingest_and_collect("one", first_batch + second_batch)


def test_pages_over_limit_are_counted_and_load_on_rerun_without_limit(spark, tmp_path):
    source = EditableSource(
        FileSource(spark, write_tables(tmp_path / "source")), str(tmp_path / "edits")
    )
    pages = make_df(
        spark,
        FEED_PAGES_SCHEMA,
        [page("long", page_no, story(f"s{page_no}")) for page_no in range(1, 61)],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    for options, loaded_count in [({}, 50), ({"max_pages": None, "again": True}, 60)]:
        assert run_feed_ingest(
            pages, source, warehouse_dir, **options
        ) == FeedIngestResult(loaded_count, loaded_count, 0, 0, 0, 60 - loaded_count)
        assert collect_sorted_rows(
            Warehouse(spark, warehouse_dir).feed_runs.read(), "pages", "pages_cut"
        ) == [(60, 60 - loaded_count)]
        assert source.read("articles").count() == loaded_count


def test_downstream_cycle_jobs_read_source_tables_written_by_ingest(
    spark, tmp_path, monkeypatch
):
    base_source = FileSource(
        spark, write_tables(tmp_path / "source", articles=[article("known")])
    )
    source = EditableSource(base_source, str(tmp_path / "edits"))
    scanned_files = {}

    def record_input_files(job_source: Source, warehouse_dir: str, as_of):
        for table in ("articles", "authors"):
            scanned_files.setdefault(table, set()).update(
                job_source.read(table).inputFiles()
            )

    for job in ("run_increment", "run_delete_sync"):
        monkeypatch.setattr(f"broadsheet.plans.cycle.{job}", record_input_files)
    pages = make_df(
        spark, FEED_PAGES_SCHEMA, [page("run", 1, story("known"), story("fresh"))]
    )
    run_cycle(pages, source, str(tmp_path / "warehouse"), parse_utc("2024-01-31"))
    assert scanned_files == {
        table: set(source.merged(table).inputFiles())
        for table in ("articles", "authors")
    }


def test_materialized_copy_preserves_edge_case_rows_and_requires_successful_put_in_same_run(
    spark, tmp_path
):
    existing_articles = [
        article("twice"),
        article("twice"),
        article(None),
        article("edited", content=None),
    ]
    base_source = FileSource(
        spark, write_tables(tmp_path / "source", articles=existing_articles)
    )
    edits_dir = str(tmp_path / "edits")
    source = EditableSource(base_source, edits_dir)
    source.put(
        "articles",
        make_df(
            spark,
            ARTICLES_SCHEMA,
            [article("edited", title="New"), article("twice"), article(None)],
        ),
    )
    assert collect_sorted_rows(
        source.as_written().read("articles")
    ) == collect_sorted_rows(source.read("articles"))
    assert (
        source.as_written().read("readers").inputFiles()
        == base_source.read("readers").inputFiles()
    )

    overlay_files = set(source.read("articles").inputFiles())
    assert (
        set(
            EditableSource(base_source, edits_dir)
            .as_written()
            .read("articles")
            .inputFiles()
        )
        == overlay_files
    )
    with failing_write(edits_dir, "articles"), pytest.raises(SimulatedWriteError):
        source.put("articles", make_df(spark, ARTICLES_SCHEMA, [article("later")]))
    assert ("later",) in collect_sorted_rows(source.as_written().read("articles"), "id")
