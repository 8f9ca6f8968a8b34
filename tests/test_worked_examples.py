"""Test each audit and exact report on small synthetic datasets against hand-computed schemas and results."""

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.types import StructType

from broadsheet.catalog import discover_queries
from tests.builders import (
    article,
    parse_utc,
    page,
    read,
    collect_sorted_rows,
    write_tables,
)

JAN_3 = date(2024, 1, 3)
JAN_4 = date(2024, 1, 4)
FEB_1 = date(2024, 2, 1)
NO_CLOCK = date(1970, 1, 1)

AUTHORS = [
    {"author_id": "au1", "follower_count": 9_999},
    {"author_id": "au2", "follower_count": 10_000},
]
READERS = [
    {"reader_id": "r1", "reader_age": 17, "membership_type": "free"},
    {"reader_id": "r2", "reader_age": 18, "membership_type": None},
]
# Produces five impression fact rows. The last three reads have no matching reader, author or article author.
STAR_SOURCE_TABLES = {
    "authors": [*AUTHORS, {"author_id": "idle"}],
    "readers": READERS,
    "articles": [
        article("a1"),
        article("a2", title="Gone", category=None, deleted_at=parse_utc("2024-01-05")),
        article("a3", author_id="AU1"),
    ],
    "article_impressions": [
        read("i1"),
        read(
            "i2", read_duration_sec=-20, is_completed=None, device_type="Mobile tablet"
        ),
        read(
            "i3",
            "2024-01-03T17:00",
            reader_id="r2",
            author_id="au2",
            read_duration_sec=None,
            device_type="",
        ),
        read(
            "i4",
            "2024-01-02T23:59",
            read_date=JAN_3,
            article_id="a2",
            is_completed=False,
            device_type="tv",
        ),
        read("i5", "1970-01-01", read_duration_sec=0, device_type="TABLET"),
        read("i6", reader_id=None),
        read("i7", author_id="nobody"),
        read("i8", "2024-01-04", article_id="a3"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables, checks its schema and returns sorted rows."""

    def run_query(query_name: str, expected_schema: str, **tables) -> list[tuple]:
        df = discover_queries()[query_name](spark, write_tables(tmp_path, **tables))
        assert df.dtypes == [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(expected_schema)
        ]
        return collect_sorted_rows(df)

    return run_query


def make_reads_from_paths(*paths: str) -> list[dict]:
    """Build reads exactly 30 minutes apart, with one reader per navigation path and one article ID per character."""
    return [
        read(
            f"{reader_index}-{step:03}",
            reader_id=f"r{reader_index}",
            article_id=article_id,
        )
        | {"read_at": parse_utc("2024-01-03") + step * timedelta(minutes=30)}
        for reader_index, path in enumerate(paths)
        for step, article_id in enumerate(path)
    ]


def test_table_row_counts(run):
    assert run(
        "table_row_counts", "table_name string, row_count bigint", **STAR_SOURCE_TABLES
    ) == [
        ("dim_article", 2),
        ("dim_author", 3),
        ("fact_article_activity", 2),
        ("fact_article_impression", 5),
    ]


def test_articles_per_year(run):
    created_times = [
        "2015-12-31T16:59",
        "2015-12-31T17:00",
        "2023-12-31T16:59",
        "2023-12-31T17:00",
        "2035-12-31T17:00",
    ]
    articles = [
        article(time, created_at=parse_utc(time), published_at=None)
        for time in created_times
    ]
    articles += [*STAR_SOURCE_TABLES["articles"], article("undated", created_at=None)]
    actual = run(
        "articles_per_year",
        "year int, articles bigint",
        authors=AUTHORS,
        articles=articles,
    )
    assert actual == [(2016, 1), (2023, 1), (2024, 2)]


def test_top_authors(run):
    articles = [
        article(str(i), author_id=author_id)
        for i, author_id in enumerate("zzabcdefghiZ???")
    ]
    articles.append(
        article("deleted", author_id="i", deleted_at=parse_utc("2024-01-05"))
    )
    authors = [{"author_id": author_id} for author_id in "abcdefghizZ"]
    actual = run(
        "top_authors",
        "author_id string, total bigint, place int",
        authors=authors,
        articles=articles,
    )
    assert actual == [
        ("Z", 1, 2),
        *[(author_id, 1, rank) for rank, author_id in enumerate("abcdefgh", 3)],
        ("z", 2, 1),
    ]


def test_author_scorecard(run):
    schema = """author_id string, follower_tier string, live_articles bigint, deleted_articles bigint,
        total_reads bigint, unique_readers bigint, completion_rate double"""
    assert run("author_scorecard", schema, **STAR_SOURCE_TABLES) == [
        ("au1", "nano", 1, 1, 4, 1, 0.5),
        ("au2", "micro", 0, 0, 1, 1, 1.0),
        ("idle", "nano", 0, 0, 0, 0, None),
    ]


def test_publishing_lag_by_month(run):
    published_at = parse_utc("2024-01-31T16:59")
    created_times = [
        published_at - timedelta(hours=hours) for hours in (-1, 23, 24, 240)
    ]
    articles = [
        article(str(time), published_at=published_at, created_at=time)
        for time in created_times
    ]
    articles += [
        article(
            "next month",
            published_at=parse_utc("2024-01-31T17:00"),
            created_at=None,
            category=None,
        )
    ]
    articles += [
        article("draft", published_at=None),
        *STAR_SOURCE_TABLES["articles"][1:],
    ]
    schema = """published_month date, category string, articles bigint, backdated_articles bigint,
        avg_days_to_publish double, median_days_to_publish double"""
    assert run(
        "publishing_lag_by_month", schema, authors=AUTHORS, articles=articles
    ) == [(date(2024, 1, 1), "news", 4, 1, 2.5, 0.5), (FEB_1, None, 1, 0, None, None)]


def test_daily_category_reads(run):
    schema = "read_date date, category string, total_reads bigint, unique_articles bigint, unique_readers bigint"
    assert run("daily_category_reads", schema, **STAR_SOURCE_TABLES) == [
        (JAN_3, "news", 3, 1, 2),
        (JAN_3, None, 1, 1, 1),
    ]


def test_readership_rollup(run):
    schema = """all_months boolean, all_categories boolean, all_memberships boolean, read_month date, category string,
        membership_type string, total_reads bigint, completed_reads bigint, unique_readers bigint"""
    reads = [
        read("i1", "2024-01-31", article_id="a2"),
        read("i2", "2024-02-01", article_id="a2", is_completed=None),
    ]
    months = [
        (False, date(2024, 1, 1), (1, 1, 1)),
        (False, FEB_1, (1, 0, 1)),
        (True, None, (2, 1, 1)),
    ]
    assert set(
        run(
            "readership_rollup",
            schema,
            **STAR_SOURCE_TABLES | {"article_impressions": reads},
        )
    ) == {
        (
            all_months,
            all_categories,
            membership is None,
            month,
            None,
            membership,
            *counts,
        )
        for (all_months, month, counts), all_categories, membership in product(
            months, [False, True], ["free", None]
        )
    }


def test_top_articles_daily(run):
    articles = [article(article_id) for article_id in "abcdefghijk"]
    reads = [
        read(str(i), article_id=article_id)
        for i, article_id in enumerate("kkabcdefghij")
    ]
    reads.append(read("x", "1970-01-01", article_id="j"))
    schema = "read_date date, place int, article_id string, title string, total_reads bigint, unique_readers bigint"
    assert run(
        "top_articles_daily",
        schema,
        **STAR_SOURCE_TABLES | {"articles": articles, "article_impressions": reads},
    ) == [
        (NO_CLOCK, 1, "j", "Title", 1, 1),
        (JAN_3, 1, "k", "Title", 2, 1),
        *[
            (JAN_3, rank, article_id, "Title", 1, 1)
            for rank, article_id in enumerate("abcdefghi", 2)
        ],
    ]


def test_reads_by_weekday_hour(run):
    schema = """day_of_week int, hour_of_day int, device_class string, total_reads bigint, completed_reads bigint,
        avg_read_duration_sec double"""
    assert run("reads_by_weekday_hour", schema, **STAR_SOURCE_TABLES) == [
        (2, 23, "desktop", 1, 0, 60.0),
        (3, 8, "mobile", 2, 1, 20.0),
        (3, 17, "unknown", 1, 1, None),
        (4, 0, "tablet", 1, 1, 0.0),
    ]


def test_audience_by_age_group(run):
    schema = """age_group string, membership_type string, category string, total_reads bigint, unique_readers bigint,
        completion_rate double, category_share double"""
    assert run("audience_by_age_group", schema, **STAR_SOURCE_TABLES) == [
        ("18-24", None, "news", 1, 1, 1.0, 1.0),
        ("<18", "free", "news", 3, 1, 2 / 3, 0.75),
        ("<18", "free", None, 1, 1, 0.0, 0.25),
    ]


def test_reads_by_article_age(run):
    times = [
        "2024-01-01T23:59:59",
        "2024-01-02",
        "2024-01-02T23:59:59",
        "2024-01-03",
        "2024-01-12",
    ]
    reads = [read(time, time, reader_id=None) for time in times] + [
        read("of a draft", article_id="draft")
    ]
    tables = {
        "articles": [article("a1"), article("draft", published_at=None)],
        "article_impressions": reads,
    }
    schema = (
        "category string, age_days int, total_reads bigint, cumulative_share double"
    )
    actual = run("reads_by_article_age", schema, **tables)
    assert actual == [("news", 0, 2, 0.5), ("news", 1, 1, 0.75), ("news", 10, 1, 1.0)]


def test_rolling_active_readers(run):
    reader_days = [
        ("a", 1),
        ("a", 1),
        ("b", 7),
        ("c", 8),
        ("d", 28),
        ("d", 29),
        (None, 30),
    ]
    reads = [
        read(str(i), f"2024-01-{day:02}", reader_id=reader)
        for i, (reader, day) in enumerate(reader_days)
    ]
    schema = "read_date date, readers_1d bigint, readers_7d bigint, readers_28d bigint"
    actual = [
        (day.day, *counts)
        for day, *counts in run(
            "rolling_active_readers", schema, article_impressions=reads
        )
    ]
    assert actual == [
        (1, 1, 1, 1),
        (7, 1, 2, 2),
        (8, 1, 2, 3),
        (28, 1, 1, 4),
        (29, 1, 1, 3),
    ]


def test_reader_retention_cohorts(run):
    reader_days = [
        ("a", "2024-01-01"),
        ("b", "2024-01-07"),
        ("c", "2024-01-08"),
        ("a", "2024-01-15"),
        ("c", "2015-12-31"),
    ]
    reads = [
        read(str(i), day, reader_id=reader)
        for i, (reader, day) in enumerate([*reader_days, (None, "2024-01-01")])
    ]
    schema = "cohort_week date, weeks_later int, active_readers bigint, cohort_size bigint, retention double"
    assert run("reader_retention_cohorts", schema, article_impressions=reads) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 2, 0.5),
        (date(2024, 1, 8), 0, 1, 1, 1.0),
    ]


def test_reading_sessions(run):
    start = "2024-01-03T08:00"
    at_timeout = "2024-01-03T08:30"
    past_timeout = "2024-01-03T09:00:00.000001"
    reads = [
        read("i1", start),
        read("i2", start, read_duration_sec=-10, is_completed=None),
        read("i3", at_timeout, article_id=None),
        read("i4", past_timeout, read_duration_sec=None),
        read("i5", start, reader_id=None),
    ]
    schema = """reader_id string, session_start timestamp, session_end timestamp, total_reads bigint,
        unique_articles bigint, completed_reads bigint, total_duration_sec bigint"""
    assert run("reading_sessions", schema, article_impressions=reads) == [
        ("r1", parse_utc(start), parse_utc(at_timeout), 3, 1, 2, 110),
        ("r1", parse_utc(past_timeout), parse_utc(past_timeout), 1, 1, 1, 0),
    ]


def test_read_next_articles(run):
    reads_past_timeout = [
        read("s1", "2024-01-03T08:00:00", reader_id="s", article_id="a"),
        read("s2", "2024-01-03T08:30:01", reader_id="s", article_id="b"),
    ]
    reads = (
        make_reads_from_paths("aag", "ag", "ag", "af", "ae", "ad", "ac", "ab")
        + reads_past_timeout
    )
    schema = "article_id string, place int, next_article_id string, moves bigint, move_share double"
    assert run("read_next_articles", schema, article_impressions=reads) == [
        ("a", 1, "g", 3, 0.375),
        *[
            ("a", rank, article_id, 1, 0.125)
            for rank, article_id in enumerate("bcde", 2)
        ],
    ]


def test_article_navigation_rank(run):
    """With a single edge a -> b, each PageRank iteration updates a's score to 0.5 - 0.425 * score."""
    fixed_point = 0.5 / 1.425
    expected_score = fixed_point + (0.5 - fixed_point) * 0.425**10
    actual = run(
        "article_navigation_rank",
        "article_id string, score double",
        article_impressions=make_reads_from_paths("ab", "c"),
    )
    assert dict(actual) == pytest.approx(
        {"a": expected_score, "b": 1 - expected_score}, rel=1e-12
    )


def test_story_thread_clusters(run):
    """Edge c-d (2 of c's 40 transitions) just meets the share threshold; y-z (2 of y's 41) falls below it."""
    reads = make_reads_from_paths("bc" * 19 + "b", "cdc", "xy" * 20, "yzy", "mn")
    schema = "article_id string, thread_id string, thread_size bigint"
    actual = run("story_thread_clusters", schema, article_impressions=reads)
    assert actual == [
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("x", "x", 2),
        ("y", "x", 2),
    ]


def test_article_version_history(run):
    change_log = [
        article("a1", "2024-01-05", row_id=1),
        article("a1", "2024-01-01", row_id=2),
        article("a1", "2024-01-02", row_id=3, content="only the text"),
        article("a1", "2024-01-03", row_id=4, title="Overtaken"),
        article("a1", "2024-01-03", row_id=5, category=None),
        article("a1", row_id=6, title="Undated") | {"updated_at": None},
    ]
    schema = """id string, version_no int, title string, category string, author_id string, is_deleted boolean,
        valid_from timestamp, valid_to timestamp"""
    assert run("article_version_history", schema, raw_articles=change_log) == [
        (
            "a1",
            1,
            "Title",
            "news",
            "au1",
            False,
            parse_utc("2024-01-01"),
            parse_utc("2024-01-03"),
        ),
        (
            "a1",
            2,
            "Title",
            None,
            "au1",
            False,
            parse_utc("2024-01-03"),
            parse_utc("2024-01-05"),
        ),
        ("a1", 3, "Title", "news", "au1", False, parse_utc("2024-01-05"), None),
    ]


def test_reads_by_category_at_read_time(run):
    versions = [("08:00", "old"), ("08:00", "news"), ("09:00", None)]
    change_log = [
        article("a1", f"2024-01-03T{time}", row_id=i, category=category)
        for i, (time, category) in enumerate(versions)
    ]
    reads = [
        read(time, f"2024-01-03T{time}")
        for time in ("07:59", "08:00", "08:59", "09:00")
    ]
    reads.append(read("x", article_id=None))
    schema = "read_date date, has_version boolean, category string, total_reads bigint, unique_articles bigint"
    assert run(
        "reads_by_category_at_read_time",
        schema,
        raw_articles=change_log,
        article_impressions=reads,
    ) == [
        (JAN_3, False, None, 2, 1),
        (JAN_3, True, "news", 2, 1),
        (JAN_3, True, None, 1, 1),
    ]


def test_key_audit(run):
    tables = {
        "articles": [article("a1", title="")],
        "raw_articles": [
            article("a1"),
            article("a1"),
            article("a1", title=None),
            article("A1"),
        ],
        "raw_impressions": [read("i1", read_date=None)],
        "feed_pages": [
            page("run", 1),
            page("run", 2),
            page("run", 2),
            page("other", 1),
        ],
    }
    schema = """table_name string, total_rows bigint, duplicate_keys bigint, surplus_rows bigint, null_rows bigint,
        passed boolean"""
    assert run("key_audit", schema, **tables) == [
        ("article_impressions", 0, 0, 0, 0, True),
        ("articles", 1, 0, 0, 0, True),
        ("authors", 0, 0, 0, 0, True),
        ("feed_pages", 4, 1, 1, 0, False),
        ("raw_articles", 4, 1, 2, 1, False),
        ("raw_impressions", 1, 0, 0, 1, False),
        ("readers", 0, 0, 0, 0, True),
    ]


def test_foreign_key_audit(run):
    boundary_article = article(
        "edges",
        created_at=parse_utc("2015-12-31T17:00"),
        published_at=parse_utc("2035-12-31T17:00"),
        author_id=None,
    )
    schema = "child_table string, child_column string, missing_key string, orphan_rows bigint"
    assert run(
        "foreign_key_audit",
        schema,
        **STAR_SOURCE_TABLES
        | {"articles": [*STAR_SOURCE_TABLES["articles"][1:], boundary_article]},
    ) == [
        ("article_impressions", "article_id", "a1", 6),
        ("article_impressions", "author_id", "nobody", 1),
        ("article_impressions", "read_date", "19700101", 1),
        ("articles", "author_id", "AU1", 1),
        ("articles", "published_at", "20360101", 1),
    ]


def test_star_schema_audit(run):
    tables = {
        "gold_dim_person": [
            (1, "author", "x"),
            (1, "author", "X"),
            (2, "reader", None),
            (3, "editor", "x"),
        ],
        "gold_dim_article": [
            (2**40, "a", 1, 20160101, 20351231),
            (5, "a", 2, None, 20230229),
        ],
        "gold_fact_activity": [
            (1, 7, 1, 20240229, 0, 20360101),
            (2, 7, None, None, None, None),
            (3, None),
        ],
        "gold_fact_impression": [("i", 2**40, 2, 1, 20240101), ("i", 5, 1, 3, 2**50)],
    }
    schema = "table_name string, column_name string, problem string, key_value string, row_count bigint"
    assert [
        (table[5:], *rest)
        for table, *rest in run("star_schema_audit", schema, **tables)
    ] == [
        ("dim_article", "article_id", "duplicate", "a", 2),
        ("dim_article", "author_key", "orphan", "2", 1),
        ("dim_article", "created_date_key", "orphan", "20230229", 1),
        ("dim_author", "author_key", "duplicate", "1", 2),
        ("dim_reader", "reader_id", "missing", None, 1),
        ("fact_activity", "article_key", "duplicate", "7", 2),
        ("fact_activity", "article_key", "missing", None, 1),
        ("fact_activity", "article_key", "orphan", "7", 2),
        ("fact_activity", "created_date_key", "orphan", "0", 1),
        ("fact_activity", "updated_date_key", "orphan", "20360101", 1),
        ("fact_impression", "author_key", "orphan", "3", 1),
        ("fact_impression", "impression_id", "duplicate", "i", 2),
        ("fact_impression", "read_date_key", "orphan", str(2**50), 1),
        ("fact_impression", "reader_key", "orphan", "1", 1),
    ]


def test_raw_batch_summary(run):
    raw_records = [
        (3, "i1", "b1", "2024-01-01"),
        (1, "i1", "b2", "2024-01-02"),
        (2, "i1", "b2", "2024-01-03"),
    ]
    reads = [
        read(key, row_id=row_id, batch_id=batch_id, extracted_at=parse_utc(time))
        for row_id, key, batch_id, time in raw_records
    ]
    schema = """log_table string, batch_id string, total_rows bigint, distinct_keys bigint, new_rows bigint,
        repeat_rows bigint, last_extracted_at timestamp"""
    assert run(
        "raw_batch_summary",
        schema,
        raw_impressions=reads,
        raw_articles=[article("a1", row_id=1)],
    ) == [
        ("raw_articles", None, 1, 1, 1, 0, None),
        ("raw_impressions", "b1", 1, 1, 0, 1, parse_utc("2024-01-01")),
        ("raw_impressions", "b2", 2, 1, 1, 1, parse_utc("2024-01-03")),
    ]


def test_late_impression_audit(run):
    first_extract, second_extract, third_extract = (
        parse_utc(f"2024-01-03T{hour}:00") for hour in (10, 11, 12)
    )
    reads = [
        read("ahead", "2024-01-03T10:00:00.5", row_id=1, extracted_at=first_extract),
        read(
            "on the watermark",
            "2024-01-03T10:00",
            row_id=2,
            extracted_at=second_extract,
        ),
        read("on time", "2024-01-03T11:00", row_id=3, extracted_at=second_extract),
        read("untimed", row_id=4, extracted_at=second_extract) | {"read_at": None},
        read("ahead", row_id=5, extracted_at=third_extract),
    ]
    schema = """extracted_at timestamp, watermark timestamp, new_reads bigint, missed_reads bigint,
        future_reads bigint, untimed_reads bigint, max_delay_sec bigint"""
    assert run("late_impression_audit", schema, raw_impressions=reads) == [
        (first_extract, None, 1, 0, 1, 0, -1),
        (second_extract, first_extract, 3, 1, 0, 1, 3600),
        (third_extract, second_extract, 0, 0, 0, 0, None),
    ]


def test_article_snapshot_diff(run):
    before = [article("touched"), article("edited"), article("removed")]
    after = [
        article("touched", "2024-01-20"),
        article("edited", "2024-01-15", slug="", title="New", author_id=None),
        article("inserted", "2024-01-31"),
    ]
    schema = "id string, change_type string, changed_columns string, missed boolean"
    assert run(
        "article_snapshot_diff", schema, prior_articles=before, articles=after
    ) == [
        ("edited", "updated", "title,slug,author_id", False),
        ("inserted", "inserted", None, True),
        ("removed", "removed", None, True),
    ]


def test_watermark_backlog(run):
    articles = [
        article(time, time)
        for time in ("2024-01-14T23:59", "2024-01-15", "2024-01-30", "2024-01-31")
    ]
    tables = {
        "articles": [*articles, article("undated") | {"updated_at": None}],
        "etl_watermark": [
            ("hourly_load", "articles", parse_utc("2024-01-15")),
            ("retired", "articles", parse_utc("2020-01-01")),
        ],
    }
    schema = """table_name string, watermark timestamp, waiting_rows bigint, oldest_waiting_at timestamp,
        future_rows bigint, untimed_rows bigint"""
    assert run("watermark_backlog", schema, **tables) == [
        ("article_impressions", parse_utc("2016-01-01"), 0, None, 0, 0),
        ("articles", parse_utc("2024-01-15"), 2, parse_utc("2024-01-15"), 1, 1),
    ]


def test_daily_read_reconciliation(run):
    schema = """read_date date, source_reads bigint, fact_reads bigint, rejected_reads bigint,
        other_author_reads bigint, off_local_date_reads bigint, off_utc_date_reads bigint"""
    assert run("daily_read_reconciliation", schema, **STAR_SOURCE_TABLES) == [
        (NO_CLOCK, 1, 1, 0, 0, 0, 0),
        (JAN_3, 6, 4, 2, 1, 1, 1),
        (JAN_4, 1, 0, 1, 0, 0, 0),
    ]


def test_mart_drift_audit(run):
    prior_tables = {
        f"prior_{table}": STAR_SOURCE_TABLES[table]
        for table in ("authors", "readers", "articles")
    }
    reads = [
        *STAR_SOURCE_TABLES["article_impressions"],
        read("not stored yet", "2024-01-15"),
    ]
    schema = "read_date date, category string, stored_reads bigint, restated_reads bigint, drift bigint"
    recategorised = [article("a1", category=None)]
    actual = run(
        "mart_drift_audit",
        schema,
        **prior_tables,
        articles=recategorised,
        article_impressions=reads,
    )
    assert actual == [(JAN_3, "news", 3, 0, -3), (JAN_3, None, 1, 4, 3)]


def test_delete_log_reconciliation(run):
    earlier = parse_utc("2024-01-16")
    later = parse_utc("2024-01-17")
    tables = {
        "prior_articles": [
            article(article_id) for article_id in ("logged", "silent", "back", "stays")
        ],
        "articles": [article("back"), article("stays")],
        "article_deleted": [
            ("logged", earlier),
            ("logged", later),
            ("back", earlier),
            ("stranger", later),
        ],
    }
    schema = "id string, status string, log_entries bigint, last_deleted_at timestamp"
    assert run("delete_log_reconciliation", schema, **tables) == [
        ("back", "reinserted", 1, earlier),
        ("logged", "confirmed", 2, later),
        ("silent", "unlogged", 0, None),
        ("stranger", "never_seen", 1, later),
    ]
