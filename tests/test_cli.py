"""Tests for the CLI and for reports run against a persisted warehouse."""

import pyarrow.parquet as pq
import pytest

from broadsheet.audits import sql as audit_sql
from broadsheet.catalog import WAREHOUSE_REPORTS
from broadsheet.cli import build_parser, main
from broadsheet.reports import sql as report_sql
from broadsheet.warehouse import sql as warehouse_sql
from broadsheet.warehouse import views
from broadsheet.warehouse.layout import Warehouse
from tests.builders import (
    article,
    parse_utc,
    page,
    collect_sorted_rows,
    story,
    write_tables,
)
from tests.comparison import assert_matches_sql

REPORT_SQL = {
    name: getattr(module, name.upper())
    for name in WAREHOUSE_REPORTS
    for module in (warehouse_sql, audit_sql, report_sql)
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        main(
            [
                "snapshot",
                "--source",
                awkward_dir,
                "--warehouse",
                path,
                "--as-of",
                "2200-01-01",
            ]
        )
        == 0
    )
    return path


@pytest.mark.parametrize("name", REPORT_SQL)
def test_warehouse_report_matches_reference_sql(
    warehouse_dir, awkward_dir, tmp_path, name
):
    assert (
        main(
            [
                "report",
                name,
                "--warehouse",
                warehouse_dir,
                "--output",
                str(tmp_path / name),
            ]
        )
        == 0
    )
    assert_matches_sql(pq.read_table(tmp_path / name), REPORT_SQL[name], awkward_dir)


def test_loaded_warehouse_passes_verification_without_strict_dates(warehouse_dir):
    assert main(["verify", "--warehouse", warehouse_dir]) == 0
    assert main(["verify", "--warehouse", warehouse_dir, "--strict-dates"]) == 1


def test_publish_writes_mart_as_plain_parquet(warehouse_dir, awkward_dir, tmp_path):
    assert main(["publish", "--warehouse", warehouse_dir, "--to", str(tmp_path)]) == 0
    assert_matches_sql(
        pq.read_table(tmp_path / "mart_article"),
        warehouse_sql.MART_ARTICLE,
        awkward_dir,
    )


def test_cycle_applies_newer_exports_and_late_edits_and_fails_on_aborted_run(
    spark, tmp_path
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    def run_cycle_command(export_dir: str, *options: str) -> int:
        input_args = [
            "--source",
            export_dir,
            "--pages",
            f"{export_dir}/feed_pages.parquet",
            "--edits",
            str(tmp_path / "edits"),
        ]
        return main(["cycle", *input_args, *warehouse_args, *options])

    first_page = page(
        "first",
        1,
        *[
            story(article_id, title="Fed")
            for article_id in ("edited", "removed", "same", "late")
        ],
    )
    articles = [
        article(article_id) for article_id in ("same", "late", "edited", "removed")
    ]
    assert (
        run_cycle_command(
            write_tables(
                tmp_path / "older", articles=articles, feed_pages=[first_page]
            ),
            "--as-of",
            "2024-01-25",
        )
        == 0
    )

    late_story = story(
        "late", "2024-01-24", title="Fed late", statistic={"likeCount": 7}
    )
    pages = [
        first_page,
        page("second", 1, late_story, scraped_at="2024-01-24"),
        page("broken", 1, story("x", None)),
    ]
    articles[2:] = [
        article(article_id, "2024-01-25T12:00", title="Exported")
        for article_id in ("edited", "added")
    ]
    newer_export_dir = write_tables(
        tmp_path / "newer", articles=articles, feed_pages=pages
    )
    assert (
        run_cycle_command(
            newer_export_dir, "--as-of", "2024-01-26", "--load-time", "2024-01-25T23:59"
        )
        == 1
    )
    assert (
        main(
            [
                "load-engagement",
                "--pages",
                f"{newer_export_dir}/feed_pages.parquet",
                *warehouse_args,
            ]
        )
        == 0
    )

    warehouse = Warehouse(spark, warehouse_args[1])
    assert collect_sorted_rows(
        warehouse.dim_article.read(), "article_id", "title", "is_deleted"
    ) == [
        ("added", "Exported", False),
        ("edited", "Exported", False),
        ("late", "Fed late", False),
        ("removed", "Fed", True),
        ("same", "Fed", False),
    ]
    assert collect_sorted_rows(
        views.read_activity_with_ids(warehouse).where("like_count > 0"),
        "article_id",
        "like_count",
    ) == [("late", 7)]


def test_query_prints_rows(spark, awkward_dir, capsys):
    assert main(["query", "top_authors", "--data", awkward_dir]) == 0
    assert "au1" in capsys.readouterr().out


def test_timestamp_arguments_default_to_utc():
    args = build_parser().parse_args(
        "backfill --source s --warehouse w --start 2024-01-01 --end 2024-02-01T07:00+07:00".split()
    )
    assert (args.start, args.end) == (parse_utc("2024-01-01"), parse_utc("2024-02-01"))
