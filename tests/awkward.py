"""A small, skewed dataset: nearly every row has an edge case, and one hot key per entity gets a third of the rows.

All data is synthetic, including the deliberately malformed feed responses.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.builders import parse_utc, page, make_feed_response, story, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2016-01-01",
        "2023-12-01",
        "2023-12-31T17:00",
        "2024-01-15",
        "2024-01-30",
        "2024-01-31",
    )
]
TIMESTAMPS = [
    *BOUNDARY_TIMESTAMPS,
    *[ts - ONE_MICROSECOND for ts in BOUNDARY_TIMESTAMPS],
    parse_utc("2024-01-20T05:00"),
    parse_utc("2024-01-23T23:30"),
]
DATES = [
    date(1970, 1, 1),
    date(2023, 12, 31),
    date(2024, 1, 14),
    date(2024, 1, 15),
    date(2024, 1, 21),
    date(2036, 1, 1),
]

AGES = [None, -1, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, 999]
LOCATIONS = [None, "", "Bali", "bali", "Jakarta "]
DEVICES = [None, "", " ", "Mobile Tablet", "TABLET", "iPhone"]
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a\N{NO-BREAK SPACE}b\x1fc\N{ZERO WIDTH SPACE}d \N{GRINNING FACE}",
    "word " * 3000,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "12:30:00",
    "2024-02-30",
    "2024-01-25T25:00:00Z",
    20240125,
]
CATEGORIES = [None, "", "news", "news", "News", "bisnis", "mom", "other"]

# IDs that differ only in case or whitespace, plus two that sort differently by UTF-16 code unit and by code point.
EDGE_CASE_IDS = [
    "",
    "X",
    "x",
    "x ",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "\N{GRINNING FACE}",
]
AUTHOR_IDS, READER_IDS, ARTICLE_IDS = (
    [f"{prefix}{i}" for i in range(1, count)] + EDGE_CASE_IDS
    for prefix, count in (("au", 15), ("r", 25), ("a", 60))
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    tables = {}
    for name, ids, row_factory in (
        ("authors", AUTHOR_IDS, generator.author),
        ("readers", READER_IDS, generator.reader),
        ("articles", ARTICLE_IDS, generator.article),
    ):
        tables[f"prior_{name}"], tables[name] = generator.two_copies(ids, row_factory)
    deletes = {
        (generator.choice([*ARTICLE_IDS, "unknown"]), generator.choice(TIMESTAMPS))
        for _ in range(90)
    }
    return write_tables(
        output_dir,
        **tables,
        article_impressions=[generator.read(f"i{i}") for i in range(900)]
        + generator.story_threads(),
        raw_impressions=generator.log([generator.delivery() for _ in range(500)]),
        raw_articles=generator.log(
            [generator.article(generator.hot(ARTICLE_IDS)) for _ in range(300)]
        ),
        article_deleted=sorted(deletes),
        feed_pages=generator.feed_pages(),
        etl_watermark=[
            (
                "hourly_load",
                "articles",
                parse_utc("2024-01-15") - ONE_MICROSECOND,
                None,
            ),
            ("hourly_load", "article_impressions", parse_utc("2024-01-15"), None),
            ("retired", "articles", parse_utc("2023-01-01"), None),
        ],
    )


class _EdgeCaseGenerator(Random):
    def hot(self, ids: list[str]) -> str:
        return ids[0] if self.random() < 1 / 3 else self.choice(ids)

    def pointer(self, ids: list[str]) -> str | None:
        return self.choice([None, "unknown"]) if self.random() < 0.08 else self.hot(ids)

    def time(self) -> object:
        return self.choice(
            [
                None,
                parse_utc("1969-12-31T23:59:59.5"),
                parse_utc("2099-12-31"),
                *TIMESTAMPS,
            ]
        )

    def two_copies(self, ids: list[str], row_factory) -> tuple[list[dict], list[dict]]:
        prior_rows = {
            key: row_factory(key) for key in ids if key == ids[0] or self.random() < 0.8
        }
        current_ids = [key for key in ids if key == ids[0] or self.random() < 0.85]
        return list(prior_rows.values()), [
            (
                prior_rows[key]
                if key in prior_rows and self.random() < 0.2
                else row_factory(key)
            )
            for key in current_ids
        ]

    def author(self, author_id: str) -> dict:
        return {
            "author_id": author_id,
            "author_name": self.choice([None, "", "Ani", "Budi"]),
            "author_age": self.choice(AGES),
            "author_city": self.choice(LOCATIONS),
            "author_province": self.choice(LOCATIONS),
            "author_education": self.choice(
                [None, "SMA", "D3", "S1", "S2", "S3", "s1", " S1"]
            ),
            "is_verified": self.choice([None, True, False]),
            "follower_count": self.choice(
                [None, -5, 9_999, 10_000, 100_000, 499_999, 500_000, 1_000_000]
            ),
            "joined_at": self.time(),
            "updated_at": self.time(),
        }

    def reader(self, reader_id: str) -> dict:
        return {
            "reader_id": reader_id,
            "reader_age": self.choice(AGES),
            "reader_province": self.choice(LOCATIONS),
            "membership_type": self.choice([None, "", "free", "premium"]),
            "preferred_device": self.choice(DEVICES),
            "registered_at": self.time(),
        }

    def article(self, article_id: str) -> dict:
        return {
            "id": article_id,
            "title": self.choice(["", "One", "Two"]),
            "content": self.choice(TEXTS),
            "category": self.choice(CATEGORIES),
            "slug": self.choice([None, "", "slug"]),
            "author_id": (
                AUTHOR_IDS[0]
                if article_id == ARTICLE_IDS[0]
                else self.pointer(AUTHOR_IDS)
            ),
            "published_at": self.time(),
            "created_at": self.time(),
            "updated_at": self.choice(
                [
                    self.time(),
                    parse_utc("2024-01-14") + timedelta(hours=self.randrange(400)),
                ]
            ),
            "deleted_at": self.choice([None, None, self.time()]),
        }

    def read(self, impression_id: str) -> dict:
        return {
            "impression_id": impression_id,
            "article_id": self.pointer(ARTICLE_IDS),
            "reader_id": self.pointer(READER_IDS),
            "author_id": self.pointer(AUTHOR_IDS),
            "read_date": self.choice(DATES),
            "read_at": (self.time() or TIMESTAMPS[0])
            + timedelta(minutes=self.choice([0, 0, 0, 30, 60, 100])),
            "device_type": self.choice(DEVICES),
            "platform": self.choice([None, "app"]),
            "read_duration_sec": self.choice(
                [None, 0, -1, 1, 100, 201, 2**31 - 1, -(2**31)]
            ),
            "is_completed": self.choice([None, True, False]),
        }

    def story_threads(self) -> list[dict]:
        """Generate impressions for two readers of the same twelve-part series, forming a chain of strong co-read links."""
        article_ids = self.sample([f"part{i}" for i in range(12)], 12)
        return [
            self.read(f"{reader_id}-{article_id}")
            | {
                "reader_id": reader_id,
                "article_id": article_id,
                "read_at": TIMESTAMPS[3] + timedelta(minutes=minute),
            }
            for reader_id in ("fan1", "fan2")
            for minute, article_id in enumerate(article_ids)
        ]

    def delivery(self) -> dict:
        row = self.read(self.hot([f"i{i}" for i in range(750, 1050)]))
        return row | {
            column: None for column in ("read_date", "read_at") if self.random() < 0.1
        }

    def log(self, rows: list[dict]) -> list[dict]:
        row_ids = self.sample(range(-100, 10_000), len(rows))
        return [
            row
            | {
                "row_id": row_id,
                "extracted_at": self.time(),
                "batch_id": self.choice([None, "", "20240131000000"]),
            }
            for row_id, row in zip(row_ids, rows)
        ]

    def story(self, run_day: int) -> object:
        if self.random() < 0.04:
            return self.choice([None, {}, {"kind": "ad"}, {"id": None}, "text", [1], 7])
        day = run_day - self.choice([0] * 12 + [1, 9])
        time_suffix = self.choice(
            [
                "",
                "T01:02",
                "T23:59:59.999999",
                "T06:00:00+07:00",
                "T10:00:00.5-0330",
                "T08:00Z",
                " 09:00:00",
            ]
        )
        edge_case_fields = [
            {"id": self.choice([None, "", " ", 42, " a1\t"])},
            {
                "title": self.choice(
                    [None, "\N{EM SPACE}", "\N{GRINNING FACE} " * 400, 12]
                )
            },
            {"leadText": None, "metaDescription": self.choice([None, "About"])},
            {"leadText": "x" * 2100, "metaDescription": " y" * 600},
            {"publishedAt": self.choice(INVALID_TIMESTAMPS)},
            {"author": self.choice([None, "text", [], {"name": "Nobody"}])},
            {
                "deletedAt": self.choice(["2024-01-25", "junk"]),
                "isPrivate": self.choice([True, "true", 1]),
            },
        ]
        fields = {
            "author": {
                "id": self.hot([*AUTHOR_IDS[:5], "new1", "new2", 77]),
                "isVerified": self.choice([True, False, None, "true", {}]),
                "name": self.choice([None, " Citra ", "Dewi"]),
            },
            "channel": self.choice(
                [
                    None,
                    {"id": 10},
                    {"id": "3", "slug": ""},
                    {"id": "11"},
                    {"id": 1, "slug": " x"},
                ]
            ),
            "statistic": {
                name: self.choice([None, 7, "8", -3, "1.2k", "", 2.5, 2**31, True])
                for name in ("likeCount", "commentCount")
            },
            "slug": self.choice([None, "s" * 400]),
            "createdAt": self.choice([None, "2023-12-31T17:00:00Z"]),
            "updatedAt": self.choice([None, "2023-01-01", "2024-01-25T00:00:00Z"]),
        }
        story_id = self.choice([*ARTICLE_IDS[:25], *[f"new{i}" for i in range(40)]])
        overrides = self.choice(edge_case_fields) if self.random() < 0.25 else {}
        return story(story_id, f"2024-01-{day:02}{time_suffix}", **fields) | overrides

    def feed_pages(self) -> list[dict]:
        valid_body = make_feed_response({"story": story("cut")})
        invalid_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-3],
            valid_body + " junk",
            "[]",
            '{"data":null}',
            make_feed_response(),
            make_feed_response(1, None, []),
        ]
        pages = [page("long", 2 * i, story(f"long{i}")) for i in range(1, 56)]
        for run_index in range(40):
            day = self.randrange(20, 30)
            for page_no in range(1, self.randrange(2, 5)):
                scraped_at = f"2024-01-{day}T{self.choice(['05:00', '05:00', '09:30'])}"
                stories = [self.story(day) for _ in range(self.randrange(9))]
                pages.append(
                    page(
                        f"run{run_index}",
                        page_no,
                        *stories,
                        scraped_at=scraped_at,
                        body=self.choice(invalid_bodies),
                    )
                )
        pages += [pages[-1]] * 60 + self.sample(pages, 10)
        self.shuffle(pages)
        return pages
