"""DuckDB equivalents of the Spark column expressions, used to build the `sql` modules.

Each package's `sql` module defines the expected results of its queries in plain SQL over the source tables,
independently of the Spark implementation. The tests compare the two. The SQL assumes a UTC session time zone.
"""

SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

HISTORY_START = "TIMESTAMPTZ '2016-01-01 00:00:00+00'"
PRIOR_SNAPSHOT_AT = "TIMESTAMPTZ '2024-01-15 00:00:00+00'"
CURRENT_SNAPSHOT_AT = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
FEED_SINCE = "TIMESTAMPTZ '2024-01-21 00:00:00+00'"


def between(
    time: str, start: str = PRIOR_SNAPSHOT_AT, end: str = CURRENT_SNAPSHOT_AT
) -> str:
    return f"({time} >= {start} AND {time} < {end})"


def watermark(dag_id: str, table: str) -> str:
    watermark_query = f"SELECT max(last_updated_at) FROM etl_watermark WHERE dag_id = '{dag_id}' AND table_name = '{table}'"
    return f"coalesce(({watermark_query}), {HISTORY_START})"


def in_calendar(day: str) -> str:
    return f"year({day}) BETWEEN 2016 AND 2035"


def date_key(day: str) -> str:
    return f"strftime({day}, '%Y%m%d')::INT"


def local_date(time: str) -> str:
    return f"timezone('Asia/Jakarta', {time})::DATE"


def local_date_key(time: str) -> str:
    return date_key(local_date(time))


def elapsed(start: str, end: str, unit_micros: int) -> str:
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({micros} // {unit_micros} - ({micros} % {unit_micros} < 0)::INT)"


def elapsed_days(start: str, end: str) -> str:
    return f"{elapsed(start, end, 86_400_000_000)}::INT"


def word_count(text: str) -> str:
    return f"len(regexp_extract_all(coalesce({text}, ''), '[^{SPACE}]+'))::INT"


def clean_text(text: str, max_length: int | None = None) -> str:
    stripped = f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"
    return f"nullif({stripped if max_length is None else f'left({stripped}, {max_length})'}, '')"


def parse_int_or_zero(text: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INT) END, 0)"


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    with_seconds = rf"regexp_replace({text}, '^(.{{16}})($|[Z+-])', '\1:00\2')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({with_seconds} AS TIMESTAMPTZ) END"


def rounded_ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    abs_unscaled = f"(2 * abs({numerator}::HUGEINT) * {10**scale} + {denominator}) // nullif(2 * {denominator}, 0)"
    unscaled = f"(sign({numerator}) * ({abs_unscaled}))::DECIMAL(24, 0)"
    return f"try_cast({unscaled} * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def age_group(age: str) -> str:
    return f"""CASE WHEN {age} IS NULL THEN 'Unknown' WHEN {age} >= 55 THEN '55+' WHEN {age} >= 45 THEN '45-54'
        WHEN {age} >= 35 THEN '35-44' WHEN {age} >= 25 THEN '25-34' WHEN {age} >= 18 THEN '18-24' ELSE '<18' END"""


def follower_tier(followers: str) -> str:
    return f"""CASE WHEN {followers} >= 1000000 THEN 'mega' WHEN {followers} >= 500000 THEN 'macro'
        WHEN {followers} >= 100000 THEN 'mid' WHEN {followers} >= 10000 THEN 'micro' ELSE 'nano' END"""


def device_class(device: str) -> str:
    return f"""CASE WHEN coalesce({device}, '') = '' THEN 'unknown' WHEN lower({device}) LIKE '%mobile%' THEN 'mobile'
        WHEN lower({device}) LIKE '%tablet%' THEN 'tablet' ELSE 'desktop' END"""
