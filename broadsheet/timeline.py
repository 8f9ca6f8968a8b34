"""Default timestamps for jobs and built-in queries. Batch jobs never read the system clock."""

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Start of the publisher's history, used as the backfill start and as a new job's initial watermark.
HISTORY_START = datetime(2016, 1, 1, tzinfo=UTC)

# The built-in queries read a directory containing two source snapshots, taken at these times.
PRIOR_SNAPSHOT_AT = datetime(2024, 1, 15, tzinfo=UTC)
CURRENT_SNAPSHOT_AT = datetime(2024, 1, 31, tzinfo=UTC)

# Feed stories published before this time were already ingested before the first saved page.
FEED_SINCE = datetime(2024, 1, 21, tzinfo=UTC)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def month_start(timestamp: datetime) -> datetime:
    """Truncate a timestamp to the start of its month in UTC."""
    return as_utc(timestamp).replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def format_batch_id(timestamp: datetime) -> str:
    """Format a timestamp as the batch ID of an hourly run (yyyyMMddHHmmss in UTC)."""
    return f"{as_utc(timestamp):%Y%m%d%H%M%S}"
