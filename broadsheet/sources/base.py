"""Storage-agnostic interfaces for the publisher's operational tables."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import in_period
from broadsheet.session import apply_defaults
from broadsheet.sources.schemas import CHANGE_TIME_COLUMNS


class Source(ABC):
    """Base class for reading source tables in load jobs."""

    def __init__(self, spark: SparkSession):
        apply_defaults(spark)
        self.spark = spark

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a full table with its declared schema. Spark pushes down subsequent filters and projections."""

    def changed(
        self, table: str, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        """Return rows last modified in [since, until). None leaves that side unbounded."""
        return self.read(table).where(
            in_period(F.col(CHANGE_TIME_COLUMNS[table]), since, until)
        )


class WritableSource(Source):
    """A source that supports writes from feed ingestion and the delete rules."""

    @abstractmethod
    def put(self, table: str, df: DataFrame) -> None:
        """Atomically upsert complete rows by primary key."""

    def as_written(self) -> Source:
        """Return a source for jobs that run directly after a `put`. It may reuse the output of that write."""
        return self
