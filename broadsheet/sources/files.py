"""The publisher's operational tables, read from a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.joins import semi_join
from broadsheet.operators.merge import conform_to_schema, last_per_key, replace_by_key
from broadsheet.sources.base import Source, WritableSource
from broadsheet.sources.schemas import (
    SCHEMAS_BY_TABLE,
    CHANGE_TIME_COLUMNS,
    PRIMARY_KEYS,
)
from broadsheet.sources.tables import Table


class FileSource(Source):
    """A folder with one Parquet file or subfolder per table, named `<prefix><table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        super().__init__(spark)
        self._stem = f"{folder}/{prefix}"

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self._stem}{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS_BY_TABLE[table]).parquet(self.path(table))


class EditableSource(WritableSource):
    """A writable overlay on a read-only source. Changes are stored in `output_dir` and merged by key on read.

    The base may be replaced by a newer export at any time. A change applies only while the base row's version
    is unchanged; once an export updates, inserts or deletes that row, the export takes precedence.
    """

    def __init__(self, base: Source, output_dir: str):
        super().__init__(base.spark)
        self._base = base
        self._output_dir = output_dir
        self._written: set[str] = set()

    def read(self, table: str) -> DataFrame:
        base = self._base.read(table)
        edits_table = self._edits(table)
        if not edits_table.has_rows():
            return base
        primary_key = PRIMARY_KEYS[table]
        changes = edits_table.read().withColumnRenamed("base_version", "made_on")
        with_base_version = changes.join(
            semi_join(self._base_versions(table), changes, primary_key),
            primary_key,
            "left",
        )
        valid_changes = with_base_version.where(
            F.col("made_on").eqNullSafe(F.col("base_version"))
        )
        return replace_by_key(base, valid_changes, valid_changes, primary_key)

    def put(self, table: str, df: DataFrame) -> None:
        primary_key = PRIMARY_KEYS[table]
        edits_table = self._edits(table)
        changes = df.join(self._base_versions(table), primary_key, "left")
        if edits_table.has_rows():
            # Upsert with an aggregation so that the new rows are computed only once.
            existing = edits_table.read().withColumn("is_new", F.lit(False))
            combined = existing.unionByName(
                conform_to_schema(
                    changes.withColumn("is_new", F.lit(True)), existing.schema
                )
            )
            changes = last_per_key(combined, primary_key, ["is_new"])
        self._written.discard(table)
        edits_table.overwrite(changes)
        self._merged(table).overwrite(self.read(table))
        self._written.add(table)

    def as_written(self) -> Source:
        """Return a source that reads the tables materialized by this instance's `put` calls without merging again.

        These snapshots do not reflect later exports, so they are only valid for jobs in the same run.
        """
        return _MaterializedSource(
            self, {table: self._merged(table) for table in self._written}
        )

    def merged(self, table: str) -> DataFrame:
        """Read the full table materialized by the last `put`, for consumers without access to the base source."""
        return self._merged(table).read()

    def _edits(self, table: str) -> Table:
        return Table(
            self.spark,
            f"{self._output_dir}/changes/{table}",
            f"{SCHEMAS_BY_TABLE[table]}, base_version BIGINT",
        )

    def _merged(self, table: str) -> Table:
        return Table(self.spark, f"{self._output_dir}/{table}", SCHEMAS_BY_TABLE[table])

    def _base_versions(self, table: str) -> DataFrame:
        """Return each base row's primary key and a hash of its change timestamp, non-null even for null timestamps."""
        return self._base.read(table).select(
            *PRIMARY_KEYS[table],
            F.xxhash64(CHANGE_TIME_COLUMNS[table]).alias("base_version"),
        )


class _MaterializedSource(Source):
    """A source that reads materialized tables where available and falls back to the wrapped source."""

    def __init__(self, source: Source, materialized_tables: dict[str, Table]):
        super().__init__(source.spark)
        self._source = source
        self._copies = materialized_tables

    def read(self, table: str) -> DataFrame:
        return (
            self._copies[table].read()
            if table in self._copies
            else self._source.read(table)
        )


def open_prior_snapshot(spark: SparkSession, folder: str) -> FileSource:
    """Open the prior source snapshot, stored alongside the current one as `prior_<table>.parquet`."""
    return FileSource(spark, folder, prefix="prior_")
