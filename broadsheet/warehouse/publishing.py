"""Export the star schema and the mart as plain Parquet for external SQL engines."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from broadsheet.session import run_concurrently
from broadsheet.sources.folders import Folder
from broadsheet.sources.tables import Table
from broadsheet.warehouse.layout import Warehouse

PUBLISHED_TABLES = {
    "dim_date": "gold/dim_date",
    "dim_author": "gold/dim_author",
    "dim_reader": "gold/dim_reader",
    "dim_article": "gold/dim_article",
    "fact_article_activity": "gold/fact_article_activity",
    "fact_article_impression": "gold/fact_article_impression",
    "mart_article": "mart/mart_article",
}


@dataclass(frozen=True)
class _PublishedTableState:
    """The source directories and output files of a table's last export."""

    folders: set[str]
    files: list[str]


class Publication:
    """An export directory with one subdirectory per table, whose files contain all columns and exactly the current rows.

    Republishing updates the subdirectories created by this instance. Any other existing target raises an error
    and is never deleted, so a job publishing from a new process must use a new directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._made_here: dict[str, _PublishedTableState] = {}

    def publish(self, warehouse_dir: str) -> None:
        """Export the warehouse's current rows without a shuffle. The warehouse is not modified."""
        tables = Warehouse(self._spark, warehouse_dir).tables
        export_tasks = [
            partial(self._write, name, tables[table_path])
            for name, table_path in PUBLISHED_TABLES.items()
        ]
        run_concurrently(self._spark, *export_tasks)

    def read(self, table_name: str) -> DataFrame:
        """Read a published table as plain Parquet."""
        return self._spark.read.parquet(f"{self._folder}/{table_name}")

    def _write(self, name: str, table: Table) -> None:
        """Export a table incrementally if it has only had appends (e.g. the read fact), otherwise overwrite it.

        The export is also overwritten if its file listing has changed, which recovers from a failed write.
        """
        target = Folder(self._spark, f"{self._folder}/{name}")
        previous_state = self._made_here.get(name)
        folders = table.folders()
        if previous_state is None:
            table.read().write.parquet(target.path, mode="error")
        elif (
            not previous_state.folders <= folders
            or previous_state.files != target.names("*")
        ):
            table.read().write.parquet(target.path, mode="overwrite")
        elif new_folders := folders - previous_state.folders:
            table.read_folders(sorted(new_folders)).write.parquet(
                target.path, mode="append"
            )
        self._made_here[name] = _PublishedTableState(folders, target.names("*"))
