"""Star schema interface for reports, backed by warehouse tables or derived from the source on the fly."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import date_from_key
from broadsheet.operators.joins import broadcast_if_small, semi_join
from broadsheet.sources.base import Source
from broadsheet.sources.scratch import materialize
from broadsheet.sources.tables import Partition
from broadsheet.warehouse import enrich
from broadsheet.warehouse.calendar import build_calendar
from broadsheet.warehouse.layout import Warehouse

DIMENSIONS = ("article", "reader", "author")
# If a dimension's highest surrogate key is below this, skip the size check and let Spark pick the join strategy.
SMALL_KEY_SET_THRESHOLD = 1 << 17


class Star(ABC):
    """A star schema of four dimensions and two fact tables, with the columns of the warehouse's gold layer."""

    calendar: DataFrame
    authors: DataFrame
    readers: DataFrame
    articles: DataFrame
    activity: DataFrame

    @abstractmethod
    def reads(self, *dimensions: str, only: Collection[str] | None = None) -> DataFrame:
        """Return impression facts joined to the named `DIMENSIONS`. `only` restricts which attributes are added."""

    @abstractmethod
    def most_reads(self) -> int:
        """Return the impression count before any joins, for estimating workload size."""

    @abstractmethod
    def on_dates(self, dates: Collection[Partition]) -> "Star":
        """Return this star schema with impressions filtered to the given date keys at scan time."""

    def activity_by_category(self) -> DataFrame:
        """Return the activity fact table with each article's category."""
        return self.activity.join(
            self.articles.select("article_key", "category"), "article_key"
        )

    def with_keys(self, reads: DataFrame, how: str) -> DataFrame:
        """Add dimension keys to source impressions, using the impression's author rather than the article's."""
        for dimension in DIMENSIONS:
            reads = reads.join(
                self._for_join(dimension, self._keys(dimension)), f"{dimension}_id", how
            )
        return reads

    def _keys(self, dimension: str) -> DataFrame:
        dim_df = {
            "article": self.articles,
            "reader": self.readers,
            "author": self.authors,
        }[dimension]
        return dim_df.select(f"{dimension}_id", f"{dimension}_key")

    def _for_join(self, dimension: str, dim_df: DataFrame) -> DataFrame:
        """Prepare a dimension projection for joining to impressions. Subclasses may add a broadcast hint."""
        return dim_df

    def _join(
        self,
        fact_df: DataFrame,
        dimensions: Collection[str],
        only: Collection[str] | None,
    ) -> DataFrame:
        dim_dfs = {}
        if "article" in dimensions:
            article_author_key = F.col("author_key").alias("article_author_key")
            dim_dfs["article"] = self.articles.select(
                "article_key", "article_id", "title", "category", article_author_key
            )
        if "author" in dimensions:
            dim_dfs["author"] = self.authors.select(
                "author_key", "author_id", "author_province"
            )
        if "reader" in dimensions:
            dim_dfs["reader"] = self.readers.select(
                "reader_key",
                "reader_id",
                "age_group",
                "reader_province",
                "membership_type",
            )
        for dimension, dim_df in dim_dfs.items():
            join_key, *attribute_columns = dim_df.columns
            selected_columns = [
                column for column in attribute_columns if only is None or column in only
            ]
            fact_df = fact_df.join(
                self._for_join(dimension, dim_df.select(join_key, *selected_columns)),
                join_key,
            )
        return fact_df


class MaterializedStarSchema(Star):
    """A star schema backed by the warehouse's gold layer, with impression facts optionally filtered by date key."""

    def __init__(
        self, warehouse: Warehouse, dates: Collection[Partition] | None = None
    ):
        self._warehouse = warehouse
        self._dates = dates

    @cached_property
    def calendar(self) -> DataFrame:
        return self._warehouse.dim_date.read()

    @cached_property
    def authors(self) -> DataFrame:
        return self._warehouse.dim_author.read()

    @cached_property
    def readers(self) -> DataFrame:
        return self._warehouse.dim_reader.read()

    @cached_property
    def articles(self) -> DataFrame:
        return self._warehouse.dim_article.read()

    @cached_property
    def activity(self) -> DataFrame:
        return self._warehouse.fact_activity.read()

    def reads(self, *dimensions: str, only: Collection[str] | None = None) -> DataFrame:
        return self._join(
            self._warehouse.fact_impression.read(self._dates), dimensions, only
        )

    def most_reads(self) -> int:
        return self._warehouse.fact_impression.count(self._dates)

    def on_dates(self, dates: Collection[Partition]) -> Star:
        return MaterializedStarSchema(self._warehouse, dates)

    def _for_join(self, dimension: str, dim_df: DataFrame) -> DataFrame:
        is_small = (
            self._warehouse.tables[f"gold/dim_{dimension}"].last_key
            < SMALL_KEY_SET_THRESHOLD
        )
        return dim_df if is_small else broadcast_if_small(dim_df)


class VirtualStarSchema(Star):
    """The result of a full load, derived without writing to a warehouse. Natural keys serve as surrogate keys."""

    def __init__(self, source: Source, reads: DataFrame | None = None):
        self._source = source
        self._given_reads = reads

    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self._source.spark)

    @cached_property
    def authors(self) -> DataFrame:
        return enrich.enrich_authors(self._source.read("authors")).withColumn(
            "author_key", F.col("author_id")
        )

    @cached_property
    def readers(self) -> DataFrame:
        return enrich.enrich_readers(self._source.read("readers")).withColumn(
            "reader_key", F.col("reader_id")
        )

    @cached_property
    def articles(self) -> DataFrame:
        matched_df = semi_join(
            self._source.read("articles"), self._source.read("authors"), ["author_id"]
        )
        articles_df = enrich.with_star_columns(enrich.enrich_articles(matched_df))
        return articles_df.withColumnsRenamed(
            {"id": "article_key", "author_id": "author_key"}
        )

    @cached_property
    def activity(self) -> DataFrame:
        return self.articles.drop("article_id")

    def activity_by_category(self) -> DataFrame:
        return self.activity

    def reads(self, *dimensions: str, only: Collection[str] | None = None) -> DataFrame:
        # Source impressions are unvalidated, so all three joins are needed to enforce referential integrity.
        keyed_df = self._reads.withColumnsRenamed(
            {f"{dimension}_id": f"{dimension}_key" for dimension in DIMENSIONS}
        )
        return enrich.enrich_reads(self._join(keyed_df, DIMENSIONS, only))

    def most_reads(self) -> int:
        return self._reads.count()

    def on_dates(self, dates: Collection[Partition]) -> Star:
        read_dates = [
            date_from_key(F.lit(int(date_key)))
            for date_key in dates
            if date_key is not None
        ]
        return VirtualStarSchema(
            self._source, self._reads.where(F.col("read_date").isin(*read_dates))
        )

    def with_keys(self, reads: DataFrame, how: str) -> DataFrame:
        """Use natural keys as surrogate keys, joining only to the few that are missing or duplicated in a dimension."""
        keyed_df = reads
        for dimension in DIMENSIONS:
            natural_key = f"{dimension}_id"
            surrogate_key = f"{dimension}_key"
            key_counts_df = (
                self._keys(dimension)
                .groupBy(natural_key)
                .agg(F.count("*").cast("int").alias("_matches"))
            )
            match_counts_df = (
                reads.select(natural_key)
                .dropna()
                .distinct()
                .join(key_counts_df, natural_key, "left")
                .fillna({"_matches": 0})
            )
            anomalous_keys_df = broadcast_if_small(
                materialize(match_counts_df.where("_matches != 1"))
            )
            repeated_keys = F.array_repeat(
                natural_key, F.coalesce("_matches", F.lit(1))
            )
            keyed_df = (
                keyed_df.join(anomalous_keys_df, natural_key, "left")
                .withColumn(surrogate_key, F.explode_outer(repeated_keys))
                .drop("_matches")
            )
            if how == "inner":
                keyed_df = keyed_df.dropna(subset=surrogate_key)
        return keyed_df

    @cached_property
    def _reads(self) -> DataFrame:
        return (
            self._source.read("article_impressions")
            if self._given_reads is None
            else self._given_reads
        )
