"""Five-stage pipeline that turns a raw corpus into a training data mix.

Each stage takes the previous stage's output documents (`doc_id`, `text`, `source`, `n_chars` and any extra
columns) and the directory containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Extra
columns pass through regardless of name, texts are read without truncation, and empty input yields empty
output. Null and empty texts pass the filters but contribute nothing to the mix. From the second stage on,
rows with a null ID are dropped, and rows sharing an ID are deduplicated by keeping the maximum `text` value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.decontamination import drop_contaminated, split_question_answer
from broadsheet.llm.frames import Workspace, unique_column_name
from broadsheet.llm.jaccard_join import drop_near_duplicates
from broadsheet.llm.line_dedup import dedup_lines
from broadsheet.llm.mixing import mix_sources, repeating_weights
from broadsheet.llm.tables import read_table, read_training_labels
from broadsheet.llm.toxicity import drop_toxic, train_toxicity
from broadsheet.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Train classifiers on the labelled documents in `sf_dir` and drop documents with toxicity probability above 0.5."""
    models = train_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs_df, models)


def remove_repeated_lines(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank as a result."""
    removed_column = unique_column_name(docs_df, "removed_lines")
    deduped_df = dedup_lines(docs_df, removed_column=removed_column)
    return _recompute_n_chars(
        deduped_df.where(
            (F.size(removed_column) == 0) | F.col("text").rlike(r"\S")
        ).drop(removed_column)
    )


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs_df, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(
        docs_df, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with source weights cycling 1, 2, 3. A document may appear up to three times."""
    return _recompute_n_chars(
        mix_sources(docs_df, repeating_weights(1, 2, 3)).apply(docs_df)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output under `spark.checkpoint.dir`."""
    docs_df = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in filter_stages:
            filtered_df = stage(spark, docs_df, sf_dir)
            # Delete the previous intermediate table as soon as this stage's output is written.
            with workspace.pop_all():
                docs_df = workspace.table(filtered_df)
        return materialize(final_stage(spark, docs_df, sf_dir))


def _recompute_n_chars(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("n_chars", F.length("text").cast("bigint"))
