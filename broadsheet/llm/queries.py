"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.decontamination import find_leaks, split_question_answer
from broadsheet.llm.html_extraction import extract_main_text
from broadsheet.llm.jaccard_join import jaccard_join
from broadsheet.llm.licenses import find_licenses, train_license_model
from broadsheet.llm.line_dedup import dedup_lines
from broadsheet.llm.mixing import mix_sources, repeating_weights
from broadsheet.llm.quality import score_quality
from broadsheet.llm.randomness import generate_labelled_samples, train_randomness_model
from broadsheet.llm.secret_scan import SECRET_PATTERNS, find_secrets
from broadsheet.llm.tables import held_out, read_table, read_training_labels
from broadsheet.llm.toxicity import score_toxicity, train_toxicity


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at 0.9 Jaccard similarity of three-word shingles."""
    return jaccard_join(
        read_table(spark, sf_dir, "documents"), shingle_words=3, threshold=0.9
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mix_sources(
        read_table(spark, sf_dir, "documents"), repeating_weights(1, 2, 3)
    ).usage()


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's confirmed license families and all notices detected by the classifier."""
    docs = read_table(spark, sf_dir, "documents")
    notices = find_licenses(docs, train_license_model(docs))
    licenses_by_doc = notices.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("confirmed"), F.col("family")))).alias(
            "families"
        ),
        F.sort_array(F.collect_list(F.struct(*notices.drop("doc_id").columns))).alias(
            "notices"
        ),
    )
    return _left_join_arrays(docs, licenses_by_doc)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return _with_prediction(
        score_toxicity(
            docs, train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return _with_prediction(
        score_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it leaks."""
    docs = read_table(spark, sf_dir, "documents")
    matches = find_leaks(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )
    leaks = F.sort_array(F.collect_list(F.struct(*matches.drop("doc_id").columns)))
    leaks_by_doc = _left_join_arrays(
        docs, matches.groupBy("doc_id").agg(leaks.alias("leaks"))
    )
    return leaks_by_doc.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text with near-duplicates of earlier lines removed, along with the removed line numbers."""
    return dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        removed_column="removed_lines",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts per known pattern, a hash of those spans, and all spans as a string."""
    docs = read_table(spark, sf_dir, "documents")
    return find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs)), with_names=True
    ).select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _left_join_arrays(docs: DataFrame, arrays_by_doc: DataFrame) -> DataFrame:
    joined = docs.select("doc_id").join(arrays_by_doc, "doc_id", "left")
    return joined.withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in arrays_by_doc.drop("doc_id").columns
        }
    )


def _with_prediction(scores: DataFrame) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
