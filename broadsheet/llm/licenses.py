"""Detect license notices with a paragraph classifier and confirm them against license templates.

The model is fitted with MLlib and its weights are converted to column expressions, so a scan is a
single pass with no shuffle and no Python on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import Workspace, nested_literal, literal_table, lot
from broadsheet.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from broadsheet.llm.logistic import probability

# Approximate number of template variants to train on per family, and the word dropout rate used to generate them.
VARIANTS_PER_FAMILY, MISSING_WORDS = 120, 0.08
CALIBRATION_FRACTION = 0.25
# Minimum bigram count for a paragraph shorter than a template, such as a wrapped line, to fully match it.
FRAGMENT_BIGRAMS = 8


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression over a paragraph's unigrams and bigrams.

    Attributes:
        weights: Each vocabulary term's contribution to each family's log-odds against the unknown class.
        slope: Platt scaling coefficient that, with `offset`, calibrates the combined log-odds of all families.
        templates: The bigrams of each template, keyed by family.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    slope: float = 1.0
    offset: float = 0.0


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_negatives: int = 2000,
) -> LicenseModel:
    """Train the classifier on template variants for each family and negative examples for the unknown class.

    The negatives are `HARD_NEGATIVES` plus up to `max_negatives` paragraphs from `docs` (`doc_id`, `text`) that
    resemble no template. A quarter of the examples are held out to calibrate the unknown class.
    """
    families = list(templates)
    spark = docs.sparkSession
    seed_examples = [
        {
            "label": label,
            "paragraph": text,
            "variants": -(-VARIANTS_PER_FAMILY // len(texts)),
        }
        for label, texts in enumerate([HARD_NEGATIVES, *templates.values()])
        for text in texts
    ]
    seed_examples = _with_words(
        literal_table(spark, seed_examples, "label int, paragraph string, variants int")
    )
    template_rows = (
        seed_examples.where("label > 0")
        .select(
            "label",
            _distinct_bigrams().alias("pairs"),
            _unigrams_and_bigrams().alias("terms"),
        )
        .collect()
    )
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    vocabulary = sorted(
        {
            term
            for row in template_rows
            for term in row.terms
            if not stop_words.issuperset(term.split())
        }
    )
    negatives = _sample_negative_paragraphs(
        docs, [row.pairs for row in template_rows], max_negatives
    )
    examples = (
        _generate_template_variants(seed_examples)
        .unionByName(negatives)
        .select("label", "lot", _known_terms(vocabulary).alias("terms"))
    )
    with Workspace() as workspace:
        examples = workspace.table(examples.repartition(1).sortWithinPartitions("lot"))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "features"
        )
        regression = LogisticRegression(
            family="multinomial", regParam=2e-4, standardization=False, maxIter=40
        )
        lr_model = regression.fit(
            vectorizer.transform(examples.where(F.col("lot") >= CALIBRATION_FRACTION))
        )
        weights = lr_model.coefficientMatrix.toArray()
        intercepts = lr_model.interceptVector.toArray()
        model = LicenseModel(
            families=families,
            weights=dict(zip(vocabulary, (weights[1:] - weights[0]).T.tolist())),
            intercepts=(intercepts[1:] - intercepts[0]).tolist(),
            templates={
                name: [
                    row.pairs
                    for row in template_rows
                    if families[row.label - 1] == name
                ]
                for name in families
            },
        )
        return _calibrate_model(
            model, examples.where(F.col("lot") < CALIBRATION_FRACTION)
        )


def find_licenses(
    docs: DataFrame,
    model: LicenseModel,
    max_unknown: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return one row per paragraph in `docs` (`doc_id`, `text`) that is classified as a license notice.

    A paragraph is a line of any length. The output has `doc_id`, a zero-based `paragraph_no`, the most likely
    `family` (the first in a tie) and its `probability`, `unknown_probability` (at most `max_unknown`),
    `similarity` to the family's closest template, and `confirmed` (whether that reaches `min_similarity`).

    Null or empty texts and paragraphs with no vocabulary terms produce no rows. Rows are scanned independently,
    even if their IDs are null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    paragraphs = _with_columns_no_inline(
        _explode_paragraphs(docs), terms=_known_terms(list(model.weights))
    ).where(F.size("terms") > 0)
    paragraphs = _with_log_odds(paragraphs, model)
    unknown_prob = 1 - probability(model.slope * F.col("any_family") + model.offset)
    max_log_odds = F.array_max("log_odds")
    family = F.element_at(
        F.lit(model.families), F.array_position("log_odds", max_log_odds).cast("int")
    )
    paragraphs = _with_columns_no_inline(
        paragraphs.where(unknown_prob <= max_unknown),
        family=family,
        pairs=_distinct_bigrams(),
    )
    templates = nested_literal(model.templates, "map<string, array<array<string>>>")[
        F.col("family")
    ]
    return paragraphs.select(
        "doc_id",
        "paragraph_no",
        "family",
        ((1 - unknown_prob) * F.exp(max_log_odds - F.col("any_family"))).alias(
            "probability"
        ),
        unknown_prob.alias("unknown_probability"),
        _max_template_similarity(templates).alias("similarity"),
    ).withColumn("confirmed", F.col("similarity") >= min_similarity)


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer cannot inline their expressions at every reference."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def _explode_paragraphs(docs: DataFrame) -> DataFrame:
    return _with_words(
        docs.select(
            "doc_id",
            F.posexplode(F.split("text", "\n")).alias("paragraph_no", "paragraph"),
        )
    )


def _with_words(paragraphs: DataFrame) -> DataFrame:
    """Tokenize `paragraph` into `words`, skipping numbers because versions and years do not identify a family."""
    normalized_text = F.replace(
        F.lower("paragraph"), F.lit("licence"), F.lit("license")
    )
    return _with_columns_no_inline(
        paragraphs,
        words=F.regexp_extract_all(normalized_text, F.lit(r"\p{L}[\p{L}0-9]*"), 0),
    )


def _bigrams() -> Column:
    next_words = F.slice("words", 2, F.size("words"))
    return F.transform(
        next_words,
        lambda word, previous_index: F.concat(
            F.get("words", previous_index), F.lit(" "), word
        ),
    )


def _distinct_bigrams() -> Column:
    return F.array_distinct(_bigrams())


def _unigrams_and_bigrams() -> Column:
    return F.concat("words", _bigrams())


def _known_terms(vocabulary: Sequence[str]) -> Column:
    # Terms contain only letters, digits and spaces. Building the list in SQL takes one JVM call, not one per term.
    sql_literals = ", ".join(f"'{term}'" for term in vocabulary)
    return F.array_distinct(
        F.call_function(
            "filter",
            _unigrams_and_bigrams(),
            F.expr(f"term -> term IN ({sql_literals})"),
        )
    )


def _with_log_odds(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add each family's `log_odds` against the unknown class, and their combined log-odds as `any_family`."""
    weights = nested_literal(model.weights, "map<string, array<double>>")

    def add_term_weights(totals: Column, term: Column) -> Column:
        return F.zip_with(totals, weights[term], lambda total, weight: total + weight)

    df = _with_columns_no_inline(
        df,
        log_odds=F.aggregate(
            "terms", nested_literal(model.intercepts, "array<double>"), add_term_weights
        ),
    )
    max_log_odds = F.array_max("log_odds")
    sum_exp = F.aggregate(
        "log_odds", F.lit(0.0), lambda acc, value: acc + F.exp(value - max_log_odds)
    )
    return _with_columns_no_inline(df, any_family=max_log_odds + F.log(sum_exp))


def _max_template_similarity(templates: Column) -> Column:
    """Return the largest fraction of any template's bigrams found in the paragraph's `pairs`."""

    def compute_overlap(template: Column) -> Column:
        expected_matches = F.least(
            F.size(template), F.greatest(F.size("pairs"), F.lit(FRAGMENT_BIGRAMS))
        )
        return F.size(F.array_intersect(template, "pairs")) / F.greatest(
            expected_matches, F.lit(1)
        )

    return F.array_max(F.transform(templates, compute_overlap))


def _generate_template_variants(seed_examples: DataFrame) -> DataFrame:
    variants = seed_examples.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), "variants"))
    )
    retained_words = F.filter(
        "words", lambda _, index: lot("paragraph", "variant", index) >= MISSING_WORDS
    )
    return variants.select(
        "label", lot("paragraph", "variant").alias("lot"), retained_words.alias("words")
    )


def _sample_negative_paragraphs(
    docs: DataFrame, templates: list[list[str]], max_negatives: int
) -> DataFrame:
    sample = _explode_paragraphs(
        docs.where(lot("doc_id") <= max_negatives / max(docs.count(), 1))
    )
    sample = (
        sample.select(lot("doc_id", "paragraph_no").alias("order"), "words")
        .orderBy("order", "words")
        .limit(max_negatives)
    )
    negatives = _with_columns_no_inline(sample, pairs=_distinct_bigrams()).where(
        _max_template_similarity(nested_literal(templates, "array<array<string>>"))
        < 0.5
    )
    return negatives.select(F.lit(0).alias("label"), lot("order").alias("lot"), "words")


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Apply Platt scaling to the log-odds that a paragraph with vocabulary terms belongs to any family."""
    scored_df = _with_log_odds(holdout_df.where(F.size("terms") > 0), model).withColumn(
        "label", F.sign("label")
    )
    features = VectorAssembler(
        inputCols=["any_family"], outputCol="features"
    ).transform(scored_df)
    lr_model = LogisticRegression(family="binomial", regParam=1e-3, maxIter=15).fit(
        features
    )
    return replace(
        model, slope=float(lr_model.coefficients[0]), offset=lr_model.intercept
    )
