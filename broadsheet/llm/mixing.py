"""Build a training mix that keeps sources in their target proportions over any contiguous range.

Each source's documents are shuffled, repeated if necessary, and split into blocks with equal word counts.
Slots in the mix are assigned to sources using the van der Corput sequence, and a source's n-th slot
holds its n-th block. After n slots, a source deviates from its target share by only O(log n),
compared with O(sqrt(n)) for random sampling.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.frames import (
    Workspace,
    deduplicate_by_doc_id,
    literal_table,
    materialize_lookup_table,
    unique_column_name,
)
from broadsheet.operators.windows import SplitWindow, row_number, running_sum
from broadsheet.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Targets are configured per source. A higher cardinality suggests that the column does not hold source names.
MAX_SOURCES = 100_000

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a training mix. Contains no document text.

    Attributes:
        sources: `source_no`, `source`, word count (`source_size`) and `target` word count of each source.
        sizes: `doc_id`, `source_no` and `size` of each document.
        pieces: One row per document segment, placed at `position` in `slot`. It spans `words` words of `doc_id`
            starting at `first_word`, in pass `epoch` over `source_no`. Indices are zero-based, and slot
            numbers are not contiguous.
    """

    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each document.

        `taken` is the number of words sampled, including repeats.
        """
        sampled = self.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        joined = (
            self.sizes.join(F.broadcast(self.sources), "source_no")
            .join(sampled, "doc_id", "left")
            .fillna(0, "taken")
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled document and `epoch`, with its first `slot` and the number of `words` sampled.

        A text is truncated if its source reaches its target partway through it. The three new columns
        overwrite existing columns with the same names.
        """
        docs, usage_col = deduplicate_by_doc_id(docs), unique_column_name(docs, "use")
        usage = self.pieces.groupBy("doc_id", "epoch").agg(
            F.min("slot").alias("slot"), F.sum("words").alias("words")
        )
        usage = usage.join(self.sizes, "doc_id").select(
            "doc_id", F.struct("epoch", "slot", "words", "size").alias(usage_col)
        )
        word_count = F.col(usage_col)["words"]
        truncated_text = F.array_join(
            F.slice(F.split("text", AFTER_WORD), 1, word_count.cast("int")), ""
        )
        columns = {name: F.col(usage_col)[name] for name in ("epoch", "slot", "words")}
        columns["text"] = F.when(
            word_count < F.col(usage_col)["size"], truncated_text
        ).otherwise(F.col("text"))
        return (
            docs.join(materialize_lookup_table(usage, 40), "doc_id")
            .withColumns(columns)
            .drop(usage_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_words` words (default: the corpus size) from documents (`doc_id`, `text`, `source`).

    `weights` maps sources to weights, or is a callable that builds this mapping from the sources sorted by
    code point, nulls last. Sources without a weight are excluded. Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed to the other sources by weight. Each source
    meets its target to the nearest word. The plan is deterministic for the same rows and seed.

    Words are delimited by ASCII whitespace. Null or blank texts have size 0 and are never sampled, long texts
    span multiple blocks, and null is treated as a regular source. Null and duplicate ids are handled as in
    `deduplicate_by_doc_id`, other columns are ignored, and empty input yields an empty mix.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    with Workspace() as workspace:
        doc_sizes = deduplicate_by_doc_id(
            docs.select("doc_id", "text", "source")
        ).select("doc_id", "source", size.alias("size"))
        doc_sizes = workspace.table(doc_sizes)
        plan = _plan_source_quotas(
            _collect_source_sizes(doc_sizes), weights, total_words, max_epochs
        )
        schema = (
            "source_no int, source string, source_size long, target double, quota long"
        )
        sources = literal_table(spark, plan, schema)
        joined = doc_sizes.join(
            F.broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
        )
        sizes = materialize(joined.select("doc_id", "source_no", "size"))
        slots = _schedule_blocks(
            spark, [-(-source["quota"] // block_words) for source in plan]
        )
        blocks = _split_into_blocks(
            sizes.join(F.broadcast(sources), "source_no"), block_words, seed
        )
        return MixPlan(
            sources.drop("quota"),
            sizes,
            materialize(blocks.join(slots, ["source_no", "block"]).drop("block")),
        )


def repeating_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights to the sources in order by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, limiting each share to its cap and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        targets[i] = min(
            Fraction(caps[i]), total * positive_weights[i] / remaining_weight
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have at most {MAX_SOURCES} sources; group them first"
        )
    return dict(totals)


def _plan_source_quotas(
    sizes: dict[str | None, int],
    weights: Weights,
    total_words: int | None,
    max_epochs: int,
) -> list[dict]:
    weight_by_source = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sum(sizes.values()) if total_words is None else total_words,
        [weight_by_source.get(source, 0) for source in sizes],
        [max_epochs * size for size in sizes.values()],
    )
    return [
        {
            "source_no": source_no,
            "source": source,
            "source_size": size,
            "target": float(target),
            "quota": round(target),
        }
        for source_no, ((source, size), target) in enumerate(
            zip(sizes.items(), targets)
        )
    ]


def _schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Return each used `slot` with its assigned `source_no` and its zero-based rank within that source as `block`.

    Each slot maps to a point by bit reversal. The first `2**bits` slots cover every point once, so ranges of
    cumulative block counts give each source exactly one slot per block. Slots outside all ranges are unused.
    """
    bits = max(sum(block_counts) - 1, 1).bit_length()
    # Bin the points into equal-width cells, roughly one per source, to turn the range join into an equi-join.
    cell_bits, cells, start = max(bits - len(block_counts).bit_length(), 0), [], 0
    for source_no, count in enumerate(block_counts):
        cell_range = (
            range(start >> cell_bits, ((start + count - 1) >> cell_bits) + 1)
            if count
            else []
        )
        cells += [
            {"cell": cell, "source_no": source_no, "start": start, "end": start + count}
            for cell in cell_range
        ]
        start += count
    cells = literal_table(
        spark, cells, "cell long, source_no int, start long, end long"
    )
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint")
    points = spark.range(1 << bits).toDF("slot").withColumn("point", point)
    assignments = points.withColumn("cell", F.shiftright("point", cell_bits)).join(
        F.broadcast(cells), "cell"
    )
    assignments = assignments.where("start <= point AND point < end").select(
        "slot", "source_no"
    )
    ranked = (
        SplitWindow.over(assignments, ["source_no"], ["slot"])
        .with_columns(rank=row_number())
        .rows()
    )
    return ranked.select("slot", "source_no", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments in each `block` of each source. Documents are reshuffled every epoch."""
    epochs = F.explode(
        F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    ).alias("epoch")
    doc_epochs = sizes.where("size > 0 AND quota > 0").select(
        "source_no", "quota", "doc_id", "size", epochs
    )
    doc_epochs = doc_epochs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    offsets = SplitWindow.over(doc_epochs, ["source_no"], ["epoch", "lot", "doc_id"])
    offsets = offsets.with_columns(end=running_sum(F.col("size"))).rows()
    offsets = offsets.withColumns(
        {"start": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
    )
    block_range = F.sequence(
        _block_index("start", block_words), _block_index("end - 1", block_words)
    )
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + block_words)
    segments = offsets.where("start < end").withColumn("block", F.explode(block_range))
    return segments.select(
        "source_no",
        "block",
        "doc_id",
        "epoch",
        (start - block_start).alias("position"),
        (start - F.col("start")).alias("first_word"),
        (end - start).alias("words"),
    )


def _block_index(offset: str, block_words: int) -> Column:
    return F.expr(f"({offset}) div {block_words}")
