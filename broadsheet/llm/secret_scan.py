"""Secret detection: regexes for known credential formats, and a randomness score for other keys."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from broadsheet.llm.frames import make_text_udf
from broadsheet.llm.randomness import RandomnessModel

# Maps each kind to a regex whose only capture group is the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]

SPAN_SCHEMA = "kind string, start long, end long, log_ratio double"
SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_ratio": pa.float64(),
    }
)


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 16,
    min_log_ratio: float = 0.5,
    with_names: bool = False,
) -> DataFrame:
    """Scan each row (`doc_id`, `text`) and return its `doc_id` and the `spans` of detected secrets.

    A span has a `kind`, `start` and `end` offsets in code points (zero-based, end-exclusive), and the model's
    per-character log-likelihood ratio. Spans are sorted by start, then in `SECRET_KINDS` order. Matches of
    `SECRET_PATTERNS` are always reported, and different kinds may overlap. Any other run of at least `min_chars`
    key characters is reported as `random` if its ratio is at least `min_log_ratio`. Secret values are not
    returned. An assignment's span covers its value, or the whole match including the name if `with_names`
    is set; the ratio is always computed on the value.

    Null or empty texts have no spans, and texts are never truncated. Rows are scanned independently,
    even if their ids are null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    patterns = SECRET_PATTERNS | {
        RANDOM_KIND: (f"([A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}})", min_chars)
    }
    scan_udf = make_text_udf(
        partial(_scan_texts, model, patterns, min_log_ratio, with_names),
        f"array<struct<{SPAN_SCHEMA}>>",
    )
    return docs.select("doc_id", scan_udf("text").alias("spans"))


def _scan_texts(
    model: RandomnessModel,
    patterns: dict,
    min_log_ratio: float,
    with_names: bool,
    texts: pa.Array,
) -> pa.Array:
    strings, candidates = texts.to_pylist(), []
    for kind, (pattern, min_length) in patterns.items():
        # Prefilter with Arrow's much faster regex engine; Python's is still needed for the match offsets.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            matches = re.finditer(pattern, strings[row], re.ASCII)
            candidates += [
                (row, kind, match) for match in matches if len(match[1]) >= min_length
            ]
    ratios = model.log_ratios([match[1].rstrip("=") for _, _, match in candidates])
    spans = [[] for _ in strings]
    for (row, kind, match), ratio in zip(candidates, ratios.tolist()):
        if kind != RANDOM_KIND or ratio >= min_log_ratio:
            spans[row].append((kind, *match.span(0 if with_names else 1), ratio))
    return pa.array(
        [_sort_and_deduplicate_spans(row_spans) for row_spans in spans],
        pa.list_(SPAN_ARROW_TYPE),
    )


def _sort_and_deduplicate_spans(spans: list[tuple]) -> list[tuple]:
    """Sort the spans and drop `random` spans contained in a pattern match."""
    deduplicated, max_end = [], 0
    for kind, start, end, ratio in sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    ):
        if kind != RANDOM_KIND or end > max_end:
            deduplicated.append((kind, start, end, ratio))
            max_end = max(max_end, end)
    return deduplicated
