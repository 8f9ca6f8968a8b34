"""Split documents into lines, and slice texts by line byte offsets without splitting them again."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from broadsheet.llm.arrays import Ragged, concat_ranges, iter_text_slices

TRIM_CHARS = " \t\r\f\v"


def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents into bounded batches of `extract_line_positions` rows, plus each line's trimmed `content`."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy().astype(np.int64)
        for texts in iter_text_slices(batch["text"]):
            lines_by_text = pc.split_pattern(texts, "\n")
            lines = lines_by_text.flatten()
            line_counts = pc.list_value_length(lines_by_text).to_numpy()
            line_sizes = Ragged(pc.binary_length(lines).to_numpy() + 1, line_counts)
            text_sizes = line_sizes.sums()
            next_line_starts = np.cumsum(line_sizes.values) - np.repeat(
                np.cumsum(text_sizes) - text_sizes, line_counts
            )
            contents = pc.ascii_trim(lines, TRIM_CHARS)
            content_bytes = contents.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            columns = {
                "doc_id": np.repeat(doc_ids[: len(texts)], line_counts),
                "line_no": concat_ranges(
                    np.zeros_like(line_counts), line_counts
                ).astype(np.int32),
                "start": (next_line_starts - line_sizes.values).astype(np.int32),
                "end": (next_line_starts - 1).astype(np.int32),
                "id": np.fromiter(
                    map(xxh3_64_intdigest, content_bytes), np.uint64
                ).view(np.int64),
                "content": contents,
            }
            doc_ids = doc_ids[len(texts) :]
            yield pa.record_batch(columns).filter(pc.not_equal(contents, ""))


def extract_line_positions(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `line_no`, byte offsets (`start`, `end`) and a content hash (`id`) for each non-blank line."""

    def extract_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (lines.drop_columns("content") for lines in split_lines(batches))

    schema = "doc_id long, line_no int, start int, end int, id long"
    return docs.select("doc_id", "text").mapInArrow(extract_positions, schema)


def slice_by_byte_offsets(text_col: str, starts: Column, ends: Column) -> Column:
    """Extract substrings by byte offsets, in time linear in the text length. Negative-length slices are null."""

    def extract_slices(text_bytes: Column) -> Column:
        def extract_slice(start: Column, end: Column) -> Column:
            return F.when(
                start <= end,
                F.substring(text_bytes, start + 1, end - start).cast("string"),
            )

        return F.zip_with(starts, ends, extract_slice)

    return F.transform(F.array(F.col(text_col).cast("binary")), extract_slices)[0]
