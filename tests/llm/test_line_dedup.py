from random import Random

import numpy as np
import pyarrow as pa

from broadsheet.llm.line_dedup import dedup_lines
from broadsheet.llm.minhash import Banding
from tests.llm.prose import (
    collect_by_id,
    find_connected_components,
    documents,
    edited,
    prose,
    make_shingles,
    find_similar_pairs,
)


def brute_force_line_dedup(texts: list[str]) -> list[str]:
    lines = {
        (doc_id, line_number): line
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
    }
    components = find_connected_components(
        lines,
        find_similar_pairs(
            {
                line_id: make_shingles(line.strip(), 5)
                for line_id, line in lines.items()
            },
            0.8,
        ),
    )
    unique_lines = [
        (line_id[0], line)
        for line_id, line in lines.items()
        if components[line_id] == line_id
    ]
    return [
        "\n".join(line for line_doc_id, line in unique_lines if line_doc_id == doc_id)
        for doc_id in range(len(texts))
    ]


def test_dedup_lines_matches_brute_force(shuffling_spark):
    rng, lines = Random(5), []
    for length, num_copies in [(8, 10), (25, 60), (60, 90), (200, 8)]:
        original = prose(rng, length)
        lines += [
            edited(rng, original, rng.randrange(length // 7 + 2))
            for _ in range(num_copies)
        ]
    lines.append(prose(rng, 50))
    for _ in range(40):
        lines.append(edited(rng, lines[-1], 2))
    lines += [prose(rng, rng.randrange(30)) for _ in range(150)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    actual = collect_by_id(dedup_lines(documents(shuffling_spark, texts), tile_side=16))
    assert [
        actual[doc_id].text for doc_id in range(len(texts))
    ] == brute_force_line_dedup(texts)


def test_banding_finds_pairs_near_threshold_regardless_of_length():
    rng = Random(6)
    banding = Banding.for_recall(5, 6, 0.8, 0.995)
    pairs = []
    while len(pairs) < 1500:
        line = prose(rng, rng.choice([4, 12, 40, 120]))
        edited_line = edited(rng, line, len(line) // 100) + "x" * rng.randrange(5)
        a = make_shingles(line, 5)
        b = make_shingles(edited_line, 5)
        if 0.8 <= len(a & b) / len(a | b) <= 0.85:
            pairs.append((line, edited_line))
    (left_keys, left_sketch), (right_keys, right_sketch) = (
        banding.keys_and_sketches(pa.array(side)) for side in zip(*pairs)
    )
    hamming_distances = np.bitwise_count(left_sketch ^ right_sketch)
    assert (
        (left_keys == right_keys).any(axis=1)
        & (hamming_distances <= banding.sketch_errors)
    ).mean() >= 0.99
    assert (left_keys == np.roll(right_keys, 1, axis=0)).any(axis=1).mean() <= 0.002
    assert (
        np.bitwise_count(left_sketch ^ np.roll(right_sketch, 1))
        <= banding.sketch_errors
    ).mean() <= 0.1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = prose(Random(7), 50_000)
    rows = [
        (1, "ok\n\n ok \r\nno\n\n", "a", 1),
        (2, None, None, None),
        (3, "", "c", 3),
        (4, "no", "d", 4),
        (4, "no", "d", 4),
        (None, "unnamed", "e", 5),
        (5, f"{long_text}\n{long_text} end\nlast", "f", 6),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, removed string, id int"
    )
    assert sorted(dedup_lines(docs_df, removed_column="gone").collect()) == [
        (1, "ok\n\nno\n\n", "a", 1, [2]),
        (2, None, None, None, []),
        (3, "", "c", 3, []),
        (4, "", "d", 4, [0]),
        (5, f"{long_text}\nlast", "f", 6, [1]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
