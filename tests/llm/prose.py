"""Synthetic text generators and brute-force reference implementations for operator tests."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product
from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, label int"
SYLLABLES = ["ba", "den", "fi", "gor", "ka", "lu", "mé", "nor", "pi", "sa", "tum", "vo"]
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
ZIPF_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5))
)


def prose(random: Random, words: int) -> str:
    return " ".join(
        random.choices(VOCABULARY, cum_weights=ZIPF_CUMULATIVE_WEIGHTS, k=words)
    )


def edited(random: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[random.randrange(len(words))] = random.choice(VOCABULARY)
    return " ".join(words)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(3)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(tokens, size: int) -> set:
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def find_similar_pairs(sets: dict, threshold: float) -> list[tuple]:
    exact_threshold = Fraction(str(threshold))
    non_empty_sets = [(key, items) for key, items in sets.items() if items]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(non_empty_sets, 2)
        if len(x & y) >= exact_threshold * len(x | y)
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_node_degrees(edges) -> Counter:
    return Counter(node for edge in edges for node in edge)


def rude(random: Random, words: int) -> str:
    """Generate text in which about one word in thirty (at least one) is a synthetic toxic term."""
    tokens = prose(random, words).split(" ")
    for position in random.sample(range(words), words // 30 + 1):
        tokens[position] = random.choice(
            ["grobnak", "Grobnaks!", "zwurf", "zwurfing", "krelt,"]
        )
    return " ".join(tokens)
