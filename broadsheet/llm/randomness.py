"""Character-level Markov models that distinguish random strings from ordinary words and identifiers."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.arrays import Ragged
from broadsheet.llm.frames import lot
from broadsheet.llm.tokens import hash_ngrams

# Symbol 0 represents both start-of-string padding and any character outside the alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_SYMBOLS = len(ALPHABET) + 1
BYTE_TO_SYMBOL = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
# A context's maximum interpolation weight against lower orders, and the count at which it gets half that weight.
CONTEXT_WEIGHT, HALF_TRUSTED_COUNT = 0.7, 20

# Words that are common in identifiers, regardless of the corpus language.
PROGRAMMING_WORDS = """
    abstract access account add api application array auth backup buffer build cache check class client code
    column config connection content context controller count create current data default delete document
    element error event exception factory field file filter format function get group handler header http id
    image index init input item json key length line link list load local log manager map max message method
    model module name new node number object option output package page param path process project property
    provider query queue read request resource response result server service session set size source start
    state status stream string system table test text thread time type update url user value version view window
    work write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-probabilities of each symbol given the previous two, for random and for ordinary strings."""

    random: np.ndarray
    ordinary: np.ndarray

    def log_ratios(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's per-character log-likelihood ratio of random to ordinary."""
        trigrams = _encode_trigrams(strings)
        ratios = Ragged(
            self.random[trigrams.values] - self.ordinary[trigrams.values],
            trigrams.sizes,
        )
        return ratios.sums() / np.maximum(trigrams.sizes, 1)


def train_randomness_model(
    samples: DataFrame, max_samples: int = 100_000
) -> RandomnessModel:
    """Fit both models on up to `max_samples` of the distinct labelled strings (`text`, `is_random`).

    Rows containing a null are ignored. A class without samples gets a uniform distribution.
    """
    distinct = samples.select("text", "is_random").dropna().distinct()
    sampled = distinct.orderBy(lot("text"), "is_random").limit(max_samples).toArrow()
    class_masks = (sampled["is_random"], pc.invert(sampled["is_random"]))
    return RandomnessModel(
        *(
            _fit_markov_model(sampled["text"].filter(mask).to_pylist())
            for mask in class_masks
        )
    )


def generate_labelled_samples(
    docs: DataFrame, sample_documents: int = 400
) -> DataFrame:
    """Generate synthetic training strings (`text`, `is_random`) from about `sample_documents` documents.

    Use this when no hand-labelled data is available. Ordinary samples are corpus phrases formatted in common
    identifier styles. Each is paired with a random sample: the phrase's digest in a common key encoding.
    """
    sampled = docs.where(lot("doc_id") <= sample_documents / max(docs.count(), 1))
    phrases = F.regexp_extract_all(
        "text", F.lit("[A-Za-z][a-z]+(?: [A-Za-z][a-z]*){0,2}"), 0
    )
    phrases = sampled.select(F.explode(phrases).alias("phrase"))
    terms = [
        F.get(
            F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " "),
            _hash_bucket(salt, len(PROGRAMMING_WORDS)),
        )
        for salt in "abc"
    ]
    number = F.pmod(
        F.xxhash64("phrase"), _choose_by_hash("digits", *map(F.lit, [10, 100, 2100]))
    ).cast("string")
    templates = [
        ["phrase"],
        ["phrase", terms[0]],
        terms,
        [terms[0], "phrase", number],
        [terms[0], number, terms[1]],
    ]
    words = _choose_by_hash("form", *[F.concat_ws(" ", *parts) for parts in templates])
    digest = F.sha2("phrase", 256)
    samples = phrases.withColumns(
        {"words": words, "hex": digest, "b64": F.base64(F.unhex(digest))}
    )
    cased = _choose_by_hash(
        "case", "words", "words", F.initcap("words"), F.upper("words")
    )
    identifier = F.replace(
        cased,
        F.lit(" "),
        _choose_by_hash("separator", *map(F.lit, ["", "", "_", "_", "-", "/"])),
    )
    url_safe = F.translate("b64", "+/", "-_")
    base62 = F.translate("b64", "+/", "")
    base36 = F.regexp_replace("b64", "[^A-Z0-9]", "")
    key = F.left(
        _choose_by_hash(
            "encoding",
            "hex",
            F.upper("hex"),
            "b64",
            url_safe,
            base62,
            base36,
            F.lower(base36),
        ),
        F.lit(32),
    )
    samples = samples.select(identifier.alias("identifier"), key.alias("key"))
    return samples.selectExpr(
        "stack(2, identifier, false, key, true) AS (text, is_random)"
    )


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(F.lit(salt), "phrase"), num_buckets)


def _choose_by_hash(salt: str, *choices: Column | str) -> Column:
    return F.get(F.array(*choices), _hash_bucket(salt, len(choices)))


def _encode_trigrams(strings: Sequence[str]) -> Ragged:
    """Encode each character and the two preceding symbols as a trigram index."""
    padded = [
        b"  " + text.encode("ascii", "replace") if text else b"" for text in strings
    ]
    symbols = np.frombuffer(b"".join(padded).translate(BYTE_TO_SYMBOL), np.uint8)
    return hash_ngrams(
        Ragged(symbols, np.fromiter(map(len, padded), np.int64)),
        3,
        base=np.uint64(NUM_SYMBOLS),
    )


def _fit_markov_model(strings: Sequence[str]) -> np.ndarray:
    """Return the log of second-order transition probabilities interpolated with all lower orders."""
    trigram_counts = np.bincount(
        _encode_trigrams(strings).values.view(np.int64), minlength=NUM_SYMBOLS**3
    ).reshape([NUM_SYMBOLS] * 3)
    probabilities = 1 / NUM_SYMBOLS
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        context_counts = counts.sum(axis=-1, keepdims=True)
        weight = CONTEXT_WEIGHT * context_counts / (context_counts + HALF_TRUSTED_COUNT)
        probabilities = (
            weight * counts / np.maximum(context_counts, 1)
            + (1 - weight) * probabilities
        )
    return np.log(probabilities).astype(np.float32).ravel()
