"""Infer each host's page template from equivalence classes of tokens.

Tokens generated by the same part of a template occur equally often on every page, so they share an
occurrence vector. Such a class is valid on a page if its tokens appear in order and it nests properly
with the other classes. See Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003).
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import Workspace
from broadsheet.llm.html_nodes import Node
from broadsheet.operators.joins import skew_aware_join

# Token kinds: an element, a text block, or the n-th occurrence of an element on a page (a "turn").
ELEMENT, TEXT, TURN = range(3)
# Text and repeat counts can match by chance on a few pages, so require a minimum support to treat them as fixed.
MIN_PAGES_FOR_TEXT, MIN_PAGES_FOR_TURNS = 5, 3


def infer_templates(
    workspace: Workspace, tokens: DataFrame, min_support: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `template` per `host` and any additional `layout` classes per `host` and `page`, both as JSON.

    `tokens` has one row per `host`, `page` and `token`, with its `kind`, `count`, first `position` and `prose`,
    the `element` and `turn` tokens that the prose is attributed to, and a hash of the page's `content`.
    Occurrence vectors are reduced to hashes during aggregation, so no single task has to hold all of a
    host's pages, however many there are.

    A template contains the classes that occur on at least two pages and a `min_support` fraction of all pages,
    which bounds it at `1 / min_support` times the average page's token count. A rarer class belongs to a layout
    if its pages (at least two) share an element found on no other page and are not all duplicates. It is joined
    only to those pages, so a host can have any number of layouts. The second result is None if there is no such class.
    """
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
        F.bit_xor("page").alias("page_set"),
        (F.min("content") != F.max("content")).alias("varies"),
        F.count("*").alias("pages"),
        F.sum("count").alias("occurrences"),
        F.min_by("position", "page").alias("position"),
        F.sum("prose").alias("prose"),
        F.max("kind").alias("kind"),
        F.max("element").alias("element"),
        F.max("turn").alias("turn"),
    )
    vectors = workspace.table(vectors.where("pages > 1"))
    host_sizes = vectors.groupBy("host").agg(F.max("pages").alias("host_pages"))
    vectors = skew_aware_join(vectors, host_sizes, ["host"])
    is_frequent = F.col("pages") >= min_support * F.col("host_pages")
    classes_json = F.to_json(
        F.sort_array(
            F.collect_list(F.struct("pages", "occurrences", "members")), asc=False
        )
    )
    templates = (
        _build_equivalence_classes(vectors.where(is_frequent))
        .groupBy("host")
        .agg(classes_json.alias("template"))
    )

    layout_elements = vectors.where(
        ~is_frequent & (F.col("kind") == ELEMENT) & F.col("varies")
    )
    layouts, metrics = workspace.measured(
        layout_elements.select("host", "page_set", "pages").distinct(),
        count=F.count("*"),
    )
    if not metrics["count"]:
        return templates, None
    rare_classes = _build_equivalence_classes(
        vectors.join(layouts, layouts.columns, "left_semi")
    )
    # A page contains either all tokens of a class or none, so the first token can serve as the join key.
    rare_classes = rare_classes.withColumn("token", F.col("members")[0]["token"])
    page_classes = skew_aware_join(
        tokens.select("host", "page", "token"), rare_classes, ["host", "token"]
    )
    page_classes = page_classes.dropDuplicates(["host", "page", "token"])
    return templates, page_classes.groupBy("host", "page").agg(
        classes_json.alias("layout")
    )


def _build_equivalence_classes(vectors: DataFrame) -> DataFrame:
    """Group tokens with the same occurrence vector into `members`, dropping text-only classes."""
    members = F.sort_array(
        F.collect_list(
            F.struct("position", "token", "kind", "prose", "element", "turn")
        )
    )
    classes = vectors.groupBy("host", "vector", "pages", "occurrences").agg(
        members.alias("members")
    )
    return classes.where(F.exists("members", lambda member: member["kind"] != TEXT))


@dataclass
class Template:
    """A host's equivalence classes, numbered in descending order of page count.

    Attributes:
        places: Maps each token to its class id and its rank within that class.
        sizes: The number of tokens in each class.
        slot_prose: Maps each element to its average amount of variable prose per page. For repeated elements,
            such as comments and teasers, this is divided by the square root of the repeat count. If the count
            is the same on every page, the occurrences have distinct roles and each gets its own slot.
        fields: Maps each slot that occurs exactly once on its pages to its class id.
    """

    places: dict[int, tuple[int, int]] = field(default_factory=dict)
    sizes: list[int] = field(default_factory=list)
    slot_prose: dict[int, float] = field(default_factory=dict)
    fields: dict[int, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str | None) -> "Template":
        """Parse the output of `infer_templates`: a template, optionally followed by a layout on a second line.

        Returns an empty template if no prose varies, since nothing can be inferred from duplicate pages.
        """
        template = cls()
        classes = [
            group for line in (text or "").splitlines() for group in json.loads(line)
        ]
        for class_id, group in enumerate(classes):
            kinds = (
                (ELEMENT, TEXT) if group["pages"] >= MIN_PAGES_FOR_TEXT else (ELEMENT,)
            )
            tokens = [
                member["token"]
                for member in group["members"]
                if member["kind"] in kinds
            ]
            template.places |= {
                token: (class_id, rank) for rank, token in enumerate(tokens)
            }
            template.sizes.append(len(tokens))
        tokens = [
            member | group | {"class": i}
            for i, group in enumerate(classes)
            for member in group["members"]
        ]
        fixed_prose = Counter()
        for token in tokens:
            if token["kind"] == TEXT and token["token"] in template.places:
                fixed_prose.update(
                    dict.fromkeys((token["element"], token["turn"]), token["prose"])
                )
        for slot in _iter_slots(tokens):
            variable_prose = slot["prose"] - fixed_prose[slot["token"]]
            template.slot_prose[slot["token"]] = variable_prose / sqrt(
                slot["pages"] * slot["occurrences"]
            )
            if slot["pages"] == slot["occurrences"]:
                template.fields[slot["token"]] = slot["class"]
        return template if any(template.slot_prose.values()) else cls()

    def match(self, nodes: list[Node]) -> set[int]:
        """Return the template-generated tokens for a page, i.e. those whose class is valid on that page."""
        sequence = [
            self.places[node.token] for node in nodes if node.token in self.places
        ]
        invalid = self._out_of_order(sequence)
        while (
            overlapping := self._crossing(
                [entry for entry in sequence if entry[0] not in invalid]
            )
        ) is not None:
            invalid.add(overlapping)
        return {
            token
            for token, (class_id, _) in self.places.items()
            if class_id not in invalid
        }

    def _out_of_order(self, sequence: list[tuple[int, int]]) -> set[int]:
        """Return the ids of classes whose tokens do not form complete repetitions in rank order."""
        expected_rank, invalid = defaultdict(int), set()
        for class_id, rank in sequence:
            if rank != expected_rank[class_id]:
                invalid.add(class_id)
            expected_rank[class_id] = (rank + 1) % self.sizes[class_id]
        return invalid | {class_id for class_id, rank in expected_rank.items() if rank}

    def _crossing(self, sequence: list[tuple[int, int]]) -> int | None:
        """Return the less frequent of the first two classes that overlap without nesting, or None if all nest."""
        open_classes = []
        for class_id, rank in sequence:
            if rank == 0:
                open_classes.append(class_id)
            if open_classes[-1] != class_id:
                return max(class_id, open_classes[-1])
            if rank == self.sizes[class_id] - 1:
                open_classes.pop()
        return None


def _iter_slots(tokens: list[dict]) -> Iterator[dict]:
    """Yield each element token, plus its `TURN` tokens if its repeat count is the same on all of its pages."""
    turns_by_element = defaultdict(list)
    for token in tokens:
        if token["kind"] == TURN:
            turns_by_element[token["element"], token["pages"]].append(token)
    for element in tokens:
        if element["kind"] == ELEMENT:
            yield element
            turns = turns_by_element[element["token"], element["pages"]]
            if (
                element["pages"] >= MIN_PAGES_FOR_TURNS
                and len(turns) * element["pages"] == element["occurrences"]
            ):
                yield from turns
