"""Extract the main text of web pages from the largest content slot of each host's template."""

from collections import Counter
from collections.abc import Iterator
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import Workspace, materialize_lookup_table
from broadsheet.llm.html_nodes import (
    BOILERPLATE_BLOCKS,
    TEXT_BLOCKS,
    Node,
    parse_page,
    occurrence_token,
)
from broadsheet.llm.page_templates import ELEMENT, TEXT, TURN, Template, infer_templates

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
TOKENS = (
    "host",
    "page",
    "content",
    "token",
    "kind",
    "count",
    "position",
    "prose",
    "element",
    "turn",
)
# A list or container is treated as a menu if its link density exceeds this threshold.
MENUS = {"ul", "ol", "div", "section", "table"}
MENU_LINK_SHARE = 0.8
# Semantic content tags, and the score multiplier for slots at or inside them.
DECLARED, DECLARED_WEIGHT = ("article", "main"), 8
# Another template field is included in the article if its non-link text exceeds this fraction of the main slot's.
MIN_CONTINUATION_RATIO = 0.5


def extract_main_text(pages: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Extract the article text from each page (`page_id`, `url`, `html`).

    Returns `page_id`, `url`, `text` and `n_chars`.

    The first pass infers each host's template from the tokens found on at least `min_share` of its pages.
    Pages with a less common layout also get that layout's token classes, however rare it is. The second pass
    matches each page against its template, removes the template text, and selects the slot with the most
    non-link text across the host, excluding nested menus, adverts, forms and comments. Character references
    are decoded, whitespace is collapsed, and each text block becomes one line.

    A page with no host, or the only page of its host, is scored on its own elements. Null or empty HTML
    yields empty text, malformed markup is tolerated, and pages are never truncated. Ties go to the first
    slot. Each input row produces one output row, even if its id is null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    host = F.lower(F.regexp_extract("url", HOST, 1))
    pages = pages.select(
        "page_id", "url", "html", F.when(host != "", F.xxhash64(host)).alias("host")
    )
    pages = pages.withColumn("page", F.xxhash64("page_id", "html"))
    pages_with_host = pages.where("host IS NOT NULL").select("host", "page", "html")
    with Workspace() as workspace:
        tokens = pages_with_host.mapInArrow(
            _count_tokens, ", ".join(f"{name} long" for name in TOKENS)
        )
        templates, layouts = infer_templates(workspace, tokens, min_share)
        pages = pages.join(
            materialize_lookup_table(templates, F.length("template")), "host", "left"
        )
        if layouts is not None:
            pages = pages.join(
                materialize_lookup_table(layouts, F.length("layout")),
                ["host", "page"],
                "left",
            )
            pages = pages.withColumn(
                "template", F.concat_ws("\n", "template", "layout")
            )
    text = F.arrow_udf(_extract_texts, "string").asNondeterministic()(
        "html", "template"
    )
    texts = pages.select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


class _ParsedPage:
    """A parsed page with its non-boilerplate nodes grouped into slots (container elements).

    Attributes:
        slots: Maps each non-boilerplate node, in document order, to its nearest container (itself or an ancestor).
        declared: Maps each such node to its nearest `article` or `main` element (itself or an ancestor), if any.
        turns: Maps each slot to an occurrence token that distinguishes it from other elements with the same token.
        prose: Non-link character count per slot token and occurrence token, excluding nested slots.
    """

    def __init__(self, html: str | None):
        self.nodes = parse_page(html or "")
        root, wrappers = self.nodes[0], self._wrappers()
        self.slots = {root: root}
        self.declared = {root: None}
        self.turns = {root: occurrence_token(root, 1)}
        self.counts = Counter([root.token])
        self.prose = Counter()
        for node in self.nodes[1:]:
            self.counts[node.token] += 1
            if node.parent in self.slots and (
                node.text or node in wrappers or not self._is_furniture(node)
            ):
                self._admit(node)

    def token_rows(self) -> Iterator[tuple]:
        """Yield one row per distinct token, with the `TOKENS` columns from `content` onwards."""
        counts = self.counts.copy()
        content_hash = hash(
            tuple(
                node.token
                for node in self.slots
                if node.text and node.chars > node.link_chars
            )
        )
        for position, node in enumerate(self.nodes):
            if (occurrence := self.turns.get(node)) and self.counts[node.token] > 1:
                yield content_hash, occurrence, TURN, 1, position, self.prose[
                    occurrence
                ], node.token, None
            if count := counts.pop(node.token, 0):
                if not node.text:
                    yield content_hash, node.token, ELEMENT, count, position, self.prose.get(
                        node.token, 0
                    ), None, None
                elif slot := self.slots.get(node):
                    prose_chars = count * (node.chars - node.link_chars)
                    yield content_hash, node.token, TEXT, count, position, prose_chars, slot.token, self.turns[
                        slot
                    ]

    def main_text(self, template: Template) -> str:
        """Return the text of the article slots, prepending the headline if it is outside them."""
        template_tokens = template.match(self.nodes)
        roles = {
            slot: token if token in template.slot_prose else slot.token
            for slot, token in self.turns.items()
        }
        main_slot = self._main_slot(template, template_tokens, roles)
        included, excluded = self._article_roles(main_slot, template, roles)
        article_nodes, blocks, headline = set(), [], []
        for node in self.slots:
            if not node.text:
                if (
                    roles.get(node) in included
                    or node.parent in article_nodes
                    and roles.get(node) not in excluded
                ):
                    article_nodes.add(node)
            elif node.token not in template_tokens:
                if node.parent in article_nodes:
                    blocks.append(node)
                elif node.parent.name == "h1" and not article_nodes:
                    headline = [node]
        has_headline = any(block.parent.name == "h1" for block in blocks)
        return "\n".join(
            block.text for block in (blocks if has_headline else headline + blocks)
        )

    def _admit(self, node: Node) -> None:
        slot = self.slots[node] = (
            self.slots[node.parent] if node.text or node.name in TEXT_BLOCKS else node
        )
        self.declared[node] = (
            node if node.name in DECLARED else self.declared[node.parent]
        )
        if node.text:
            self.prose[slot.token] += node.chars - node.link_chars
            self.prose[self.turns[slot]] += node.chars - node.link_chars
        elif slot is node:
            self.turns[node] = occurrence_token(node, self.counts[node.token])

    def _main_slot(
        self, template: Template, template_tokens: set[int], roles: dict[Node, int]
    ) -> Node:
        """Return the slot with the most non-link text: host-wide if it is in the template, otherwise on this page."""

        def score_slot(slot: Node) -> float:
            page_score = self.prose[slot.token] / sqrt(self.counts[slot.token])
            base_score = (
                template.slot_prose[roles[slot]]
                if slot.token in template_tokens
                else page_score
            )
            return base_score * (DECLARED_WEIGHT if self.declared[slot] else 1)

        best_slot = ancestor = max(roles, key=score_slot)
        template_slot = max(
            (slot for slot in roles if slot.token in template_tokens),
            key=score_slot,
            default=None,
        )
        while ancestor and ancestor.token not in template_tokens:
            ancestor = ancestor.parent
        return (
            template_slot
            if template_slot and ancestor is template_slot and score_slot(template_slot)
            else best_slot
        )

    def _article_roles(
        self, main_slot: Node, template: Template, roles: dict[Node, int]
    ) -> tuple[set[int], set[int]]:
        """Return the slot roles to include in the article, and those to exclude even when nested inside it.

        Other template fields, such as a byline or teaser, are included only if comparable in length to the main slot.
        """
        semantic_element = self.declared[main_slot]
        role = roles[main_slot]
        if semantic_element and semantic_element.name == "article":
            return {roles[semantic_element]}, set()
        peer_roles = {
            peer
            for peer, group_id in template.fields.items()
            if group_id == template.fields.get(role)
        }
        min_prose_chars = MIN_CONTINUATION_RATIO * template.slot_prose.get(role, 0)
        return {role} | {
            peer for peer in peer_roles if template.slot_prose[peer] > min_prose_chars
        }, peer_roles

    def _wrappers(self) -> set[Node]:
        """Return elements exempt from boilerplate removal because they wrap the content and most of the text."""
        wrappers = set()
        for node in self.nodes:
            if node.name in ("main", "h1"):
                while (node := node.parent) and node not in wrappers:
                    wrappers.add(node)
        candidates = (
            node
            for node in wrappers
            if node.name == "form" or node.name not in BOILERPLATE_BLOCKS
        )
        return {node for node in candidates if 2 * node.chars > self.nodes[0].chars}

    def _is_furniture(self, element: Node) -> bool:
        if element.name == "header" and self.declared[element.parent]:
            return False
        return (
            element.is_marked
            or element.name in MENUS
            and element.link_chars > MENU_LINK_SHARE * element.chars
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(dict.fromkeys(TOKENS, pa.int64()))
    for batch in batches:
        for chunk in pa.table(batch).to_batches(max_chunksize=256):
            pages = zip(*chunk.to_pydict().values())
            rows = [
                (host, page, *row)
                for host, page, html in pages
                for row in _ParsedPage(html).token_rows()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _extract_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    encoded = templates.dictionary_encode(null_encoding="encode")
    parsed = [Template.from_json(text) for text in encoded.dictionary.to_pylist()]
    texts = [
        _ParsedPage(html.as_py()).main_text(parsed[index])
        for html, index in zip(pages, encoded.indices.to_pylist())
    ]
    return pa.array(texts, pa.string())
