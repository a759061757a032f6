"""Main-text extraction by wrapper induction.

Each host's pages are aligned incrementally to one slot tree by simple tree matching (Yang, 1991; Zhai and Liu, 2005).
Text that is constant in a slot across pages is template text. Among slots with varying text, the region with most of
the prose is the content. Menus and ads vary too, so elements marked as boilerplate ("furniture") are always excluded.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import slices_by_bytes
from tickloom.llm.blocks import map_groups, materialize, sanitize_utf8
from tickloom.llm.dom import TEXT_TAGS, TextBlock, Element, parse_html
from tickloom.operators.skew import join_lookup

# Tags, and keywords in classes, ids and roles, that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar banner footer "
    "contentinfo sidebar side aside complementary widget related recommended share sharing social tags notice alert "
    "cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login search ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo comment comments reply replies discussion disqus".split()
)
# Names containing these words are modifiers, such as `has-sidebar`, and do not identify the element's role.
_QUALIFIERS = frozenset("has with no without category tag".split())
_CONTENT_TAGS = ("article", "main")

# Text is constant if this fraction of a host's distinct pages have it in the same slot. Removing it from the content
# region also requires a minimum page count, since two pages may match by chance.
_TEMPLATE_SHARE, _MIN_TEMPLATE_PAGES = 0.8, 3
# The content region narrows to a child slot that holds `_REGION_SHARE` of its varying prose, or `_BODY_SHARE` once the
# headline has been reached.
_REGION_SHARE, _BODY_SHARE = 0.6, 0.8
# This many consecutive identical layouts form a record list, such as comments or teasers, and share a slot.
_MIN_RECORDS = 3
# Longer child lists are aligned in chunks, since matching is quadratic.
_ALIGNMENT_SPAN = 48

_PARSED_SCHEMA = (
    "page_id long, url string, host long, digest long, outline string, "
    "blocks array<struct<node: int, text: string, prose: int>>"
)
_SLOT_SCHEMA = (
    "host long, number int, parent int, rank int, label struct<tag: string, name: array<string>, is_marked: boolean>, "
    "holds_records boolean, is_furniture boolean"
)
_ALIGNED_SCHEMA = f"{_SLOT_SCHEMA}, layout long, node int"
_SCORED_SLOT_SCHEMA = f"{_SLOT_SCHEMA}, prose long, running_text long, is_list boolean, template array<long>"
_BATCH_ROWS = 4096


def extract_main_text(pages: DataFrame, group_bytes: int = 2**21) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block collapses to one space, and blocks are joined with
    newlines in document order. One wrapper is induced per host, from all its pages in id order. Parsing, counting and
    extraction run in parallel; only a host's distinct layouts, without their text, go through a single task.
    `group_bytes` sets how much HTML a task reads at once and does not affect the result. If a host has only one page,
    there is nothing to compare it with, so all its text counts as varying. Texts and layouts are keyed by 64-bit hashes.

    Null or empty HTML yields empty text. Pages without a host in their URL are processed independently. Every row is
    extracted, including duplicates and rows with a null id; duplicate pages count once for template detection. Regions
    that tie on the amount of prose are all kept.
    """
    parsed = materialize(_parse_pages(pages, group_bytes))
    aligned = materialize(_align_layouts(parsed)).withColumn(
        "slot", F.xxhash64("host", "number")
    )
    node_slots = aligned.where(F.col("layout").isNotNull()).select(
        "layout", "node", "slot"
    )
    slots = aligned.where(F.col("layout").isNull()).drop("layout", "node")
    templates = _detect_templates(
        _with_slots(
            parsed.drop("url", "outline", "texts"),
            node_slots,
            slots["slot", "is_furniture"],
        )
    )
    scored_slots = materialize(
        _score_slots(slots.join(templates, "slot", "left"))
    ).withColumn("slot", F.xxhash64("host", "number"))
    pages_with_slots = _with_slots(
        parsed.drop("outline"), node_slots, scored_slots.drop("host")
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _extract_page_text(*(value.as_py() for value in page))
                for page in zip(*batch.columns[2:])
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    positions = F.transform("blocks.node", lambda node: F.col("positions")[node]).alias(
        "positions"
    )
    extraction_input = pages_with_slots.select(
        "page_id",
        "url",
        F.to_json("slots").alias("slots"),
        positions,
        "blocks.hash",
        "texts",
    )
    extracted = extraction_input.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_host_texts(html_pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from pages of one host that fit in memory, and apply it to each of them."""
    wrapper, pages = _Wrapper(), []
    for html in html_pages:
        outline, blocks = _build_outline(parse_html(html))
        slots = wrapper.align(outline)
        pages.append([(slots[node], block) for node, block in blocks])
    template = wrapper.settle(pages)
    return [
        _extract_content(
            [(slot, b.text) for slot, b in page if (slot, b.text) not in template]
        )
        for page in pages
    ]


def _parse_pages(pages: DataFrame, group_bytes: int) -> DataFrame:
    """Parse each page into an `outline`, a host-scoped `layout` hash, and separate `blocks` and `texts` arrays."""
    schema = _ddl_to_arrow_schema(_PARSED_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "html", group_bytes):
            batch_pages = batch.to_pylist()
            for page in batch_pages:
                outline, blocks = _build_outline(parse_html(page.pop("html")))
                page["outline"] = json.dumps(outline)
                page["blocks"] = [
                    (node, block.text, block.prose) for node, block in blocks
                ]
            yield pa.RecordBatch.from_pylist(batch_pages, schema)

    def to_block_metadata(block: Column) -> Column:
        hashed_block = block.withField("hash", F.xxhash64(block["text"])).withField(
            "length", F.length(block["text"])
        )
        return hashed_block.dropFields("text")

    host = F.lower(
        F.regexp_extract(
            "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_utf8("html"),
    )
    df = df.withColumn(
        "host",
        F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64("page_id", "html")),
    )
    parsed = df.withColumn("digest", F.xxhash64("html")).mapInArrow(
        parse_batches, _PARSED_SCHEMA
    )
    return parsed.select(
        "page_id",
        "url",
        "host",
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", "digest").alias(
            "order"
        ),
        "outline",
        F.xxhash64("host", "outline").alias("layout"),
        F.transform("blocks", to_block_metadata).alias("blocks"),
        F.col("blocks.text").alias("texts"),
    )


def _align_layouts(parsed: DataFrame) -> DataFrame:
    """Build each host's slot tree. Rows with a `layout` map a `node` to a slot `number`; the others describe slots."""
    schema = _ddl_to_arrow_schema(_ALIGNED_SCHEMA)

    def align_host(host: int, layouts: Iterable[dict]) -> Iterator[dict]:
        wrapper = _Wrapper()
        slot_ids = {}
        prose = Counter()
        for layout in layouts:
            slots = wrapper.align(json.loads(layout["outline"]))
            for entry in layout["nodes"] or ():
                prose[slots[entry["node"]]] += entry["prose"]
            for node, slot in enumerate(slots):
                slot_id = slot_ids.setdefault(slot, len(slot_ids))
                yield {
                    "host": host,
                    "number": slot_id,
                    "layout": layout["layout"],
                    "node": node,
                }
        wrapper.mark_furniture(wrapper.root, _sum_subtree_prose(prose.items()))
        for rank, slot in enumerate(wrapper.root.subtree()):
            position = {
                "host": host,
                "number": slot_ids[slot],
                "parent": slot_ids.get(slot.parent),
                "rank": rank,
            }
            yield position | {
                "label": slot.label,
                "holds_records": slot.holds_records,
                "is_furniture": slot.is_furniture,
            }

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host_groups = itertools.groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("host")
        )
        rows = itertools.chain.from_iterable(itertools.starmap(align_host, host_groups))
        while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    node_prose = (
        parsed.select("layout", F.inline("blocks"))
        .groupBy("layout", "node")
        .agg(F.sum("prose").alias("prose"))
    )
    layout_nodes = node_prose.groupBy("layout").agg(
        F.collect_list(F.struct("node", "prose")).alias("nodes")
    )
    distinct_layouts = parsed.groupBy("host", "layout", "outline").agg(
        F.min("order").alias("order")
    )
    sorted_layouts = (
        distinct_layouts.join(layout_nodes, "layout", "left")
        .repartition("host")
        .sortWithinPartitions("host", "order")
    )
    return sorted_layouts.drop("order").mapInArrow(align_batches, _ALIGNED_SCHEMA)


def _with_slots(
    parsed: DataFrame, node_slots: DataFrame, slots: DataFrame
) -> DataFrame:
    """Add `slots`, the slot records that a page uses, and `positions`, each node's index into that array."""
    nodes_by_slot = node_slots.groupBy("layout", "slot").agg(
        F.collect_list("node").alias("nodes")
    )
    slot_entry = F.struct(F.struct(*slots.columns).alias("slot"), "nodes")
    layouts = (
        join_lookup(nodes_by_slot, slots, "slot")
        .groupBy("layout")
        .agg(F.collect_list(slot_entry).alias("used"))
    )
    nodes = F.transform(
        "used.nodes",
        lambda node_ids, i: F.transform(
            node_ids, lambda node: F.struct(node, i.alias("at"))
        ),
    )
    positions = F.sort_array(F.flatten(nodes))["at"].alias("positions")
    return join_lookup(
        parsed,
        materialize(
            layouts.select("layout", F.col("used.slot").alias("slots"), positions)
        ),
        "layout",
    )


def _detect_templates(pages_with_slots: DataFrame) -> DataFrame:
    """Compute each slot's own `varying_prose` and its `template` hashes, using the same rules as `_Wrapper.settle`."""

    def get_slot(block: Column) -> Column:
        return F.col("slots")[F.col("positions")[block["node"]]]

    body = F.filter("blocks", lambda block: ~get_slot(block)["is_furniture"])
    body = F.transform(
        body,
        lambda block: block.withField("slot", get_slot(block)["slot"]).dropFields(
            "node"
        ),
    )
    bodies = pages_with_slots.select("host", "order", body.alias("body")).where(
        F.size("body") > 0
    )
    page_hash = F.xxhash64(
        F.filter("body", lambda block: block["prose"] > 0)["hash"]
    ).alias("page")
    distinct_pages = materialize(
        bodies.groupBy("host", page_hash).agg(F.max_by("body", "order").alias("body"))
    )
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("pages"))
    blocks = join_lookup(distinct_pages, page_counts, "host").select(
        "page", "pages", F.inline("body")
    )
    text_stats = blocks.groupBy("slot", "hash", "length", "pages").agg(
        F.count_distinct("page").alias("votes"), F.sum("prose").alias("prose")
    )
    doc_freq = F.col("votes")
    is_constant = doc_freq >= F.greatest(F.lit(2), _TEMPLATE_SHARE * F.col("pages"))
    slot_totals = text_stats.groupBy("slot").agg(
        F.sum(F.when(is_constant, doc_freq * F.col("length")).otherwise(0)).alias(
            "fixed"
        ),
        F.sum(F.when(~is_constant, doc_freq * F.col("length")).otherwise(0)).alias(
            "varying"
        ),
        F.sum("prose").alias("prose"),
        F.sum(F.when(~is_constant, F.col("prose")).otherwise(0)).alias("varying_prose"),
        F.collect_list(
            F.when(is_constant & (doc_freq >= _MIN_TEMPLATE_PAGES), F.col("hash"))
        ).alias("template"),
    )
    has_near_duplicates = (F.col("varying") > 0) & (F.col("varying") < F.col("fixed"))
    return slot_totals.select(
        "slot",
        F.when(has_near_duplicates, F.col("prose"))
        .otherwise(F.col("varying_prose"))
        .alias("varying_prose"),
        F.when(~has_near_duplicates, F.col("template")).alias("template"),
    )


def _score_slots(slots: DataFrame) -> DataFrame:
    """Roll up varying prose through each host's tree, so that extracting a page requires only its own slots."""
    schema = _ddl_to_arrow_schema(_SCORED_SLOT_SCHEMA)

    def score_host(host_slots: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = host_slots.sort_by("rank").to_pylist()
        tree = _rebuild_slot_tree(rows)
        _assign_prose_weights(
            tree[0],
            _sum_subtree_prose(
                (slot, row["varying_prose"] or 0) for slot, row in zip(tree, rows)
            ),
        )
        for slot, row in zip(tree, rows):
            template = [] if slot.tag == "h1" else row["template"] or []
            row.update(
                prose=slot.prose,
                running_text=slot.running_text,
                is_list=slot.is_list,
                template=template,
            )
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_groups(slots, ["host"], score_host, _SCORED_SLOT_SCHEMA)


def _extract_page_text(
    slots_json: str, positions: list[int], hashes: list[int], texts: list[str]
) -> str:
    rows = json.loads(slots_json)
    slots = _rebuild_slot_tree(rows)
    templates = [set(row["template"]) for row in rows]
    for slot, row in zip(slots, rows):
        slot.prose, slot.running_text, slot.is_list = (
            row["prose"],
            row["running_text"],
            row["is_list"],
        )
    return _extract_content(
        [
            (slots[i], text)
            for i, text_hash, text in zip(positions, hashes, texts)
            if text_hash not in templates[i]
        ]
    )


def _rebuild_slot_tree(rows: list[dict]) -> list[_Slot]:
    """Rebuild the slot tree from its serialized rows and return the slot for each row, in input order."""
    slots = {}
    for row in sorted(rows, key=itemgetter("rank")):
        if row["number"] not in slots:
            label = _Label(
                row["label"]["tag"],
                tuple(row["label"]["name"]),
                row["label"]["is_marked"],
            )
            parent = slots.get(row.get("parent"))
            slot = _Slot(
                label,
                parent,
                holds_records=row["holds_records"],
                is_furniture=row["is_furniture"],
            )
            slots[row["number"]] = slot
            if label.tag in TEXT_TAGS:
                parent.texts[label] = slot
            elif parent:
                parent.layouts.append(slot)
    return [slots[row["number"]] for row in rows]


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


class _Label(NamedTuple):
    """The key on which two elements are matched."""

    tag: str
    name: tuple[str, ...] = ()
    is_marked_furniture: bool = False

    @classmethod
    def of(cls, element: Element) -> _Label:
        names = [name for name in element.names if _QUALIFIERS.isdisjoint(name)]
        is_boilerplate = element.tag in _BOILERPLATE_TAGS or not all(
            map(_BOILERPLATE_WORDS.isdisjoint, names)
        )
        return cls(element.tag, names[0] if names else (), is_boilerplate)


@dataclass(frozen=True, eq=False)
class _Shape:
    """An element's layout without its text. Shapes are interned, so equal layouts share one instance."""

    label: _Label
    children: tuple[_Shape, ...]


@dataclass(eq=False)
class _Slot:
    """A node in a host's layout tree. Sibling text elements share one slot per label, regardless of order."""

    label: _Label
    parent: _Slot | None = None
    layouts: list[_Slot] = field(default_factory=list)
    texts: dict[_Label, _Slot] = field(default_factory=dict)
    alignments: dict[_Shape, list[_Slot]] = field(default_factory=dict)
    holds_records: bool = False
    is_furniture: bool = False
    # Host-wide totals: the varying prose in this subtree, and the portion of it outside the child layouts.
    prose: int = 0
    running_text: int = 0
    is_list: bool = False

    @property
    def tag(self) -> str:
        return self.label.tag

    def lineage(self) -> Iterator[_Slot]:
        slot = self
        while slot:
            yield slot
            slot = slot.parent

    def subtree(self) -> Iterator[_Slot]:
        yield self
        for child in (*self.layouts, *self.texts.values()):
            yield from child.subtree()


_Page = list[tuple[_Slot, TextBlock]]
# An element's label and the outlines of its children. Nodes are numbered in document order.
_Outline = tuple[_Label, tuple["_Outline", ...]]


def _build_outline(root: Element) -> tuple[_Outline, list[tuple[int, TextBlock]]]:
    """Return a page's outline and its (node, block) pairs. Sibling text elements with equal outlines share a node."""

    def visit(element: Element) -> tuple[_Outline, list[tuple[int, TextBlock]], int]:
        children, blocks, offsets, size = [], [], {}, 1
        for child in element.children:
            if isinstance(child, TextBlock):
                blocks.append((0, child))
            elif not child.is_hidden:
                outline, child_blocks, child_size = visit(child)
                offset = (
                    offsets.setdefault(outline, size)
                    if child.tag in TEXT_TAGS
                    else size
                )
                blocks += [(offset + node, block) for node, block in child_blocks]
                if offset == size:
                    children.append(outline)
                    size += child_size
        return (_Label.of(element), tuple(children)), blocks, size

    return visit(root)[:2]


class _Wrapper:
    def __init__(self) -> None:
        self.root = _Slot(_Label("body"))
        self._shapes: dict[tuple, _Shape] = {}

    def align(self, outline: _Outline) -> list[_Slot]:
        """Assign each outline node to a slot, creating slots for nodes that match no earlier page."""
        slots, shapes = [], {}
        self._shape(outline, shapes)
        self._place(outline, self.root, shapes, slots)
        return slots

    def settle(self, pages: list[_Page]) -> set[tuple[_Slot, str]]:
        """Flag boilerplate slots, score slots by varying prose, and return the template's (slot, text) pairs."""
        self.mark_furniture(
            self.root,
            _sum_subtree_prose(
                (slot, block.prose) for page in pages for slot, block in page
            ),
        )
        bodies = filter(
            None,
            ([entry for entry in page if not entry[0].is_furniture] for page in pages),
        )
        distinct_pages = {
            tuple(block.text for _, block in body if block.prose): body
            for body in bodies
        }.values()
        doc_freq = Counter(
            entry
            for body in distinct_pages
            for entry in {(slot, block.text) for slot, block in body}
        )
        constant = {
            entry
            for entry, count in doc_freq.items()
            if count >= max(2, _TEMPLATE_SHARE * len(distinct_pages))
        }
        # A slot with some varying text but more constant text indicates near-duplicates of one article.
        constant_chars = Counter()
        varying_chars = Counter()
        for (slot, text), count in doc_freq.items():
            (constant_chars if (slot, text) in constant else varying_chars)[
                slot
            ] += count * len(text)
        constant = {
            (slot, text)
            for slot, text in constant
            if not 0 < varying_chars[slot] < constant_chars[slot]
        }
        blocks = (entry for body in distinct_pages for entry in body)
        _assign_prose_weights(
            self.root,
            _sum_subtree_prose(
                (slot, b.prose) for slot, b in blocks if (slot, b.text) not in constant
            ),
        )
        return {
            entry
            for entry in constant
            if doc_freq[entry] >= _MIN_TEMPLATE_PAGES and entry[0].tag != "h1"
        }

    def mark_furniture(self, slot: _Slot, prose: Counter[_Slot]) -> None:
        """Flag boilerplate recursively, ignoring markers on containers that hold the headline and most of the prose."""
        is_header = "header" in (slot.tag, *slot.label.name)
        for child in (*slot.layouts, *slot.texts.values()):
            is_page_container = prose[child] > _REGION_SHARE * prose[
                self.root
            ] and _has_headline(child)
            is_article_headline = (
                child.tag == "h1" and is_header and slot.parent is not self.root
            )
            inherited = (
                slot.parent.is_furniture if is_article_headline else slot.is_furniture
            )
            child.is_furniture = inherited or (
                child.label.is_marked_furniture and not is_page_container
            )
            self.mark_furniture(child, prose)

    def _shape(self, outline: _Outline, shapes: dict[int, _Shape]) -> _Shape:
        (tag, name, is_boilerplate), child_outlines = outline
        children = [self._shape(child, shapes) for child in child_outlines]
        layouts = tuple(child for child in children if child.label.tag not in TEXT_TAGS)
        key = (_Label(tag, tuple(name), is_boilerplate), layouts)
        if key not in self._shapes:
            self._shapes[key] = _Shape(*key)
        shapes[id(outline)] = self._shapes[key]
        return self._shapes[key]

    def _place(
        self,
        outline: _Outline,
        slot: _Slot,
        shapes: dict[int, _Shape],
        slots: list[_Slot],
    ) -> None:
        slots.append(slot)
        shape = shapes[id(outline)]
        if shape not in slot.alignments:
            slot.alignments[shape] = _align_children(slot, shape.children)
        layouts = iter(slot.alignments[shape])
        for child in outline[1]:
            label = shapes[id(child)].label
            if label.tag in TEXT_TAGS:
                if label not in slot.texts:
                    slot.texts[label] = _Slot(label, slot)
                self._place(child, slot.texts[label], shapes, slots)
            else:
                self._place(child, next(layouts), shapes, slots)


def _assign_prose_weights(root: _Slot, prose: Counter[_Slot]) -> None:
    """Set each slot's `prose`, `running_text` and `is_list` from the host-wide varying prose totals."""
    for slot in root.subtree():
        slot.prose = prose[slot]
        slot.running_text = prose[slot] - sum(prose[child] for child in slot.layouts)
        record_prose = sum(
            prose[child]
            for child in slot.layouts
            if child.holds_records and child.layouts
        )
        slot.is_list = slot.holds_records or (
            record_prose > _REGION_SHARE * prose[slot] and not _has_headline(slot)
        )


def _extract_content(varying_blocks: list[tuple[_Slot, str]]) -> str:
    """Return the varying text in the content region, plus the headline if it is outside that region."""
    blocks = [(slot, text) for slot, text in varying_blocks if not slot.is_furniture]
    if not blocks:
        return ""
    page_slots = {
        ancestor for slot in {slot for slot, _ in blocks} for ancestor in slot.lineage()
    }
    region = next(slot for slot in page_slots if not slot.parent)
    while region.tag != "article" and (subregion := _narrow_region(region, page_slots)):
        region = subregion
    content_slots = {
        slot
        for slot in page_slots
        if region in slot.lineage() and not _is_in_link_list(slot, region)
    }
    if all(slot.tag != "h1" for slot in content_slots):
        content_slots |= {
            slot for slot in page_slots if slot.tag == "h1" and slot.prose
        }
    return "\n".join(text for slot, text in blocks if slot in content_slots)


def _is_in_link_list(slot: _Slot, region: _Slot) -> bool:
    """Return whether a slot is in a list or container that holds only links on every page."""
    return (
        slot is not region
        and not (slot if slot.tag not in TEXT_TAGS else slot.parent).prose
    )


def _narrow_region(region: _Slot, page_slots: set[_Slot]) -> _Slot | None:
    """Return the child slot to narrow a page's content region to, if any, based on host-wide prose totals."""
    layouts = [slot for slot in region.layouts if slot in page_slots]
    candidates = [slot for slot in layouts if not slot.is_list]
    candidates = [
        slot for slot in candidates if slot.tag in _CONTENT_TAGS
    ] or candidates
    if not candidates:
        return None
    best = max(candidates, key=lambda slot: slot.prose)
    has_same_label_sibling = sum(slot.label == best.label for slot in layouts) > 1
    if has_same_label_sibling and (best.label.name or best.tag == "section"):
        return None
    has_headline = any(
        slot.tag == "h1" and slot in page_slots for slot in region.texts.values()
    )
    min_share = _BODY_SHARE if has_headline else _REGION_SHARE
    return (
        best
        if best.prose
        >= min_share * (region.running_text + sum(slot.prose for slot in candidates))
        else None
    )


def _has_headline(slot: _Slot) -> bool:
    return slot.tag in ("h1", "main") or any(
        map(_has_headline, (*slot.layouts, *slot.texts.values()))
    )


def _sum_subtree_prose(prose_counts: Iterable[tuple[_Slot, int]]) -> Counter[_Slot]:
    """Sum the prose characters in each slot and its descendants."""
    slot_totals, subtree_totals = Counter(), Counter()
    for slot, char_count in prose_counts:
        slot_totals[slot] += char_count
    for slot, char_count in slot_totals.items():
        for ancestor in slot.lineage():
            subtree_totals[ancestor] += char_count
    return subtree_totals


def _align_children(parent: _Slot, shapes: Sequence[_Shape]) -> list[_Slot]:
    """Return the slot for each child layout. Unmatched layouts get a new slot between their neighbours."""
    runs: list[tuple[_Shape, int]] = []
    for shape, group in itertools.groupby(shapes):
        count = len(list(group))
        is_generic_leaf = (
            not shape.label.name
            and not shape.children
            and shape.label.tag in ("div", "td")
        )
        runs += (
            [(shape, 1)] * count
            if is_generic_leaf or count < _MIN_RECORDS
            else [(shape, count)]
        )
    assigned, cursor = [], 0
    for start in range(0, len(runs), _ALIGNMENT_SPAN):
        chunk, candidates = (
            runs[start : start + _ALIGNMENT_SPAN],
            parent.layouts[cursor : cursor + 2 * _ALIGNMENT_SPAN],
        )
        matches = _find_best_matching(candidates, [shape for shape, _ in chunk])[1]
        for i, (shape, count) in enumerate(chunk):
            if i in matches:
                cursor = parent.layouts.index(candidates[matches[i]], cursor)
            else:
                parent.layouts.insert(cursor, _Slot(shape.label, parent))
            parent.layouts[cursor].holds_records |= count > 1
            assigned += [parent.layouts[cursor]] * count
            cursor += 1
    return assigned


def _tree_match_score(slot: _Slot, shape: _Shape) -> int:
    """Return the simple tree matching score: the maximum number of node pairs preserving labels, parents and order."""
    if slot.label != shape.label:
        return 0
    return (
        1
        + _find_best_matching(
            slot.layouts[:_ALIGNMENT_SPAN], shape.children[:_ALIGNMENT_SPAN]
        )[0]
    )


def _find_best_matching(
    slots: Sequence[_Slot], shapes: Sequence[_Shape]
) -> tuple[int, dict[int, int]]:
    """Return the score and shape-to-slot index map of the best order-preserving matching of two subtree lists."""
    scores = [[_tree_match_score(slot, shape) for shape in shapes] for slot in slots]
    dp = [[0] * (len(shapes) + 1) for _ in range(len(slots) + 1)]
    for i in reversed(range(len(slots))):
        for j in reversed(range(len(shapes))):
            dp[i][j] = max(dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + scores[i][j])
    matches, i, j = {}, 0, 0
    while i < len(slots) and j < len(shapes):
        if scores[i][j] and dp[i][j] == dp[i + 1][j + 1] + scores[i][j]:
            matches[j] = i
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    return dp[0][0], matches
