"""Shards of near equal size: a k-d tree over document metadata.

A node of the tree covers a number of shards.  It is split along its widest
dimension, at the weighted median that gives each half bytes in proportion to
its shards, until a node holds one shard's target bytes.  The dimensions are
size, source and language; a hash of the id spreads equal values a little, so
a split can fall inside a source or among copies however large the group is.

Medians come from histograms that Spark sums up: one over the node, one more
inside the bin where the median lies.  Only these bins, a fixed number per
node, and the tree itself reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import add_positions
from .storage import stored

BINS = 4096
# Categories are told apart by this many hash values; those that share one lie together.
CATEGORIES = 256
# Sizes are placed on a log scale that ends at 2^40 bytes.
SIZE_SCALE = 40.0
ROW_BYTES = 8


@dataclass
class Node:
    """A box of the tree: which shards it covers, and how it is split."""

    first: int
    shards: int
    low: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])
    high: list[float] = field(default_factory=lambda: [1.0, 1.0, 1.0])
    cut: float = 0.0
    children: tuple[Node, ...] = ()

    @property
    def widest(self) -> int:
        return max(range(len(self.low)), key=lambda d: self.high[d] - self.low[d])

    def split(self, cut: float) -> tuple[Node, Node]:
        axis, left = self.widest, self.shards // 2
        lower, upper = list(self.high), list(self.low)
        lower[axis] = upper[axis] = cut
        self.cut = cut
        self.children = (Node(self.first, left, self.low, lower),
                         Node(self.first + left, self.shards - left, upper, self.high))
        return self.children


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _place(doc_id: Column, size: Column, source: Column, lang: Column) -> list[Column]:
    """A document's coordinates, each in [0, 1)."""
    spread = lambda seed: F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
    category = lambda value, seed: (F.pmod(F.xxhash64(value), F.lit(CATEGORIES)) + spread(seed)) / CATEGORIES
    return [F.log2(size + spread(1)) / SIZE_SCALE, category(source, 2), category(lang, 3)]


def _leaf(node: Node, place: list[Column]) -> Column:
    """The first shard of the leaf that a document falls into."""
    if not node.children:
        return F.lit(node.first)
    low, high = (_leaf(child, place) for child in node.children)
    return F.when(place[node.widest] < node.cut, low).otherwise(high)


def _histograms(rows: DataFrame, root: Node, spans: dict[int, tuple[int, float, float]]) -> dict[int, list[int]]:
    """Bytes in each bin of every given span (axis, low, high), keyed by the leaf it belongs to."""
    place = [F.col(f"x{d}") for d in range(3)]
    pick = F.create_map(*(v for leaf, span in spans.items()
                          for v in (F.lit(leaf), F.struct(*(F.lit(x).alias(k) for k, x in zip("alh", span))))))
    axis = F.element_at(F.array(*place), (F.col("span.a") + 1).cast("int"))
    bin_ = F.floor((axis - F.col("span.l")) / (F.col("span.h") - F.col("span.l")) * BINS)
    found = (rows.withColumn("leaf", _leaf(root, place)).where(F.col("leaf").isin(*spans))
             .withColumn("span", pick[F.col("leaf")])
             .withColumn("bin", F.greatest(F.lit(-1), F.least(F.lit(BINS), bin_)))
             .groupBy("leaf", "bin").agg(F.sum("size").alias("bytes")).collect())
    bins = {leaf: [0] * (BINS + 2) for leaf in spans}
    for row in found:
        bins[row["leaf"]][row["bin"] + 1] = row["bytes"]
    return bins


def build_tree(rows: DataFrame, shards: int) -> Node:
    """Split the space of ``x0``-``x2`` into boxes that hold equal shares of ``size``."""
    ranges = rows.agg(*(f(f"x{d}") for f in (F.min, F.max) for d in range(3))).first()
    root = Node(0, shards)
    if ranges[0] is not None:
        root.low = list(ranges[:3])
        root.high = [x + 1e-9 for x in ranges[3:]]
    nodes = [root] if shards > 1 else []
    while nodes:
        spans = {n.first: (n.widest, n.low[n.widest], n.high[n.widest]) for n in nodes}
        coarse = _histograms(rows, root, spans)
        wanted, inner = {}, {}
        for n in nodes:
            _, low, high = spans[n.first]
            reached = list(accumulate(coarse[n.first]))
            wanted[n.first] = reached[-1] * (n.shards // 2) / n.shards
            crossed = min(max(next((k for k, b in enumerate(reached) if b >= wanted[n.first]), 1) - 1, 0), BINS - 1)
            step = (high - low) / BINS
            inner[n.first] = (n.widest, low + crossed * step, low + (crossed + 1) * step)
        fine = _histograms(rows, root, inner)
        children = []
        for n in nodes:
            _, low, high = inner[n.first]
            reached = list(accumulate(fine[n.first]))[:BINS + 1]
            edge = min(range(BINS + 1), key=lambda k: abs(reached[k] - wanted[n.first]))
            children += n.split(low + edge * (high - low) / BINS)
        nodes = [n for n in children if n.shards > 1]
    return root


def _tree_of(docs: DataFrame, shards: int, columns: tuple[str, str, str, str]) -> tuple[DataFrame, Node]:
    doc_id, text, source, lang = (docs[c] for c in columns)
    place = _place(F.col("doc_id"), F.col("size"), F.col("source"), F.col("lang"))
    rows = stored(docs.select(doc_id.alias("doc_id"), _size(text).alias("size"), source.alias("source"),
                              lang.alias("lang"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
                  .select("doc_id", "size", "text_crc32", *(x.alias(f"x{d}") for d, x in enumerate(place))),
                  "metadata")
    return rows, build_tree(rows, shards)


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8), ``text_crc32``, ``shard`` and ``slot`` (the document's place
    in its shard, from 0 without gaps).  A null text counts as empty.  Nulls in
    id, source or language are values like others.  Rows that repeat an id and
    text lie in one shard, each with its own slot.  A text larger than a
    shard's share makes that shard larger.  An empty table gives an empty
    result.
    """
    rows, root = _tree_of(docs, shards, (id_col, text_col, source_col, lang_col))
    shard = _leaf(root, [F.col(f"x{d}") for d in range(3)])
    return add_positions(rows.select("doc_id", "size", "text_crc32", shard.alias("shard")),
                         ["shard"], ["doc_id", "text_crc32"], "slot")


def with_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """The documents with their ``shard`` as a column (it replaces one of that name).

    The tree decides from the row itself, so texts are not shuffled.
    """
    _, root = _tree_of(docs, shards, (id_col, text_col, source_col, lang_col))
    place = _place(docs[id_col], _size(docs[text_col]), docs[source_col], docs[lang_col])
    return docs.withColumn("shard", _leaf(root, place))
