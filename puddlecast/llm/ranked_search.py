"""Find the documents that match each query best, with a compressed quadtree over terms and documents.

The texts become a grid: a row per query term, a column per document, and in
each cell the impact of the term on the document's score.  A quadtree halves both
sides at each level, leaves out empty quarters and keeps each remaining one's
highest impact.  A query follows the rows of all its terms at once: for a range
of documents, its terms' cells give the highest score that any of them can have,
so the most promising ranges are split first, and the search ends when no range
can reach the documents already found.

Rows are spread evenly over the grid, so a cell soon holds one term only and its
maximum says more.

Scores are those of BM25 in whole numbers, so they do not depend on the order in
which parts are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType

from .storage import stored
from .terms import BETWEEN_LETTERS_AND_DIGITS, term_slices

# Documents in one tree, as a power of two, and ranges that are split at once.
TREE_BITS = 14
SPLIT_AT_ONCE = 512
# The most frequent query terms, by which documents are ordered.
ORDERING_TERMS = 12
# Queries that are searched together.
BLOCK_BYTES = 8 << 20
# BM25's k1 in tenths and b in percent.
SATURATION, BY_LENGTH = 8, 90


class Level(NamedTuple):
    """The non-empty cells of one level: which quarters hold anything, the first of them below, the highest impact."""

    quarters: np.ndarray
    below: np.ndarray
    highest: np.ndarray


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each bit of numbers below 2^32."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def build_tree(row: np.ndarray, column: np.ndarray, impact: np.ndarray, bits: int) -> list[Level]:
    """The levels of a quadtree over a grid of ``2^bits`` rows and columns, from the whole grid down to single cells."""
    code = _spread(row) << np.uint64(1) | _spread(column)
    order = np.argsort(code, kind="stable")
    code, highest = code[order], impact[order]
    levels = [Level(np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64), highest)]
    for _ in range(bits):
        parent = code >> np.uint64(2)
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])[:len(parent)])
        quarter = np.left_shift(1, (code & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
        highest = np.maximum.reduceat(highest, first)
        levels.append(Level(np.bitwise_or.reduceat(quarter, first), first, highest))
        code = parent[first]
    return levels[::-1]


# How many quarters before each one are taken, for every combination of quarters.
_BEFORE = np.array([[bin(taken & ((1 << q) - 1)).count("1") for q in range(4)] for taken in range(16)], np.int64)


def search(levels: list[Level], rows: np.ndarray, weights: np.ndarray, most: int, least: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """(columns, scores) of all documents that may be among the ``most`` best, if they reach ``least``.

    Ranges are split in order of the highest score that they allow.  Those that
    allow as much as the last of the best documents are split too, so ties are
    all returned.
    """
    bits = len(levels) - 1
    reached = [np.zeros((0, 2), np.int64)]
    best = np.full(most, least, np.int64)
    # Ranges yet to be split: their level, numbers and bounds, and the cell of each term's row (-1: empty).
    waiting = [(0, np.zeros(1, np.int64), np.array([int(levels[0].highest[0] * weights.sum())]),
                np.zeros((1, len(rows)), np.int64))]
    while waiting:
        at = max(range(len(waiting)), key=lambda k: (waiting[k][2][0], waiting[k][0]))
        level, ranges, bounds, cells = waiting.pop(at)
        open_ = bounds >= best[0]
        ranges, bounds, cells = ranges[open_], bounds[open_], cells[open_]
        if len(ranges) > SPLIT_AT_ONCE:
            waiting.append((level, ranges[SPLIT_AT_ONCE:], bounds[SPLIT_AT_ONCE:], cells[SPLIT_AT_ONCE:]))
            ranges, cells = ranges[:SPLIT_AT_ONCE], cells[:SPLIT_AT_ONCE]
        if not len(ranges):
            continue
        here, below = levels[level], levels[level + 1]
        lower = (rows >> (bits - level - 1) & 1) * 2
        taken = np.where(cells >= 0, here.quarters[cells], 0)
        first = here.below[cells]
        halves = [np.where(taken >> (lower + half) & 1, first + _BEFORE[taken, lower + half], -1) for half in (0, 1)]
        cells = np.stack(halves, 1).reshape(-1, len(rows))
        ranges = (ranges[:, None] * 2 + np.arange(2)).ravel()
        bounds = np.where(cells >= 0, below.highest[cells], 0) @ weights
        likely = (bounds >= best[0]) & (bounds > 0)
        ranges, bounds, cells = ranges[likely], bounds[likely], cells[likely]
        if level + 1 == bits:
            reached.append(np.stack([ranges, bounds], 1))
            best = np.sort(np.append(best, bounds))[-most:]
        elif len(ranges):
            order = np.argsort(-bounds, kind="stable")
            waiting.append((level + 1, ranges[order], bounds[order], cells[order]))
    found = np.concatenate(reached)
    found = found[found[:, 1] >= best[0]]
    return found[:, 0], found[:, 1]


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts, in thousandths, if ``holding`` of all documents have it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, length: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What terms that occur so many times add to the scores of documents of this length, in millionths."""
    size = 100 - BY_LENGTH + BY_LENGTH * length * documents // words
    return 1_000_000_000 * times // (1000 * times + SATURATION * size)


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    """Each document's length, and its terms of the vocabulary with their number of occurrences."""
    wanted = pa.array(vocabulary, pa.string())
    for batch in batches:
        for first, last, terms in term_slices(batch.column(1), BETWEEN_LETTERS_AND_DIGITS):
            length = np.bincount(terms.row - first, minlength=last - first)
            number = np.asarray(pc.fill_null(pc.index_in(terms.names, wanted), -1), np.int64)[terms.code]
            width = max(len(vocabulary), 1)
            found, times = np.unique(((terms.row - first) * width + number)[number >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(last - first + 1) * width), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (found % width, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(length, pa.int64()),
                                              *lists], ["doc_id", "length", "terms", "times"]).filter(pa.array(length > 0))


class Query(NamedTuple):
    """An item with the grid rows and weights of its terms."""

    item: object
    terms: np.ndarray
    weights: np.ndarray


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], row: np.ndarray, documents: int, words: int,
            most: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among those of a task, which are searched tree by tree."""
    bits = max(TREE_BITS, len(row).bit_length())
    apart = (1 << bits) // max(len(row), 1)
    best: list[list[tuple]] = [[] for _ in queries]
    by_rank = lambda found: (-found[0], found[1] is not None, found[1])

    def add(part: pa.Table) -> None:
        part = part.combine_chunks()
        terms, times = part["terms"].chunk(0), part["times"].chunk(0)
        document = np.repeat(np.arange(len(part)), np.asarray(terms.value_lengths()))
        if not len(document):
            return
        # Documents with the same frequent terms lie side by side, so ranges hold documents that are alike.
        frequent = np.zeros(len(part), np.int64)
        own = row[np.asarray(terms.flatten())]
        np.bitwise_or.at(frequent, document[own < ORDERING_TERMS], 1 << (ORDERING_TERMS - own[own < ORDERING_TERMS]))
        order = np.argsort(-frequent, kind="stable")
        column = np.argsort(order)[document]
        impact = impacts(np.asarray(times.flatten(), np.int64), np.asarray(part["length"])[document], documents, words)
        tree = build_tree(own * apart, column, impact, bits)
        for query, found in zip(queries, best):
            least = found[-1][0] if len(found) == most else 1
            columns, scores = search(tree, query.terms * apart, query.weights, most, least)
            ids = part["doc_id"].take(pa.array(order[columns])).to_pylist()
            found[:] = sorted([*found, *zip(scores.tolist(), ids)], key=by_rank)[:most]

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        while size >= 1 << TREE_BITS:
            documents_held = pa.Table.from_batches(held)
            add(documents_held.slice(0, 1 << TREE_BITS))
            held = documents_held.slice(1 << TREE_BITS).to_batches()
            size -= 1 << TREE_BITS
    if size:
        add(pa.Table.from_batches(held))
    rows = [(query.item, doc, score) for query, found in zip(queries, best) for score, doc in found]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, schema.types)],
                                     schema=schema)


def best_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", most: int = 10) -> DataFrame:
    """Rank all documents for each query by BM25 and return the ``most`` best.

    Terms are runs of letters and digits, with only A-Z lower-cased; each term of
    a query counts once.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score`` (above 0); equal scores are ranked by id, null ids first.

    Rows of ``queries`` with the same id are one query; a query without terms, or
    whose terms no document holds, has no rows.  Null and empty texts match
    nothing.  Repeated documents are ranked one by one.  An empty table on either
    side gives an empty result.

    The texts are read once.  What is sent to the tasks grows with the queries,
    never with the documents: their terms, and the queries themselves in blocks.
    """
    lower = F.translate(queries[item_text_col], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = (queries.select(queries[item_col].alias("item_id"),
                            F.explode(F.regexp_extract_all(lower, F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
                            .alias("term")).distinct())
    vocabulary = sorted(r[0] for r in asked.select("term").distinct().collect())
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    numbers = ArrayType(IntegerType())
    postings = stored(texts.mapInArrow(partial(_postings, vocabulary=vocabulary), texts.select("doc_id").schema.add(
        "length", "long").add("terms", numbers).add("times", numbers)), "postings")
    documents, words = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(map(tuple, postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    common = sorted(holding, key=lambda k: (-holding[k], k))  # terms that occur alike often lie side by side in the grid
    row = np.full(len(vocabulary), -1)
    row[common] = np.arange(len(common))
    known = {vocabulary[k]: (row[k], term_weight(documents, holding[k])) for k in common}

    kind = asked.select("item_id").schema.add(texts.schema["doc_id"]).add("score", "long")
    items = asked.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("term"))).first()[0] or 0) // BLOCK_BYTES
    results = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        asked_here = [Query(r.item_id, *np.array([known[t] for t in r.terms if t in known], np.int64).reshape(-1, 2).T)
                      for r in own]
        results.append(postings.mapInArrow(
            partial(_search, queries=[q for q in asked_here if len(q.terms)], row=row, documents=documents, words=words,
                    most=most, schema=to_arrow_schema(kind)), kind))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
