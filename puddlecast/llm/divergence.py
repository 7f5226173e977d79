"""Compare how the sources of each language use words, by run-length encoded count columns.

Each source of a language is a column of word counts over the language's
vocabulary, and two sources differ by the sum of ``(p - q)^2 / q`` over all
words, p and q being their smoothed shares in parts per billion.  The vocabulary
is put in an order in which words with equal counts stand together, and each
column is kept as runs of equal counts.  For a pair of sources the boundaries of
their runs are intersected; within each stretch the term of the sum is the same,
so it is worked out once and multiplied by the number of words.

All arithmetic is in whole numbers and exact for up to 90,000 billion words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .terms import BETWEEN_LETTERS, term_slices

# Texts whose words are summed up together before they are shuffled.
COUNTED_BYTES = 4 << 20
# Counts that are encoded together, and how many sources decide the order of their words.
CHUNK_COUNTS = 1 << 18
ORDERING_SOURCES = 16
SLICES = 64
# A share of all words, in parts per billion, is worked out in two steps, so that no product overflows.
STEPS = (100_000, 10_000)

CHUNK = ("lang string, terms array<string>, totals array<long>, "
         "columns array<struct<source: string, size: long, ends: array<int>, counts: array<long>>>")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed up within slices of some megabytes."""
    for batch in batches:
        lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
        sources = max(len(source.dictionary), 1)
        group = np.asarray(lang.indices, np.int64) * sources + np.asarray(source.indices, np.int64)
        for _, _, terms in term_slices(batch.column(2), BETWEEN_LETTERS, COUNTED_BYTES):
            width = max(len(terms.names), 1)
            places, times = np.unique(terms.row * width + terms.code, return_counts=True)
            key, inverse, docs = np.unique(group[places // width] * width + places % width, return_inverse=True,
                                           return_counts=True)
            found = key // width
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(found // sources)), source.dictionary.take(pa.array(found % sources)),
                 terms.names.take(pa.array(key % width)),
                 pa.array(np.bincount(inverse, times, len(key)).astype(np.int64)), pa.array(docs.astype(np.int64))],
                ["lang", "source", "term", "count", "docs"])


def _new(table: pa.Table, *names: str) -> np.ndarray:
    """The rows, but the first, that differ from the row before them in one of these columns."""
    columns = [table[name].chunk(0) for name in names]
    return np.flatnonzero(np.any([np.asarray(pc.not_equal(c[1:], c[:-1])) for c in columns], axis=0)) + 1


def encode(counts: pa.Table, least_docs: int) -> pa.RecordBatch | None:
    """Run-length columns over the kept terms of one language's counts, which are sorted by term."""
    begins = np.append(0, _new(counts, "term"))
    kept = np.add.reduceat(np.asarray(counts["docs"]), begins) >= least_docs
    rows = int(kept.sum())
    if not rows:
        return None
    source = counts["source"].chunk(0).dictionary_encode()
    row = np.repeat(np.where(kept, np.cumsum(kept) - 1, -1), np.diff(begins, append=len(counts)))
    by_source = np.argsort(np.asarray(source.indices), kind="stable")
    by_source = by_source[row[by_source] >= 0]
    edges = np.searchsorted(np.asarray(source.indices)[by_source], np.arange(len(source.dictionary) + 1))
    row, count = row[by_source], np.asarray(counts["count"])[by_source]

    def column(k: int) -> np.ndarray:
        full = np.zeros(rows, np.int64)
        full[row[edges[k]:edges[k + 1]]] = count[edges[k]:edges[k + 1]]
        return full

    fullest = np.argsort(-np.diff(edges), kind="stable")[:ORDERING_SOURCES]
    order = np.lexsort([column(k) for k in fullest[::-1]])
    totals, columns = np.zeros(rows, np.int64), []
    for k in np.flatnonzero(np.diff(edges)):
        ordered = column(k)[order]
        totals += ordered
        ends = np.append(np.flatnonzero(np.diff(ordered)) + 1, rows)
        columns.append({"source": source.dictionary[k].as_py(), "size": int(ordered.sum()), "ends": ends,
                        "counts": ordered[ends - 1]})
    names = counts["term"].chunk(0).take(pa.array(begins[kept][order]))
    whole = pa.array([0, rows], pa.int32())
    kind = pa.struct([("source", pa.string()), ("size", pa.int64()), ("ends", pa.list_(pa.int32())),
                      ("counts", pa.list_(pa.int64()))])
    return pa.RecordBatch.from_arrays(
        [counts["lang"].chunk(0)[:1], pa.ListArray.from_arrays(whole, names),
         pa.ListArray.from_arrays(whole, pa.array(totals)), pa.array([columns], pa.list_(kind))],
        ["lang", "terms", "totals", "columns"])


def _encode(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Encode counts that are sorted by language and term, many whole terms of one language at a time."""

    def encoded(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        edges = [0, *(_new(counts, "lang") if len(counts) else ()), len(counts)]
        found = (encode(counts.slice(a, b - a).combine_chunks(), least_docs) for a, b in zip(edges, edges[1:]) if b > a)
        return (chunk for chunk in found if chunk)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK_COUNTS:
            counts = pa.Table.from_batches(held).combine_chunks()
            last = _new(counts, "lang", "term")[-1:].sum()  # the last term may go on in the next batch
            yield from encoded(counts.slice(0, last).combine_chunks())
            held, size = counts.slice(last).combine_chunks().to_batches(), size - last
    if size:
        yield from encoded(pa.Table.from_batches(held).combine_chunks())


def per_billion(count: np.ndarray, total: int) -> np.ndarray:
    """The share of ``count + 1`` in ``total`` in whole parts per billion, plus one."""
    first = (count + 1) * STEPS[0]
    return 1 + first // total * STEPS[1] + first % total * STEPS[1] // total


def pair_values(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[int, int]:
    """The value of column ``a`` against ``b`` and of ``b`` against ``a``; a column is the ends of its runs and their shares."""
    ends = np.union1d(a[0], b[0])
    p, q = (shares[np.searchsorted(own, ends)] for own, shares in (a, b))
    words, square = np.diff(ends, prepend=0), (p - q) ** 2
    return int((square // q * words).sum()), int((square // p * words).sum())


def strongest(p: np.ndarray, q: np.ndarray, used: np.ndarray, names: pa.Array, most: int) -> list[tuple[str, int]]:
    """The used terms whose share p exceeds q the most, with their values."""
    above = np.flatnonzero(used & (p > q))
    value = (p[above] - q[above]) ** 2 // q[above]
    if len(value) > most:
        high = value >= np.partition(value, -most)[-most]
        above, value = above[high], value[high]
    found = sorted(zip((-value).tolist(), names.take(pa.array(above)).to_pylist()), key=lambda f: (f[0], f[1].encode()))
    return [(name, -value) for value, name in found[:most]]


def _compare(batches: Iterator[pa.RecordBatch], most_terms: int) -> Iterator[pa.RecordBatch]:
    """Each chunk's part of the values of all pairs of sources of its language, and each source's strongest terms."""
    for batch in batches:
        for row in range(len(batch)):
            lang, names, totals, columns, groups, vocabulary, lang_size = (c[row] for c in batch.columns)
            totals, vocabulary = np.asarray(totals.values), vocabulary.as_py()
            runs = {c["source"].as_py(): tuple(np.asarray(c[k].values, np.int64) for k in ("ends", "counts"))
                    for c in columns.values}
            q = per_billion(totals, max(lang_size.as_py() + vocabulary, 1))
            shares, found = {}, []
            for group in groups.as_py():
                ends, counts = runs.get(group["source"], (np.array([len(totals)]), np.array([0])))
                p = per_billion(counts, max(group["size"] + vocabulary, 1))
                shares[group["source"]] = ends, p
                if group["source"] in runs:
                    words = np.diff(ends, prepend=0)
                    found += [(group["source"], "term", name, value) for name, value in strongest(
                        np.repeat(p, words), q, np.repeat(counts > 0, words), names.values, most_terms)]
            for a, b in combinations(shares, 2):
                there, back = pair_values(shares[a], shares[b])
                found += [(a, "pair", b, there), (b, "pair", a, back)]
            kinds = [pa.string()] * 3 + [pa.int64()]
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(found), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How far each source's choice of words is from the other sources of its language, and by which words.

    A language keeps the terms (runs of letters, only A-Z lower-cased) that stand
    in at least ``least_docs`` of its documents.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1 per source and part, the
    highest value first, ties by item).  In part ``pair``, ``item`` is each other
    source of the language; in part ``term``, it is one of the ``most_terms``
    terms that the source uses more than its language does and that differ most.

    Null languages, sources and texts count as empty ones.  A repeated row is a
    document of its own.  A source without kept terms is compared as well; if
    the language keeps none, all values are 0.  An empty table gives an empty
    result.
    """
    text = lambda column, name: F.coalesce(docs[column].cast("string"), F.lit("")).alias(name)
    rows = docs.select(text(lang_col, "lang"), text(source_col, "source"), text(text_col, "text"))
    counts = (rows.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    chunks = stored(counts.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        partial(_encode, least_docs=least_docs), CHUNK), "chunks")

    found = (chunks.select("lang", F.inline(F.transform("columns", lambda c: F.struct(c["source"], c["size"]))))
             .groupBy("lang", "source").agg(F.sum("size").alias("size")))
    groups = rows.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0, ["size"])
    languages = stored(groups.groupBy("lang").agg(F.collect_list(F.struct("source", "size")).alias("groups"),
                                                  F.sum("size").alias("lang_size"))
                       .join(chunks.groupBy("lang").agg(F.sum(F.size("totals")).alias("vocabulary")), "lang", "left")
                       .select("lang", "groups", F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"), "lang_size"),
                       "languages")
    # An empty chunk for each language gives its pairs a value of 0 where it keeps no terms.
    none = languages.select("lang", *(F.array().cast(chunks.schema[c].dataType).alias(c) for c in chunks.columns[1:]))
    best = (F.desc("value"), "item")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(*best)
    # A large source has terms from every chunk; most drop out in slices, before they meet in one task.
    sliced = Window.partitionBy("lang", "source", "part", F.pmod(F.xxhash64("item"), F.lit(SLICES))).orderBy(*best)
    wanted = (F.col("part") == "pair") | (F.col("rank") <= most_terms)
    return (chunks.union(none).join(languages, "lang")
            .mapInArrow(partial(_compare, most_terms=most_terms),
                        "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(sliced)).where(wanted)
            .withColumn("rank", F.row_number().over(ranked)).where(wanted))
