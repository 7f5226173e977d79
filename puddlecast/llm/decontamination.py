"""Find benchmark passages in documents by the q-gram lemma.

Texts are compared in lower case, with every run of other signs than letters
and digits as one space.  In each benchmark item a stretch of 96 characters
starts every 4.  A stretch of L characters with at most k edits shares at least
L - q + 1 - k * q character q-grams with its copy, and these lie on
neighbouring diagonals.  So shared q-grams are counted in overlapping bands of
diagonals, stretches that reach the bound are kept, and a banded alignment finds
the true number of edits.

A verbatim passage of 91 characters is found wherever in an item it starts, and
one of 99 with up to 5 edits.  Items shorter than a stretch are found as a whole.

The benchmark is indexed in blocks of bounded size, and each block is sent to
the tasks that read the documents; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from .words import mix, text_slices

Q = 12
STRETCH = 96
STEP = 4
EDIT_PERCENT = 6
BAND = 8
TABLE_BITS = 20
BLOCK_BYTES = 8 << 20
ALIGNED_AT_ONCE = 1 << 13
# Shared q-grams that are compared at once; texts and items with the same few words over and over share very many.
PAIRS_AT_ONCE = 1 << 20
# Repeats of up to so many characters are looked for in such texts, and so much of each end of a repetition is searched.
LONGEST_REPEAT = 64
REPEAT_EDGE = 256

_SIGN = np.ones(256, bool)
_SIGN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def plain(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with single spaces between words, and their new offsets.  Each ends in a space."""
    data = np.insert(data, offsets[1:], 0x20)
    offsets = offsets + np.arange(len(offsets))
    sign = _SIGN[data]
    kept = ~sign
    kept[1:] |= ~sign[:-1]
    return np.where(sign, np.uint8(0x20), data)[kept], np.append(0, np.cumsum(kept))[offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    count = max(len(data) - Q + 1, 0)
    data = np.ascontiguousarray(data)
    head = np.ndarray(count, "<u8", data, strides=(1,)) if count else np.zeros(0, np.uint64)
    tail = np.ndarray(count, "<u4", data, 8, strides=(1,)) if count else np.zeros(0, np.uint32)
    return mix(head * np.uint64(0x9E3779B97F4A7C15) + tail)


def edit_budget(length: int) -> int:
    """Edits allowed in a stretch: few enough that the q-gram bound stays above zero."""
    return min(length * EDIT_PERCENT // 100, (length - Q) // Q)


@dataclass
class Index:
    """The q-grams of a block of benchmark items."""

    items: list
    data: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    item: np.ndarray
    position: np.ndarray
    table: np.ndarray


def build_index(rows: list[tuple[object, str]]) -> Index:
    items, texts = [], []
    for item, text in rows:
        raw = np.frombuffer(pc.utf8_lower(pa.scalar(text)).as_py().encode(), np.uint8)
        data, _ = plain(np.array([0, len(raw)]), raw)
        data = np.frombuffer(data.tobytes().strip(), np.uint8)
        if len(data) >= Q:
            items.append(item)
            texts.append(data)
    hashes = [grams(t) for t in texts]
    every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    order = np.argsort(every, kind="stable")
    keys, first = np.unique(every[order], return_index=True)
    table = np.zeros(1 << TABLE_BITS, bool)
    table[keys >> np.uint64(64 - TABLE_BITS)] = True
    lengths = np.array([len(t) for t in texts], int)
    return Index(items, np.concatenate(texts) if texts else np.zeros(0, np.uint8), np.cumsum(lengths) - lengths, lengths,
                 keys, np.append(first, len(every)), np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order],
                 (np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, int))[order], table)


def fewest_edits(patterns: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Edits between each pattern and the best-fitting part of its region, by banded alignment.

    Both are matrices with a row per case; a region is as much longer than its
    pattern as the band is wide.
    """
    width = regions.shape[1] - patterns.shape[1] + 1
    steps = np.arange(width)
    cost = np.zeros((len(patterns), width), int)
    for k in range(patterns.shape[1]):
        change = cost + (regions[:, k:k + width] != patterns[:, k, None])
        change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(change - steps, axis=1) + steps
    return cost.min(axis=1)


@dataclass
class Cases:
    """Stretches of items that may stand in a text: where the stretch and its copy begin, and the q-grams they share."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    place: np.ndarray
    shared: np.ndarray

    def __getitem__(self, some: np.ndarray) -> Cases:
        return Cases(self.text[some], self.item[some], self.start[some], self.place[some], self.shared[some])


def likely_stretches(text: np.ndarray, item: np.ndarray, position: np.ndarray, at: np.ndarray, index: Index) -> Cases:
    """The stretches that share enough q-grams with a band of diagonals, from all shared q-grams."""
    # A band covers two steps, so diagonals up to a step apart always share one.
    band = (at - position) // BAND
    text, item, position, band = np.tile(text, 2), np.tile(item, 2), np.tile(position, 2), np.append(band, band - 1)
    order = np.lexsort((position, band, item, text))
    text, item, position, band = text[order], item[order], position[order], band[order]
    new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(band) != 0))
    group = np.cumsum(new) - 1
    span = int(index.lengths.max()) + STRETCH
    key = group * span + position
    length = np.minimum(index.lengths, STRETCH)
    bound = np.array([n - Q + 1 - edit_budget(n) * Q for n in range(STRETCH + 1)])[length]
    last = np.arange(len(key)) + bound[item] - 1
    dense = np.flatnonzero(last < len(key))
    dense = dense[key[last[dense]] - key[dense] <= length[item[dense]] - Q]
    # Each group's stretches from its first dense place to its last.
    head = dense[np.append(True, np.diff(group[dense]) != 0)[:len(dense)]]
    tail = dense[np.append(np.diff(group[dense]) != 0, True)[:len(dense)]]
    own, final = item[head], (index.lengths - length)[item[head]]
    low = np.maximum(-((length[own] - Q - position[last[head]]) // STEP), 0)
    high = np.where(position[tail] >= final, -(-final // STEP), position[tail] // STEP)
    count = np.maximum(high - low + 1, 0)
    row = np.repeat(np.arange(len(head)), count)
    start = np.minimum((low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STEP, final[row])
    base = group[head][row] * span + start
    shared = np.searchsorted(key, base + length[own][row] - Q, "right") - np.searchsorted(key, base)
    enough = shared >= bound[own][row]
    head = head[row]
    return Cases(text[head], item[head], start, band[head] * BAND + start, shared)[enough]


def align(cases: Cases, offsets: np.ndarray, data: np.ndarray, index: Index) -> np.ndarray:
    """The edits between each stretch and its copy."""
    edits = np.zeros(len(cases.text), int)
    lengths = np.minimum(index.lengths[cases.item], STRETCH)
    for length in np.unique(lengths):
        alike = np.flatnonzero(lengths == length)
        budget = edit_budget(int(length))
        for k in range(0, len(alike), ALIGNED_AT_ONCE):
            some = alike[k:k + ALIGNED_AT_ONCE]
            part = cases[some]
            place = (part.place - budget)[:, None] + np.arange(length + 2 * BAND + 2 * budget)
            own = (place >= offsets[part.text][:, None]) & (place < offsets[part.text + 1][:, None])
            regions = np.where(own, data[np.clip(place, 0, len(data) - 1)], 0)
            stretches = index.data[(index.begins[part.item] + part.start)[:, None] + np.arange(length)]
            edits[some] = fewest_edits(stretches, regions)
    return edits


def inside_repetitions(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether each place lies deep inside a repetition of a few characters.

    Whatever stands there stands near the start of the repetition as well.
    """
    inside = np.zeros(len(data), bool)
    for period in range(1, LONGEST_REPEAT + 1):
        same = data[period:] == data[:-period]
        across = (offsets[1:-1, None] - 1 - np.arange(period)).ravel()  # no repetition goes on in the next text
        same[across[(across >= 0) & (across < len(same))]] = False
        edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False]))))
        for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2), axis=1)[:, 0] > 2 * REPEAT_EDGE]:
            inside[start + REPEAT_EDGE:end - REPEAT_EDGE] = True
    return inside


def windows(at: np.ndarray, times: np.ndarray) -> Iterator[slice]:
    """Ranges of places with a bounded number of pairs; each reaches back far enough to hold every stretch whole."""
    if not len(at):
        return
    block = (np.cumsum(times) - times) // PAIRS_AT_ONCE
    begins = np.flatnonzero(np.append(True, np.diff(block) > 0))
    for begin, end in zip(begins, [*begins[1:], len(at)]):
        yield slice(int(np.searchsorted(at, at[begin] - REPEAT_EDGE)), int(end))


def passages(offsets: np.ndarray, data: np.ndarray, index: Index) -> list[tuple[int, int, int]]:
    """(text, item, edits of the closest stretch) for every item with a stretch found in a slice of texts."""
    data, offsets = plain(offsets, data)
    hashes = grams(data)
    at = np.flatnonzero(index.table[hashes >> np.uint64(64 - TABLE_BITS)])
    key = np.minimum(np.searchsorted(index.keys, hashes[at]), max(len(index.keys) - 1, 0))
    at, key = (x[index.keys[key] == hashes[at]] for x in (at, key)) if len(at) else (at, key)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = at + Q <= offsets[text + 1]
    at, key, text = at[inside], key[inside], text[inside]
    times = index.first[key + 1] - index.first[key]
    if times.sum() > PAIRS_AT_ONCE:
        edge = ~inside_repetitions(offsets, data)[at]
        at, key, text, times = at[edge], key[edge], text[edge], times[edge]
    best: dict[tuple[int, int], int] = {}
    for part in windows(at, times):
        for found, item, edits in closest(at[part], key[part], text[part], times[part], offsets, data, index):
            best[found, item] = min(edits, best.get((found, item), edits))
    return [(*pair, edits) for pair, edits in sorted(best.items())]


def closest(at: np.ndarray, key: np.ndarray, text: np.ndarray, times: np.ndarray, offsets: np.ndarray, data: np.ndarray,
            index: Index) -> list[tuple[int, int, int]]:
    """The same among these places, of which each shares ``times`` q-grams with the items."""
    entry = np.repeat(index.first[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
    cases = likely_stretches(np.repeat(text, times), index.item[entry], index.position[entry], np.repeat(at, times), index)
    if not len(cases.text):
        return []
    # The stretch that shares most comes first; others are aligned only if their q-grams allow fewer edits.
    cases = cases[np.lexsort((-cases.shared, cases.item, cases.text))]
    first = np.append(True, (np.diff(cases.text) != 0) | (np.diff(cases.item) != 0))
    pair = np.cumsum(first) - 1
    lengths = np.minimum(index.lengths[cases.item], STRETCH)
    budgets = np.array([edit_budget(n) for n in range(STRETCH + 1)])[lengths]
    best = np.minimum(align(cases[first], offsets, data, index), budgets[first] + 1)
    rest = np.flatnonzero(~first & (-((cases.shared - lengths + Q - 1) // Q) < best[pair]))
    np.minimum.at(best, pair[rest], align(cases[rest], offsets, data, index))
    good = best <= budgets[first]
    return list(zip(cases.text[first][good].tolist(), cases.item[first][good].tolist(), best[good].tolist()))


def _search(batches: Iterator[pa.RecordBatch], index, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    own = index.value
    for batch in batches:
        for row, _, offsets, data in text_slices(pc.utf8_lower(batch.column(1)), 1 << 20):
            if found := passages(offsets, data, own):
                ids = batch.column(0).take(pa.array([row + text for text, _, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(schema.types[0]), pa.array([own.items[item] for _, item, _ in found], schema.types[1]),
                     pa.array([edits for _, _, edits in found], pa.int32())], schema=schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """List which documents hold a passage of which benchmark item.

    Returns ``doc_id``, ``item_id`` and ``edits`` (of the closest stretch), one
    row for each row of ``docs`` and item with a match.  Null, empty and blank
    texts match nothing, nor do items of fewer than 12 characters.  Null ids are
    returned as they are.  Repeated documents are each listed; repeated items
    too.  An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    items = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[item_text_col].alias("text")).dropna(
        subset=["text"])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_BYTES
    shape = texts.select("doc_id").schema.add(items.schema["item_id"]).add("edits", IntegerType())
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows]))
        results.append(texts.mapInArrow(partial(_search, index=index, schema=to_arrow_schema(shape)), shape))
    return reduce(DataFrame.union, results)


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Rows whose id is null are judged by nothing and stay.
    """
    leaks = benchmark_leaks(docs, benchmark, id_col, **columns).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leak"], "left_anti")
