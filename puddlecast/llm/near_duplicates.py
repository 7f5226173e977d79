"""Near-duplicate documents: compressed minimum-hash registers, banding, exact confirmation.

1. Each document becomes the set of its word shingles.  Documents with equal
   sets form one class, and only one document of a class goes on.
2. A set is spread over ``REGISTERS`` buckets by hash.  A bucket keeps its
   smallest hash as a 16-bit register: the count of leading zeros and ten
   mantissa bits.  A bucket that no shingle falls into takes the smallest of a
   second, independent hash over the whole set, so short texts fill all
   registers and two sets agree in a register with probability equal to their
   Jaccard similarity (plus a small known collision rate).
3. Bands of registers are hashed to find candidates.  Two sets at 80 %
   similarity miss each other in all bands with a probability of 2 in 100,000.
4. Pairs whose collision-corrected similarity estimate is far too low are
   dropped; the rest are confirmed on their full shingle sets.

A band's bucket may hold very many documents, so its pairs are never listed as
rows.  Documents are compared in blocks of bounded size, and a block returns
only which components it joins.  First each document meets the others that
share its leader, the smallest document of most of its buckets; this settles
groups of true copies in linear work.  Buckets that then still hold several
components are compared in full, block against block, so no link is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored
from .words import mix, text_slices, word_hashes

BANDS = 36
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
MOST_ZEROS = 31
# How far below the threshold an estimate may lie before its pair is dropped:
# more than five standard deviations of an estimate from all registers.
ESTIMATE_SLACK = 0.15
# Mean size of a block; two blocks are compared at a time.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1 << 19

_SECOND = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def shingle_sets(offsets: np.ndarray, data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in order; a text shorter than a shingle is one whole."""
    words, first = word_hashes(offsets, data)
    joined = words.copy()
    for k in range(1, size):
        joined[:-k] = mix(joined[:-k] + np.uint64(k)) + words[k:] if len(words) > k else joined[:-k]
    joined = mix(joined)
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= size:
            yield np.unique(joined[begin:end - size + 1])
        elif end > begin:
            whole = hashlib.blake2b(words[begin:end].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _register(least: np.ndarray) -> np.ndarray:
    bits = np.maximum(least, 1).astype(np.float64).view(np.uint64)
    zeros = np.clip(1023 + 63 - (bits >> np.uint64(52)).astype(np.int64), 0, MOST_ZEROS)
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
    return (zeros << MANTISSA_BITS | mantissa).astype(np.uint16)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of one non-empty, ordered shingle set."""
    bucket = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    out = np.zeros(REGISTERS, np.uint16)
    filled = bucket[first].astype(np.int64)
    out[filled] = _register(shingles[first] * np.uint64(REGISTERS))
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        again = np.full(len(empty), 2**64 - 1, np.uint64)
        for part in np.array_split(shingles, 1 + len(shingles) // 4096):
            again = np.minimum(again, mix(part[:, None] ^ _SECOND[empty]).min(axis=0))
        out[empty] = _register(again) | np.uint16(1 << 15)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, offsets, data in text_slices(batch.column(1)):
            count, digest, sketch = [], [], []
            for shingles in shingle_sets(offsets, data, size):
                count.append(len(shingles))
                digest.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                sketch.append(registers(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, last - row), pa.array(count, pa.int64()),
                 pa.array(digest, pa.binary()), pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, last, offsets, data in text_slices(batch.column(0)):
            sets = list(shingle_sets(offsets, data, size))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(row, last - row),
                 pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                ["places", "sketch", "shingles"])


@cache
def _cell_mass(level: int) -> np.ndarray:
    """How likely the smallest of 2**level hashes falls into each cell of the compressed scale."""
    steps = np.arange(2**MANTISSA_BITS + 1) / 2**MANTISSA_BITS
    edges = 2.0 ** -(np.arange(MOST_ZEROS + 1)[:, None] + 1) * (1 + steps)
    return -np.diff((1 - edges) ** (2.0**level), axis=1)


def collision_rates(sizes: np.ndarray) -> np.ndarray:
    """How often the registers of unrelated sets of these sizes agree by chance, for every two of them.

    A register's smallest hash over k shingles lies below x with probability
    1 - (1 - x)^k; two such registers agree when both fall into one cell of the
    compressed scale.  Sizes are taken to the nearest power of two.
    """
    levels, place = np.unique(np.rint(np.log2(np.maximum(sizes / REGISTERS, 1))).astype(int), return_inverse=True)
    rates = np.array([[(_cell_mass(a) * _cell_mass(b)).sum() for b in levels.tolist()] for a in levels.tolist()])
    return rates[place][:, place]


def estimated_similarity(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every two sets from their share of equal registers, less chance collisions."""
    equal = np.array([(sketches == one).mean(axis=1) for one in sketches])
    chance = collision_rates(sizes)
    return (equal - chance) / (1 - chance)


def shared_counts(sets: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """How many elements every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    keep = common[element]
    element, owner = (np.cumsum(common) - 1)[element[keep]], owner[keep]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    shared = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(element, [begin, begin + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[part], element[part] - begin] = 1
        shared += holds @ holds.T
    return shared + np.diag([len(s) for s in sets]) - np.diag(np.diag(shared))


def _joined(block: pa.Table, percent: int) -> pa.Table:
    """The components that links inside one block join, each with the smallest it reaches."""
    block = block.combine_chunks()
    component = block["component"].to_numpy()
    found = [np.zeros(0, np.int64)] * 2
    if len(np.unique(component)) > 1:
        shingles = block["shingles"].combine_chunks()
        ends = shingles.offsets.to_numpy()
        values, sizes = shingles.values.to_numpy(), np.diff(ends)
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        near = ((estimated_similarity(sketches, sizes) >= percent / 100 - ESTIMATE_SLACK)
                & (component[:, None] != component)
                & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)))
        some = np.flatnonzero(near.any(axis=1))
        if len(some):
            shared = shared_counts([values[ends[k]:ends[k + 1]] for k in some])
            one, other = np.nonzero(near[np.ix_(some, some)] & (
                100 * shared >= percent * (np.add.outer(sizes[some], sizes[some]) - shared)))
            names, place = np.unique(component, return_inverse=True)
            one, other = place[some[one]], place[some[other]]
            least, before = np.arange(len(names)), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, one, before[other])
            moved = least != np.arange(len(names))
            found = [names[moved], names[least[moved]]]
    return pa.table({"high": pa.array(found[0], pa.int64()), "low": pa.array(found[1], pa.int64())})


def _blocks(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add to rows of ``key`` and ``node`` the ``blocks`` of their key and the node's own ``block``."""
    sized = groups.join(sizes, "node")
    blocks = sized.groupBy("key").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return groups.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _merge(placed: DataFrame, labels: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the nodes of each ``key``, ``block`` and ``against``, and merge the components they link."""
    def joined(block: pa.Table) -> pa.Table:
        return _joined(block, percent)

    # The places travel with the text, so the sets, larger than texts, are shuffled only once.
    places = (placed.join(labels, "node").groupBy(F.col("node").alias("doc_id"))
              .agg(F.collect_list(F.struct("key", "block", "against", "component")).alias("places")))
    links = (rows.join(places, "doc_id").select("text", "places")
             .mapInArrow(partial(_full_sets, size=size), f"places {places.schema['places'].dataType.simpleString()}, "
                         "sketch binary, shingles array<long>")
             .where("sketch is not null").select(F.inline("places"), "sketch", "shingles")
             .groupBy("key", "block", "against")
             .applyInArrow(joined, "high long, low long"))
    merged = connected_components(stored(links.distinct(), "links")).select(
        F.col("node").alias("component"), F.col("component").alias("merged"))
    return stored(labels.join(merged, "component", "left")
                  .select("node", F.coalesce("merged", "component").alias("component")), "labels")


def _contract(members: DataFrame, sets: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Components of the nodes that share buckets: columns ``node`` and ``component``."""
    labels = members.select("node").distinct().withColumn("component", F.col("node"))
    sizes = sets.select("node", "n_shingles")
    leaders = (members.groupBy("node", "low").agg(F.count("*").alias("n")).groupBy("node")
               .agg(F.max(F.struct("n", -F.col("low"), "low"))["low"].alias("key")))
    led = stored(_blocks(leaders.select("key", "node"), sizes), "led")
    each = led.select("key", F.col("key").alias("node"), "block").distinct()
    labels = _merge(led.select("key", "node", "block").union(each).distinct().withColumn("against", F.lit(0)),
                    labels, rows, size, percent)

    # Buckets of several bands often hold the same nodes; one of them is enough.
    mixed = (members.join(labels, "node").groupBy("bucket")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"),
                  F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("nodes"))
             .where("least < most").groupBy("n", "nodes").agg(F.min("bucket").alias("bucket")).select("bucket"))
    open_ = members.join(mixed, "bucket").select(F.col("bucket").alias("key"), "node")
    placed = _blocks(stored(open_, "open"), sizes)
    other = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), k -> k != block))"))
    pairs = placed.withColumn("other", other).select(
        "key", "node", F.least("block", "other").alias("block"), F.greatest("block", "other").alias("against"))
    return _merge(stored(pairs, "block-pairs"), labels, rows, size, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` % similar.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (true for the document its component is named after).

    Null, empty and blank texts have no shingles and are linked with nothing.
    A text with fewer words than a shingle is one shingle of all its words.
    Rows without an id are linked with nothing, have a null component and are
    kept.  Repeated rows stay, each with the component of its text; texts that
    one repeated id leads share a component.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    sketched = stored(rows.mapInArrow(
        partial(_sketch, size=shingle_words),
        "doc_id long, n_shingles long, digest binary, sketch binary"), "sketches")
    sets = stored(sketched.where("doc_id is not null and n_shingles > 0").groupBy("digest")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                       F.first("sketch").alias("sketch"))
                  .withColumnRenamed("doc_id", "node"), "sets")
    width = 2 * BAND_REGISTERS
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("sketch", k * width + 1, width)) for k in range(BANDS)))
    banded = sets.select("node", F.explode(bands).alias("bucket"))
    shared = (banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("bucket", "low"))
    members = stored(banded.join(shared, "bucket").select("bucket", "node", "low"), "members")
    labels = _contract(members, sets, rows, shingle_words, percent)
    classes = (sets.select("digest", "node").join(labels, "node", "left")
               .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0),
                                                           F.col("digest")).alias("digest"))
            .join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
