"""The corpus queries and the pipeline's stages over whole tables, against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from puddlecast.llm import queries

SPACED = re.compile("[^\x20\x09-\x0D]+")
LETTERS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["documents", "odd documents"])
def folder(request, sf001, odd) -> str:
    return sf001 if request.param == "documents" else odd


@pytest.fixture(scope="module")
def docs(spark, folder) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def shingles(text: str | None, size: int) -> frozenset:
    words = SPACED.findall(lower(text))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def smallest_linked(sets: dict[int, frozenset]) -> dict[int, int]:
    """Each id's smallest id reachable over sets that share four fifths of their union; texts are compared once."""
    owners = defaultdict(list)
    for key, own in sets.items():
        owners[own or key].append(key)
    found = {key: min(ids) for ids in owners.values() for key in ids}
    holders = defaultdict(list)
    different = [s for s in owners if isinstance(s, frozenset)]
    for k, own in enumerate(different):
        shared = Counter(j for shingle in own for j in holders[shingle])
        for shingle in own:
            holders[shingle].append(k)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(different[j]) - n):
                a, b = found[owners[own][0]], found[owners[different[j]][0]]
                found = {key: min(a, b) if v in (a, b) else v for key, v in found.items()}
    return found


def test_document_groups(spark, folder, docs):
    sets = {d.doc_id: shingles(d.text, 2) for d in docs}
    group = smallest_linked(sets)
    got = queries.document_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").distinct().collect()
    assert {tuple(r) for r in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_document_licenses(spark, folder, docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    wanted = {}
    for d in docs:
        words = LETTERS.findall(lower(d.text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        wanted[d.doc_id] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                            ",".join(sorted({label for _, label in places})))
    rows = queries.document_licenses(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == wanted[r.doc_id]
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_document_shards(spark, folder, docs):
    rows = queries.document_shards(spark, folder).collect()
    size = lambda text: len((text or "").encode()) + 8
    checks = Counter((d.doc_id, size(d.text), zlib.crc32((d.text or "").encode())) for d in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == checks
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_quality_rules(spark, folder, docs):
    wanted = {}
    for d in docs:
        text = d.text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = Counter(line for line in text.split("\n") if SPACED.search(line))
        wanted[d.doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            sum(lines.values()) - len(lines), len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rows = queries.document_quality_rules(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == wanted[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_source_mix(spark, folder, docs):
    sizes = defaultdict(int)
    for d in docs:
        sizes[d.source] += len(SPACED.findall(d.text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    total, target = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in target]
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        target |= {s: 2.0 * sizes[s] for s in over} if over else share
        if not over:
            break
    source = {d.doc_id: d.source for d in docs}
    rows = queries.source_mix(spark, folder).collect()
    taken, longest = Counter(), Counter()
    for r in rows:
        own = source[r.doc_id]
        assert r.source_size == sizes[own] and r.target == pytest.approx(target[own]) and r.taken <= 2 * r.size
        taken[own] += r.taken
        longest[own] = max(longest[own], r.size)
    assert len(rows) == len(docs) and all(abs(taken[s] - target[s]) <= 2 * longest[s] + 0.1 * target[s] for s in order)


def test_document_quality_is_right_on_unseen_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = queries.document_quality(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    unseen = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(unseen) >= 0.95 * len(unseen) > 0


def test_page_texts_count_their_characters(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rows = queries.page_main_text(spark, folder).collect()
    assert Counter((r.page_id, r.url) for r in rows) == Counter(map(tuple, pages.select("page_id", "url").collect()))
    assert all(r.n_chars == len(r.text) and r.text == r.text.strip() for r in rows) and any(r.text for r in rows)


def test_each_stage_of_the_pipeline_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").checkpoint()
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf001).checkpoint()
        kept[name] = docs
        assert docs.columns[:len(columns)] == columns, name
        assert docs.select(*columns).distinct().exceptAll(before.select(*columns).distinct()).isEmpty(), name
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = dict(kept["quality classifier"].join(labels, "doc_id").groupBy("quality").count().where("quality is not null").collect())
    good = labels.where("quality = 1").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").count()
    assert quality[1] >= 0.95 * good and quality.get(0, 0) <= 0.05 * quality[1]
    unique = {d.doc_id: shingles(d.text, 5) for d in kept["near duplicates"].collect()}
    assert all(key == smallest for key, smallest in smallest_linked(unique).items())
    items = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect() if r.text]
    clean = [d.text or "" for d in kept["benchmark decontamination"].collect()]
    assert clean and not any(item in text for item in items for text in clean)
    assert kept["shards"].count() == kept["source mix"].count() > 0
    assert kept["source mix"].groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 2").isEmpty()
