"""Operators on small built rows, against brute force, exact round trips or held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from puddlecast.llm import near_duplicates as near_duplicates_module
from puddlecast.llm.chat import read_back, render_conversations
from puddlecast.llm.decontamination import benchmark_leaks, without_leaks
from puddlecast.llm.licenses import license_scan, scan
from puddlecast.llm.main_text import extract_main_text, main_text
from puddlecast.llm.mixing import mix_sources, plan_mix
from puddlecast.llm.near_duplicates import near_duplicates, shared_counts
from puddlecast.llm.packing import Encoder, pack, pack_tokens
from puddlecast.llm.quality_classifier import quality_scores
from puddlecast.llm.quality_rules import ablation, passes, rule_ledger
from puddlecast.llm.sharding import assign_shards, with_shards

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size int"
WORDS = [a + b + c for a in "bdfklmnprst" for b in "aeiou" for c in ("n", "r", "st", "")]


def prose(random_: random.Random, n: int) -> list[str]:
    return [random_.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Edited copies of a few texts, exact copies, and odd rows."""
    r = random.Random(3)
    found: dict[int, str | None] = {}
    for _ in range(6):
        base = prose(r, r.choice([6, 40, 150]))
        for _ in range(15):
            words = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 6])):
                words[r.randrange(len(words))] = r.choice(WORDS)
            found[len(found)] = " ".join(words)
    for odd in (None, "", " \t\n", "one", "ONE", "long " * 30_000):
        found[len(found)] = odd
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "x", 1)
                                  for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, size):
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates(docs, shingle_words=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), g, i == g) for i, g in group.items()}


def test_groups_do_not_depend_on_the_size_of_blocks(docs, monkeypatch):
    groups = lambda: sorted(map(tuple, near_duplicates(docs, shingle_words=2).collect()))
    whole = groups()
    monkeypatch.setattr(near_duplicates_module, "BLOCK_NODES", 3)
    assert groups() == whole


def test_shared_counts_equal_set_intersections():
    r = np.random.default_rng(2)
    sets = [np.unique(r.integers(0, 60, n)) for n in (1, 5, 30, 60, 60)]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert shared_counts(sets, width=7).tolist() == want


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    events = spark.createDataFrame([], "conv_id long, message int, seq int, kind string, role string, text string")
    results = [near_duplicates(empty), extract_main_text(pages), benchmark_leaks(empty, benchmark),
               license_scan(empty), assign_shards(empty), read_back(render_conversations(events)),
               pack_tokens(empty), rule_ledger(empty), plan_mix(empty), quality_scores(empty, labels)]
    assert [r.count() for r in results] == [0] * len(results)


def test_passages_are_found_exact_edited_and_in_capitals(spark):
    r = random.Random(5)
    items = [(k, " ".join(prose(r, 40))) for k in range(5)] + [(9, None), (10, "short")]
    words = items[1][1].split()
    words[3] = "xq"
    rows = [(1, " ".join(prose(r, 50)) + " " + items[0][1]), (2, " ".join(words)), (3, items[2][1].upper()),
            (4, " ".join(prose(r, 400))), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    assert {(x.doc_id, x.item_id) for x in benchmark_leaks(docs, benchmark).collect()} == {(1, 0), (2, 1), (3, 2)}
    assert {x.doc_id for x in without_leaks(docs, benchmark).collect()} == {4, 5, 6}


def test_main_text_leaves_out_everything_around_the_article():
    page = """<body><header>Site</header><nav>menu</nav><div class="cookie-notice">Accept</div><div class="post">
      <h2>Title</h2><p>Long text, with &eacute;, and\n more of it.<p>Short.<form>f</form></div>
      <div class="sidebar">Side</div><div id="comments"><p>Reader says, yes.</p></div><script>x<p></script>"""
    assert main_text(page) == "Title\n\nLong text, with é, and more of it.\n\nShort."
    assert [main_text(x) for x in (None, "", "<p>", "<", "a")] == ["", "", "", "<", "a"]


@pytest.mark.parametrize("length, edits", [(91, 0), (99, 5), (110, 0)])
def test_passages_are_found_wherever_they_start(spark, length, edits):
    r = random.Random(7)
    item = " ".join(prose(r, 90))[:301].strip()
    rows = []
    for start in range(len(item) - length + 1):
        quote = list(item[start:start + length])
        for place in r.sample(range(length), edits):
            # No two neighbours are left out: a whole word less would be one more edit, for its space.
            quote[place] = r.choice(["" if place % 2 else "x", "x", quote[place] + "x"])
        rows.append((start, " ".join(prose(r, 20)) + " q" + "".join(quote) + "q " + " ".join(prose(r, 20))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(prose(r, 90)))], "item_id int, text string")
    found = sorted((x.doc_id, x.item_id) for x in benchmark_leaks(docs, benchmark).collect())
    assert found == [(start, 1) for start, _ in rows]


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div class="layout no-sidebar"',
                                     'div class="modal"', 'form id="page"'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_an_article_in_any_wrapper(wrapper, tag):
    page = f"""<body><nav><a>menu</a></nav><{wrapper}><{tag}><div class="article-header"><h1>Title</h1></div>
      <p>Long text, and more of it.</p></{tag}><div class="sidebar">Side</div><ol class="comment-list"><li><article>
      <p>Reader says, yes, and goes on for longer than the article did.</p></article></ol></{wrapper.split()[0]}></body>"""
    assert main_text(page) == "Title\n\nLong text, and more of it."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("short", ["<ul>" + "<li>ten signs." * 10 + "</ul>",
                                   "<ol>" + "<li>ten signs<ul><li>more</ul>" * 90 + "</ol>",
                                   "<section><table>" + "<tr><td>4<td>g" * 200 + "</table></section>"])
def test_main_text_keeps_short_items_of_an_article(tag, short):
    page = f"<body><{tag}>{('<p>' + 'Some words, and more of them. ' * 17) * 6}</p>{short}</{tag}></body>"
    assert len(main_text(page).split("\n\n")) == 6 + short.count("<li>") + short.count("<td>")


def test_main_text_drops_lists_apart_from_the_running_text():
    links = "<section><ul>" + "<li><a>ten signs</a>" * 10 + "</ul></section>"
    page = f"<body>{links}<div>{('<p>' + 'Some words, and more of them. ' * 17) * 6}</p></div>{links}</body>"
    assert "ten signs" not in main_text(page)


def test_licenses_count_phrases_and_suppress_contained_names(spark):
    rows = [(1, "a Apache License, apache license"), (2, "the GNU Lesser General Public License v3"), (3, None),
            (4, "Released under the MIT License.")]
    got = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 3, "apache")
    assert (got[2].labels, got[2].base_labels, got[4].labels) == ("lgpl-3.0", "", "mit")
    assert (got[3].n_words, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0)


@pytest.mark.parametrize("text, label", [
    ("Distributed under BSD-3-Clause", "bsd-3-clause"), ("Simplified BSD", "bsd-2-clause"), ("FreeBSD", "bsd-2-clause"),
    ("Creative Commons Attribution 4.0", "cc-by-4.0"), ("Creative Commons Attribution-ShareAlike 3.0", "cc-by-sa-3.0"),
    ("AGPLv3", "agpl-3.0"), ("Expat License", "mit")])
def test_licenses_are_found_by_each_of_their_names(text, label):
    assert scan(text)[5] == label and scan(text)[6] > 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, 7, id) doc_id", "repeat('a', cast(id % 90 as int)) text",
                                        "cast(null as string) lang", "'hot' source")
    shards = defaultdict(list)
    for r in assign_shards(rows.withColumn("doc_id", F.monotonically_increasing_id()), 7).collect():
        shards[r.shard].append(r)
    sizes = [sum(r["size"] for r in v) for v in shards.values()]
    assert len(sizes) == 7 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in shards.values())
    assert assign_shards(rows, 7).count() == 6000


def test_sharding_keeps_rows_with_clashing_columns(docs):
    assert with_shards(docs, 4).columns == docs.columns
    assert with_shards(docs, 4).count() == docs.count()


def test_rendering_folds_events_and_reads_back(spark):
    events = [(1, 0, 0, "message", "user", r"a</s>[INST] \l <|end|>"), (1, 1, 1, "message", "assistant", "Hel"),
              (1, 1, 2, "delta", None, "lo"), (1, 2, 3, "delta", "assistant", "draft"),
              (1, 2, 4, "regenerate", None, "fi"), (1, 2, 5, "delta", None, "nal"), (None, None, None, None, None, None)]
    rendered = render_conversations(spark.createDataFrame(
        events, "conv_id long, message int, seq int, kind string, role string, text string"))
    pieces = {(r.conv_id, r.position): r.rendered for r in rendered.collect()}
    assert pieces[1, 1] == "<|turn|>assistant\nHello<|end|>\n" and "final" in pieces[1, 2]
    assert "</s>" not in pieces[1, 0] and pieces[1, 0].count("<|end|>") == 1
    got = {r.conv_id: r for r in read_back(rendered).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[None].n_turns) == (3, 10, 1)


def test_packing_is_lossless_and_tight(docs, texts):
    parts = defaultdict(dict)
    for r in pack_tokens(docs, row_tokens=256).collect():
        row = np.frombuffer(r.ids, "<u2")
        assert len(row) == 256 and r.position_resets == r.cu_seqlens[:-1]
        for i, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            parts[i][offset] = row[a:b].tolist()
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = Encoder(file.read())
    for i, text in texts.items():
        tokens = [t for _, part in sorted(parts[i].items()) for t in part]
        assert encoder._encoding.decode(tokens[:-1]) == (text or "") and tokens[-1] == encoder.end


def test_pieces_go_to_the_tightest_row():
    r = random.Random(1)
    lengths = [r.randint(1, 130) for _ in range(500)]
    room: list[int] = []
    for n in sorted((p for x in lengths for p in [100] * (x // 100) + [x % 100] if p), reverse=True):
        fits = [x for x in room if x >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 100) - n)
    rows = pack(lengths, 100)
    assert sorted(100 - sum(p.length for p in row) for row in rows) == sorted(room)


def test_rules_measure_repeats_and_ablate(spark):
    passage = " ".join(WORDS[:12])
    rows = [(1, " ".join(WORDS[:60])), (2, f"{passage} x {passage} y"), (3, None), (4, "a### " * 30),
            (5, "one\ntwo\none\n \n \none " + " ".join(WORDS[:30]))]
    ledger = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in ledger.withColumn("kept", passes("prose-1")).collect()}
    assert [got[k].kept for k in (1, 2, 3, 4, 5)] == [True, False, False, False, True]
    assert (got[2].n_repeat_words, got[4].n_symbols, got[5].n_dup_lines, got[3].n_words) == (24, 90, 1, 0)
    assert {r.rule: (r.n_failed, r.n_only_this_rule) for r in ablation(ledger, "basic-1").collect()} == {
        "few_words": (1, 1), "repeated_passages": (2, 2)}


def test_mix_meets_targets_and_repeats_rows(spark, docs):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('w ', cast(id % 50 as int)) text",
                                        "if(id < 2000, 'a', if(id < 2900, 'b', null)) source")
    got = plan_mix(rows).groupBy("source").agg(F.max("target").alias("t"), F.max("source_size").alias("s"),
                                               F.sum(F.col("copies") * F.col("size")).alias("n"),
                                               F.max("copies").alias("c")).collect()
    assert sum(r.t for r in got) == pytest.approx(1.5 * sum(r.s for r in got))
    assert all(abs(r.n - r.t) <= 100 and r.c <= 2 and r.t <= 2 * r.s for r in got)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan_mix(docs).agg(F.sum("copies")).first()[0]


def test_classifier_separates_held_out_rows(spark):
    r = random.Random(2)
    rows = [(i, " ".join(prose(r, 60) if i % 2 else [w + "!!" for w in prose(r, 60)]), i % 2) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:300]] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {x.doc_id: x.score for x in quality_scores(docs, labels).collect()}
    assert sum((got[i] >= 0.5) == (y == 1) for i, _, y in rows[300:]) >= 95
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
