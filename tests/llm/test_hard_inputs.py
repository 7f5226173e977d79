"""Cut-off pages, repetitive texts, sources without words and overlapping license names; all made up for the tests."""

from __future__ import annotations

import random
import resource
import time

import numpy as np
import pytest

from puddlecast.llm import decontamination
from puddlecast.llm.licenses import scan
from puddlecast.llm.main_text import main_text
from puddlecast.llm.mixing import mix_sources, plan_mix

ARTICLE = "<article><p>Some words, and more of them.</p>{}</article>"


@pytest.mark.parametrize("page, text", [
    ("<p>Some words, and more.<a title=" + "'\"x" * 1000, "Some words, and more."),
    ("<div>" * 20_000 + "Some words, and more.", "Some words, and more."),
    ("<div class='nav'>" * 20_000 + "menu", ""),
    ("<span class='ad'>x" * 20_000, None), ("<a <b " * 50_000, ""), ("<p '>" * 20_000 + "<p \">" * 20_001, None)],
    ids=["cut inside a tag", "deep", "deep menus", "open spans", "no tag ends", "odd quotation marks"])
def test_malformed_pages_take_no_longer_than_their_length_asks_for(page, text):
    began = time.perf_counter()
    found = main_text(page)
    assert time.perf_counter() - began < 3 and (text is None or found == text)


@pytest.mark.parametrize("part, text", [
    ("<figure><table><tr><td>1<td>2</table><figcaption>A caption.</figcaption></figure>", "1\n\n2\n\nA caption."),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds, always.</p>", "So x=1 holds, always."),
    ("<div class='header'><h1>Title</h1></div>", "Title"),
    ("<p>Be <span class='alert'>very</span> careful, please.</p>", "Be very careful, please."),
    ("<p>Be <span class='ad'>buy</span> careful, please.</p>", "Be careful, please.")])
def test_all_of_an_article_is_kept(part, text):
    assert main_text(f"<nav>menu</nav>{ARTICLE.format(part)}") == f"Some words, and more of them.\n\n{text}"


def test_repetitive_texts_are_searched_in_bounded_memory():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    index = decontamination.build_index([(1, "0" * 300), (2, "na " * 100), (3, "other words that do not repeat at all")])
    for text, item in (("0" * 1_000_000, 0), ("na " * 300_000, 1)):
        raw = np.frombuffer(text.encode(), np.uint8)
        assert decontamination.passages(np.array([0, len(raw)]), raw, index) == [(0, item, 0)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 500 * 1024


def test_windows_find_what_one_search_finds(monkeypatch):
    r = random.Random(9)
    words = [a + b for a in ("stone", "river", "cloud", "ember") for b in ("", "s", "ed", "ing", "fall")]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    items = [text(30) for _ in range(8)]
    raw = [f"{text(150)} {r.choice(items)} {text(150)}".encode() for _ in range(12)]
    ends, data = np.append(0, np.cumsum([len(t) for t in raw])), np.frombuffer(b"".join(raw), np.uint8)
    index = decontamination.build_index(list(enumerate(items)))
    whole = decontamination.passages(ends, data, index)
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 50)
    assert decontamination.passages(ends, data, index) == whole and len(whole) >= 12


def test_sources_without_words_give_nothing_to_the_mix(spark):
    rows = [(1, None, "empty", 5), (2, " ", "empty", 6), (3, "some words here", "full", 7), (4, "one", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _key int")
    plan = {r.doc_id: (r.size, r.source_size, r.copies) for r in plan_mix(docs).collect()}
    assert plan[1] == plan[2] == (0, 0, 0) and plan[3][:2] == (3, 3)
    mixed = mix_sources(docs).collect()
    assert {tuple(r) for r in mixed} <= set(rows) and {r.doc_id for r in mixed} <= {3, 4}


@pytest.mark.parametrize("text, label", [
    ("License: MIT", "mit"), ("Licensed under MIT", "mit"), ("GPLv3", "gpl-3.0"), ("GPL-3.0-or-later", "gpl-3.0"),
    ("LGPL-2.1", "lgpl-2.1"), ("GNU GPL v2", "gpl-2.0"), ("BSD license", "bsd"), ("the MIT campus, an Apache server", "")])
def test_short_license_names_have_labels(text, label):
    assert scan(text)[5] == label


def test_a_stronger_license_rule_beats_an_overlapping_weaker_one():
    # "BSD license" alone is the license without a version, and the longer match; the identifier before it is stronger.
    assert scan("SPDX-License-Identifier: BSD-3-Clause BSD license")[5:] == ("bsd,bsd-3-clause", 1.0)
    assert scan("SPDX-License-Identifier: BSD-3-Clause license MIT")[5:] == ("bsd-3-clause,mit", 1.0)
    assert scan("licensed under the GPL version 2")[5:] == ("gpl-2.0", 0.95)
