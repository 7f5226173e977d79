"""Address rules, the source audit and ranked search on small built rows, against brute force.

All texts and addresses here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from puddlecast.llm import divergence, ranked_search
from puddlecast.llm.divergence import source_divergence
from puddlecast.llm.ranked_search import best_documents, build_tree, search
from puddlecast.llm.url_rules import ALLOW, BLOCK, Rule, build_index, judge_urls, matches, site_rule, tokens

DOCS = "doc_id long, text string, lang string, source string, term string, count int, rank string, score int"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts of a few languages and sources with frequent and rare words, copies, and odd rows."""
    r = random.Random(8)
    words = [a + b for a in ("ka", "Lo", "mü", "ñe", "Za", "ti") for b in ("n", "r", "s", "2", "", "ß", "É")]
    found = []
    for k in range(150):
        own = [r.choice(words[:5 + k % 30]) for _ in range(r.choice([3, 20, 60]))]
        found.append((k, r.choice([" ", ", ", "-"]).join(own), r.choice(["en", "de", "", None]),
                      r.choice(["web", "web", "news", "é", None])))
    found += [(200 + k, "kan LOR mün", "en", "web") for k in range(30)]
    found += [(300, None, "en", "news"), (301, "", "xx", "only"), (302, " \n1 2", "xx", "other"), (303, "kan " * 40_000, "en", "web"),
              (304, "kan lor", "fr", None), (304, "kan lor", "fr", None)]
    return [(*row, "x", 1, "y", 2) for row in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def audit(rows, least_docs=3, most_terms=200) -> set[tuple]:
    """The source audit with plain counters."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    found = set()
    for lang, docs in holding.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        own = {s: c for (of, s), c in counts.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept}
        q, p = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        value = lambda a, b: (a - b) ** 2 // b
        for s in own:
            pairs = [(o, sum(value(p[s][t], p[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, value(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, most_terms)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                found |= {(lang, s, part, item, v, k + 1) for k, (item, v) in enumerate(items[:most])}
    return found


@pytest.mark.parametrize("chunk, most_terms", [(1 << 18, 200), (7, 4)])
def test_source_audit_equals_plain_counts(docs, rows, monkeypatch, chunk, most_terms):
    monkeypatch.setattr(divergence, "CHUNK_COUNTS", chunk)
    got = source_divergence(docs, most_terms=most_terms).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == audit(rows, most_terms=most_terms)


def test_shares_are_exact_where_plain_products_overflow():
    count, total = 12_345_678_901_234, 87_654_321_098_765
    assert divergence.per_billion(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total


def ranking(rows, items, most=10) -> set[tuple]:
    """Ranked search by scoring every document."""
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    found = [(i, Counter(split(text))) for i, text, *_ in rows if split(text)]
    n, total = len(found), sum(c.total() for _, c in found)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(split(text))
    result = set()
    for item, terms in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in found) + 1))) for t in terms}
        scores = []
        for i, c in found:
            size = 10 + 90 * c.total() * n // total
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in terms), i))
        result |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most])}
    return result


@pytest.mark.parametrize("bits, at_once", [(14, 512), (3, 2)])
def test_ranked_search_equals_scoring_every_document(spark, docs, rows, monkeypatch, bits, at_once):
    monkeypatch.setattr(ranked_search, "TREE_BITS", bits)
    monkeypatch.setattr(ranked_search, "SPLIT_AT_ONCE", at_once)
    items = [(1, "Kan, lor mün?"), (2, "ZAß tiÉ tiÉ"), (3, None), (4, "unheard"), (5, "kan"), (5, "mü2 kan"), (5, "kan"),
             (6, " ".join(r[1] for r in rows[:20]))]
    got = best_documents(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(ranking(rows, items))


def test_tree_search_returns_all_ties():
    row, column = np.array([0, 0, 0, 5, 5]), np.array([1, 6, 7, 6, 7])
    tree = build_tree(row, column, np.array([9, 4, 4, 3, 3]), 3)
    columns, scores = search(tree, np.array([0, 5]), np.array([1, 2]), 1, 1)
    assert sorted(zip(columns.tolist(), scores.tolist())) == [(6, 10), (7, 10)]


SITES = [site_rule(BLOCK, "net"), site_rule(ALLOW, "example.net", "/en/"), site_rule(BLOCK, "example.com", "/de"),
         site_rule(ALLOW, "casino.org", "/")]


def test_addresses_are_judged_by_the_longest_site_rule_then_by_patterns(spark):
    cases = {
        "http://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.com/de": ("notexample.com", "/de", None, "allow"),
        "http://example.com/deutsch": ("example.com", "/deutsch", "example.com/de", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?/": ("x.net", "", None, "allow"),
        "http://a.org/b/Casino-royal": ("a.org", "/b/Casino-royal", None, "block"),
        "http://a.org/occasinon": ("a.org", "/occasinon", None, "allow"),
        "http://www.casino.org/casino/": ("www.casino.org", "/casino/", "casino.org/", "allow"),
        "http://a.org/?to=http://b.net/": ("a.org", "/", None, "allow"),
        "a.net/x": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "a" * 100_000 + ".net/": ("a" * 100_000 + ".net", "/", "net/", "block"),
    }
    urls = [(k, url, "x") for k, url in enumerate(cases)]
    got = judge_urls(spark.createDataFrame(urls, "page_id int, url string, host string"), SITES).orderBy("page_id")
    assert [(r.host, r.path, r.rule, r.verdict) for r in got.collect()] == list(cases.values())


def test_the_index_finds_every_rule_that_matches():
    r = random.Random(4)
    words = ["ab", "cd", "ef", "gh-ij", "k"]
    rules = [Rule(BLOCK, "".join(r.choice([*words, "*", "^", "/", "."]) for _ in range(r.randint(1, 5))), False)
             for _ in range(300)] + SITES
    index = build_index(rules, {"ab": 9, "cd": 3})
    for _ in range(300):
        address = "".join(r.choice([*words, "/", ".", "?", "Ab"]) for _ in range(r.randint(1, 9)))
        assert matches(address, index) == [x for x, e in zip(rules, index.expressions) if e.match(address)]


def test_rules_are_filed_under_their_rarest_token():
    rules = [site_rule(BLOCK, "blog.example.org", "/tag"), site_rule(BLOCK, "news.example.org")]
    assert tokens(rules[0]) == {"blog", "example", "org"}
    assert set(build_index(rules, {"org": 9, "example": 5, "blog": 7, "news": 2}).by_token) == {"example", "news"}


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "kan")], "item_id int, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (source_divergence(none), best_documents(none, items), best_documents(docs, items.limit(0)),
                   judge_urls(pages, SITES), judge_urls(pages, [], [])):
        assert result.collect() == []
