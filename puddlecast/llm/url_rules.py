"""Allow and block web addresses by pattern rules that are indexed by their rarest token.

A rule is written as a host and a path, such as ``example.org/news/``, or as a
pattern in which ``*`` stands for any signs.  Every address that a rule can
match holds the rule's literal tokens, so the rule is filed under the one that
is rarest among the addresses.  The tokens of an address fetch its candidate
rules, and only those run their regular expressions.  The work per address thus
depends on how many rules share its rare words, not on how many rules there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_TOKEN = re.compile("[0-9a-z\x80-\U0010ffff]+")


class Rule(NamedTuple):
    """One rule; ``site`` rules name a host and a path and win over patterns."""

    verdict: str
    text: str
    site: bool


# Words of spam, gambling, adult, piracy and malware addresses.  Each stands alone between dots, hyphens or slashes.
SPAM_WORDS = (
    "casino casinos poker roulette blackjack slots jackpot betting sportsbet bookmaker lottery viagra cialis levitra "
    "xanax tramadol pharmacy-online online-pharmacy cheap-pills diet-pills weight-loss-pills payday-loans payday-loan "
    "fast-cash get-rich work-from-home-jobs replica-watches fake-watches cheap-jerseys essay-writers buy-essays "
    "buy-followers buy-likes free-iphone spam-farm link-farm linkfarm seo-links backlinks porn porno xxx xvideos "
    "hentai camgirls escorts sexcam adult-dating hookup warez keygen keygens cracked-apps nulled serial-keys torrents "
    "free-movies-online malware phishing").split()
# Parts of a site that hold no articles.
EMPTY_PLACES = ("/wp-login.php", "/wp-admin/", "/xmlrpc.php", "/cgi-bin/", "/cart/checkout/", "/user/login/",
                "/account/login/", "/search/results/", "/tag/page/", "/ads/banner/")
PATTERNS = tuple(Rule(BLOCK, f"*^{word}^*", False) for word in SPAM_WORDS) + tuple(
    Rule(BLOCK, f"*{place}*", False) for place in EMPTY_PLACES)


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with all its subdomains and for the paths that start with ``path``."""
    return Rule(verdict, host + path, True)


def expression(rule: Rule) -> re.Pattern:
    """The regular expression of a rule, over an address's host and what follows it.

    In a pattern, ``*`` is any run of signs and ``^`` is a sign between words or
    either end; patterns ignore case.  Site rules take their path as written.
    """
    if rule.site:
        return re.compile(rf"(?:[^/?#]*\.)?{re.escape(rule.text)}")
    parts = {"*": ".*", "^": r"(?:[^0-9a-z\x80-\U0010ffff]|^|\Z)"}
    return re.compile("".join(parts.get(c) or re.escape(c) for c in rule.text), re.I | re.S)


def tokens(rule: Rule) -> set[str]:
    """The words that stand whole in every address that the rule matches."""
    text = rule.text.lower()
    found = set()
    for m in _TOKEN.finditer(text):
        opens = rule.site if m.start() == 0 else text[m.start() - 1] != "*"
        closes = m.end() < len(text) and text[m.end()] != "*"
        if opens and closes:
            found.add(m[0])
    return found


class Index(NamedTuple):
    """Rule numbers by token, those of rules without any token, and the rules with their expressions."""

    by_token: dict[str, list[int]]
    always: list[int]
    rules: list[Rule]
    expressions: list[re.Pattern]


def build_index(rules: Iterable[Rule], uses: dict[str, int]) -> Index:
    """File each rule under its token with the fewest ``uses``; ties go to the longer token, then by text."""
    index = Index(defaultdict(list), [], list(rules), [])
    for number, rule in enumerate(index.rules):
        index.expressions.append(expression(rule))
        rarest = min(tokens(rule), key=lambda t: (uses.get(t, 0), -len(t), t), default=None)
        (index.always if rarest is None else index.by_token[rarest]).append(number)
    return index


def matches(address: str, index: Index) -> list[Rule]:
    """The rules that match an address, found through its tokens."""
    numbers = set(index.always)
    for token in set(_TOKEN.findall(address.lower())):
        numbers.update(index.by_token.get(token, ()))
    return [index.rules[n] for n in sorted(numbers) if index.expressions[n].match(address)]


def judge(address: str, index: Index) -> tuple[str | None, str | None, str]:
    """(site rule, pattern, verdict) of an address.

    The longest matching site rule decides; without one, any matching blocking
    pattern blocks, unless an allowing pattern matches too.  Site rules of equal
    text count by their order.
    """
    found = matches(address, index)
    site = max((rule for rule in found if rule.site), key=lambda rule: len(rule.text), default=None)
    patterns = sorted((rule for rule in found if not rule.site), key=lambda rule: rule.verdict)
    decides = site or (patterns[0] if patterns else None)
    return (site and site.text, patterns[0].text if patterns else None, decides.verdict if decides else ALLOW)


def host_and_rest(url: Column) -> tuple[Column, Column]:
    """A URL's host in lower case (only A-Z) and all that follows it; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(after, "^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(after, r"(?s)^[^/?#]*(.*)$", 1), F.lit(""))


def _judge(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *given, rest = batch.columns
        verdicts = [judge(host + tail, index) for host, tail in zip(given[1].to_pylist(), rest.to_pylist())]
        columns = list(zip(*verdicts)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([*given, *(pa.array(c, pa.string()) for c in columns)],
                                         ["page_id", "host", "path", "rule", "pattern", "verdict"])


def judge_urls(pages: DataFrame, sites: Iterable[Rule], patterns: Iterable[Rule] = PATTERNS, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every row's URL by site rules, and by patterns where no site rule fits.

    Returns one row per input row: ``page_id``, ``host``, ``path`` (up to ``?``
    or ``#``), ``rule`` (the longest site rule that fits, else null),
    ``pattern`` (the first pattern that fits, else null) and ``verdict``
    (``allow`` or ``block``).  A URL that is null or has no ``://`` has an empty
    host and path and is allowed.  Null or repeated ids are copied.  An empty
    table gives an empty result.

    How often the rules' tokens occur is counted over all addresses first; the
    counts read back are no more than the rules' tokens.
    """
    rules = [*sites, *patterns]
    host, rest = host_and_rest(pages[url_col])
    rows = pages.select(pages[id_col].alias("page_id"), host.alias("host"),
                        F.regexp_extract(rest, "^([^?#]*)", 1).alias("path"), rest.alias("rest"))
    wanted = sorted(set().union(*map(tokens, rules)))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "rest")), F.lit(TOKEN), F.lit(0)))
    uses = (rows.select(F.explode(F.array_intersect(words, F.lit(wanted))).alias("token"))
            .groupBy("token").count().collect()) if wanted else []
    index = build_index(rules, dict(map(tuple, uses)))
    return rows.mapInArrow(partial(_judge, index=index),
                           f"page_id {rows.schema['page_id'].dataType.simpleString()}, host string, path string, "
                           "rule string, pattern string, verdict string")
