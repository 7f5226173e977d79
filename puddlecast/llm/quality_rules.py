"""Quality rules as a bitmask ledger, with DataFrame operations only.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per rule that the document fails.  A policy is a named
set of rules; applying one, or asking what a policy would do without one of
its rules, only combines bits and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Bit number of each rule, and when a document fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "echoed_words": "100 * n_echoes > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "basic-1": ("few_words", "repeated_passages"),
    "prose-1": tuple(RULES),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may refer to it many times."""
    return F.transform(F.array(value), use)[0]


def _covered_words(words: Column) -> Column:
    """Words inside windows that occur at least twice in the text, each counted once."""
    windows = F.when(F.size(words) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
        lambda k: F.xxhash64(F.slice(words, k, WINDOW_WORDS)))).otherwise(F.array().cast("array<bigint>"))

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: (x["h"].eqNullSafe(F.get(ordered, k - 1)["h"])
                             | x["h"].eqNullSafe(F.get(ordered, k + 1)["h"]))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["at"]))

    def covered(places: Column) -> Column:
        gap = lambda at, k: F.coalesce(F.least(F.get(places, k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
        return F.aggregate(F.transform(places, gap), F.lit(0), lambda total, n: total + n)

    ordered = lambda hashes: F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    return _with(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                 .otherwise(_with(_with(ordered(hashes), repeated), covered)))


def _measures(text: Column) -> Column:
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = lambda value, name: value.cast("long").alias(name)
    of_words = _with(words, lambda w: F.struct(
        long(F.size(w), "n_words"),
        long(F.aggregate(w, F.lit(0), lambda total, x: total + F.length(x)), "word_chars"),
        long(F.size(F.filter(w, lambda x, k: x.eqNullSafe(F.get(w, k - 1)))), "n_echoes"),
        long(_covered_words(w), "n_repeat_words")))
    of_lines = _with(lines, lambda x: F.struct(
        long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), long(symbols, "n_symbols"))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document and note the rules it fails.

    Returns one row per input row: ``doc_id``, the measurements ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one), ``n_echoes`` (words equal to the word before),
    ``n_repeat_words`` (words in 8-word windows found at least twice), and
    ``failed``, with bit k set if the k-th of ``RULES`` fails.  A null or blank
    text measures 0 everywhere and fails only ``few_words``.  Ids are copied,
    null or repeated ones too.  An empty table gives an empty result.
    """
    measured = (docs.select(docs[id_col].alias("doc_id"),
                            _measures(F.coalesce(docs[text_col], F.lit(""))).alias("m"))
                .select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols"))
    failed = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())),
                 F.lit(0))
    return measured.withColumn("failed", failed)


def policy_bits(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(policy_bits(policy)) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, so the rules are compared on a
    table with at most one row for each combination of failures.
    """
    bits = policy_bits(policy)
    combined = ledger.groupBy(F.col("failed").bitwiseAND(bits).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).alias("bit"))
                      for k, rule in enumerate(RULES) if rule in POLICIES[policy]))
    count = lambda when, name: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias(name)
    return (combined.select("failed", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(count(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, "n_failed"),
                 count(F.col("failed") == F.col("r.bit"), "n_only_this_rule")))
