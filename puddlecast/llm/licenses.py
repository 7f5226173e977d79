"""Find license statements with ordered signature rules.

Words are compared in lower case with single spaces between them.  Each license
of which a keyword occurs is searched with its signatures, from explicit
identifiers down to bare names; a text without any keyword is passed over.

Every signature has a priority: the form of the statement counts first, then
whether the license is named with its version.  Detections are taken in that
order, the longer first among equals, and one that overlaps a stronger one is
suppressed.  So the lesser general public license is not also taken for the
general one, nor version 3 of a license for the license without a version.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that are always counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label: (keywords, pattern of the license's name), in words as compared.  Whatever the pattern matches holds one of
# the keywords, which are parted by |.  A label without a version is that of a license named without one.
LICENSES = {
    "agpl-3.0": ("affero|agpl", r"(?:gnu )?affero general public license(?: (?:version|v) ?3(?: 0)?)?|agpl ?v?3(?: 0)?"),
    "apache-1.1": ("apache", r"apache (?:software )?license (?:version |v )?1 1"),
    "apache-2.0": ("apache", r"apache (?:software )?license(?: version| v)? ?2(?: 0)?|apache 2 0"),
    "artistic-2.0": ("artistic", r"artistic license(?: (?:version )?2(?: 0)?)?"),
    "bsd": ("bsd", r"(?:original |4 clause )?bsd(?: style)? license"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: license)?"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    "bsl-1.0": ("boost", r"boost software license(?: (?:version )?1 0)?"),
    "cc-by-4.0": ("cc by|creative commons", r"(?:cc by|creative commons attribution)(?: international)? 4 0"),
    "cc-by-nc-4.0": ("cc by nc", r"cc by nc 4 0"),
    "cc-by-nc-nd-4.0": ("cc by nc nd", r"cc by nc nd 4 0"),
    "cc-by-nc-sa-4.0": ("cc by nc sa", r"cc by nc sa 4 0"),
    "cc-by-nd-4.0": ("cc by nd", r"cc by nd 4 0"),
    "cc-by-sa-3.0": ("cc by sa|creative commons", r"(?:cc by sa|creative commons attribution share ?alike) 3 0"),
    "cc-by-sa-4.0": ("cc by sa|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: international)? 4 0"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cddl-1.0": ("common development", r"common development and distribution license(?: (?:version )?1 0)?"),
    "cecill-2.1": ("cecill", r"cecill(?: free software)?(?: license)?(?: (?:version |v )?2 1)?"),
    "epl-1.0": ("eclipse", r"eclipse public license (?:version |v ?)?1(?: 0)?"),
    "epl-2.0": ("eclipse", r"eclipse public license (?:version |v ?)?2(?: 0)?"),
    "eupl-1.2": ("european union", r"european union public licen[cs]e(?: (?:version |v ?)?1 2)?"),
    "gfdl-1.3": ("free documentation", r"(?:gnu )?free documentation license(?: version 1 3)?"),
    "gpl": ("gpl", r"(?:gnu )?gpl"),
    "gpl-1.0": ("gpl|general public", r"(?:gnu )?gpl ?v?1(?: 0)?|(?:gnu )?general public license (?:version |v ?)1(?: 0)?"),
    "gpl-2.0": ("gpl|general public", r"(?:gnu )?gpl ?(?:version ?|v ?)?2(?: 0)?(?: only| or later)?|(?:gnu )?general public license"
                                      r"(?: as published by the free software foundation)?(?: either)? (?:version |v ?)2(?: 0)?"),
    "gpl-3.0": ("gpl|general public", r"(?:gnu )?gpl ?(?:version ?|v ?)?3(?: 0)?(?: only| or later)?|(?:gnu )?general public license"
                                      r"(?: as published by the free software foundation)?(?: either)? (?:version |v ?)3(?: 0)?"),
    "isc": ("isc license", r"isc license"),
    "lgpl": ("lgpl", r"(?:gnu )?lgpl"),
    "lgpl-2.0": ("lgpl|library general", r"(?:gnu )?lgpl ?(?:version ?|v ?)?2(?: 0)?(?: only| or later)?|(?:gnu )?library general public license"
                                         r"(?: (?:version |v ?)2(?: 0)?)?"),
    "lgpl-2.1": ("lgpl|lesser", r"(?:gnu )?lgpl ?(?:version ?|v ?)?2 1(?: only| or later)?|(?:gnu )?lesser general public license (?:version |v ?)2 1"),
    "lgpl-3.0": ("lgpl|lesser", r"(?:gnu )?lgpl ?(?:version ?|v ?)?3(?: 0)?(?: only| or later)?|"
                                r"(?:gnu )?lesser general public license(?: (?:version |v ?)3(?: 0)?)?"),
    "lppl-1.3c": ("latex", r"latex project public license(?: (?:version )?1 3c?)?"),
    "mit": ("mit license|expat license", r"mit license|expat license"),
    "mpl-1.1": ("mozilla", r"mozilla public license (?:version |v ?)?1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public license(?: (?:version |v ?)?2(?: 0)?)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "odbl-1.0": ("open database", r"open database license(?: (?:v ?)?1 0)?"),
    "ofl-1.1": ("open font", r"(?:sil )?open font license(?: (?:version )?1 1)?"),
    "openssl": ("openssl", r"openssl license"),
    "osl-3.0": ("open software", r"open software license(?: (?:version |v ?)?3 0)?"),
    "php-3.01": ("php", r"php license(?: (?:version )?3 01)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "psf-2.0": ("python", r"python software foundation license(?: version 2)?"),
    "public-domain": ("public domain", r"(?:dedicated to|placed in|released into) the public domain"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "zlib": ("zlib", r"zlib(?: libpng)? license"),
}

# Short names that say nothing on their own, only where a license is named.
SHORT_NAMES = {
    "apache": ("apache", "apache"),
    "apache-2.0": ("apache", r"apache ?v?2(?: 0)?"),
    "bsd": ("bsd", "bsd"),
    "bsl-1.0": ("boost", "boost"),
    "cc-by": ("cc by", "cc by"),
    "cc-by-sa": ("cc by sa", "cc by sa"),
    "isc": ("isc", "isc"),
    "mit": ("mit", "mit"),
    "mpl-1.1": ("mpl", "mpl ?v?1 1"),
    "mpl-2.0": ("mpl", "mpl(?: ?v?2(?: 0)?)?"),
    "epl-2.0": ("epl", "epl(?: ?v?2(?: 0)?)?"),
    "zlib": ("zlib", "zlib"),
}

# Forms of a statement, strongest first, with the score each earns; the last is the bare name.
FORMS = (
    (1.0, r"spdx license identifier {identifier}"),
    (0.95, r"(?:licensed|released|distributed|published|available|provided|shared) under (?:the |a )?"
           r"(?:terms (?:and conditions )?of (?:the )?)?(?:{name})(?: license)?"),
    (0.9, r"(?:license|licence) (?:is |the |type )?(?:{name})"),
    (0.85, r"(?:subject to|governed by|covered by|see|under) (?:the )?(?:terms of (?:the )?)?(?:{name})"),
    (0.7, r"{name}"),
)
BASE_SCORE = 0.6


class Signature(NamedTuple):
    """One rule: its label, the keywords that gate it, its priority (0 first) and score, and its expression."""

    label: str
    keywords: frozenset[bytes]
    priority: int
    score: float
    pattern: re.Pattern


def _signatures() -> list[Signature]:
    found = []
    names = [*LICENSES.items(), *SHORT_NAMES.items()]
    for rank, (score, form) in enumerate(FORMS):
        for label, (keywords, name) in names[:len(LICENSES)] if rank in (0, len(FORMS) - 1) else names:
            identifier = re.sub("[^a-z0-9]+", " ", label) + "(?: only| or later)?"
            words = form.replace("{identifier}", identifier).replace("{name}", name)
            gate = frozenset(("spdx" if "{identifier}" in form else keywords).encode().split(b"|"))
            versioned = any(c.isdigit() for c in label)
            found.append(Signature(label, gate, 2 * rank + (not versioned), score,
                                   re.compile(rf"(?<= )(?:{words})(?= )".encode())))
    return found


SIGNATURES = _signatures()
KEYWORDS = sorted({phrase.encode() for phrase in BASE_PHRASES}.union(*(rule.keywords for rule in SIGNATURES)))
_BASE = [(re.compile(f"(?<= ){phrase}(?= )".encode()), label) for phrase, label in BASE_PHRASES.items()]
_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_APART = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def detections(text: bytes, keywords: set[bytes]) -> list[tuple[int, int, str, float]]:
    """(start, end, label, score) of the statements in a text of single-spaced words that holds these keywords."""
    found = []
    for rule in SIGNATURES:
        if not rule.keywords.isdisjoint(keywords):
            found += [(rule.priority, m.start() - m.end(), m.start(), m.end(), rule.label, rule.score)
                      for m in rule.pattern.finditer(text)]
    kept: list[tuple[int, int, str, float]] = []  # by start; none overlaps another
    for _, _, start, end, label, score in sorted(found):
        place = bisect_left(kept, (start,))
        if (place == 0 or kept[place - 1][1] <= start) and (place == len(kept) or end <= kept[place][0]):
            kept.insert(place, (start, end, label, score))
    return kept


def scan(text: str | None) -> tuple:
    """One text's word count, base phrases and labels, in the order of the result's columns."""
    words = (text or "").encode().translate(_APART).split()
    joined = b" " + b" ".join(words) + b" "
    keywords = {keyword for keyword in KEYWORDS if keyword in joined}
    if not keywords:
        return len(words), 0, None, None, "", "", 0.0
    base = [(joined.count(b" ", 0, m.start()) - 1, label) for pattern, label in _BASE for m in pattern.finditer(joined)]
    own = detections(joined, keywords)
    starts = [start for start, _ in base]
    labels = {label for _, label in base}
    score = max([BASE_SCORE * bool(base), *(d[3] for d in own)])
    return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | {d[2] for d in own})), score)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    for batch in batches:
        columns = zip(*(scan(text.as_py()) for text in batch.column(1))) if len(batch) else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))], ["doc_id", *names])


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every whole text for license statements.

    Returns one row per input row: ``doc_id``; ``n_words``; ``n_base``,
    ``first_word`` and ``last_word`` (how often the base phrases stand in the
    text, and the first and last word at which one begins, from 0; null if none
    does); ``base_labels`` and ``labels`` (of base phrases, and of all
    detections too, sorted and joined by commas); and ``score``, the strength
    of the best detection.  A null or empty text has no words and no labels.
    Null or repeated ids are copied.  An empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(
        _scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
               "last_word long, base_labels string, labels string, score double")
