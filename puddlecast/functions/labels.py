"""Condition labels, class codes, display colours and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class codes of the track conditions and their labels, exactly as written.
LABELS = {0: "Dry", 1: "Some puddles", 2: "Lots puddles"}
CODES = {label: code for code, label in LABELS.items()}

# Display colour per label, and the colour of anything else.
COLOURS = {"Dry": "#22c55e", "Some puddles": "#f59e0b", "Lots puddles": "#ef4444"}
UNKNOWN_COLOUR = "#6b7280"

# One fixed sentence per label; anything else gets empty text.
DESCRIPTIONS = {
    "Dry": "The track is dry: fine for a full session on every lane.",
    "Some puddles": "Standing water in places: keep to easy running and leave fast repetitions for another day.",
    "Lots puddles": "The track is waterlogged: choose another surface today.",
}


def _lookup(mapping: dict, key: Column, default=None) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def code_to_label(code: Column) -> Column:
    """0, 1, 2 to 'Dry', 'Some puddles', 'Lots puddles'; anything else null."""
    return _lookup(LABELS, code)


def label_to_code(label: Column) -> Column:
    """The exact label text to its class code; any other text null."""
    return _lookup(CODES, label).cast("int")


def label_colour(label: Column) -> Column:
    return _lookup(COLOURS, label, UNKNOWN_COLOUR)


def label_description(label: Column) -> Column:
    return _lookup(DESCRIPTIONS, label, "")
