"""Column expressions that parse the service's text fields.

All parsing is strict and zone-free: a text must match its exact pattern and
name a real calendar date and time, otherwise the result is null.  The
patterns are matched with regular expressions first because Spark's datetime
parser forgives letter case (``t`` for ``T``); times are then built with
``try_make_timestamp_ntz`` so no session time zone can shift a wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text patterns of the service and of the stored files.  They end in \z, since $ would
# also match before a line feed at the end.
ISO_INSTANT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"
# A decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# White space trimmed from both ends of a value text.
WHITE_SPACE = " \t\n\r\f"

# Exact decimal type of a reading's text, and its scale as a factor: totals
# are summed exactly in integer millionths.
EXACT_DECIMAL = "decimal(24,6)"
EXACT_SCALE = 1_000_000


def _make(parts: list[Column]) -> Column:
    year, month, day, hour, minute, second = parts
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # make_timestamp rolls second 60 into the next minute; that is not a real time.
    return F.when(second < 60, made)


def parse_instant(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` to a UTC wall time; anything else gives null.

    One regular-expression test per row fixes the layout; the text without
    its ``Z`` is then cast to TIMESTAMP_NTZ, which rejects impossible dates
    and times (such as a 30 February, hour 24 or second 60).
    """
    return F.when(text.rlike(ISO_INSTANT), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def is_malformed_instant(text: Column, parsed: Column | None = None) -> Column:
    """True for a non-null time text that is not a well-formed instant."""
    parsed = parse_instant(text) if parsed is None else parsed
    return text.isNotNull() & parsed.isNull()


def parse_observed(text: Column) -> Column:
    """``M/d/yyyy H:mm:ss`` (month, day, hour optionally padded) to a wall time."""
    parts = [F.regexp_extract(text, MONTH_FIRST, g).try_cast("int") for g in (3, 1, 2, 4, 5, 6)]
    return F.when(text.rlike(MONTH_FIRST), _make(parts))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a DATE; other text or an impossible date gives null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def trimmed(text: Column) -> Column:
    """The text without outer white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def value_kind(text: Column) -> Column:
    """Classify a value text: 'numeric', 'nan', 'bad' or 'missing'."""
    t = trimmed(text)
    return (F.when(text.isNull(), F.lit("missing"))
            .when(t.rlike(DECIMAL_NUMBER), F.lit("numeric"))
            .when(F.lower(t) == "nan", F.lit("nan"))
            .otherwise(F.lit("bad")))


def parse_value(text: Column) -> Column:
    """A reading's value text to DOUBLE: numbers, NaN for 'NaN', else null."""
    t = trimmed(text)
    return (F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
            .when(F.lower(t) == "nan", F.lit(float("nan"))))


def exact_value(text: Column) -> Column:
    """The value in exact millionths (BIGINT) when the text converts without loss."""
    t = trimmed(text)
    dec = t.try_cast(EXACT_DECIMAL)
    dbl = t.try_cast("double")
    scaled = (dec * F.lit(EXACT_SCALE)).try_cast("bigint")
    return F.when(t.rlike(DECIMAL_NUMBER) & (dec.cast("double") == dbl), scaled)


def with_parsed_value(df, text: str, prefix: str = "value"):
    """Add ``<prefix>_kind``, ``<prefix>_d`` (DOUBLE) and ``<prefix>_x`` (exact millionths).

    The trimmed text, its numeric test and its double are computed once per
    row and shared by the three results.
    """
    t, num, dec = f"_{prefix}_t", f"_{prefix}_num", f"_{prefix}_dec"
    nan = F.lower(F.col(t)) == "nan"
    return (df.withColumn(t, trimmed(F.col(text)))
            .withColumn(num, F.col(t).rlike(DECIMAL_NUMBER))
            .withColumn(f"{prefix}_kind",
                        F.when(F.col(text).isNull(), F.lit("missing"))
                        .when(F.col(num), F.lit("numeric"))
                        .when(nan, F.lit("nan")).otherwise(F.lit("bad")))
            .withColumn(f"{prefix}_d", F.when(F.col(num), F.col(t).try_cast("double"))
                        .when(nan, F.lit(float("nan"))))
            .withColumn(dec, F.when(F.col(num), F.col(t).try_cast(EXACT_DECIMAL)))
            .withColumn(f"{prefix}_x",
                        F.when(F.col(dec).cast("double") == F.col(f"{prefix}_d"),
                               (F.col(dec) * F.lit(EXACT_SCALE)).try_cast("bigint")))
            .drop(t, num, dec))


def exact_sum_parts(value: Column, exact: Column, counts: Column) -> list[Column]:
    """Aggregates whose combination gives an order-independent total.

    Only rows where ``counts`` holds take part.  Readings are decimal text, so
    their sum is taken exactly, in integer millionths, and divided once; that
    is the correctly rounded double of the exact decimal sum.  NaN makes the
    total NaN.  If some value has more than six decimals, or the integer sum
    overflows, the double sum is used instead.
    """
    return [
        F.try_sum(F.when(counts, exact)).alias("_exact_sum"),
        F.sum(F.when(counts, value)).alias("_dbl_sum"),
        F.max(F.when(counts, F.isnan(value))).alias("_any_nan"),
        F.min(F.when(counts, exact.isNotNull())).alias("_all_exact"),
    ]


def combine_exact_sum(prefix: str = "") -> list[Column]:
    """Re-aggregate the parts of :func:`exact_sum_parts` one level up."""
    return [
        F.try_sum(f"{prefix}_exact_sum").alias("_exact_sum"),
        F.sum(f"{prefix}_dbl_sum").alias("_dbl_sum"),
        F.max(f"{prefix}_any_nan").alias("_any_nan"),
        F.min(F.col(f"{prefix}_all_exact") & F.col(f"{prefix}_exact_sum").isNotNull()).alias("_all_exact"),
    ]


def exact_sum_result() -> Column:
    """The total from the parts: NaN if any NaN, else the exact sum."""
    exact_ok = F.col("_all_exact") & F.col("_exact_sum").isNotNull()
    return (F.when(F.col("_any_nan"), F.lit(float("nan")))
            .when(exact_ok, F.col("_exact_sum").cast("double") / F.lit(float(EXACT_SCALE)))
            .otherwise(F.col("_dbl_sum")))


EXACT_PARTS = ["_exact_sum", "_dbl_sum", "_any_nan", "_all_exact"]
