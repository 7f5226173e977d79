"""Raw gauge-service responses: validation, quarantine and flattening.

Bodies are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type: a reading's ``value`` may be a number, a string, null or an
array, and only numbers and numeric strings count.  A body that cannot be
read (cut short, not an object, no ``items`` array, an error status) is
quarantined with a reason and yields no rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puddlecast.functions import parse as P

READINGS, MEASURES = "readings", "measures"


class ParsedResponses(NamedTuple):
    items: DataFrame
    quarantine: DataFrame


def with_body_check(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``reason`` (null when the body is usable).

    A body may repeat a key; the last value counts.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark pushes no filter through explode, so each body is parsed once.
    parsed = responses.select("*", F.explode(F.array(F.try_parse_json(F.col("body")))).alias("doc"))
    kind = F.schema_of_variant(F.col("doc"))
    items_kind = F.schema_of_variant(F.try_variant_get(F.col("doc"), "$.items", "variant"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(F.col("doc").isNull(), F.lit("unparseable"))
              .when(~kind.startswith("OBJECT"), F.lit("not_object"))
              .when(F.coalesce(items_kind, F.lit("NULL")) == "NULL", F.lit("no_items"))
              .when(~items_kind.startswith("ARRAY"), F.lit("items_not_array")))
    return parsed.withColumn("reason", reason)


def body_items() -> Column:
    """The items of a checked body."""
    return F.try_variant_get(F.col("doc"), "$.items", "array<variant>")


def field(item: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(item, path, typ)


def json_number(v: Column) -> tuple[Column, Column]:
    """(double, text) of a JSON value: numbers as is, numeric strings read; else null."""
    kind = F.schema_of_variant(v)
    is_number = (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                 | kind.startswith("DECIMAL"))
    text = F.try_variant_get(v, "$", "string")
    is_text = kind == "STRING"
    numeric_text = P.trimmed(text).rlike(P.DECIMAL_NUMBER)
    dbl = (F.when(is_number, F.try_variant_get(v, "$", "double"))
           .when(is_text & numeric_text, P.trimmed(text).try_cast("double")))
    txt = F.when(is_number | (is_text & numeric_text), P.trimmed(text))
    return dbl, txt


def readings_items(responses: DataFrame) -> ParsedResponses:
    """One row per item of a usable readings body; other bodies quarantined."""
    checked = with_body_check(responses.where(F.col("kind") == READINGS))
    usable = checked.where(F.col("reason").isNull())
    items = usable.select(
        "response_id", "pull_id", "station_id", "fetched_at",
        F.explode(body_items()).alias("item"))
    value = F.try_variant_get(F.col("item"), "$.value", "variant")
    value_mm, value_text = json_number(value)
    flat = items.select(
        "response_id", "pull_id", "station_id",
        field(F.col("item"), "$.measure").alias("measure_id"),
        field(F.col("item"), "$.dateTime").alias("date_time"),
        value_mm.alias("value_mm"),
        value_text.alias("value_text"),
        field(F.col("item"), "$['@id']").alias("reading_uri"),
        "fetched_at")
    quarantine = (checked.where(F.col("reason").isNotNull())
                  .select("response_id", "pull_id", "station_id", "url", "http_status", "reason"))
    return ParsedResponses(flat, quarantine)


def write_parsed(parsed: ParsedResponses, root: str) -> ParsedResponses:
    """Write the readings and the quarantine as tables under ``root``, a new folder, and read them back."""
    spark = parsed.items.sparkSession
    written = []
    for name, table in parsed._asdict().items():
        table.write.parquet(f"{root}/{name}")
        written.append(spark.read.schema(table.schema).parquet(f"{root}/{name}"))
    return ParsedResponses(*written)


def landed_items(parsed: ParsedResponses) -> DataFrame:
    """The flattened items in the landed-readings column layout of the contract."""
    return parsed.items.select("response_id", "pull_id", "station_id", "measure_id",
                               "date_time", "value_mm")


def measure_listings(responses: DataFrame) -> DataFrame:
    """Per station with a listing: its rainfall measures and whether a listing was usable."""
    checked = with_body_check(responses.where(F.col("kind") == MEASURES))
    ids = F.transform(
        body_items(),
        lambda it: F.try_variant_get(it, "$['@id']", "string"))
    per_listing = checked.select(
        "station_id",
        F.col("reason").isNull().alias("usable"),
        F.when(F.col("reason").isNull(), ids).alias("ids"))
    per_station = (per_listing
                   .select("station_id", "usable", F.explode_outer("ids").alias("measure_id"))
                   .groupBy("station_id")
                   .agg(F.sort_array(F.collect_set("measure_id")).alias("measure_ids"),
                        F.max("usable").alias("listing_ok")))
    return per_station.select(
        "station_id", "measure_ids",
        F.size("measure_ids").cast("int").alias("measure_count"),
        "listing_ok",
        (F.size("measure_ids") > 0).alias("has_rainfall"))
