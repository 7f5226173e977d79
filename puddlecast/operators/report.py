"""The per-station status report and its display forms.

One row per station: the newest day's condition with colour and a fixed
description, the 1-, 3- and 7-row totals and up to seven daily bars, newest
first, each scaled to the wettest of them.  Numbers stay unrounded; the
display-text form renders them for people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puddlecast.functions.labels import code_to_label, label_colour, label_description


def decode_condition(scored: DataFrame) -> DataFrame:
    """Class codes to labels, colours and descriptions."""
    label = code_to_label(F.col("prediction"))
    return (scored.withColumn("prediction_label", label)
            .withColumn("colour", label_colour(F.col("prediction_label")))
            .withColumn("description", label_description(F.col("prediction_label"))))


def bars_per_station(bars: DataFrame) -> DataFrame:
    """Collect each station's (at most seven) bars into one newest-first array."""
    item = F.struct("rank", "date", "rainfall_mm", "pct")
    ordered = F.sort_array(F.collect_list(item))
    trimmed = F.transform(ordered, lambda b: F.struct(
        b["date"].alias("date"), b["rainfall_mm"].alias("rainfall_mm"), b["pct"].alias("pct")))
    return bars.groupBy("station_id").agg(trimmed.alias("bars"))


def status_report(current: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each station's current condition to its recent bars."""
    decoded = decode_condition(current)
    return (decoded.join(bars_per_station(bars), "station_id", "left")
            .select("station_id", "date",
                    F.col("prediction_label").alias("condition"), "colour", "description",
                    "rain_1d", "rain_3d", "rain_7d", "bars",
                    F.current_timestamp().alias("generated_at")))


def display_text(report: DataFrame) -> DataFrame:
    """Render a report's numbers as text: one decimal with 'mm', ISO dates, UTC minutes."""
    def shown(form: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.format_string(form, value))

    def mm(name: str) -> Column:
        return shown("%.1f mm", F.col(name)).alias(name)
    bar_text = F.transform("bars", lambda b: F.struct(
        F.date_format(b["date"], "yyyy-MM-dd").alias("date"),
        shown("%.1f mm", b["rainfall_mm"]).alias("rainfall"), shown("%.0f%%", b["pct"]).alias("width")))
    utc = F.to_utc_timestamp(F.col("generated_at"), F.current_timezone())
    return report.select(
        "station_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.coalesce(F.col("condition"), F.lit("Unknown")).alias("condition"),
        "colour", "description",
        mm("rain_1d"), mm("rain_3d"), mm("rain_7d"),
        bar_text.alias("bars"),
        F.concat(F.date_format(utc, "yyyy-MM-dd HH:mm"), F.lit(" UTC")).alias("generated"))
