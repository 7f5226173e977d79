"""Monthly summaries of daily rain that answer how wet a day gets over any span of months.

A summary is a quantile sketch of a basin's values in one month.  Sketches merge,
so a span is answered from its months' summaries without the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a sketch: ranks are right to about 0.1% of the values, and exact for fewer values than this.
SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_summaries(history: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per basin and month: ``basin``, ``month``, ``days`` (values) and ``sketch``.

    Null and NaN values are left out.  Stations without a basin, or that
    ``stations`` does not list, make up the null basin.
    """
    value = F.col("rainfall_mm")
    return (history.where(value.isNotNull() & ~F.isnan(value))
            .join(stations.select("station_id", "basin"), "station_id", "left")
            .groupBy("basin", F.trunc("date", "month").alias("month"))
            .agg(F.count("*").alias("days"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")))


def span_quantiles(summaries: DataFrame) -> DataFrame:
    """The quantiles of every span between two months in which a basin has values.

    Spans with the same first month grow month by month, so each is the one
    before it merged with one more summary.
    """
    # A basin's months are few: one for each month that passes.
    firsts = summaries.groupBy("basin").agg(F.collect_set("month").alias("months"))
    named = summaries.join(firsts.withColumnRenamed("basin", "of"), F.col("basin").eqNullSafe(F.col("of"))).drop("of")
    spans = named.select("basin", F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("first_month"),
                         F.col("month").alias("last_month"), "days", "sketch")
    upto = Window.partitionBy("basin", "first_month").orderBy("last_month")
    merged = spans.withColumns({"days": F.sum("days").over(upto), "sketch": F.kll_merge_agg_double("sketch").over(upto)})
    return merged.select("basin", "first_month", "last_month", "days",
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
