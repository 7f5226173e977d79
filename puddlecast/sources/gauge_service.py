"""The gauge web service as a partitioned source.

Requests are planned as data: each rainfall measure's backfill window is cut
into date chunks short enough that no page can reach the service's item cap
(the service cuts a page silently).  The plan is a DataFrame, so fetching runs
in parallel on executors with ``mapInPandas``, one request per chunk, and the
raw bodies are parsed by the JVM-side response parser like landed responses.
The fetch function is replaceable, so tests serve pages without a network.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from puddlecast.functions import parse as P
from puddlecast.operators.diagnostics import listing_url, readings_url
from puddlecast.sources import responses as RS

SECONDS_PER_DAY = 86400
DEFAULT_LIMIT = 10000

# Takes requests with a ``url`` and adds each one's ``http_status`` and ``body``, null without an answer.
Answer = Callable[[DataFrame], DataFrame]


class FetchedReadings(NamedTuple):
    readings: DataFrame  # station_id, measure_id, chunk_start, date_time, value_mm
    failed: DataFrame  # station_id, url, http_status, reason; chunk_start and chunk_end, null for listings
    without_measures: DataFrame  # station_id


class CaughtUp(NamedTuple):
    history: DataFrame  # station_id, date, rainfall_mm, fetched
    fetch: FetchedReadings


def backfill_chunks(measures: DataFrame, start: str, end: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The chunks of :func:`date_chunks`; a one-day chunk that still reaches the limit is an error."""
    checked = F.when(F.col("too_big"), F.raise_error(F.concat(
        F.lit("a one-day chunk of "), F.col("measure_id"),
        F.lit(" still reaches the item limit")))).otherwise(F.lit(True))
    return date_chunks(measures, start, end, limit).where(checked).drop("too_big")


def date_chunks(measures: DataFrame, start: str, end: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Per rainfall measure: consecutive date chunks from ``start`` to ``end`` (inclusive).

    An end before the start gives no chunks.  A chunk of c days holds
    c * 86400 / period_s items; c is the largest whole number with that below
    ``limit`` (at least 1).  ``too_big`` marks one-day chunks that still reach the
    limit, which the service would cut.
    """
    rain = measures.where(F.col("parameter") == "rainfall")
    period = F.col("period_s").cast("bigint")
    # c * 86400 < limit * period  <=>  c <= (limit * period - 1) // 86400
    c = F.greatest(F.lit(1).cast("bigint"),
                   F.floor((F.lit(limit) * period - 1) / SECONDS_PER_DAY).cast("bigint"))
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    span = F.datediff(e, s) + 1
    n = F.ceil(span / F.col("c")).cast("int")
    too_big = F.col("c") * SECONDS_PER_DAY >= F.lit(limit) * period
    chunks = (rain.select("measure_id", period.alias("period_s"), c.alias("c"))
              .withColumn("n", n)
              .where(F.col("n") > 0)
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1))))
    chunk_start = F.date_add(s, (F.col("i") * F.col("c")).cast("int"))
    chunk_end = F.least(F.date_add(chunk_start, (F.col("c") - 1).cast("int")), e)
    return (chunks.withColumn("too_big", too_big)
            .select("measure_id", (F.col("i") + 1).cast("int").alias("chunk_no"),
                    chunk_start.alias("chunk_start"), chunk_end.alias("chunk_end"), "too_big"))


def http_fetch(url: str, timeout: float = 30.0) -> tuple[int | None, str | None]:
    """GET one page; returns (status, body), both null when the service cannot be reached."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, None
    except OSError:
        return None, None


def over_http(fetch: Callable[[str], tuple[int | None, str | None]] = http_fetch, tasks: int | None = None) -> Answer:
    """Answer requests with ``fetch``, over ``tasks`` tasks (default: one per core)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Bodies reach megabytes, so each page leaves the worker on its own.
            for k in range(len(batch)):
                status, body = fetch(batch["url"].iloc[k])
                yield batch.iloc[k:k + 1].assign(http_status=pd.array([status], dtype="Int32"), body=[body])

    def answer(requests: DataFrame) -> DataFrame:
        schema = StructType(list(requests.schema.fields)).add("http_status", "integer").add("body", "string")
        return (requests.repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism)
                .mapInPandas(run, schema))
    return answer


def from_pages(pages: DataFrame) -> Answer:
    """Answer requests from landed pages: ``url`` (unique), ``http_status`` and ``body``."""
    return lambda requests: requests.join(pages.select("url", "http_status", "body"), "url", "left")


def fetch_readings(stations: DataFrame, measures: DataFrame, answer: Answer, root: str,
                   start: str, end: str, limit: int = DEFAULT_LIMIT, missing: DataFrame | None = None,
                   strict_times: bool = False) -> FetchedReadings:
    """Fetch the rainfall readings of all stations from ``start`` to ``end`` (inclusive).

    Each station's listing names its measures; those that ``measures`` knows as
    rainfall are requested chunk by chunk.  A request fails on an error status,
    an unreadable body, or a page of ``limit`` items or more, which the service
    has cut, and is not sent if one day of its measure reaches the limit; a failed
    request never stops the others.  Answers, readings, failed
    requests and stations without a listed measure are written as tables under
    ``root``, a new folder, so no request is sent again when they are read.

    With ``missing`` (``station_id`` and an array of ``days``) only chunks that hold
    one of the station's days are requested.  With ``strict_times`` a page that
    holds a malformed time fails too.
    """
    spark = stations.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.schema(table.schema).parquet(f"{root}/{name}")

    asked = stations.select("station_id", listing_url(F.col("station_id")).alias("url"))
    listings = RS.with_body_check(written(answer(asked), "listings"))
    listed = (listings.where(F.col("reason").isNull())
              .select("station_id", F.explode(RS.body_items()).alias("item"))
              .select("station_id", RS.field(F.col("item"), "$['@id']").alias("measure_id")).distinct()
              .join(measures.where(F.col("parameter") == "rainfall").select("measure_id"), "measure_id", "left_semi"))

    chunks = date_chunks(measures, start, end, limit).select("measure_id", "chunk_start", "chunk_end", "too_big")
    wanted = listed.join(chunks, "measure_id")
    if missing is not None:
        in_chunk = lambda day: day.between(F.col("chunk_start"), F.col("chunk_end"))
        wanted = wanted.join(missing, "station_id").where(F.exists("days", in_chunk))
    needed = wanted.select(
        "station_id", "measure_id", "chunk_start", "chunk_end", "too_big",
        readings_url(F.col("measure_id"), F.col("chunk_start"), F.col("chunk_end"), F.lit(limit)).alias("url"))
    requests = needed.where(~F.col("too_big")).drop("too_big")
    malformed = F.lit(strict_times) & F.exists(
        RS.body_items(), lambda item: P.is_malformed_instant(RS.field(item, "$.dateTime")))
    pages = RS.with_body_check(written(answer(requests), "pages")).withColumn(
        "reason", F.coalesce("reason", F.when(F.size(RS.body_items()) >= limit, F.lit("cut_at_limit"))
                             .when(malformed, F.lit("malformed_time"))))
    items = (pages.where(F.col("reason").isNull())
             .select("station_id", "measure_id", "chunk_start", F.explode(RS.body_items()).alias("item")))
    readings = items.select(
        "station_id", "measure_id", "chunk_start", RS.field(F.col("item"), "$.dateTime").alias("date_time"),
        RS.json_number(F.try_variant_get("item", "$.value", "variant"))[0].alias("value_mm"))

    why = F.when(F.col("http_status").isNull(), F.lit("no_answer")).otherwise(F.col("reason")).alias("reason")
    no_day = F.lit(None).cast("date")
    failed = [t.where(F.col("reason").isNotNull()).select("station_id", "url", "http_status", why, "chunk_start", "chunk_end")
              for t in (listings.withColumns({"chunk_start": no_day, "chunk_end": no_day}), pages)]
    failed.append(needed.where("too_big").select("station_id", "url", F.lit(None).cast("int").alias("http_status"),
                                                 F.lit("day_over_limit").alias("reason"), "chunk_start", "chunk_end"))
    return FetchedReadings(written(readings, "readings"), written(reduce(DataFrame.union, failed), "failed"),
                           written(stations.select("station_id").join(listed, "station_id", "left_anti"),
                                   "without_measures"))


def catch_up(stations: DataFrame, measures: DataFrame, history: DataFrame, answer: Answer, root: str,
             start: str, end: str, limit: int = DEFAULT_LIMIT) -> CaughtUp:
    """The stored history with the days that it lacks from ``start`` to ``end``, fetched from the service.

    Only chunks that hold a missing day are requested.  A missing day is added if
    every listed measure of its station answered for it and one reading has a
    value; its total adds up all measures.  Otherwise it stays missing, and the
    failed requests say why.  Stored days keep their values.  ``root`` is a new
    folder for what was asked and answered.
    """
    spark = stations.sparkSession
    every_day = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    held = (history.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
            .groupBy("station_id").agg(F.collect_set("date").alias("held")))
    (stations.select("station_id").join(held, "station_id", "left")
     .select("station_id", F.array_except(every_day, F.coalesce("held", F.array().cast("array<date>"))).alias("days"))
     .where(F.size("days") > 0).write.parquet(f"{root}/missing"))
    missing = spark.read.schema("station_id string, days array<date>").parquet(f"{root}/missing")
    got = fetch_readings(missing.select("station_id"), measures, answer, root, start, end, limit, missing, strict_times=True)

    day = F.to_date(P.parse_instant(F.col("date_time")))
    chunks = date_chunks(measures, start, end, limit).select("measure_id", "chunk_start", "chunk_end")
    totals = (got.readings.withColumn("date", day).where("value_mm is not null")
              .groupBy("station_id", "measure_id", "chunk_start", "date").agg(F.sum("value_mm").alias("mm"))
              .join(chunks, ["measure_id", "chunk_start"]).where("date between chunk_start and chunk_end")
              .groupBy("station_id", "date").agg(F.sum("mm").alias("rainfall_mm")))
    unanswered = (got.failed.where(F.col("chunk_start").isNotNull())
                  .select("station_id", F.explode(F.sequence("chunk_start", "chunk_end")).alias("date")))
    fetched = (totals.join(missing.select("station_id", F.explode("days").alias("date")), ["station_id", "date"], "left_semi")
               .join(unanswered, ["station_id", "date"], "left_anti").withColumn("fetched", F.lit(True)))
    return CaughtUp(history.select("station_id", "date", "rainfall_mm", F.lit(False).alias("fetched")).unionByName(fetched), got)
