"""What changes between versions of the daily history, and what depends on it.

A version shares the folders of untouched months with the version before it, and
each written month has a digest that does not depend on the order of its rows.
Months with the same folder or digest are equal and need not be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puddlecast.operators import features as FT
from puddlecast.operators.history import conform_history, moved
from puddlecast.sources.history_store import HistoryStore

DAY = ["station_id", "date"]


def differing_months(store: HistoryStore, old: int, new: int) -> list[str]:
    """The months (``yyyy-MM``) whose rows may differ between two published versions."""
    folders = [store.month_folders(v) for v in (old, new)]
    digests = [store.month_digests(v) for v in (old, new)]
    same = {m for m in folders[0].keys() & folders[1].keys() if folders[0][m] == folders[1][m]
            or m in digests[0] and digests[0][m] == digests[1].get(m)}
    return sorted((folders[0].keys() | folders[1].keys()) - same)


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Station-days that only one of two histories has, or whose values differ."""
    side = lambda rows, name, other: rows.select(*DAY, F.struct("rainfall_mm").alias(name)).withColumn(
        other, F.lit(None).cast("struct<rainfall_mm: double>"))
    both = side(old, "old", "new").unionByName(side(new, "new", "old")).groupBy(*DAY).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    before, after = F.col("old.rainfall_mm"), F.col("new.rainfall_mm")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(moved(before, after), "changed"))
    return (both.select(*DAY, change.alias("change"), before.alias("old_mm"), after.alias("new_mm"))
            .where(F.col("change").isNotNull()))


def version_changes(store: HistoryStore, old: int, new: int) -> DataFrame:
    """The same between two published versions, reading only the months that may differ."""
    months = differing_months(store, old, new)
    return changes(*(conform_history(store.read(v, months=months)).rows for v in (old, new)))


def month_copies(stored: DataFrame, batches: DataFrame, versions: int, keep: int) -> DataFrame:
    """The copies of each month that a series of versions writes, and which of them no kept version needs.

    Version 0 is ``stored``; ``batches`` are the station-days of the later ones,
    with their ``version``.  Each version writes the months that its batch
    touches and shares the others.  The ``keep`` newest of ``versions`` later
    versions (and version 0) are kept.  Returns ``month``, ``written_in``,
    ``last_used_in``, ``rows`` and ``removable``.
    """
    month = F.trunc("date", "month").alias("month")
    every = stored.select(*DAY, F.lit(0).alias("version")).unionByName(batches.select(*DAY, "version"))
    written = every.select(month, "version").distinct()
    new_days = every.groupBy(*DAY).agg(F.min("version").alias("version")).groupBy(month, "version").agg(
        F.count("*").alias("new_days"))
    order = Window.partitionBy("month").orderBy("written_in")
    last = F.coalesce(F.lead("written_in").over(order) - 1, F.lit(versions))
    return (written.join(new_days, ["month", "version"], "left").withColumnRenamed("version", "written_in")
            .select("month", "written_in", last.cast("int").alias("last_used_in"),
                    F.coalesce(F.sum("new_days").over(order), F.lit(0)).alias("rows"))
            .withColumn("removable", F.col("last_used_in") <= versions - keep))


def reached_rows(history: DataFrame, changed: DataFrame, sizes=FT.WINDOW_SIZES) -> DataFrame:
    """The rows whose trailing sums a changed day reaches, with their new sums.

    ``history`` is the new history and ``changed`` the station-days that are new
    in it or have another value.  Frames count rows, so a late day can reach rows
    weeks after it.  Only rows from the last few before a station's first change
    on are put in order.
    """
    back = max(sizes) - 1
    first = changed.groupBy("station_id").agg(F.min("date").alias("first"))
    rows = history.join(first, "station_id")
    newest = Window.partitionBy("station_id").orderBy(F.desc("date"))
    before = (rows.where(F.col("date") < F.col("first")).withColumn("back", F.row_number().over(newest))
              .where(F.col("back") <= back).drop("back"))
    flagged = (before.unionByName(rows.where(F.col("date") >= F.col("first"))).drop("first")
               .join(changed.select(*DAY, F.lit(True).alias("moved")), DAY, "left"))
    frame = Window.partitionBy("station_id").orderBy("date").rowsBetween(-back, 0)
    return (FT.add_rolling_features(flagged, sizes).withColumn("reached", F.max("moved").over(frame))
            .where("reached").drop("moved", "reached"))


def with_rows_replaced(rows: DataFrame, replacing: DataFrame, flag: str) -> DataFrame:
    """``rows`` with those of ``replacing`` in place of theirs; ``flag`` says which they are."""
    values = [c for c in replacing.columns if c not in DAY]
    side = lambda table, replaced: table.select(*DAY, F.struct(F.lit(replaced).alias(flag), *values).alias("row"))
    both = side(rows, False).unionByName(side(replacing, True))
    newest: Column = F.max_by("row", F.col(f"row.{flag}"))
    return both.groupBy(*DAY).agg(newest.alias("row")).select(*DAY, "row.*")
