"""Mix sources to target weights by systematic sampling, with DataFrame operations only.

Every document of a source has the same expected number of copies: the
source's target over its size.  The documents stand in order of size, their
expected copies are summed up along that order, and one random offset per
source is added.  A document is emitted once for each whole number that its
stretch of the running sum crosses.  Ordering by size makes each source's
taken words follow its target closely, since neighbours are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .positions import add_positions
from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Each source's number, size and target, from a table of ``source`` and ``size``.

    Sources in code point order (null last) take the weights in turn.  Their
    targets add up to ``share`` of all sizes.  A target stops at
    ``most_repeats`` times its source's size, and the excess goes to the others
    by weight: with sources ordered by the level at which they fill up, the
    common level is the highest that any prefix of full sources gives.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(turn))
            .withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("total") - full_before) / weight_from)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_no", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2,
             seed: int = 1) -> DataFrame:
    """Say how often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words;
    0 for a null text), ``source_size``, ``target`` (its source's, in words)
    and ``copies``.  No document is taken more than ``most_repeats`` times,
    rounded up.  Null sources are one source, null ids are ids like others,
    and repeated rows are sampled one by one.  A source without any words gives
    nothing.  An empty table gives an empty
    result.  The same rows and seed give the same mix.
    """
    size: Column = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), size.alias("size")),
                  "sizes")
    targets = stored(source_targets(rows, weights, share, most_repeats), "targets")
    named = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    smaller = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    begins = (named.groupBy("source_no", "size").agg(F.count("*").alias("rows"))
              .withColumn("begin", F.coalesce(F.sum("rows").over(smaller), F.lit(0))).drop("rows"))
    placed = add_positions(named, ["source_no", "size"], ["doc_id"], "place").join(begins, ["source_no", "size"])
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    reached = lambda documents: F.floor(offset + expected * documents)
    place = F.col("begin") + F.col("place")
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (reached(place + 1) - reached(place)).alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **settings) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`plan_mix` takes it.

    All columns stay as they are.  Rows that agree in id, source and size are
    all repeated alike.
    """
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    plan = (plan_mix(docs, id_col, text_col, source_col, **settings)
            .groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies")).where("copies > 0")
            .select(F.struct("doc_id", "source", "size").alias("_taken"), F.col("copies").alias("_copies")))
    # The rows stay apart from the key, so their columns may have any names.
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                        F.struct(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), size.alias("size")).alias("key"))
    return (keyed.join(plan, F.col("key").eqNullSafe(F.col("_taken")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("row.*"))
