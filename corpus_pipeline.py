"""Clean, mix and shard a document table in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  All but the last return the columns of
``documents``; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puddlecast.llm.decontamination import without_leaks
from puddlecast.llm.mixing import mix_sources
from puddlecast.llm.near_duplicates import near_duplicates
from puddlecast.llm.quality_classifier import quality_scores
from puddlecast.llm.sharding import with_shards
from puddlecast.llm.storage import stored
from puddlecast.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    poor = quality_scores(docs, labels).where("score < 0.5").select(F.col("doc_id").alias("_poor")).distinct()
    return docs.join(poor, docs["doc_id"] == poor["_poor"], "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in shards of near equal bytes."""
    return with_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next begins."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
