"""Streaming ingest of raw service responses into landed readings and a quarantine.

Responses arrive as files in fetch order.  Each micro-batch is parsed with
the batch parser and written to folders keyed by batch id, rewriting the
batch on replay, so every response is parsed into the outputs exactly once
even after a restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from puddlecast.sources import responses as RS
from puddlecast.sources.tables import ddl


class PageStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = RS.readings_items(batch)
        RS.landed_items(parsed).write.mode("overwrite").parquet(f"{self.root}/items/batch_id={batch_id}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")

    def items(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/items").drop("batch_id")
        except AnalysisException:
            return self.spark.createDataFrame(
                [], "response_id bigint, pull_id bigint, station_id string, measure_id string, "
                    "date_time string, value_mm double")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine").drop("batch_id")


def run_page_stream(spark: SparkSession, landing: str, checkpoint: str, stream: PageStream,
                    max_files_per_trigger: int = 8):
    """Drain a landing folder of response files through ``stream``."""
    source = (spark.readStream.schema(ddl("api_responses"))
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(f"{landing}/*"))
    query = (source.writeStream.foreachBatch(stream.process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
