"""A versioned store for the daily history, plus a text export.

Plain Parquet cannot be rewritten while it is read, so every refresh writes a
complete new version folder and then publishes it by appending one record to
a small manifest dataset.  Readers take the newest version in the manifest,
so a version whose write was interrupted is never seen, and the version a
job read is never overwritten.  A version id can be chosen by the caller
(a streaming batch id): rewriting an unpublished id is harmless, and a
published id is never written again, which makes replays idempotent.

Versions are partitioned by month, never by station, so date-bounded reads
prune files while a station's days stay together in few files.  A manifest
record lists the month folders that make up its version.  A write that names
the months it changes rewrites only those, and the new version takes every
other month's folder from the version before it, so a daily refresh costs
the months it touches, not the whole history.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = ("version bigint, path string, rows bigint, committed_at string, note string, "
                   "parts array<string>, row_schema string, digests map<string, string>")

MONTH_FOLDER = re.compile(r"month=(\d{4}-\d{2})/?$")


def month_of(folder: str) -> str:
    """The ``yyyy-MM`` of a month folder path."""
    m = MONTH_FOLDER.search(folder)
    if m is None:
        raise ValueError(f"not a month folder: {folder}")
    return m.group(1)


class HistoryStore:
    """Published versions of a table (by default the merged history) under ``root``.

    One writer per store: the published version ids are read from the
    manifest once and then kept up to date by this object's own publishes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._records = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def version_path(self, version: int) -> str:
        return f"{self.root}/versions/v{version:012d}"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def records(self) -> dict:
        """Published version id to its manifest record (read once, then kept)."""
        if self._records is None:
            self._records = {int(r.version): r for r in self.manifest().collect()}
        return self._records

    def latest(self, before: int | None = None):
        """The newest published record (optionally below ``before``), or None."""
        ids = [v for v in self.records() if before is None or v < before]
        return self.records()[max(ids)] if ids else None

    def is_published(self, version: int) -> bool:
        return version in self.records()

    def read(self, version: int | None = None, months=None) -> DataFrame | None:
        """A published version (default: the newest), or None when there is none.

        With ``months`` (``yyyy-MM`` texts) only those months are read.
        """
        rec = self.latest() if version is None else self.records().get(version)
        if rec is None:
            return None
        if rec.parts is None:
            df = self.spark.read.parquet(rec.path)
            if months is not None:
                df = df.where(F.col("month").isin(list(months)))
            return df.drop("month")
        parts = [p for p in rec.parts if months is None or month_of(p) in set(months)]
        if not parts:
            schema = StructType.fromJson(json.loads(rec.row_schema))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*parts)

    def month_folders(self, version: int) -> dict[str, str]:
        """Month to folder for a published version."""
        rec = self.records()[version]
        if rec.parts is not None:
            return {month_of(p): p for p in rec.parts}
        return _written_months(self.spark, rec.path)

    def month_digests(self, version: int) -> dict[str, str]:
        """Month to digest, for the months that were written with one."""
        return self.records()[version].digests or {}

    def unneeded_folders(self, keep: int) -> list[str]:
        """The month folders that none of the ``keep`` newest versions holds, to be cleared by whoever runs the storage.

        Versions that were published without a list of months are left alone.
        """
        ids = sorted(self.records())
        held = {p for v in ids[-keep:] for p in self.records()[v].parts or ()}
        return sorted({p for v in ids[:-keep] for p in self.records()[v].parts or ()} - held)

    def next_version(self) -> int:
        rec = self.latest()
        return 1 if rec is None else int(rec.version) + 1

    def write(self, history: DataFrame, version: int | None = None, note: str = "",
              extra_columns: tuple[str, ...] = (), before_publish=None,
              months=None, digest: bool = False) -> int:
        """Write ``history`` as a new version and publish it; returns the version.

        Rows are stored with ``date`` as ``yyyy-MM-dd`` text and a
        ``written_at`` time, the layout of the stored history, so the
        tolerant history reader reads every version.  ``before_publish`` is
        called with the version between the write and its publication.

        With ``months`` (``yyyy-MM`` texts), ``history`` holds the whole new
        content of those months only: they are written, and every other
        month is carried over from the newest version below this one.  With
        ``digest`` each written month's digest is recorded, so that later
        readers can tell equal months without reading them.
        """
        if version is None:
            version = self.next_version()
        elif self.is_published(version):
            return version
        previous = self.latest(before=version)
        path = self.version_path(version)
        written_at = datetime.now(timezone.utc).replace(tzinfo=None)
        out = history.select(
            "station_id",
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            "rainfall_mm",
            *extra_columns,
            F.lit(written_at).cast("timestamp_ntz").alias("written_at"),
            F.date_format("date", "yyyy-MM").alias("month"))
        folders: dict[str, str] = {}
        digests: dict[str, str] = {}
        if months is not None and previous is not None:
            months = set(months)
            digests = {m: d for m, d in self.month_digests(int(previous.version)).items() if m not in months}
            folders = {m: f for m, f in self.month_folders(int(previous.version)).items()
                       if m not in months}
            out = out.where(F.col("month").isin(sorted(months)))
        # Months go to tasks by size: small ones together, a large one to several.
        (out.hint("rebalance", F.col("month")).sortWithinPartitions("station_id", "date")
         .write.mode("overwrite").partitionBy("month").parquet(path))
        written = _written_months(self.spark, path)
        folders.update(written)
        if digest and written:
            digests.update(row_digests(self.spark.read.option("basePath", path).parquet(*written.values())))
        if before_publish is not None:
            before_publish(version)
        self.publish(version, path, None, note, written_at,
                     parts=[folders[m] for m in sorted(folders)],
                     row_schema=out.drop("month").schema, digests=digests or None)
        return version

    def publish(self, version: int, path: str, rows: int | None = None, note: str = "",
                at: datetime | None = None, parts: list[str] | None = None,
                row_schema: StructType | None = None, digests: dict[str, str] | None = None) -> None:
        """Make a fully written folder the version ``version`` (one manifest record).

        ``parts`` lists the month folders of the version and ``row_schema``
        its row layout; without ``parts`` the version is every file under
        ``path``.
        """
        at = at or datetime.now(timezone.utc).replace(tzinfo=None)
        schema_text = None if row_schema is None else row_schema.json()
        record = self.spark.createDataFrame(
            [(version, path, rows, at.isoformat(), note, parts, schema_text, digests)], MANIFEST_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.manifest_path)
        self.records()[version] = record.collect()[0]


def row_digests(rows: DataFrame) -> dict[str, str]:
    """Month to a digest of its station-days and values, whatever their order; one short text per month is read back."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "station_id", "date", "rainfall_mm").cast("decimal(38,0)")) for seed in (1, 2)]
    digest = F.concat_ws(":", F.count("*"), *sums)
    return dict(map(tuple, rows.groupBy(F.col("month").cast("string")).agg(digest).collect()))


def _written_months(spark: SparkSession, path: str) -> dict[str, str]:
    """Month to folder for the month folders of a written version folder.

    Taken from the files Spark lists for the folder, so no data is read.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return {}
    folders = {f.rsplit("/", 1)[0] for f in files}
    return {month_of(f): f for f in folders}


def shortest_double_text(c: F.Column) -> F.Column:
    """The shortest decimal text that reads back to the same double; empty for null.

    Spark's double-to-string cast gives digits that read back to the same
    double (``NaN`` and ``Infinity`` included).
    """
    return F.when(c.isNull(), F.lit("")).otherwise(c.cast("string"))


EXPORT_SCHEMA = "path string, exported_at string"


def export_csv(history: DataFrame, root: str) -> str:
    """Write the history as CSV with a header, one folder per month, and publish it; returns its folder.

    Each export has a folder of its own under ``root``.  It becomes the newest
    one by a record in the list of exports, which is written once all its files
    are complete, so readers never see part of an export.
    """
    spark = history.sparkSession
    path = f"{root.rstrip('/')}/exports/{uuid.uuid4().hex}"
    out = history.select(
        "station_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        shortest_double_text(F.col("rainfall_mm")).alias("rainfall_mm"),
        F.date_format("date", "yyyy-MM").alias("month"))
    (out.hint("rebalance", F.col("month")).sortWithinPartitions("station_id", "date")
     .write.mode("errorifexists").partitionBy("month")
     .option("header", True).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    record = spark.createDataFrame([(path, datetime.now(timezone.utc).isoformat())], EXPORT_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/published")
    return path


def newest_export(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete export under ``root``."""
    try:
        published = spark.read.schema(EXPORT_SCHEMA).json(f"{root.rstrip('/')}/published")
        newest = published.agg(F.max_by("path", "exported_at")).first()[0]
    except AnalysisException:
        newest = None
    if newest is None:
        raise FileNotFoundError(f"no export has been published at {root}")
    return newest


def read_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest export back by header name: columns are text, cast after selection."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(newest_export(spark, root))
    v = F.col("rainfall_mm")
    return raw.select(
        "station_id",
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        F.when(v.isNull() | (F.trim(v) == ""), F.lit(None).cast("double"))
        .otherwise(v.cast("double")).alias("rainfall_mm"))
