"""Responses that land after their run was complete, followed as they arrive.

Two checkpointed streams append what matters of each completion marker and each landed
response, a few columns without the body, to two logs through Spark's file sink.  Whether a
response is late depends on both logs and on how far landing has got, so it is worked out
when the logs are read.  Rows may therefore arrive in any order, late by any time and more
than once, and no stream has to hold state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources import catalog_store
from eventlake.sources.tables import CRAWL_PAYLOADS_SCHEMA, CRAWL_RUNS_SCHEMA
from eventlake.streaming.ingest import append_new_rows, table_stream

PATIENCE_DAYS = 30  # how long a landed response waits for its run to be completed
MARKER_SCHEMA = "run_id bigint, completed_at timestamp_ntz"
LANDING_SCHEMA = "payload_id bigint, run_id bigint, source_name string, role string, landed_at timestamp_ntz"


def late_responses(markers: DataFrame, landings: DataFrame) -> DataFrame:
    """Responses that landed after their run's completion, and those whose run was given up.

    A run is given up for a response when no marker came within ``PATIENCE_DAYS`` of its landing
    and later responses show that this time has passed.  Responses on time, and those that may
    still be waited for, give no row.  Repeated markers and landings count once.
    """
    done = markers.filter("completed_at is not null").groupBy("run_id").agg(F.min("completed_at").alias("completed_at"))
    newest = landings.agg(F.max("landed_at").alias("newest"))
    landed = F.struct("landed_at", "run_id", "source_name", "role")
    once = landings.groupBy("payload_id").agg(F.max(landed).alias("landed")).select("payload_id", "landed.*")
    patience = F.make_dt_interval(F.lit(PATIENCE_DAYS))
    late = F.coalesce(F.col("landed_at") > F.col("completed_at"), F.lit(False))
    unmarked = F.col("completed_at").isNull() | (F.col("completed_at") > F.col("landed_at") + patience)
    status = F.when(late, "late").when(unmarked & (F.col("newest") > F.col("landed_at") + patience), "abandoned")
    delay = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("completed_at").cast("timestamp"))
    return (
        once.join(done, "run_id", "left")
        .join(F.broadcast(newest))  # one row
        .withColumn("status", status)
        .filter("status is not null")
        .select(
            "payload_id", "run_id", "source_name", "role", "landed_at", "status",
            F.when(late, F.col("completed_at")).alias("completed_at"),
            F.when(late, F.floor(delay / 1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


class LateResponses:
    """Keeps the two logs under ``root``, a shared folder, and tells what is late."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def run(self, landing: str, max_files: int | None = None) -> None:
        """Take in whatever has landed in ``landing`` since the last call, which may have been interrupted."""
        markers = table_stream(self.spark, landing, "crawl_runs", CRAWL_RUNS_SCHEMA, max_files)
        self._append("markers", markers.filter("completed_at is not null").select("run_id", "completed_at"))
        landings = table_stream(self.spark, landing, "crawl_payloads", CRAWL_PAYLOADS_SCHEMA, max_files)
        self._append("landings", landings.select("payload_id", "run_id", "source_name", "role", "landed_at"))

    def _append(self, name: str, rows: DataFrame) -> None:
        append_new_rows(rows.writeStream.format("parquet").option("path", f"{self.root}/{name}"), f"{self.root}/checkpoints/{name}")

    def _log(self, name: str, schema: str) -> DataFrame:
        folder = f"{self.root}/{name}"
        if not catalog_store.folder_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def read(self) -> DataFrame:
        """Late and abandoned responses among all that have landed so far."""
        return late_responses(self._log("markers", MARKER_SCHEMA), self._log("landings", LANDING_SCHEMA))

    def runs_to_merge_again(self) -> DataFrame:
        """``run_id, late_payloads``: completed runs that have grown since, for another catalog merge."""
        return self.read().filter("status = 'late'").groupBy("run_id").agg(F.count("*").alias("late_payloads"))
