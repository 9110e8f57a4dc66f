"""Session settings and materialization helpers shared by all jobs."""

from __future__ import annotations

import sys
import uuid
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on.  Duplicate JSON keys must keep the last value,
# the way Python's json module reads them; timestamps are naive wall times.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    # Feed normalization builds wide expression trees; rendering them in full for
    # every adaptive re-plan costs time and driver memory without helping anyone.
    "spark.sql.maxPlanStringLength": "100000",
    # Tasks hand texts to Python in batches.  Pages can be long, so a batch is bounded by its bytes too.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    # For the same reason scans hold fewer rows at once; thousands of pages fill hundreds of megabytes in every task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "eventlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the required settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return prepare(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder: the one the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none (a local session) is a folder under the
    warehouse directory used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, compression: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """Cut lineage of a result that several consumers read.

    The rows are written once as Parquet to the shared checkpoint folder and
    read back, so later stages plan against a short lineage and a lost
    executor does not force recomputation of the whole crawl.  (A reliable
    ``checkpoint()`` of an uncached result would compute it twice: once to
    count and once to write.)
    """
    return materialize_table(df, compression=compression, rows_per_file=rows_per_file)


def materialize_table(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Write rows once as Parquet in the shared checkpoint folder and read them back.

    With ``partition_by``, each value gets its own folder, so jobs that read
    one value (one feed format, say) prune the others at the scan.  ``rows_per_file``
    (0: any number) lets rows that are costly to work on be read in equal shares.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


# Largest side, in rows, that jobs broadcast on purpose (a registry has tens of rows).
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else left to the planner.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the table is unexpectedly large; beyond the limit the join falls
    back to a shuffle join chosen by the optimizer and adaptive execution.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ship_to_workers(*modules: ModuleType | str) -> None:
    """Send the code of these modules with the tasks that use it.

    Functions that run inside tasks (Arrow batch helpers, HTML extraction)
    are serialized by value, so executors do not need this package installed.
    """
    for module in modules:
        mod = sys.modules[module] if isinstance(module, str) else module
        cloudpickle.register_pickle_by_value(mod)
