"""Spark session defaults, checkpointing, and shared scratch space that survives executor loss."""

import tempfile
import time
import uuid
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark import SparkConf
from pyspark.sql import DataFrame, Observation, SparkSession

from hintlens.functions.columns import alias_expressions

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Observed metrics arrive through Spark's listener queue, which can drop events under load.
OBSERVATION_TIMEOUT_S = 10

# Spark's default size estimate for a table without statistics.
UNKNOWN_BYTES = (1 << 63) - 1

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next two settings let iterative jobs and streaming queries reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults, which do not affect query results."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    builder = SparkSession.builder.appName("hintlens").config(conf=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, setting it up if needed.

    The setting is optional only in local mode, where all tasks can access a local temporary
    folder. A cluster needs shared storage.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if f"{urlsplit(configured_dir).path.strip('./')}/" not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hintlens-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in shared scratch space for a job with no output folder."""
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the source tables of ``rows`` without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared scratch space, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return _with_bounded_estimate(rows.checkpoint())


def _with_bounded_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds ``UNKNOWN_BYTES``.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits the
    estimate. In a chain of self-joins its digit count would double at each step, eventually
    exhausting the driver's heap.
    """
    plan = checkpointed._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() <= UNKNOWN_BYTES:
        return checkpointed
    jdf = checkpointed._jdf.sparkSession().internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf, checkpointed.sparkSession)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return the SQL ``aggregates`` observed during the write."""
    observation = Observation()
    columns = alias_expressions(**aggregates)
    rows = materialize(rows.observe(observation, *columns))
    deadline = time.monotonic() + OBSERVATION_TIMEOUT_S
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return rows, observation.get
        time.sleep(0.002)
    return rows, rows.agg(*columns).first().asDict()
