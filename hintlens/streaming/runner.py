"""Shared helpers for starting streaming queries and storing batch history.

Log rows can arrive weeks late and be redelivered at any time, so no job sets a watermark, which
would drop them. Every write replaces either a batch's own partition or all rows for a key, so
replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import StreamingQuery

from hintlens.functions.marks import FLAGS
from hintlens.operators.events import events
from hintlens.operators.skew import LookupTable, pre_deduplicate
from hintlens.schema import EVENT_KEY
from hintlens.session import is_local
from hintlens.sources.stored import PartitionedTable

# Without a watermark, state is unbounded, so use RocksDB to keep it on executor disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def distinct_events(stream: DataFrame) -> DataFrame:
    """Return deduplicated events with their timestamp and flags, however late duplicates arrive."""
    return events(pre_deduplicate(stream.drop("attempt"), EVENT_KEY), "ts", *FLAGS)


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not configured."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(
        spark
    ):  # State partitions are never coalesced, and 200 overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows of ``stream`` to ``process_batch``.

    The query resumes from the checkpoint in ``folder``. Without a trigger ``interval`` such as
    ``"5 minutes"``, it stops after processing all available data.
    """
    conf = stream.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    defaults = _get_state_store_defaults(stream.sparkSession)
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    finally:
        for key in defaults:
            conf.unset(key)


class BatchTable:
    """An append-only table in which each batch writes to its own partitions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partition_column: str,
    ):
        self._partition = partition_column
        self._table = PartitionedTable(
            spark,
            folder,
            name,
            f"{schema}, batch_id bigint",
            [partition_column, "batch_id"],
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, or overwrite it if it has already been written."""
        self._table.overwrite(df.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        return self._table.read()


class LeveledHistory:
    """The rows of all batches so far, compacted into one run per set bit of the batch count.

    The run at level ``n`` holds ``2**n`` batches. A new batch is merged with all runs below the
    lowest free level and written to that level, like a carry in a binary counter. The merged runs
    are retained until later batches overwrite them, so a batch can be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partition_by: Sequence[str],
    ):
        self._partition_by = list(partition_by)
        schema = f"{schema}, batch_id bigint, level int"
        self._table = PartitionedTable(
            spark, folder, name, schema, [*partition_by, "level"]
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a new batch, or overwrite the latest batch on replay."""
        level = _get_active_levels(batch_id)[0]
        df = df.withColumn("batch_id", lit(batch_id))
        if level:
            lower_levels_df = self.read(batch_id - 1).filter(col("level") < level)
            df = df.unionByName(lower_levels_df.drop("level"))
        self._table.overwrite(df.withColumn("level", lit(level)))

    def read(self, batch_id: int) -> DataFrame:
        """Read all rows through the latest batch, ``batch_id``, with their original batch IDs."""
        run_filters = (
            f"level = {level} AND batch_id >= {(batch_id + 1) >> (level + 1) << (level + 1)}"
            for level in _get_active_levels(batch_id)
        )
        return self._table.read().filter(" OR ".join(run_filters))

    def latest(self, batch_id: int) -> DataFrame:
        """Read the rows of the latest batch, ``batch_id``."""
        return self._table.read().filter(
            f"level = {_get_active_levels(batch_id)[0]} AND batch_id = {batch_id}"
        )

    def affected(self, batch_id: int, unit: Sequence[str]) -> DataFrame:
        """Read all rows for the ``unit`` keys in the latest batch, pruning unaffected partitions."""
        history_df = self.read(batch_id).drop("level")
        if batch_id == 0:
            return history_df
        affected_keys = LookupTable(
            self.latest(batch_id).select(*unit).distinct(), unit
        )
        partition_expr = concat_ws("/", *self._partition_by)
        partitions = [
            row[0]
            for row in affected_keys.table.select(partition_expr).distinct().collect()
        ]
        return affected_keys.join_to(
            history_df.filter(partition_expr.isin(partitions)), "left_semi"
        )


def _get_active_levels(batch_id: int) -> list[int]:
    """Return the levels in use after adding batch ``batch_id``, in ascending order."""
    return [
        level
        for level in range((batch_id + 1).bit_length())
        if (batch_id + 1) >> level & 1
    ]


def start_incremental_refresh(
    stream: DataFrame,
    folder: str,
    results_table: PartitionedTable,
    unit: Sequence[str],
    remember: Callable[[DataFrame], DataFrame],
    compute: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``results_table`` as the output of ``compute`` over the whole stream.

    Each batch is reduced by ``remember`` and added to a history table. Only the ``unit`` keys in
    the batch are recomputed, and their result rows are replaced or deleted. The history is a table
    rather than per-key state, so a hot key is distributed across tasks as in a batch job.
    ``unit`` must include the partition columns of ``results_table``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reduced_df = remember(batch_df)
        schema = reduced_df.schema.toDDL()
        history = LeveledHistory(
            results_table.spark, folder, "history", schema, results_table.partition_by
        )
        history.add(reduced_df, batch_id)
        updates_df = compute(history.affected(batch_id, unit).drop("batch_id"))
        results_table.upsert(updates_df, unit, touched=history.latest(batch_id))

    return start_job(stream, folder, process_batch, interval)
