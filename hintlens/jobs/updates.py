"""Incremental updates to the stored log and the attempt counts derived from it."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hintlens.operators.attempts import attempts_per_episode
from hintlens.operators.events import union_parts
from hintlens.operators.skew import LookupTable
from hintlens.operators.updates import (
    apply_updates,
    diff_episode_attempts,
    get_latest_updates,
)
from hintlens.schema import (
    EPISODE_KEY,
    EPISODE_SCHEMA,
    EVENT_KEY,
    LOG_COLUMNS,
    TABLE_SCHEMAS,
)
from hintlens.session import materialize
from hintlens.sources.stored import PartitionedTable


class SourceLedger:
    """Tracks which files of its input tables a job has processed."""

    _FILE = ["file_path", "file_size", "file_modification_time"]
    _SCHEMA = (
        "file_path string, file_size bigint, file_modification_time timestamp, load int"
    )

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._table = PartitionedTable(spark, folder, name, self._SCHEMA, ["load"])

    def is_new(self) -> bool:
        """Return True if no run has completed yet."""
        return self._table.is_new()

    @contextmanager
    def unseen(self, *tables: DataFrame) -> Iterator[list[DataFrame]]:
        """Yield each table's rows from new or modified files; mark the files processed on success."""
        file_metadata = (
            table.select("_metadata.*").select(*self._FILE) for table in tables
        )
        files = union_parts(*file_metadata).distinct()
        if self.is_new():
            yield list(tables)
        else:
            files = materialize(files.join(self._table.read(), self._FILE, "left_anti"))
            # Filtering by path prunes whole files. The driver's file index already holds these paths.
            paths = [file.file_path for file in files.collect()]
            yield [
                table.filter(col("_metadata.file_path").isin(paths)) for table in tables
            ]
        load_id = len(self._table.folder.glob("load=*"))
        self._table.overwrite(files.withColumn("load", lit(load_id)))


class StoredLog:
    """Log table partitioned by week.

    Each row stores the ID of its latest update, and deleted rows are kept as tombstones. Updates
    can therefore arrive out of order, in any number of batches, or more than once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = TABLE_SCHEMAS["log_updates"]
        self._table = PartitionedTable(spark, folder, "merged_log", schema, ["week_no"])

    def merge(self, *changes: DataFrame) -> None:
        """Upsert updates and original log rows. An original row never overwrites an update.

        Only week partitions that contain changes are rewritten.
        """
        default_exprs = "bigint(NULL) AS update_id", "false AS deleted"
        updates = (
            df if "update_id" in df.columns else df.selectExpr("*", *default_exprs)
            for df in changes
        )
        self._table.upsert_newer(
            get_latest_updates(union_parts(*updates)), EVENT_KEY, "update_id"
        )

    def read(self) -> DataFrame:
        """Return the current log, excluding tombstones."""
        return self._table.read().filter("NOT deleted").select(*LOG_COLUMNS)


class StoredAttempts:
    """Table of ``attempts_per_episode`` results, partitioned by week."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{EPISODE_SCHEMA}, hinted boolean, attempts bigint"
        self._table = PartitionedTable(
            spark, folder, "episode_attempts", schema, ["week_no"]
        )

    def build(self, log: DataFrame) -> None:
        """Count attempts for every episode in ``log`` and overwrite the entire table."""
        self._table.recover()
        existing_partitions = (
            () if self._table.is_new() else self._table.partitions_of(self.read())
        )
        self._table.overwrite(attempts_per_episode(log), existing_partitions)

    def refresh(
        self,
        updated_log: DataFrame,
        updates: DataFrame,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Recompute only the episodes affected by ``updates`` and return those that changed.

        ``pending`` holds updates not yet merged into the log. They are applied after filtering to
        the affected episodes, which avoids joining them with the rest of the log.
        """
        self._table.recover()
        affected_episodes = LookupTable(
            updates.select(*EPISODE_KEY).distinct(), EPISODE_KEY
        )
        weeks = self._table.partitions_of(affected_episodes.table)
        old_counts = affected_episodes.join_to(self._table.read(weeks), "left_semi")

        def filter_to_affected(df: DataFrame) -> DataFrame:
            week_rows = df.filter(col("week_no").isin([week for (week,) in weeks]))
            # Null out the attempt text: it makes up much of the row size and doesn't affect counts.
            pruned = week_rows.withColumn("attempt", lit(None).cast("string"))
            return materialize(affected_episodes.join_to(pruned, "left_semi"))

        log = filter_to_affected(updated_log)
        if pending is not None:
            log = materialize(apply_updates(log, filter_to_affected(pending)))
        changes = materialize(
            diff_episode_attempts(old_counts, attempts_per_episode(log))
        )
        new_counts = changes.filter("change != 'removed'").selectExpr(
            *EPISODE_KEY, "new_hinted AS hinted", "new_attempts AS attempts"
        )
        self._table.upsert(new_counts, EPISODE_KEY, touched=changes)
        return changes

    def read(self) -> DataFrame:
        """Return the current attempt counts."""
        return self._table.read()
