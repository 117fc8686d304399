"""Jobs that ingest uploaded files and nested logs into typed tables and quarantine invalid input.

The last step of a load records its files in a ledger, so later loads skip them unless they change.
An interrupted load is safe to retry because every write replaces rows by key or by load ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hintlens.functions.columns import alias_expressions
from hintlens.operators.skew import LookupTable
from hintlens.schema import EPISODE_KEY, EPISODE_SCHEMA, EVENT_FIELDS_SCHEMA, LOG_SCHEMA
from hintlens.session import materialize
from hintlens.sources import cluster_files, log_files, nested
from hintlens.sources.stored import PartitionedTable

_FILE = ["file_id", "path"]
_POSITION_SCHEMA = "block_id bigint, student_pos int, seq int"

BLOCK_ENTRIES_SCHEMA = f"{_POSITION_SCHEMA}, {EPISODE_SCHEMA}, {EVENT_FIELDS_SCHEMA}"
BLOCK_QUARANTINE_SCHEMA = f"{_POSITION_SCHEMA}, fault string, {nested.RAW_SCHEMA}"


class FileLedger:
    """Tracks processed files and why any were unreadable. Each load adds a partition."""

    _SCHEMA = (
        "file_id bigint, path string, version bigint, records bigint, faulty bigint, "
        "reason string, load int"
    )

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._table = PartitionedTable(spark, folder, name, self._SCHEMA, ["load"])

    def next_load(self) -> int:
        """Return the ID of the next load to be recorded."""
        return len(self._table.folder.glob("load=*"))

    def unseen(self, files: DataFrame) -> LookupTable:
        """Return the ID, path and ``version`` of new or modified ``files``.

        Files without a version are treated as immutable.
        """
        version = "version" if "version" in files.columns else "0L"
        candidates = files.select(*_FILE, *alias_expressions(version=version))
        if not self._table.is_new():
            candidates = candidates.join(
                self._latest(), candidates.columns, "left_anti"
            )
        return LookupTable(candidates, _FILE)

    def record(self, audit: DataFrame) -> None:
        """Record audited files and their versions under the next load ID."""
        self._table.overwrite(audit.withColumn("load", lit(self.next_load())))

    def quarantined(self) -> DataFrame:
        """Return the files that were unreadable in their latest load, with failure reasons."""
        return self._latest().filter("reason IS NOT NULL").drop("version")

    def _latest(self) -> DataFrame:
        aggregates = alias_expressions(
            version="max_by(version, load)", reason="max_by(reason, load)"
        )
        return self._table.read().groupBy(*_FILE).agg(*aggregates)


class LogFileStore:
    """Typed log table built from all log files loaded into ``folder``, partitioned by week."""

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_schema = f"file_id bigint, path string, seq bigint, fault string, {nested.RAW_SCHEMA}, load int"
        self._log = PartitionedTable(
            spark, folder, "log", f"{LOG_SCHEMA}, file_id bigint", ["week_no"]
        )
        self.faulty_entries = PartitionedTable(
            spark, folder, "log_quarantine", quarantine_schema, ["load"]
        )
        self.files = FileLedger(spark, folder, "log_ledger")

    def load(self, files: DataFrame) -> None:
        """Ingest a DataFrame of files. The result is independent of load order and batching."""
        pending_files = self.files.unseen(files)
        load_id = self.files.next_load()
        if pending_files.is_empty():
            return
        decoded = materialize(
            log_files.decode_log_files(pending_files.join_to(files, "left_semi"))
        )
        episodes = log_files.get_latest_entries(decoded, placeholders=True)
        self._log.upsert_newer(episodes, EPISODE_KEY, version="file_id", ties_win=True)
        invalid_entries = log_files.faulty_entries(decoded).withColumn(
            "load", lit(load_id)
        )
        self.faulty_entries.overwrite(invalid_entries, [(load_id,)])
        self.files.record(pending_files.join_to(log_files.audit_log_files(decoded)))

    def read(self) -> DataFrame:
        """Return the log, minus the tombstones that stop older files restoring emptied episodes."""
        return self._log.read().filter("ts IS NOT NULL")


class ClusterFileStore:
    """Table of members from all cluster files loaded into ``folder``, partitioned by week."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = cluster_files.MEMBERS_SCHEMA
        self._members = PartitionedTable(
            spark, folder, "cluster_members", schema, ["week_no"]
        )
        self.files = FileLedger(spark, folder, "cluster_ledger")

    def load(self, files: DataFrame) -> None:
        """Ingest files in any order or batching. A modified file replaces its existing rows."""
        pending_files = self.files.unseen(files)
        if pending_files.is_empty():
            return
        files = pending_files.join_to(files, "left_semi")
        decoded = materialize(cluster_files.decode_cluster_files(files))
        affected_keys = cluster_files.add_problem_key(pending_files.table).filter(
            "week_no IS NOT NULL"
        )
        self._members.upsert(
            cluster_files.cluster_members(decoded), ["file_id"], affected_keys
        )
        self.files.record(
            pending_files.join_to(cluster_files.audit_cluster_files(decoded))
        )

    def read(self) -> DataFrame:
        """Return the cluster members, one row per record."""
        return self._members.read()


def conform_nested_log(blocks: DataFrame, folder: str) -> DataFrame:
    """Upsert a nested log into ``entries`` and ``quarantine``; return per-entry validation results."""
    spark = blocks.sparkSession
    validated = materialize(nested.validate_entries(nested.flatten_attempt_log(blocks)))
    entries = PartitionedTable(
        spark, folder, "entries", BLOCK_ENTRIES_SCHEMA, ["week_no"]
    )
    entries.upsert(
        nested.select_valid_entries(validated, *nested.POSITION_COLUMNS), ["block_id"]
    )
    quarantine = PartitionedTable(
        spark, folder, "quarantine", BLOCK_QUARANTINE_SCHEMA, ["fault"]
    )
    quarantine.upsert(nested.faulty(validated, *nested.POSITION_COLUMNS), ["block_id"])
    return nested.conform_attempt_log(validated)
