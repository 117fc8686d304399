"""Queries that conform other log formats to the flat log schema and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.jobs import ingest
from hintlens.jobs.updates import SourceLedger, StoredAttempts, StoredLog
from hintlens.operators import events
from hintlens.plans.inputs import resolve_output_folder, read_log
from hintlens.schema import EPISODE_KEY
from hintlens.sources import log_files, nested
from hintlens.sources.tables import read_table


def flatten_attempt_log(spark: SparkSession, data: str) -> DataFrame:
    """Flatten the nested log to one row per entry, with its keys and list position."""
    return nested.flatten_attempt_log(read_table(spark, data, "nested_log"))


def conform_attempt_log(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Cast and store the nested log's entries, quarantining the invalid ones."""
    blocks = read_table(spark, data, "nested_log")
    return ingest.conform_nested_log(blocks, resolve_output_folder(spark, output))


def union_logs(spark: SparkSession, data: str) -> DataFrame:
    """Union the flat log, nested log and log files without deduplicating across sources."""
    entries = nested.validate_entries(flatten_attempt_log(spark, data))
    return events.union_logs(
        flat=events.clean_log(read_log(spark, data)),
        nested=nested.select_valid_entries(entries, "seq"),
        files=log_files.read_attempt_log(read_table(spark, data, "log_files")),
    )


def merge_log_updates(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store the log, upsert late events and regrades, apply deletes, and return the result.

    A rerun with the same ``output`` reads only the new files of either table.
    """
    folder = resolve_output_folder(spark, output)
    store = StoredLog(spark, folder)
    ledger = SourceLedger(spark, folder, "merged_sources")
    with ledger.unseen(
        read_log(spark, data), read_table(spark, data, "log_updates")
    ) as new_inputs:
        store.merge(*new_inputs)
    return store.read()


def refresh_episode_attempts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Store the attempt counts, refresh them from the log updates, and return the changes.

    A rerun with the same ``output`` recomputes only the episodes in new files of either table.
    """
    log = read_log(spark, data)
    updates = read_table(spark, data, "log_updates")
    folder = resolve_output_folder(spark, output)
    store = StoredAttempts(spark, folder)
    ledger = SourceLedger(spark, folder, "counted_sources")
    with ledger.unseen(log, updates) as (new_log, new_updates):
        affected_keys = new_updates.select(*EPISODE_KEY)
        if ledger.is_new():
            store.build(log)
        else:
            affected_keys = affected_keys.union(new_log.select(*EPISODE_KEY))
        return store.refresh(log, affected_keys, pending=updates)
