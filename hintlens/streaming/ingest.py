"""Ingests nested log blocks as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hintlens.jobs.ingest import BLOCK_ENTRIES_SCHEMA, BLOCK_QUARANTINE_SCHEMA
from hintlens.operators.skew import pre_deduplicate
from hintlens.session import materialize
from hintlens.sources import nested
from hintlens.streaming.base import StreamJob
from hintlens.streaming.runner import BatchTable, start_job


class LogIngest(StreamJob):
    """Appends each block's entries exactly once, casting valid ones and quarantining the rest."""

    name = "log_ingest"
    source = "nested_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._entries = BatchTable(
            spark, self.folder, "entries", BLOCK_ENTRIES_SCHEMA, "week_no"
        )
        self._quarantine = BatchTable(
            spark, self.folder, "quarantine", BLOCK_QUARANTINE_SCHEMA, "fault"
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        entries_df = nested.flatten_attempt_log(pre_deduplicate(stream, ["block_id"]))
        return start_job(
            nested.validate_entries(entries_df), self.folder, self._store, interval
        )

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(validated_df)
        self._entries.append(
            nested.select_valid_entries(validated_df, *nested.POSITION_COLUMNS),
            batch_id,
        )
        self._quarantine.append(
            nested.faulty(validated_df, *nested.POSITION_COLUMNS), batch_id
        )

    def read(self) -> DataFrame:
        return self._entries.read().drop("batch_id")

    def quarantined(self) -> DataFrame:
        """Return the entries quarantined so far, with their fault and raw text."""
        return self._quarantine.read().drop("batch_id")
