"""Streaming jobs that incrementally update the attempts and time-to-correct studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hintlens.operators import attempts, durations
from hintlens.operators.milestones import deciding_events
from hintlens.schema import EPISODE_KEY, LOG_SCHEMA, STUDENT_PROBLEM_KEY, STUDENT_SCHEMA
from hintlens.sources.stored import PartitionedTable
from hintlens.streaming.base import BUCKET_COLUMN, BucketedJob, KeyedStreamJob
from hintlens.streaming.runner import LeveledHistory, start_job

_TOTALS_SCHEMA = "week_no int, hinted boolean, episodes bigint, attempts bigint"


def _compute_weekly_totals(log: DataFrame, sign: int) -> DataFrame:
    totals = attempts.attempt_summary(attempts.attempts_per_episode(log), ["week_no"])
    return totals.selectExpr(
        "week_no",
        "hinted",
        f"{sign} * episodes AS episodes",
        f"{sign} * attempts AS attempts",
    )


class AttemptsStudy(BucketedJob):
    """The attempts study per week and cohort.

    A late event can move an episode's anchor, so the episodes that a batch touches are counted
    with and without it. Only the difference is stored, and the summary is the sum of differences.
    """

    name = "attempts_study"

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output, buckets)
        schema = f"{LOG_SCHEMA}, {BUCKET_COLUMN} int"
        self._history = LeveledHistory(
            spark, self.folder, "history", schema, ["week_no", BUCKET_COLUMN]
        )
        self._differences = LeveledHistory(
            spark, self.folder, "differences", _TOTALS_SCHEMA, []
        )
        self._summary = PartitionedTable(
            spark,
            self.folder,
            "summary",
            f"{_TOTALS_SCHEMA}, mean_attempts double",
            ["week_no"],
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        # Null out the attempt text: it dominates row size and does not affect the counts.
        timestamped = stream.filter("ts IS NOT NULL").withColumn(
            "attempt", lit(None).cast("string")
        )
        return start_job(timestamped, self.folder, self._count, interval)

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        self._history.add(self.with_bucket(batch), batch_id)
        affected = self._history.affected(batch_id, [BUCKET_COLUMN, *EPISODE_KEY])
        delta = _compute_weekly_totals(affected, +1)
        if batch_id > 0:
            retractions = _compute_weekly_totals(
                affected.filter(col("batch_id") < batch_id), -1
            )
            delta = delta.unionByName(retractions)
        self._differences.add(delta, batch_id)
        all_deltas = self._differences.read(batch_id)
        week_partitions = self._summary.partitions_of(all_deltas)
        self._summary.overwrite(
            attempts.combine_summaries(all_deltas, ["week_no"]), week_partitions
        )

    def read(self) -> DataFrame:
        return self._summary.read()


class TimeStudy(KeyedStreamJob):
    """Maintain the time-to-correct outcome for each student and problem.

    Each batch stores only the events that could determine an outcome, at most four per episode.
    """

    name = "time_study"
    results = "outcomes"
    schema = (
        f"{STUDENT_SCHEMA}, week_no int, problem_no int, hinted boolean, "
        "anchor_ts timestamp_ntz, correct_ts timestamp_ntz, duration_s bigint"
    )
    unit = STUDENT_PROBLEM_KEY

    def remember(self, batch: DataFrame) -> DataFrame:
        # The attempt text does not affect durations; null it out to avoid shuffling or storing it.
        return deciding_events(batch.withColumn("attempt", lit(None).cast("string")))

    def compute(self, history: DataFrame) -> DataFrame:
        return durations.student_outcomes(history, STUDENT_PROBLEM_KEY)
