"""Running counts kept in Spark's state store. Each batch writes only the groups it updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hintlens.operators.activity import hourly_activity
from hintlens.operators.answers import cluster_sizes
from hintlens.operators.archive import CLUSTER
from hintlens.operators.skew import pre_deduplicate
from hintlens.schema import PROBLEM_KEY, QUESTION_SCHEMA
from hintlens.sources.stored import PartitionedTable
from hintlens.streaming.base import StreamJob
from hintlens.streaming.runner import distinct_events, start_job


class ProblemActivity(StreamJob):
    """Counts events, tries, correct tries and hints per problem and clock hour."""

    name = "problem_activity"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "week_no int, problem_no int, hour_start timestamp_ntz, "
            "events bigint, tries bigint, correct_tries bigint, hints bigint"
        )
        self._counts = PartitionedTable(
            spark, self.folder, "activity", schema, ["week_no"]
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        counts_df = hourly_activity(distinct_events(stream))
        return start_job(counts_df, self.folder, self._store, interval)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(updates_df, [*PROBLEM_KEY, "hour_start"])

    def read(self) -> DataFrame:
        return self._counts.read()


class ClusterSizes(StreamJob):
    """Tracks the size and time span of each answer cluster."""

    name = "cluster_sizes"
    source = "submissions"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            f"{QUESTION_SCHEMA}, signature string, members bigint, "
            "first_ts timestamp_ntz, last_ts timestamp_ntz, example_id bigint"
        )
        self._sizes = PartitionedTable(
            spark, self.folder, "cluster_sizes", schema, ["week_no"]
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        sizes_df = cluster_sizes(pre_deduplicate(stream, ["submission_id"]))
        return start_job(sizes_df, self.folder, self._store, interval)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._sizes.upsert(updates_df, CLUSTER)

    def read(self) -> DataFrame:
        return self._sizes.read()
