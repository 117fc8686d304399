"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hintlens.schema import STUDENT_KEY
from hintlens.sources.folders import Folder
from hintlens.sources.stored import PartitionedTable
from hintlens.sources.tables import stream_table
from hintlens.streaming.runner import start_incremental_refresh

BUCKET_COLUMN = "student_bucket"


class StreamJob(ABC):
    """A job that reads the table ``source`` as a stream.

    Its checkpoint and tables are in the subfolder ``name``, so jobs can share an output folder.
    """

    name: ClassVar[str]
    source: ClassVar[str] = "attempt_log"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = f"{output}/{self.name}"

    @abstractmethod
    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on any stream with the source table's schema."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored results as of the last completed batch."""

    def catch_up(self, location: str) -> DataFrame:
        """Process all new source files at ``location``, then stop and return the results."""
        self.start(stream_table(self.spark, location, self.source)).awaitTermination()
        return self.read()


class BucketedJob(StreamJob):
    """A job whose tables are also hash-partitioned by student key into ``buckets`` buckets.

    A batch reads and rewrites only the affected partitions, so choose enough buckets to keep each
    partition about the size of one file. The bucket count is stored with the tables and cannot be
    changed later.
    """

    default_buckets: ClassVar[int] = 1

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        settings = Folder(spark, f"{self.folder}/settings")
        if not settings.glob("buckets=*"):
            settings.mark(f"buckets={buckets or self.default_buckets}")
        self.buckets = int(settings.glob("buckets=*")[0].removeprefix("buckets="))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{self.folder} was made with {self.buckets} buckets, not {buckets}"
            )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, derived from a hash of the student key."""
        return df.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(*STUDENT_KEY), self.buckets).cast("int")
        )


class KeyedStreamJob(BucketedJob):
    """A job that computes the table ``results`` independently for each ``unit`` key."""

    results: ClassVar[str]
    schema: ClassVar[str]
    unit: ClassVar[Sequence[str]]

    @abstractmethod
    def remember(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data to store in the history table."""

    @abstractmethod
    def compute(self, history_df: DataFrame) -> DataFrame:
        """Compute results from the full history of each ``unit`` key in ``history_df``."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_incremental_refresh(
            stream,
            self.folder,
            self._table(),
            unit=[BUCKET_COLUMN, *self.unit],
            remember=lambda batch_df: self.with_bucket(self.remember(batch_df)),
            compute=lambda history_df: self.with_bucket(
                self.compute(history_df.drop(BUCKET_COLUMN))
            ),
            interval=interval,
        )

    def read(self) -> DataFrame:
        return self._table().read().drop(BUCKET_COLUMN)

    def _table(self) -> PartitionedTable:
        partition_by = (
            ["week_no", BUCKET_COLUMN] if "week_no" in self.unit else [BUCKET_COLUMN]
        )
        schema = f"{self.schema}, {BUCKET_COLUMN} int"
        return PartitionedTable(
            self.spark, self.folder, self.results, schema, partition_by
        )
