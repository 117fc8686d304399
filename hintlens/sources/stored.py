"""Parquet tables that jobs update incrementally.

Tables are standard partitioned folders that any tool can read, modified only through Spark's
dynamic partition overwrite. Each table is stored in a subfolder named after it, so other contents
of the output folder are never modified. Concurrent writers to a table are not supported.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, struct
from pyspark.sql.types import StructType

from hintlens.operators.skew import lookup_join
from hintlens.session import materialize, materialize_with_metrics
from hintlens.sources.folders import Folder, StagingFolder

Partitions = Collection[tuple]


class IncompleteWriteError(Exception):
    """Raised when a write is in progress or was interrupted, so partitions may be missing."""


class PartitionedTable:
    """The Parquet table ``name`` in ``folder``.

    Partition columns must have low cardinality and non-null values that need no path escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str | StructType,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.folder = Folder(spark, f"{folder}/{name}")

    def is_new(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self.folder.glob(f"{self.partition_by[0]}=*")

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table's current rows, optionally filtered to ``partitions``."""
        if self._unpublished():
            raise IncompleteWriteError(
                f"{self.folder.uri}: wait for its job, or run that job again"
            )
        if self.is_new():
            self.folder.create()
        df = self._read(self.folder.uri)
        if partitions is not None:
            partition_names = [self._partition_name(values) for values in partitions]
            name_format = self._partition_name(["%s"] * len(self.partition_by))
            df = df.filter(
                format_string(name_format, *self.partition_by).isin(partition_names)
            )
        return df

    def partitions_of(self, df: DataFrame) -> set[tuple]:
        """Return the distinct partition values in ``df``."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def overwrite(self, df: DataFrame, partitions: Partitions = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others in ``partitions``.

        ``df`` must not read from those partitions, so that an interrupted write can be retried.
        """
        self.recover()
        if not partitions or self.is_new():
            self._write(df)
        else:
            self._replace(materialize(df), partitions)

    def upsert(
        self, df: DataFrame, key: Sequence[str], touched: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, rewriting only the affected partitions.

        ``touched`` lists all keys to replace, with their partition columns; keys without new rows
        are deleted. A key must always map to the same partition.
        """
        self.recover()
        if self.is_new():
            self._write(df)
            return
        df = materialize(df.select(*self.schema.names))
        touched = df if touched is None else touched
        self._swap(df, key, touched, self.partitions_of(touched))

    def upsert_newer(
        self, df: DataFrame, key: Sequence[str], version: str, ties_win: bool = False
    ) -> None:
        """Upsert rows whose key is new or whose ``version`` is higher than the stored version.

        With ``ties_win``, equal versions are also upserted. All rows for a key must share a version,
        and null sorts as the oldest. Partitions with no qualifying rows are not rewritten.
        """
        self.recover()
        if self.is_new():
            self._write(df)
            return
        df, partitions = self._with_partitions(df)
        stored_df = self.read(partitions).select(*key, struct(version).alias("held"))
        matched_df = lookup_join(
            stored_df, df.select(*key).distinct(), key, "left_semi"
        ).distinct()
        should_upsert = (
            f"held IS NULL OR struct({version}) {'>=' if ties_win else '>'} held"
        )
        newer_df = lookup_join(df, matched_df, key, "left").filter(should_upsert)
        updates_df, partitions = self._with_partitions(newer_df)
        self._swap(updates_df, key, updates_df, partitions)

    def recover(self) -> None:
        """Complete any upsert that was interrupted while publishing. Runs before every write."""
        for staging_folder in self._unpublished():
            self._write(self._read(f"{staging_folder.uri}/rows"))
            staging_folder.mark("published")

    def _unpublished(self) -> list[Folder]:
        markers = self.folder.glob(f"_staged/*/{StagingFolder.COMPLETE}")
        completed_folders = (
            self.folder / marker.rpartition("/")[0] for marker in markers
        )
        return [folder for folder in completed_folders if not folder.glob("published")]

    def _with_partitions(self, df: DataFrame) -> tuple[DataFrame, set[tuple]]:
        """Materialize ``df`` and return it with its distinct partition values."""
        partitions_expr = f"collect_set(struct({', '.join(self.partition_by)}))"
        df, metrics = materialize_with_metrics(
            df.select(*self.schema.names), partitions=partitions_expr
        )
        return df, set(map(tuple, metrics["partitions"]))

    def _swap(
        self,
        df: DataFrame,
        key: Sequence[str],
        touched: DataFrame,
        partitions: Partitions,
    ) -> None:
        """Rewrite ``partitions`` via a staged copy, replacing the keys in ``touched`` with ``df``.

        An interrupted overwrite can lose a partition. The staged copy survives the failure, and the
        table's next writer republishes it.
        """
        if not partitions:
            return
        replaced_keys_df = touched.select(*key).distinct()
        unchanged_df = lookup_join(
            self.read(partitions), replaced_keys_df, key, "left_anti"
        )
        staging_folder = StagingFolder(self.folder / "_staged")
        unchanged_df.unionByName(df).write.parquet(f"{staging_folder.uri}/rows")
        staging_folder.mark(staging_folder.COMPLETE)
        self._replace(self._read(f"{staging_folder.uri}/rows"), partitions)
        staging_folder.discard()

    def _replace(self, df: DataFrame, partitions: Partitions) -> None:
        """Write ``df``, and truncate any of ``partitions`` for which it has no rows."""
        self._write(df)
        empty_df = df.select(*self.schema.names).drop(*self.partition_by).limit(0)
        for name in map(self._partition_name, set(partitions) - self.partitions_of(df)):
            if self.folder.glob(name):
                empty_df.write.mode("overwrite").parquet(f"{self.folder.uri}/{name}")

    def _partition_name(self, values: Sequence) -> str:
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _write(self, df: DataFrame) -> None:
        df = df.select(*self.schema.names)
        # Rebalance to write fewer, evenly sized files. Splitting skewed partitions requires AQE.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.folder.uri)
