"""Reads the input tables, as batches or as streams, with their declared schemas.

A table is a Parquet file or a folder of Parquet files. Its ``location`` is either a folder
containing ``NAME.parquet`` or the path to the table itself.

Reading a table lowers the session's input split size, unless it has been explicitly configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hintlens.schema import TABLE_SCHEMAS
from hintlens.sources.folders import Folder

# Limits the micro-batch size so that a backlog is processed in resumable steps.
BYTES_PER_BATCH = 64 << 30

# Spark sizes splits by their bytes on disk. These tables are about 15 times larger once decoded,
# and a task doing map-side aggregation before a shuffle holds its entire split in memory.
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_SPLIT_BYTES = 16 << 20


def _limit_split_size(spark: SparkSession) -> None:
    """Set the maximum split size unless it is already configured.

    Spark reads this setting at query execution time, so it must stay set after the reader returns.
    """
    if spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, MAX_SPLIT_BYTES)


def _resolve_table_path(spark: SparkSession, location: str, name: str) -> str:
    folder = Folder(spark, location)
    return (
        f"{folder.uri}/{name}.parquet" if folder.glob(f"{name}.parquet") else folder.uri
    )


def has_table(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether ``location`` is or contains ``NAME.parquet``."""
    return _resolve_table_path(spark, location, name).endswith(f"/{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table ``name`` using its schema from ``TABLE_SCHEMAS``."""
    _limit_split_size(spark)
    path = _resolve_table_path(spark, location, name)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    # With an explicit schema, missing columns are read as nulls, which would mask a wrong path.
    if not path.endswith(f"/{name}.parquet"):
        missing_columns = set(schema.names) - set(spark.read.parquet(path).columns)
        if missing_columns:
            raise ValueError(
                f"{location} holds no table {name}: {sorted(missing_columns)} not found"
            )
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table ``name`` as a stream that picks up new files as they arrive."""
    _limit_split_size(spark)
    path = _resolve_table_path(spark, location, name)
    if Folder(spark, path).is_file():
        # The streaming file source accepts only folders and globs, so match the file with a glob.
        parent, _, filename = path.rpartition("/")
        path = f"{parent}/{{{filename}}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
