"""Shared Spark helpers for the corpus operators.

Operators never assume that ``doc_id`` is unique or non-null, and do not depend on the names of
columns they don't use. An output column replaces any input column with the same name.

Skewed keys are handled the same way throughout: rows are aggregated, which combines them map-side
before the shuffle, and the aggregate is materialized before it is joined back. Both sides of the
join are then plain shuffles, so adaptive query execution can split a skewed key across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

# Word delimiters, escaped for use inside a regex character class in SQL.
WHITESPACE_CHARS = r"\\x20\\x09-\\x0D"


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``directory``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def document_key() -> Column:
    """Build a document key that tolerates duplicate or null ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` cast to a string. Null if the id is null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    columns = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(columns).drop(temp_col)
