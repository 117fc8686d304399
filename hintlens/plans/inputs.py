"""Input readers and output folder resolution for named queries."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.scope import WHOLE_COURSE, Scope, select_scope
from hintlens.session import new_scratch_folder
from hintlens.sources.cluster_files import (
    has_cluster_file_name,
    assign_cluster_file_ids,
)
from hintlens.sources.log_files import FILE_ID_BY_MODIFICATION_TIME, assign_log_file_ids
from hintlens.sources.tables import has_table, read_table
from hintlens.sources.uploads import list_folder


def read_log(spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE) -> DataFrame:
    """Read the ``attempt_log`` table, filtered to ``scope``."""
    return select_scope(read_table(spark, data, "attempt_log"), scope)


def read_submissions(spark: SparkSession, data: str) -> DataFrame:
    """Read the ``submissions`` table."""
    return read_table(spark, data, "submissions")


def read_log_files(
    spark: SparkSession, data: str, order: str = FILE_ID_BY_MODIFICATION_TIME
) -> DataFrame:
    """Read the ``log_files`` table, falling back to raw files in ``data`` ranked by ``order``."""
    if has_table(spark, data, "log_files"):
        return read_table(spark, data, "log_files")
    return assign_log_file_ids(list_folder(spark, data), order)


def read_cluster_files(spark: SparkSession, data: str) -> DataFrame:
    """Read the ``cluster_files`` table, falling back to raw files in ``data``."""
    if has_table(spark, data, "cluster_files"):
        return read_table(spark, data, "cluster_files")
    return assign_cluster_file_ids(list_folder(spark, data))


def read_uploads(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    """Read log files and cluster files. Raw files without a cluster file name count as logs."""
    if has_table(spark, data, "log_files"):
        return read_table(spark, data, "log_files"), read_table(
            spark, data, "cluster_files"
        )
    files = list_folder(spark, data)
    logs = files.filter(~has_cluster_file_name())
    clusters = files.filter(has_cluster_file_name())
    return assign_log_file_ids(logs), assign_cluster_file_ids(clusters)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder path in shared scratch space."""
    return output or new_scratch_folder(spark)
