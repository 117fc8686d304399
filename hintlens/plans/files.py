"""Queries on uploaded files.

Each query reads the ``log_files`` or ``cluster_files`` table under ``data``. If that table does not
exist, ``data`` is treated as a folder of raw files. In that case ``order`` determines which log
file is the most recent export: it is a numeric SQL expression over a file's ``path`` or, by
default, its ``modificationTime``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hintlens.jobs import ingest, studies
from hintlens.operators import archive
from hintlens.plans.inputs import (
    resolve_output_folder,
    read_cluster_files,
    read_log_files,
    read_uploads,
)
from hintlens.scope import ATTEMPTS_STUDY_SCOPE, TIME_STUDY_SCOPE, WHOLE_COURSE, Scope
from hintlens.sources import cluster_files, log_files
from hintlens.sources.log_files import FILE_ID_BY_MODIFICATION_TIME


def audit_source_files(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each uploaded file is readable, with its record counts or failure reason."""
    logs, clusters = read_uploads(spark, data)
    logs = log_files.audit_log_files(log_files.decode_log_files(logs))
    clusters = cluster_files.audit_cluster_files(
        cluster_files.decode_cluster_files(clusters)
    )
    audit = logs.select(lit("log").alias("source"), "*")
    return audit.unionByName(clusters.withColumn("source", lit("cluster")))


def read_attempt_log(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    order: str = FILE_ID_BY_MODIFICATION_TIME,
) -> DataFrame:
    """Ingest log files into a typed log table and return that table."""
    store = ingest.LogFileStore(spark, resolve_output_folder(spark, output))
    store.load(read_log_files(spark, data, order))
    return store.read()


def attempts_study_from_files(
    spark: SparkSession,
    data: str,
    scope: Scope = ATTEMPTS_STUDY_SCOPE,
    output: str | None = None,
    order: str = FILE_ID_BY_MODIFICATION_TIME,
) -> DataFrame:
    """The attempts study from raw log files to a saved text report."""
    files = read_log_files(spark, data, order)
    return studies.run_attempts_study(
        files, resolve_output_folder(spark, output), scope
    ).summary


def time_study_from_files(
    spark: SparkSession,
    data: str,
    scope: Scope = TIME_STUDY_SCOPE,
    output: str | None = None,
    order: str = FILE_ID_BY_MODIFICATION_TIME,
) -> DataFrame:
    """Run the time study on raw log files, writing outcome tables and a report."""
    files = read_log_files(spark, data, order)
    return studies.run_time_study(
        files, resolve_output_folder(spark, output), scope
    ).histogram


def read_answer_clusters(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Ingest cluster files into a table of cluster members and return that table."""
    store = ingest.ClusterFileStore(spark, resolve_output_folder(spark, output))
    store.load(read_cluster_files(spark, data))
    return store.read()


def lookup_cluster(
    spark: SparkSession,
    data: str,
    week: int = 7,
    problem: int = 7,
    part: int = 9,
    signature: str = "['R.1']",
) -> DataFrame:
    """Return the members of one answer cluster, across all files for its problem."""
    members = _read_cluster_members(
        spark, data, Scope((week, week), (problem, problem))
    )
    return archive.lookup_cluster(members, week, problem, part, signature)


def _read_cluster_members(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    return cluster_files.read_answer_clusters(read_cluster_files(spark, data), scope)


def list_clusters(
    spark: SparkSession, data: str, scope: Scope = WHOLE_COURSE
) -> DataFrame:
    """List each in-scope question's stored clusters with their size and most common answer."""
    return archive.list_clusters(_read_cluster_members(spark, data, scope))


def cluster_archive_audit(spark: SparkSession, data: str) -> DataFrame:
    """Report where the current rules would assign archived records to different clusters."""
    return archive.cluster_archive_audit(_read_cluster_members(spark, data))
