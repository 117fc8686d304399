"""Queries over the flattened member table of archived answer clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hintlens.functions.columns import alias_expressions
from hintlens.operators.answers import count_answers, with_signatures
from hintlens.schema import PROBLEM_KEY, QUESTION_KEY

CLUSTER = [*QUESTION_KEY, "signature"]


def lookup_cluster(
    members: DataFrame, week: int, problem: int, part: int, signature: str
) -> DataFrame:
    """Return the members of one cluster, or no rows if the question or signature is unknown."""
    for column, value in zip(CLUSTER, (week, problem, part, signature)):
        members = members.filter(col(column) == value)
    return members.drop(*CLUSTER)


def list_clusters(members: DataFrame) -> DataFrame:
    """Return each cluster's member, file and student counts and its most common attempt.

    Clusters are ranked by size within each question. Attempts, files and usernames are counted in
    a single pass, so the files are decoded only once.
    """
    facets = members.selectExpr(
        *CLUSTER, "attempt", "string(file_id) AS file", "username"
    )
    facet_counts = (
        facets.unpivot(CLUSTER, ["attempt", "file", "username"], "facet", "text")
        .groupBy(*CLUSTER, "facet", "text")
        .count()
    )
    clusters = facet_counts.groupBy(*CLUSTER).agg(
        *alias_expressions(
            members="sum(count) FILTER (WHERE facet = 'file')",
            files="count_if(facet = 'file')",
            students="count_if(facet = 'username' AND text IS NOT NULL)",
            top_attempt="min_by(text, struct(-count, text)) FILTER (WHERE facet = 'attempt')",
        )
    )
    question_window = f"PARTITION BY {', '.join(QUESTION_KEY)}"
    return clusters.selectExpr(
        *CLUSTER,
        "members",
        "files",
        "students",
        f"members / sum(members) OVER ({question_window}) AS share",
        "top_attempt",
        f"row_number() OVER ({question_window} ORDER BY members DESC, signature) AS size_rank",
    )


def cluster_inventory(members: DataFrame) -> DataFrame:
    """Count records, matches and distinct usernames per cluster, for reconciling an export."""
    return members.groupBy(*CLUSTER).agg(
        *alias_expressions(
            records="count(*)",
            matches="sum(coalesce(array_size(matches), 0))",
            usernames="count(DISTINCT username)",
        )
    )


def cluster_archive_audit(members: DataFrame) -> DataFrame:
    """Recompute archived records' signatures and compare them with the stored ones, per problem."""
    stored = members.withColumnRenamed("signature", "stored_signature")
    answer_counts = count_answers(stored, *PROBLEM_KEY, "stored_signature")
    reclassified = (
        with_signatures(answer_counts)
        .groupBy(
            *PROBLEM_KEY, "stored_signature", col("signature").alias("new_signature")
        )
        .agg(*alias_expressions(records="sum(count)"))
    )
    signature_window = "PARTITION BY week_no, problem_no, stored_signature"
    return reclassified.selectExpr(
        "*",
        "stored_signature = new_signature AS agrees",
        f"records / sum(records) OVER ({signature_window}) AS share",
    )
