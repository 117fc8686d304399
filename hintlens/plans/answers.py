"""Queries on submitted answers: grading, clustering and error patterns."""

from pyspark.sql import DataFrame, SparkSession

from hintlens.jobs import clusters
from hintlens.operators import answers, lookalikes, mistakes, sharing, transitions
from hintlens.plans.inputs import resolve_output_folder, read_log, read_submissions
from hintlens.schema import QUESTION_KEY
from hintlens.scope import WHOLE_COURSE, Scope, select_scope


def expression_nodes(spark: SparkSession, data: str) -> DataFrame:
    """Return every subexpression of the expected and submitted answers, with its path and value."""
    return answers.expression_nodes(read_submissions(spark, data))


def grade_submissions(spark: SparkSession, data: str) -> DataFrame:
    """Check whether each submission evaluates to the expected value, regardless of notation."""
    return answers.grade_submissions(read_submissions(spark, data))


def match_subexpressions(spark: SparkSession, data: str) -> DataFrame:
    """Find the largest subexpressions of the expected answer that each attempt matches by value."""
    return answers.match_subexpressions(read_submissions(spark, data))


def label_errors(spark: SparkSession, data: str) -> DataFrame:
    """Label incorrect answers that are a bare number, have the wrong sign or are a fraction."""
    return answers.label_errors(read_submissions(spark, data))


def cluster_answers(
    spark: SparkSession,
    data: str,
    scope: Scope = WHOLE_COURSE,
    output: str | None = None,
) -> DataFrame:
    """Cluster and store the answers to the problems in scope, including all parts of each problem."""
    scoped_submissions = select_scope(
        read_submissions(spark, data), Scope(scope.weeks, scope.problems)
    )
    stored_clusters = clusters.store_clusters(
        scoped_submissions, resolve_output_folder(spark, output)
    )
    return stored_clusters.select(
        "submission_id", *QUESTION_KEY, "signature", "pos", "cluster_size", "matches"
    )


def write_cluster_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Export the clusters as lookup files and return counts of the exported data."""
    return clusters.export_clusters(
        read_submissions(spark, data), resolve_output_folder(spark, output)
    )


def common_wrong_answers(spark: SparkSession, data: str) -> DataFrame:
    """Return the five most common wrong answers for each question variant."""
    return mistakes.common_wrong_answers(read_submissions(spark, data))


def mistake_templates(spark: SparkSession, data: str) -> DataFrame:
    """Find wrong formulas that recur across question variants with different numbers."""
    return mistakes.mistake_templates(read_submissions(spark, data))


def subexpression_miss_rates(spark: SparkSession, data: str) -> DataFrame:
    """Compute how often wrong answers omit each subexpression of the expected answer."""
    return mistakes.subexpression_miss_rates(read_submissions(spark, data))


def borrowed_answers(spark: SparkSession, data: str) -> DataFrame:
    """Find wrong answers that are correct for another student's variant of the question."""
    return mistakes.find_cross_variant_answers(read_submissions(spark, data))


def regrade_disagreements(spark: SparkSession, data: str) -> DataFrame:
    """Find logged submissions whose recorded grade disagrees with their evaluated value."""
    return mistakes.regrade_disagreements(read_log(spark, data))


def signature_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Compute student transitions between answer clusters."""
    return transitions.signature_transitions(read_submissions(spark, data))


def expected_tries_to_correct(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each cluster's probability of reaching a correct answer and the expected tries needed."""
    return transitions.expected_tries_to_correct(read_submissions(spark, data))


def nearest_wrong_answer(spark: SparkSession, data: str) -> DataFrame:
    """Find a near neighbor for each distinct wrong answer, so that hints can be reused."""
    return lookalikes.nearest_wrong_answer(read_submissions(spark, data))


def answer_sharing_groups(spark: SparkSession, data: str) -> DataFrame:
    """Find groups of students connected by shared rare wrong answers."""
    return sharing.answer_sharing_groups(read_submissions(spark, data))
