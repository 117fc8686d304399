"""Summaries of incorrect answers for hint authors and graders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, row_number

from hintlens.functions.arithmetic import value_of
from hintlens.functions.columns import let, alias_expressions
from hintlens.functions.marks import GRADED_TRY
from hintlens.operators.answers import (
    TOLERANCE,
    is_close,
    count_answers,
    deduplicate_submissions,
    incorrect_answers,
    with_grades,
    with_matched_pairs,
)
from hintlens.operators.events import deduplicate_rows, flag_rows
from hintlens.operators.skew import lookup_join
from hintlens.schema import EVENT_KEY, QUESTION_KEY
from hintlens.session import materialize

TOP_ANSWERS = 5

ATTEMPT_WITHOUT_SPACES = "replace(attempt, ' ', '')"


def _incorrect_submissions(submissions: DataFrame) -> DataFrame:
    columns = [*QUESTION_KEY, "username", "expected", "attempt"]
    return incorrect_answers(deduplicate_submissions(submissions, *columns))


def common_wrong_answers(submissions: DataFrame, top_n: int = TOP_ANSWERS) -> DataFrame:
    """Return the ``top_n`` wrong answers per question variant by student count, ignoring spaces."""
    variant_key = [*QUESTION_KEY, "expected"]
    answer_counts = (
        _incorrect_submissions(submissions)
        .groupBy(*variant_key, *alias_expressions(attempt_text=ATTEMPT_WITHOUT_SPACES))
        .agg(
            *alias_expressions(
                students="count(DISTINCT username)", submissions="count(*)"
            )
        )
    )
    rank_window = Window.partitionBy(*variant_key).orderBy(
        desc("students"), desc("submissions"), "attempt_text"
    )
    # Spark pushes the rank filter down to a per-partition top-N before the shuffle.
    return (
        answer_counts.withColumn("answer_rank", row_number().over(rank_window))
        .filter(col("answer_rank") <= top_n)
        .select(*variant_key, "answer_rank", "attempt_text", "students", "submissions")
    )


def mistake_templates(submissions: DataFrame) -> DataFrame:
    """Count incorrect submissions by formula template across the variants of a question.

    Each number in an attempt is replaced with ``#k`` if it equals the k-th number in the expected
    answer, or with ``?`` otherwise. For example, given the expected answer ``0.5*8+8``, the attempt
    ``[8 - .50]/3`` has the template ``(#2-#1)/?``.
    """
    tokens_sql = f"regexp_extract_all(translate({ATTEMPT_WITHOUT_SPACES}, '[]', '()'), '[0-9.]+|[^0-9.]+', 0)"
    numbers_sql = "CAST(regexp_extract_all(expected, '[0-9.]+', 0) AS array<double>)"
    placeholder_sql = (
        "coalesce('#' || nullif(array_position(numbers, double(token)), 0), '?')"
    )
    replacement_sql = (
        f"IF(contains('0123456789.', left(token, 1)), {placeholder_sql}, token)"
    )
    template = let(
        f"array_join(transform({tokens_sql}, token -> {replacement_sql}), '')",
        numbers=numbers_sql,
    )
    return (
        _incorrect_submissions(submissions)
        .select(
            *QUESTION_KEY,
            "expected",
            "username",
            "submission_id",
            *alias_expressions(template=template),
        )
        .groupBy(*QUESTION_KEY, "template")
        .agg(
            *alias_expressions(
                submissions="count(*)",
                variants="count(DISTINCT expected)",
                students="count(DISTINCT username)",
                example_id="min(submission_id)",
            )
        )
    )


def subexpression_miss_rates(submissions: DataFrame) -> DataFrame:
    """Compute how often each expected subexpression is missing from incorrect answers.

    Results are aggregated by path across variants. A subexpression counts as found if it or one of
    its ancestors is matched.
    """
    deduplicated = deduplicate_submissions(
        submissions, *QUESTION_KEY, "expected", "attempt"
    )
    subexpressions = (
        with_matched_pairs(count_answers(deduplicated, *QUESTION_KEY))
        .filter("NOT correct")
        .selectExpr(
            *QUESTION_KEY,
            "count",
            "pairs.path AS matched",
            "expected_nodes.path AS paths",
        )
        .withColumn("path", explode("paths"))
    )
    match_count_sql = (
        "sum(IF(exists(matched, above -> startswith(path, above)), count, 0))"
    )
    return (
        subexpressions.groupBy(*QUESTION_KEY, "path")
        .agg(*alias_expressions(submissions="sum(count)", found=match_count_sql))
        .selectExpr("*", "1 - found / submissions AS miss_rate")
    )


def _value_bucket_sql(value: str) -> str:
    """Build SQL for a value's bucket ID. Values within tolerance are at most one bucket apart."""
    return f"floor(signum({value}) * log1p(abs({value})) / {2 * TOLERANCE}D)"


def find_cross_variant_answers(submissions: DataFrame) -> DataFrame:
    """Find incorrect submissions that would be correct for another variant of the same question.

    The tolerance match is implemented as an equi-join on value buckets, so each answer is only
    compared with variants in the same or an adjacent bucket.
    """
    bucket_sql = _value_bucket_sql("variant_value")
    variants = (
        submissions.select(*QUESTION_KEY, "expected")
        .distinct()
        .withColumn("variant_value", value_of("expected"))
        .filter("variant_value IS NOT NULL")
        .groupBy(*QUESTION_KEY, "variant_value")
        .agg(*alias_expressions(texts="count(*)", first_text="min(expected)"))
        .selectExpr(
            "*", f"explode(sequence({bucket_sql} - 1, {bucket_sql} + 1)) AS cell"
        )
    )
    columns = ["submission_id", *QUESTION_KEY, "username", "attempt_value"]
    wrong_answers = materialize(
        _incorrect_submissions(submissions).select(
            *columns, *alias_expressions(cell=_value_bucket_sql("attempt_value"))
        )
    )
    return (
        lookup_join(wrong_answers, variants, [*QUESTION_KEY, "cell"])
        .filter(is_close("variant_value", "attempt_value"))
        .groupBy(*columns)
        .agg(
            *alias_expressions(variants="sum(texts)", other_expected="min(first_text)")
        )
    )


def regrade_disagreements(log: DataFrame) -> DataFrame:
    """Return attempts whose recorded grade disagrees with the recomputed grade.

    Attempts are regraded map-side, so only the mismatches are shuffled for deduplication.
    """
    columns = ["attempt", "score", "answer AS expected", "is_correct"]
    regraded = with_grades(
        flag_rows(log).filter(GRADED_TRY).selectExpr(*EVENT_KEY, *columns)
    )
    return deduplicate_rows(
        regraded.filter("correct != is_correct"), EVENT_KEY
    ).selectExpr(
        *EVENT_KEY,
        "score",
        "expected_value",
        "attempt_value",
        "IF(correct, 'under_marked', 'over_marked') AS verdict",
    )
