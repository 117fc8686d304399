"""Grades submitted arithmetic expressions and clusters them by error type.

A *signature* describes what an answer got right or wrong. The first matching rule applies:

========================  =====================================================================
``Invalid``               the expected answer or the attempt isn't valid arithmetic
``['R']``                 the values match
``Digits``                the attempt is an unsigned integer literal
``Wrong_Sign``            the values have opposite signs
``Fraction``              the expected value is an integer and the attempt's value is not
``['R.0.1', 'R.1']``      paths of the largest expected subexpressions matched by value
``No_Match``              no expected subexpression's value occurs in the attempt
========================  =====================================================================

A *cluster* is keyed by question and signature. A signature depends only on the two expressions, so
batch jobs compute it once per distinct expression pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnull

from hintlens.functions.arithmetic import nodes_of, nodes_of_each, value_of
from hintlens.functions.columns import let, alias_expressions
from hintlens.functions.times import truncate_to_seconds
from hintlens.operators.events import deduplicate_rows
from hintlens.operators.skew import (
    LookupTable,
    SkewSafeWindow,
    count_before,
    count_in_group,
    lookup_join,
)
from hintlens.schema import QUESTION_KEY

TOLERANCE = 1e-9

# Predefined signatures.
CORRECT = "['R']"
DIGITS = "Digits"
WRONG_SIGN = "Wrong_Sign"
FRACTION = "Fraction"
NO_MATCH = "No_Match"
INVALID = "Invalid"

_TEXTS = ["expected", "attempt"]
_DETAILS = [*QUESTION_KEY, "username", "ts", *_TEXTS]

# Order cluster members by timestamp (nulls last), then by submission ID.
_CLUSTER_WINDOW = SkewSafeWindow(
    [*QUESTION_KEY, "signature"], order=["undated", "ts", "submission_id"]
)


def is_close(expected: str, attempt: str) -> str:
    """Return SQL that tests two values for equality within a tolerance relative to ``expected``."""
    return (
        f"abs({expected} - {attempt}) <= {TOLERANCE}D * greatest(1D, abs({expected}))"
    )


def _is_integer(value: str) -> str:
    return f"abs({value} - rint({value})) <= {TOLERANCE}D"


_CORRECT = is_close("expected_value", "attempt_value")

_LABEL = rf"""
    CASE WHEN correct IS NULL OR correct THEN NULL
         WHEN attempt RLIKE r'\A[0-9]+\z' THEN '{DIGITS}'
         WHEN signum(expected_value) != signum(attempt_value)
              AND least(abs(expected_value), abs(attempt_value)) > {TOLERANCE}D THEN '{WRONG_SIGN}'
         WHEN {_is_integer("expected_value")} AND NOT {_is_integer("attempt_value")} THEN '{FRACTION}'
    END"""

_SIGNATURE = f"""
    CASE WHEN correct IS NULL THEN '{INVALID}'
         WHEN label IS NOT NULL THEN label
         WHEN size(pairs) = 0 THEN '{NO_MATCH}'
         ELSE '[\\'' || array_join(pairs.path, '\\', \\'') || '\\']'
    END"""


def deduplicate_submissions(submissions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate submissions by ``submission_id``, returning the ID and ``columns``."""
    projection = (
        truncate_to_seconds("ts").alias("ts") if column == "ts" else column
        for column in columns
    )
    return deduplicate_rows(
        submissions.select("submission_id", *projection), ["submission_id"]
    )


def count_answers(df: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Aggregate by ``keys`` and expression pair, with a ``count``, in preparation for matching.

    Matching costs far more per byte than Spark assumes when it coalesces small partitions, so the
    result is repartitioned across all cores.
    """
    spark = df.sparkSession
    answer_counts = df.groupBy(*keys, *_TEXTS).agg(
        *alias_expressions(count="count(*)", **aggregates)
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return answer_counts.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *_TEXTS
    )


def with_grades(df: DataFrame) -> DataFrame:
    """Evaluate ``expected`` and ``attempt``, adding their values and a ``correct`` flag.

    ``correct`` is null if either expression is invalid. An answer is *incorrect* when it is false.
    """
    value_columns = {f"{side}_value": value_of(side) for side in _TEXTS}
    return df.withColumns(value_columns).select(
        "*", *alias_expressions(correct=_CORRECT)
    )


def incorrect_answers(df: DataFrame) -> DataFrame:
    """Return rows whose expressions are both valid but differ in value, with those values."""
    return with_grades(df).filter("NOT correct")


def _outermost_nodes_sql(nodes: str) -> str:
    """Return SQL that filters ``nodes`` to those with no ancestor in the array."""
    is_descendant = "n.path != above.path AND startswith(n.path, above.path)"
    return f"filter({nodes}, n -> NOT exists({nodes}, above -> {is_descendant}))"


def _matched_pairs_sql() -> str:
    """Return SQL for the largest expected subexpressions whose value occurs in the attempt.

    Matches are sorted by path. Each is paired with one attempt node, and the expected root matches
    only the attempt's root. Nodes are in breadth-first order, so the first match is always the
    preferred one. Every step filters arrays within a row; candidate pairs are never exploded.
    """
    is_match = is_close("e.value", "a.value")
    pair_struct = """struct(
        c.e.path AS path, c.e.value AS value,
        substr(expected, c.e.start, c.e.size) AS expected_text,
        c.a.path AS attempt_path, substr(attempt, c.a.start, c.a.size) AS attempt_text)"""
    subtree_matches = let(
        "filter(choices, (c, i) -> array_position(choices.e.path, c.e.path) = i + 1)",
        found=f"filter(expected_nodes, (e, i) -> i > 0 AND exists(attempt_nodes, a -> {is_match}))",
        largest=_outermost_nodes_sql("found"),
        partners=f"filter(attempt_nodes, a -> exists(largest, e -> {is_match}))",
        choices=f"""transform({_outermost_nodes_sql("partners")},
            a -> struct(filter(largest, e -> {is_match})[0] AS e, a AS a))""",
    )
    root_match = "array(struct(expected_nodes[0] AS e, attempt_nodes[0] AS a))"
    matches_sql = f"CASE WHEN correct THEN {root_match} WHEN NOT correct THEN {subtree_matches} END"
    return f"sort_array(transform({matches_sql}, c -> {pair_struct}))"


def _with_nodes(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_nodes", nodes_of_each(**{side: side for side in _TEXTS}))
        .withColumns({f"{side}_nodes": col("_nodes")[side] for side in _TEXTS})
        .drop("_nodes")
        .selectExpr("*", *(f"{side}_nodes[0].value AS {side}_value" for side in _TEXTS))
        .select("*", *alias_expressions(correct=_CORRECT))
    )


def with_matched_pairs(df: DataFrame) -> DataFrame:
    """Add ``expected_nodes``, ``correct`` and the matched ``pairs`` (null for an invalid answer)."""
    return _with_nodes(df).select(
        *df.columns,
        "expected_nodes",
        "correct",
        *alias_expressions(pairs=_matched_pairs_sql()),
    )


def with_signatures(df: DataFrame) -> DataFrame:
    """Add ``signature`` and ``matches``, which is null unless the signature lists paths."""
    matches_sql = """IF(size(pairs) > 0,
        transform(pairs, p -> struct(p.path, p.value, p.expected_text, p.attempt_text)), NULL)"""
    result_sql = let(
        f"array(struct({_SIGNATURE} AS signature, {matches_sql} AS matches))",
        label=_LABEL,
        pairs=f"IF(label IS NULL, {_matched_pairs_sql()}, NULL)",
    )
    # Emit the signature from a generator so it is computed once, even if a caller filters on it.
    return _with_nodes(df).selectExpr(*df.columns, f"inline_outer({result_sql})")


def _select_submission_texts(submissions: DataFrame) -> DataFrame:
    return deduplicate_submissions(submissions, *_TEXTS)


def expression_nodes(submissions: DataFrame) -> DataFrame:
    """Return one row per submission, side and node, with the node's path, value and source text."""
    expressions = _select_submission_texts(submissions).unpivot(
        "submission_id", _TEXTS, "side", "source"
    )
    nodes = expressions.withColumn("nodes", nodes_of("source")).select(
        "*", inline("nodes")
    )
    return nodes.selectExpr(
        "submission_id", "side", "path", "value", "substr(source, start, size) AS text"
    )


def grade_submissions(submissions: DataFrame) -> DataFrame:
    """Return each submission's expected and attempt values and whether they match numerically."""
    return with_grades(_select_submission_texts(submissions)).drop(
        "expected", "attempt"
    )


def label_errors(submissions: DataFrame) -> DataFrame:
    """Return each incorrect submission's error label, or null if none applies."""
    return incorrect_answers(_select_submission_texts(submissions)).select(
        "submission_id", *alias_expressions(label=_LABEL)
    )


def match_subexpressions(submissions: DataFrame) -> DataFrame:
    """Return one row per submission and matched subexpression pair, regardless of error label."""
    pairs = with_matched_pairs(count_answers(submissions)).select(*_TEXTS, "pairs")
    matched = lookup_join(_select_submission_texts(submissions), pairs, _TEXTS)
    return matched.select("submission_id", inline("pairs"))


def _build_signature_lookup(expression_pairs: DataFrame) -> LookupTable:
    return LookupTable(
        with_signatures(count_answers(expression_pairs).drop("count")), _TEXTS
    )


def look_up_signatures(df: DataFrame, expression_pairs: DataFrame) -> DataFrame:
    """Add the :func:`with_signatures` columns, computed once per distinct expression pair."""
    return _join_signatures(df, _build_signature_lookup(expression_pairs))


def _join_signatures(df: DataFrame, signature_lookup: LookupTable) -> DataFrame:
    joined = signature_lookup.join_to(df, "left").fillna({"signature": INVALID})
    return joined.select(*df.columns, "signature", "matches")


def compute_submission_signatures(submissions: DataFrame) -> DataFrame:
    """Return deduplicated submissions with all their columns, ``signature`` and ``matches``."""
    return look_up_signatures(
        deduplicate_submissions(submissions, *_DETAILS), submissions
    )


def cluster_answers(submissions: DataFrame) -> DataFrame:
    """Return submissions with their signature, ``cluster_size`` and time-ordered index ``pos``.

    Members are kept as separate rows because clusters are skewed: the correct answers to one
    question can make up most of the table.
    """
    signature_lookup = _build_signature_lookup(submissions)
    members, raw_members = (
        _join_signatures(df, signature_lookup).withColumn("undated", isnull("ts"))
        for df in (deduplicate_submissions(submissions, *_DETAILS), submissions)
    )
    ranked = _CLUSTER_WINDOW.scan(
        members, raw_members, pos=count_before(), cluster_size=count_in_group()
    )
    return ranked.drop("undated")


def cluster_sizes(submissions: DataFrame) -> DataFrame:
    """Return each cluster's size, time range and minimum submission ID. Supports streaming."""
    deduplicated = deduplicate_submissions(submissions, *QUESTION_KEY, "ts", *_TEXTS)
    aggregates = alias_expressions(
        members="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        example_id="min(submission_id)",
    )
    return (
        with_signatures(deduplicated)
        .groupBy(*QUESTION_KEY, "signature")
        .agg(*aggregates)
    )
