"""Detection of answer sharing between students, which would bias both studies.

A wrong answer is *rare* if only a few students submitted that exact text. Students who share
several rare answers are *linked*, and a group is a connected component of the resulting graph.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, row_number, size

from hintlens.functions.columns import alias_expressions
from hintlens.operators.answers import incorrect_answers
from hintlens.operators.skew import lookup_join
from hintlens.schema import QUESTION_KEY, SHARED_ACCOUNTS
from hintlens.session import materialize

RARE_ANSWER_MAX_STUDENTS = 5
MIN_SHARED_ANSWERS = 3


def build_sharing_edges(
    submissions: DataFrame, shared_accounts: Sequence[str] = SHARED_ACCOUNTS
) -> DataFrame:
    """Return one edge per linked pair of usernames, with ``low`` sorting before ``high``."""
    answer_key = [*QUESTION_KEY, "attempt"]
    eligible_submissions = submissions.filter(
        col("username").isNotNull() & ~col("username").isin(*shared_accounts)
    )
    wrong_answers = incorrect_answers(
        eligible_submissions.select(*answer_key, "expected", "username").distinct()
    )
    # One username over the rarity threshold is enough to rule an answer out. Spark applies this
    # limit before the shuffle, so a common answer's usernames are never all collected in one task.
    username_rank = row_number().over(
        Window.partitionBy(*answer_key).orderBy("username")
    )
    rare_answers = (
        wrong_answers.select(*answer_key, "username")
        .distinct()
        .withColumn("place", username_rank)
        .filter(col("place") <= RARE_ANSWER_MAX_STUDENTS + 1)
        .groupBy(*answer_key)
        .agg(collect_list("username").alias("names"))
        .filter(size("names").between(2, RARE_ANSWER_MAX_STUDENTS))
    )
    pairs = rare_answers.selectExpr("names", "explode(names) AS low").selectExpr(
        "low", "explode(filter(names, name -> name > low)) AS high"
    )
    return (
        pairs.groupBy("low", "high")
        .count()
        .filter(col("count") >= MIN_SHARED_ANSWERS)
        .drop("count")
    )


def _contract_batch_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into a star forest with union-find, preserving connectivity."""
    for batch in batches:
        parent = {}
        for edge in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
            low, high = sorted(_find_root(parent, node) for node in edge)
            if low != high:
                parent[high] = low
        roots = [_find_root(parent, node) for node in parent]
        yield pa.record_batch([roots, list(parent)], batch.schema)


def _find_root(parent: dict, node):
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a star centre or a leaf attached to a smaller centre."""
    endpoints = edges.selectExpr("stack(2, low, 0, high, 1) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        *alias_expressions(edges="count(*)", down="sum(points_down)")
    )
    return degrees.filter("down > 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``low``-``high`` edges with its connected ``component``.

    A component is identified by its smallest node. Alternates the large-star and small-star steps
    of Kiveris et al. (2014), which converge in a logarithmic number of iterations even for long
    chains. Each iteration first contracts the edges locally within each batch.
    """
    edges = edges.select("low", "high")
    while True:
        edges = materialize(edges.mapInArrow(_contract_batch_edges, edges.schema))
        if _is_star_forest(edges):
            break
        min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = lookup_join(edges, min_neighbours, ["low"], "left")
        large_star = materialize(
            large_star.selectExpr("coalesce(smallest, low) AS low", "high").distinct()
        )
        small_star = lookup_join(large_star, _get_min_neighbours(large_star), ["high"])
        edges = small_star.selectExpr(
            "smallest AS low", "IF(low = smallest, high, low) AS high"
        ).distinct()
    return edges.selectExpr(
        "explode(array(low, high)) AS node", "low AS component"
    ).distinct()


def answer_sharing_groups(
    submissions: DataFrame, shared_accounts: Sequence[str] = SHARED_ACCOUNTS
) -> DataFrame:
    """Return each linked username with its link count, group name and group size."""
    edges = materialize(build_sharing_edges(submissions, shared_accounts))
    degrees = (
        edges.selectExpr("explode(array(low, high)) AS username")
        .groupBy("username")
        .agg(*alias_expressions(links="count(*)"))
    )
    members = connected_components(edges).toDF("username", "group_name")
    group_sizes = members.groupBy("group_name").agg(
        *alias_expressions(group_size="count(*)")
    )
    return lookup_join(
        members.join(degrees, "username"), group_sizes, ["group_name"]
    ).select("username", "links", "group_name", "group_size")
