"""Test the query plans and skew handling that let the jobs scale on a cluster."""

import contextlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    last,
    spark_partition_id,
)

from hintlens.operators import (
    events,
    hints,
    lookalikes,
    sharing,
    sketches,
    skew,
    transitions,
)
from hintlens.operators.answers import cluster_answers
from hintlens.plans import answers, attempts, durations, effects
from hintlens.sources.tables import read_table
from hintlens.streaming.runner import pre_deduplicate
from tests.brute_force import answers as brute_force
from tests.compare import assert_same_rows, settings, collect_sorted_tuples

# Disable auto-broadcast and coalescing so small inputs are planned and partitioned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    row_counts = [row[1] for row in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


def make_single_episode_log(spark, num_wrong_tries: int) -> DataFrame:
    log = spark.range(num_wrong_tries).selectExpr(
        *("1L AS student_id", "'guest' AS username", "5 AS week_no", "1 AS problem_no"),
        *("1 AS part_no", "id AS seq", "TIMESTAMP_NTZ '2024-03-04 10:00:00' AS ts"),
        *("'7' AS attempt", "'0' AS score", "'42' AS answer"),
    )
    return log.checkpoint()


@pytest.mark.parametrize(
    ("study", "week", "scans"),
    [(attempts.hint_effect_by_attempts, 5, 2), (durations.hint_effect_by_time, 6, 1)],
)
def test_studies_push_down_filters_and_avoid_slow_operators(
    spark, small_data, study, week, scans
):
    plan = get_query_plan(study(spark, small_data))
    assert (
        plan.count("ReadSchema")
        == plan.count(f"GreaterThanOrEqual(week_no,{week})")
        == scans
    )
    for forbidden in (
        "attempt:string",
        "Python",
        "Cartesian",
        "NestedLoop",
        "SortAggregate",
    ):
        assert forbidden not in plan


def test_attempts_study_shuffles_events_once(spark, small_data):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(attempts.attempts_per_episode(spark, small_data))
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(exchanges) == 5 and plan.count("partial_collect_set") == 1
    assert not any("seq#" in exchange for exchange in exchanges)


def test_rank_limits_are_applied_before_shuffle(spark, small_data):
    log, submissions = (
        read_table(spark, small_data, t) for t in ("attempt_log", "submissions")
    )
    for result in (
        durations.preview_outcomes(spark, small_data),
        answers.common_wrong_answers(spark, small_data),
        hints.struggle_alerts(log),
        sharing.build_sharing_edges(submissions),
    ):
        assert re.search(r"row_number\(\), [0-9]+, Partial", get_query_plan(result))


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cut", ["counted off", "given", "outlined"])
def test_skew_safe_window_matches_native_window(spark, crowded, descending, cut):
    block_cols = ["tens"] if cut == "given" else []
    df = spark.range(-300, 300).selectExpr(
        *(
            "id",
            "floor(id / 10) AS tens",
            "IF(id % 3 = 0, 0, pmod(hash(id), 40)) AS key",
        ),
        "pmod(hash(id, 1), 15) = 0 AS rare",
    )
    result = skew.SkewSafeWindow(["key"], ["id"], block_cols, descending).scan(
        df,
        outline=df.filter("id % 2 = 0") if cut == "outlined" else None,
        before=skew.count_before("rare"),
        size=skew.count_in_group(),
        previous=skew.last_before("id", "rare"),
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(desc("id") if descending else "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = {
        "before": count_if("rare").over(preceding_window),
        "size": count("*").over(key_window),
        "previous": last(expr("IF(rare, id, NULL)"), ignorenulls=True).over(
            preceding_window
        ),
    }
    assert_same_rows(result, df.withColumns(expected_cols))


@pytest.mark.parametrize(
    ("operator", "table"),
    [(events.student_timeline, "attempt_log"), (cluster_answers, "submissions")],
)
def test_wide_rows_are_shuffled_twice_and_never_checkpointed(
    spark, small_data, operator, table
):
    with settings(spark, LARGE_DATA_CONF):
        result = operator(read_table(spark, small_data, table))
        plan = get_query_plan(result)
        result.collect()
    planned_exchanges = re.findall(r"\) Exchange\nInput .*attempt#", plan)
    reused_exchanges = re.findall(
        r"\) ReusedExchange .*\nOutput .*attempt#", get_query_plan(result)
    )
    assert len(planned_exchanges) - len(reused_exchanges) == 2
    assert not re.search(r"Scan ExistingRDD.*\nOutput .*\bts#", plan)


def test_iterative_algorithms_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(transitions, "DENSE_SIGNATURES", 0)
    monkeypatch.setattr(transitions, "MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        transitions._solve_absorption_equations(
            np.array([0, 1]), np.array([1, 0]), np.full(2, 0.9), np.ones((2, 2))
        )
    monkeypatch.setattr(lookalikes, "MAX_DOUBLINGS", 1)
    monkeypatch.setattr(lookalikes, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="did not settle"):
        lookalikes.nearest_texts(
            make_single_episode_log(spark, 1).withColumnRenamed(
                "attempt", "attempt_text"
            )
        )


def test_skew_safe_window_reuses_shuffle_exchange(spark, small_data, crowded):
    with settings(spark, LARGE_DATA_CONF):
        result = effects.hint_timing_effect(spark, small_data)
        result.collect()
        assert "ReusedExchange" in get_query_plan(result)


@pytest.mark.parametrize(
    "operator", [events.rebase_timestamps, events.student_timeline]
)
def test_skewed_episode_with_identical_timestamps_is_spread_across_tasks(
    spark, crowded, operator
):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(operator(make_single_episode_log(spark, 20_000))) < 0.2
        )


@pytest.mark.parametrize("gap", [1, 1_000_003])
def test_skewed_episode_block_count_is_bounded_regardless_of_seq_gaps(
    spark, monkeypatch, gap
):
    block_counts = []
    original_scan = skew.SkewSafeWindow.scan

    def scan_spy(window, df, **kwargs):
        if window.blocks:
            block_counts.append(df.select(*window.blocks).distinct().count())
        return original_scan(window, df, **kwargs)

    monkeypatch.setattr(skew.SkewSafeWindow, "scan", scan_spy)
    log = make_single_episode_log(spark, 20_000).withColumn("seq", col("seq") * gap)
    assert hints.mistakes_with_next_try(log).count() == 19_999
    assert len(block_counts) == 1 and 50 < block_counts[0] < 200


def test_lookup_too_large_to_broadcast_is_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(skew, "BLOCK_BITS", 5)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    lookup = spark.range(500).toDF("key")
    lookup = lookup.withColumn("double", col("key") * 2)
    with settings(spark, LARGE_DATA_CONF):
        assert largest_task_share(skew.lookup_join(df, lookup, ["key"], "left")) < 0.2
        for how in ("inner", "left", "left_semi", "left_anti"):
            joined = skew.lookup_join(df, lookup, ["key"], how)
            assert collect_sorted_tuples(joined) == collect_sorted_tuples(
                df.join(lookup, "key", how)
            )


def test_lookup_with_many_narrow_rows_is_not_broadcast(spark):
    joined = skew.lookup_join(spark.range(-5, 5), spark.range(600_000), ["id"])
    assert "_salt" in get_query_plan(joined) and joined.count() == 5


def test_lookup_join_salts_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "BLOCK_BITS", 5)
    duplicates = spark.range(0, 30_000, 1, 100).selectExpr("7L AS id").checkpoint()
    with settings(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(skew.lookup_join(duplicates, spark.range(10), ["id"]))
            < 0.3
        )


def test_pre_deduplicate_removes_duplicates_within_partitions(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "'x' AS text"
    )
    deduped = pre_deduplicate(df, ["key"])
    assert deduped.count() == 6003 and collect_sorted_tuples(
        deduped.distinct()
    ) == collect_sorted_tuples(df.distinct())


def test_heavy_hitters_are_retained_when_sketch_overflows(spark):
    attempt = expr(
        "IF(seq % 100 = 0, 'heavy', IF(seq % 250 = 1, 'light', string(seq)))"
    )
    log = make_single_episode_log(spark, 200_000).withColumn("attempt", attempt)
    (row,) = sketches.approx_frequent_wrong_answers(log).collect()
    assert (row.attempt, row.wrong_tries) == ("heavy", 200_000)
    assert row.estimated_tries == pytest.approx(2000, abs=200)


def test_connected_components_handles_long_chains_and_hubs_across_arrow_batches(spark):
    nodes = [f"n{n:04}" for n in range(400)]
    random.Random(2).shuffle(nodes)
    chain, (hub, *spokes) = nodes[:300], nodes[300:]
    edge_rows = [
        sorted(edge) for edge in [*zip(chain, chain[1:]), *((hub, n) for n in spokes)]
    ]
    edges = spark.createDataFrame(sorted(edge_rows), "low string, high string")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        component_ids = dict(collect_sorted_tuples(sharing.connected_components(edges)))
    assert component_ids == {
        node: min(group) for group in (chain, [hub, *spokes]) for node in group
    }


def test_sparse_markov_chain_solver_matches_brute_force(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(transitions, "DENSE_SIGNATURES", 0)
    result = transitions.expected_tries_to_correct(
        read_table(spark, awkward_data, "submissions")
    )
    assert_same_rows(result, brute_force.expected_tries_to_correct(awkward_data))


def test_nearest_neighbour_search_adds_orderings_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "FIRST_ORDERINGS", 2)
    prefix_expr = "substr(string(abs(xxhash64(id DIV 2))), 2, 12)"
    near_duplicates = spark.range(6000).selectExpr(
        *("1 AS week_no", "1 AS problem_no", "1 AS part_no"),
        f"{prefix_expr} || IF(id % 2 = 0, '+1', '*2') AS attempt_text",
    )
    matches = lookalikes.nearest_texts(near_duplicates).filter(
        "left(neighbour, 12) = left(attempt_text, 12)"
    )
    assert matches.count() >= 0.97 * 6000
