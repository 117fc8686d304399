"""Test that event selection shuffles scale with log size regardless of session partition count."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hintlens.operators import durations, events, milestones, skew
from hintlens.sources import exports
from tests.compare import settings, collect_sorted_tuples
from tests.test_scaling import (
    LARGE_DATA_CONF,
    largest_task_share,
    make_single_episode_log,
    get_query_plan,
)

NUM_STUDENTS = 4096

# Below the 1/8 share per task that the session's eight shuffle partitions would give.
MAX_TASK_SHARE = 1 / 16

# Above 200 shuffle partitions (the bypass merge threshold), a map task buffers its rows in memory.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "240",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

EPISODE_SELECTION_QUERIES = [
    milestones.latest_milestones,
    milestones.first_milestones,
    milestones.deciding_events,
    events.first_event_per_student,
]


@pytest.fixture
def log(spark):
    """Yield a log filtered from a 512 MB table. Odd student IDs get a hint; all finish correctly."""
    ids = spark.range(NUM_STUDENTS << 14).filter("id % 16384 < 4")
    with settings(spark, LARGE_DATA_CONF):
        yield ids.selectExpr(
            *("id DIV 16384 AS student_id", "'name' AS username", "6 AS week_no"),
            *("1 AS problem_no", "1 AS part_no", "id % 16384 AS seq"),
            "make_timestamp_ntz(2024, 3, 4, 10, int(seq), 0) AS ts",
            "string(seq) AS attempt",
            "CASE WHEN seq = 3 THEN '1' WHEN seq = 2 AND student_id % 2 = 1 THEN 'Add them'"
            " ELSE '0' END AS score",
            "IF(score = 'Add them', 'Hint', '3') AS answer",
        )


def assert_tasks_balanced(df: DataFrame) -> None:
    partition_counts = re.findall(
        r"hashpartitioning\(.*, ([0-9]+)\)", get_query_plan(df)
    )
    assert min(map(int, partition_counts)) >= 32
    assert largest_task_share(df) < MAX_TASK_SHARE


@pytest.mark.parametrize("pick", EPISODE_SELECTION_QUERIES)
def test_all_selection_shuffles_scale_with_log_size(log, pick):
    assert_tasks_balanced(pick(log))


@pytest.mark.parametrize("pick", EPISODE_SELECTION_QUERIES)
def test_selection_is_invariant_to_partitioning_and_duplicates(log, pick):
    out_of_order_ts = (
        "make_timestamp_ntz(2024, 3, 4, 10, pmod(hash(student_id, seq), 2), 0) AS ts"
    )
    df = log.filter("student_id < 50").drop("ts").selectExpr("*", out_of_order_ts)
    assert collect_sorted_tuples(
        pick(df.union(df).repartition(7))
    ) == collect_sorted_tuples(pick(df.repartition(1)))


def with_long_correct_attempts(log: DataFrame) -> DataFrame:
    """Inflate correct attempts to 16 MB of text in total, none of which appears in the outcomes."""
    return log.withColumn("attempt", expr("IF(seq = 3, repeat('0', 4096), attempt)"))


def count_large_shuffles(df: DataFrame) -> int:
    df.collect()
    sizes_mib = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([0-9.]+) MiB", get_query_plan(df)
    )
    return sum(float(size) > 8 for size in sizes_mib)


def test_pair_milestones_balances_tasks_and_prunes_unused_text(log):
    pairs = milestones.pair_milestones(with_long_correct_attempts(log))
    assert_tasks_balanced(pairs)
    assert count_large_shuffles(pairs) == 1
    output_cols = ("hinted", "hint_content", "wrong_attempt", "answer", "duration_s")
    assert collect_sorted_tuples(pairs.groupBy(*output_cols).count()) == [
        (False, None, "0", "3", 180, NUM_STUDENTS // 2),
        (True, "Add them", "2", "3", 60, NUM_STUDENTS // 2),
    ]


def test_hinted_outcomes_balances_tasks(log):
    hinted = durations.hinted_outcomes(durations.student_outcomes(log))
    assert_tasks_balanced(hinted)
    counts = hinted.groupBy("hint_content", "wrong_attempt", "answer", "length").count()
    assert collect_sorted_tuples(counts) == [
        ("Add them", "2", "3", "0:01:00", NUM_STUDENTS // 2)
    ]


def test_unhinted_outcomes_balances_tasks_and_prunes_unused_text(log):
    outcomes = durations.student_outcomes(with_long_correct_attempts(log))
    unhinted = durations.unhinted_outcomes(outcomes)
    assert_tasks_balanced(unhinted)
    assert count_large_shuffles(unhinted) == 1
    counts = unhinted.groupBy("wrong_attempt", "answer", "length").count()
    assert collect_sorted_tuples(counts) == [("2", "3", "0:01:00", NUM_STUDENTS // 2)]


def test_export_writes_balanced_part_files(spark, log, tmp_path):
    exports.write_outcomes_json(durations.student_outcomes(log), str(tmp_path))
    for cohort in (exports.HINTED_FOLDER, exports.UNHINTED_FOLDER):
        rows_per_file = [
            part.read_text().count("\n") for part in (tmp_path / cohort).glob("part-*")
        ]
        assert max(rows_per_file) < MAX_TASK_SHARE * sum(rows_per_file)
    counts = (
        exports.read_outcomes_json(spark, str(tmp_path))
        .groupBy("hinted", "duration_s")
        .count()
    )
    assert collect_sorted_tuples(counts) == [
        (False, 60, NUM_STUDENTS // 2),
        (True, 60, NUM_STUDENTS // 2),
    ]


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    return list(
        map(int, re.findall(r"hashpartitioning\(.*, ([0-9]+)\)", get_query_plan(df)))
    )


@pytest.mark.parametrize(
    ("partition_bytes", "partitions"),
    [(16 << 20, [200, 240, 240]), (2 << 20, [200, 257, 257, 257])],
    ids=["small_log", "large_log"],
)
def test_export_caps_first_shuffle_at_bypass_merge_threshold(
    spark, log, tmp_path, monkeypatch, partition_bytes, partitions
):
    monkeypatch.setattr(skew, "PARTITION_BYTES", partition_bytes)
    with settings(spark, MANY_PARTITIONS_CONF):
        outcomes = durations.student_outcomes(log)
        assert get_shuffle_partition_counts(outcomes) == partitions
        exports.write_outcomes_json(outcomes, str(tmp_path))
    counts = (
        exports.read_outcomes_json(spark, str(tmp_path))
        .groupBy("hinted", "duration_s")
        .count()
    )
    assert collect_sorted_tuples(counts) == [
        (False, 60, NUM_STUDENTS // 2),
        (True, 60, NUM_STUDENTS // 2),
    ]


def test_unknown_log_size_caps_first_shuffle_then_uses_session_partitions(spark):
    episode = make_single_episode_log(spark, 10)
    with settings(spark, MANY_PARTITIONS_CONF):
        latest = milestones.latest_milestones(
            spark.createDataFrame(episode.rdd, episode.schema)
        )
        assert get_shuffle_partition_counts(latest) == [200, 240, 240]
        assert collect_sorted_tuples(latest, "wrong_seq") == [(9,)]


def test_duplicate_rows_stay_distributed_after_two_stage_repartition(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "PARTITION_BYTES", 1 << 10)
    log = (
        spark.range(0, 40_000, 1, 20)
        .crossJoin(broadcast(make_single_episode_log(spark, 1)))
        .drop("id")
    )
    with settings(spark, LARGE_DATA_CONF):
        repartitioned = events.repartition_episodes(log)
        initial_partitions, final_partitions = get_shuffle_partition_counts(
            repartitioned
        )
        assert initial_partitions == 200 < final_partitions
        assert largest_task_share(repartitioned) < 0.2
