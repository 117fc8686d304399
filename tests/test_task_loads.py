"""Tests for per-task input size and shuffle volume."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from hintlens.jobs import updates
from hintlens.operators import answers, hints, milestones, mistakes, quality, skew
from hintlens.operators.events import repartition_episodes, submission_events
from hintlens.plans.catalog import discover_queries
from hintlens.sources import cluster_files, exports, nested, uploads
from hintlens.sources.tables import read_table
from hintlens.streaming.studies import TimeStudy
from tests import samples
from tests.compare import settings, collect_sorted_tuples
from tests.test_scaling import (
    LARGE_DATA_CONF,
    largest_task_share,
    make_single_episode_log,
    get_query_plan,
)

NUM_LOG_FILES = 96

# Queries that sort or hash all of their input rows.
PARTIAL_AGGREGATION_QUERIES = [
    "filter_duration",
    "first_milestones",
    "latest_milestones",
    "pair_milestones",
    "first_event_per_student",
    "submission_events",
    "union_logs",
    "hinted_outcomes",
    "unhinted_outcomes",
    "write_outcomes_json",
    "stream_time_study",
]

# The subset of those queries whose result plan includes the log scan.
LAZY_QUERIES = [
    "first_milestones",
    "latest_milestones",
    "first_event_per_student",
    "submission_events",
    "pair_milestones",
    "hinted_outcomes",
    "unhinted_outcomes",
    "union_logs",
]


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def count_shuffled_rows(df: DataFrame) -> float:
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", get_query_plan(df)
    )
    assert row_counts
    return sum(map(float, row_counts))


def test_large_semi_join_shuffles_few_unmatched_rows(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 256)
    input_df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 50)
    joined_df = skew.lookup_join(input_df, keys_df, ["id"], "left_semi")
    assert count_shuffled_rows(joined_df) < 5000 and collect_sorted_tuples(
        joined_df
    ) == collect_sorted_tuples(keys_df)
    int_keys_df = keys_df.selectExpr("int(id) AS id")
    assert collect_sorted_tuples(
        skew.lookup_join(input_df, int_keys_df, ["id"], "left_semi")
    ) == collect_sorted_tuples(keys_df)


def test_refresh_applies_updates_only_to_affected_episodes(
    spark, tmp_path, monkeypatch
):
    def spy_apply_updates(log_df, updates_df):
        row_counts.append(log_df.count())
        return apply_updates(log_df, updates_df)

    row_counts = []
    apply_updates = updates.apply_updates
    monkeypatch.setattr(updates, "apply_updates", spy_apply_updates)
    log_rows = [
        row for student in range(1, 21) for row in samples.episode(student, "W0 W5 C10")
    ]
    samples.write_table(tmp_path / "attempt_log.parquet", "attempt_log", log_rows)
    samples.write_table(
        tmp_path / "log_updates.parquet", "log_updates", [(1, True, *log_rows[1])]
    )
    (changed_episode,) = discover_queries()["refresh_episode_attempts"](
        spark, str(tmp_path)
    ).collect()
    assert row_counts == [3] and (
        changed_episode.old_attempts,
        changed_episode.new_attempts,
    ) == (3, 2)


@pytest.fixture(scope="module")
def many_files(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("many_files")
    for student in range(NUM_LOG_FILES):
        event_spec = "W0 H5 C10" if student % 2 else "W0 C10"
        rows = [
            row
            for n in range(1, 4)
            for row in samples.episode(student, event_spec, (6, n, 1))
        ]
        samples.write_table(
            data_dir / f"attempt_log.parquet/{student}.parquet", "attempt_log", rows
        )
    for table_name in ("nested_log", "log_files"):
        samples.write_table(data_dir / f"{table_name}.parquet", table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("query", PARTIAL_AGGREGATION_QUERIES)
def test_scan_task_count_scales_with_file_count(spark, many_files, query):
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    session = spark.newSession()
    # Parallel file listing runs one task per file and would be mistaken for the scan.
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", 2 * NUM_LOG_FILES
    )
    discover_queries()[query](session, many_files).collect()
    jvm_context.listenerBus().waitUntilEmpty()
    stages = map(
        tracker.getStageInfo,
        range(first_stage_id, jvm_context.dagScheduler().nextStageId()),
    )
    assert max(stage.numTasks for stage in stages if stage) >= NUM_LOG_FILES / 4


def test_read_table_preserves_custom_max_partition_bytes(spark, many_files):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    read_table(session, many_files, "attempt_log")
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def find_pre_shuffle_blocking_operators(df: DataFrame) -> list[str]:
    """Return the sort and aggregate operators between each file scan and its first shuffle."""
    plan_tree = get_query_plan(df).partition("\n\n")[0]
    *segments_above_scans, _ = plan_tree.split("Scan parquet")
    assert segments_above_scans
    scan_stages = " ".join(
        segment.rpartition("Exchange")[2] for segment in segments_above_scans
    )
    return re.findall(r"\w*Aggregate|Sort", scan_stages)


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_query_has_no_blocking_operators_before_shuffle(spark, awkward_data, query):
    assert (
        find_pre_shuffle_blocking_operators(
            discover_queries()[query](spark, awkward_data)
        )
        == []
    )


def test_large_single_partition_episode_is_distributed_across_tasks(
    spark, as_if_large, crowded
):
    log_df = make_single_episode_log(spark, 20_000).coalesce(1)
    assert largest_task_share(repartition_episodes(log_df)) < 0.2
    assert collect_sorted_tuples(milestones.first_milestones(log_df), "wrong_seq") == [
        (0,)
    ]


def test_duplicate_rows_are_distributed_across_tasks(spark):
    log_df = (
        spark.range(0, 40_000, 1, 20)
        .crossJoin(broadcast(make_single_episode_log(spark, 1)))
        .drop("id")
    )
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"},
    ):
        assert largest_task_share(repartition_episodes(log_df)) < 0.2
        assert collect_sorted_tuples(
            milestones.first_milestones(log_df), "wrong_seq"
        ) == [(0,)]


def test_latest_milestones_breaks_timestamp_ties_across_partitions(
    spark, as_if_large, crowded
):
    latest_df = milestones.latest_milestones(
        make_single_episode_log(spark, 2000).coalesce(1)
    )
    assert collect_sorted_tuples(latest_df, "wrong_seq") == [(1999,)]


def test_submissions_are_partially_deduplicated_before_single_shuffle(
    spark, as_if_large
):
    duplicates_df = (
        spark.range(10_000)
        .crossJoin(make_short_episodes(spark, 3).coalesce(1))
        .drop("id")
    )
    submissions_df = submission_events(
        make_short_episodes(spark, 3000).union(duplicates_df).checkpoint()
    )
    assert count_shuffled_rows(submissions_df) < 4000 and submissions_df.count() == 3000


def test_deduplication_keeps_distinct_submissions_with_same_key(spark):
    (row,) = samples.episode(1, "W0")
    log_df = samples.table(
        spark, "attempt_log", [row, (*row[:-1], "other"), row]
    ).coalesce(1)
    assert submission_events(log_df).count() == 2


def test_export_has_no_blocking_operators_before_shuffle(
    spark, awkward_data, monkeypatch
):
    def spy_materialize(outcomes_df):
        blocking_operators.append(find_pre_shuffle_blocking_operators(outcomes_df))
        return materialize(outcomes_df)

    blocking_operators = []
    materialize = exports.materialize
    monkeypatch.setattr(exports, "materialize", spy_materialize)
    discover_queries()["write_outcomes_json"](spark, awkward_data)
    assert blocking_operators == [[]]


def test_blocks_are_deduplicated_before_single_shuffle(spark, as_if_large):
    students = [("1", "name", [["2024-03-04 10:00:00", "7", "0", "42"], None])]
    blocks = [(block % 2, "5", "1", "1", students) for block in range(2000)]
    entries_df = nested.flatten_attempt_log(
        samples.table(spark, "nested_log", blocks).coalesce(1)
    )
    assert count_shuffled_rows(entries_df) == 2
    assert collect_sorted_tuples(entries_df, "block_id", "seq") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_streaming_time_study_avoids_pre_shuffle_blocking_and_drops_attempt_text(
    spark, awkward_data, tmp_path
):
    job = TimeStudy(spark, str(tmp_path))
    log_df = read_table(spark, awkward_data, "attempt_log")
    history_df = job.remember(log_df)
    assert (
        find_pre_shuffle_blocking_operators(history_df)
        == find_pre_shuffle_blocking_operators(job.compute(log_df))
        == []
    )
    assert (
        history_df.columns == log_df.columns
        and history_df.filter("attempt IS NOT NULL").isEmpty()
    )
    stored_columns = job.read().columns
    assert collect_sorted_tuples(
        job.compute(history_df), *stored_columns
    ) == collect_sorted_tuples(job.compute(log_df), *stored_columns)


def make_short_episodes(spark, num_events: int) -> DataFrame:
    """Build a log with two wrong attempts and one correct per student, duplicating every tenth row."""
    ids_df = spark.range(num_events).union(spark.range(0, num_events, 10))
    log_df = ids_df.selectExpr(
        *(
            "id DIV 3 AS student_id",
            "'name' AS username",
            "5 AS week_no",
            "1 AS problem_no",
        ),
        *("1 AS part_no", "id % 3 AS seq", "TIMESTAMP_NTZ '2024-03-04 10:00:00' AS ts"),
        *(
            "IF(seq = 2, '42', '7') AS attempt",
            "IF(seq = 2, '1', '0') AS score",
            "'42' AS answer",
        ),
    )
    return log_df.checkpoint()


def test_mistakes_with_next_try_shuffles_once(spark, as_if_large):
    mistakes_df = hints.mistakes_with_next_try(make_short_episodes(spark, 30_000))
    assert count_shuffled_rows(mistakes_df) < 40_000
    assert dict(mistakes_df.groupBy("fixed").count().collect()) == {
        False: 10_000,
        True: 10_000,
    }


def test_rows_are_partially_deduplicated_before_window(spark, as_if_large):
    log_df = (
        spark.range(10_000)
        .crossJoin(make_short_episodes(spark, 3).coalesce(1))
        .drop("id")
    )
    mistakes_df = hints.mistakes_with_next_try(log_df.checkpoint())
    assert count_shuffled_rows(mistakes_df) < 3000 and mistakes_df.count() == 2


def test_hot_key_detection_uses_outline_without_evaluating_input(spark, crowded):
    outline_df = spark.range(100)
    lookup = skew.LookupTable(spark.range(10), ["id"])
    lookup.join_to(outline_df.filter("assert_true(id < 0) IS NULL"), outline=outline_df)
    assert collect_sorted_tuples(
        lookup.join_to(spark.range(8, 20), outline=outline_df)
    ) == [(8,), (9,)]


def test_struggle_evidence_keeps_only_data_needed_for_alerts(spark):
    log_df = samples.table(
        spark, "attempt_log", samples.episode(1, "W0 W1 W2 W3 H4 H5 C6 C7") * 2
    )
    evidence_df = hints.struggle_evidence(log_df)
    retained_events = sorted(
        (row.kind, row.attempt is not None) for row in evidence_df.collect()
    )
    assert retained_events == [
        ("correct", False),
        ("hint", False),
        *[("wrong", True)] * 3,
    ]
    (alert,) = hints.struggle_alerts(evidence_df.select(*log_df.columns)).collect()
    assert (alert.alert_ts, alert.hinted_later, alert.solved_later) == (
        samples.timestamp_at(2),
        True,
        True,
    )


def test_expected_and_attempt_are_parsed_in_one_arrow_eval_node(spark):
    answers_df = spark.range(0, 80, 1, 1).selectExpr(
        "id",
        "IF(id = 0, NULL, '40') AS expected",
        "rpad(id || '+0', 1000, ' ') AS attempt",
    )
    signatures_df = answers.with_signatures(answers_df)
    assert get_query_plan(signatures_df).count(") ArrowEvalPython") == 1
    expected = dict.fromkeys(range(80), "No_Match") | {0: "Invalid", 40: "['R']"}
    assert {row.id: row.signature for row in signatures_df.collect()} == expected


def test_regrading_shuffles_only_the_disagreements(spark, as_if_large):
    log_df = make_short_episodes(spark, 3000).withColumn(
        "score", expr("IF(student_id = 0, '1', score)")
    )
    disagreements_df = mistakes.regrade_disagreements(log_df)
    assert count_shuffled_rows(disagreements_df) <= 3
    assert collect_sorted_tuples(disagreements_df.select("seq", "verdict")) == [
        (0, "over_marked"),
        (1, "over_marked"),
    ]


def test_quality_report_shuffles_events_once(spark, as_if_large):
    report_df = quality.log_quality_report(make_short_episodes(spark, 30_000))
    assert count_shuffled_rows(report_df) < 40_000
    (week_stats,) = report_df.collect()
    assert (week_stats.repeated_rows, week_stats.events, week_stats.double_clicks) == (
        3000,
        30_000,
        10_000,
    )


def test_cluster_payload_is_built_from_chunked_arrow_columns():
    early_ts = "2024-03-04 10:00:00"
    late_ts = "2024-03-05 10:00:00"
    left_match = ("R.0", 1.0, "1", "1")
    right_match = ("R.1", 2.0, "2", "2")
    fields = ["path", "value", "expected_text", "attempt_text"]
    match_type = pa.struct(
        [(name, pa.float64() if name == "value" else pa.string()) for name in fields]
    )
    members = pa.table(
        {
            "submission_id": [1, 2, 3],
            "part_no": [1, 2, 1],
            "signature": ["['R.0']", "Digits", "['R.0']"],
            "expected": ["1+2"] * 3,
            "attempt": ["1*2", "5", "1+7"],
            "matches": pa.array(
                [[left_match, right_match], None, [left_match]], pa.list_(match_type)
            ),
            "username": [None, "b", "c"],
            "ts": [None, early_ts, late_ts],
        }
    )
    record_with_ts = ("1+2", "1+7", [left_match], "c", [], late_ts)
    record_without_ts = ("1+2", "1*2", [left_match, right_match], None, [], None)
    payload = cluster_files._build_file_payload(
        pa.concat_tables([members[:1], members[1:]])
    )
    assert payload == {
        "1": {"['R.0']": [record_with_ts, record_without_ts]},
        "2": {"Digits": [("1+2", "5")]},
    }


def test_only_safe_cluster_files_bypass_restricted_unpickler(monkeypatch):
    matched_record = (
        "1+2",
        "é\n\\",
        [("R.0", -1e-07, "1", "")] * 2,
        None,
        [],
        "2024-03-04 10:00:00",
    )
    payload = {
        "1": defaultdict(
            list, {"['R.0']": [matched_record] * 2, "Digits": [("1+2", "5")]}
        )
    }
    content = cluster_files._serialize_pickle(payload)
    # These corrupt and malicious pickles are synthetic test data.
    for invalid_content in (
        content[:-1],
        content.replace(b"__builtin__\nlist", b"os\ngetcwd"),
        content[:-1] + b"cos\ngetcwd\n(tR.",
        content.replace(b"Digits", b"\\u12"),
    ):
        with pytest.raises(uploads.UnreadableFileError):
            cluster_files._load_pickle(invalid_content)
    assert uploads.load_plain(content) == payload
    monkeypatch.setattr(cluster_files, "load_plain", None)
    assert cluster_files._load_pickle(content) == payload
