"""Test that streaming output is unaffected by batching, arrival order, duplicates and restarts."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from hintlens.operators.answers import cluster_sizes
from hintlens.plans import streams_sql
from hintlens.schema import EVENT_KEY
from hintlens.sources.stored import PartitionedTable
from hintlens.sources.tables import stream_table
from hintlens.streaming.counts import ClusterSizes, ProblemActivity
from hintlens.streaming.ingest import LogIngest
from hintlens.streaming.runner import LeveledHistory, distinct_events
from hintlens.streaming.students import HintFollowups, StruggleAlerts, WorkSessions
from hintlens.streaming.studies import AttemptsStudy, TimeStudy
from tests import samples
from tests.brute_force.answers import stream_cluster_sizes
from tests.compare import (
    assert_same_rows,
    run_sql,
    settings,
    table_rows,
    collect_sorted_tuples,
)

STATEMENTS = {
    LogIngest: streams_sql.STREAM_LOG_INGEST,
    AttemptsStudy: streams_sql.STREAM_ATTEMPTS_STUDY,
    TimeStudy: streams_sql.STREAM_TIME_STUDY,
    ProblemActivity: streams_sql.STREAM_PROBLEM_ACTIVITY,
    WorkSessions: streams_sql.STREAM_WORK_SESSIONS,
    StruggleAlerts: streams_sql.STREAM_STRUGGLE_ALERTS,
    HintFollowups: streams_sql.STREAM_HINT_FOLLOWUPS,
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes rows to a new source file and runs a job on all pending input."""
    input_dir = tmp_path / "inbox"

    def write_and_process(job, rows):
        samples.write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.source, rows
        )
        return job.catch_up(str(input_dir))

    return write_and_process


@pytest.mark.parametrize("kind", [*STATEMENTS, ClusterSizes])
def test_job_handles_out_of_order_batches_and_recovers_from_crash(
    spark, awkward_data, tmp_path, monkeypatch, deliver, kind
):
    def write_then_crash(table, df):
        original_write(table, df)
        if not table.folder.uri.endswith("/history"):
            raise RuntimeError("crash before the batch is committed")

    rows = table_rows(awkward_data, kind.source)
    original_write = PartitionedTable._write
    job = kind(spark, str(tmp_path / "job"))
    assert not deliver(job, rows[0::3]).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patch.setattr(PartitionedTable, "_write", write_then_crash)
        deliver(job, rows[1::3])
    result = deliver(kind(spark, str(tmp_path / "job")), rows[2::3] + rows[:50])
    if kind is ClusterSizes:
        assert_same_rows(result, stream_cluster_sizes(awkward_data))
    else:
        assert_same_rows(result, run_sql(awkward_data, STATEMENTS[kind]))


def test_small_incremental_batch_reads_and_rewrites_few_files(
    spark, tmp_path, monkeypatch
):
    def affected_spy(history, batch_id, unit):
        df = original_affected(history, batch_id, unit)
        files_read.append(set(collect_sorted_tuples(df.select(input_file_name()))))
        return df

    def write_batch(batch_id: int, student_ids: range):
        rows = [
            row
            for n in student_ids
            for row in samples.episode(n, "W0 C9", (1, 1, batch_id))
        ]
        samples.write_table(
            tmp_path / "inbox" / f"{batch_id}.parquet", job.source, rows
        )

    def run_and_list_files() -> set:
        job.start(
            stream_table(spark, str(tmp_path / "inbox"), job.source, 1)
        ).awaitTermination()
        return set(tmp_path.glob("job/**/*.parquet"))

    job = TimeStudy(spark, str(tmp_path / "job"), buckets=6)
    files_read = []
    original_affected = LeveledHistory.affected
    for batch_id in range(10):
        write_batch(batch_id, range(30))
    files_before = run_and_list_files()
    write_batch(10, range(1))
    monkeypatch.setattr(LeveledHistory, "affected", affected_spy)
    files_after = run_and_list_files()
    assert len(files_before) <= 6 * 5 and list(map(len, files_read)) == [3]
    assert len(files_after - files_before) == 2 and len(files_before - files_after) <= 2
    assert job.read().count() == 30


def test_bucket_count_is_persisted_with_tables(spark, tmp_path):
    WorkSessions(spark, str(tmp_path), buckets=5)
    assert WorkSessions(spark, str(tmp_path)).buckets == 5
    with pytest.raises(ValueError, match="5 buckets"):
        WorkSessions(spark, str(tmp_path), buckets=6)


@pytest.mark.parametrize(
    ("operator", "table", "key"),
    [
        (distinct_events, "attempt_log", EVENT_KEY),
        (cluster_sizes, "submissions", ["submission_id"]),
    ],
)
def test_deduplication_state_holds_only_key_columns(
    spark, awkward_data, operator, table, key
):
    stream = operator(stream_table(spark, awkward_data, table))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert set(re.findall(r"(\w+)#", re.search("Deduplicate .*", plan)[0])) == set(key)


def test_late_hint_moves_episode_to_hinted_cohort(spark, tmp_path, deliver):
    job = AttemptsStudy(spark, str(tmp_path))
    wrong, hint, correct = samples.episode(1, "W0 H5 C9")
    assert collect_sorted_tuples(deliver(job, [wrong, correct])) == [
        (5, False, 1, 2, 2.0)
    ]
    assert collect_sorted_tuples(deliver(job, [hint])) == [(5, True, 1, 1, 1.0)]


def test_late_hint_retracts_the_only_alert(spark, tmp_path, deliver):
    job = StruggleAlerts(spark, str(tmp_path))
    hint, *tries = samples.episode(1, "H0 W1 W2 W3")
    assert collect_sorted_tuples(deliver(job, tries), "alert_seq") == [(3,)]
    assert deliver(job, [hint]).isEmpty()


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = WorkSessions(spark, str(tmp_path))
    first, late, last = samples.episode(1, "W0 W1 C3600")
    assert collect_sorted_tuples(deliver(job, [first, last]), "events") == [(1,), (1,)]
    assert collect_sorted_tuples(deliver(job, [late]), "events") == [(3,)]


def test_running_ingest_quarantines_malformed_entries_once(spark, tmp_path):
    entries = [
        ["2024-03-04 10:00:00", "1", "1", "1"],
        ["yesterday", "1", "1", "1"],
        None,
    ]
    nested_row = (1, "5", "1", "1", [("1", "u1", entries)])
    samples.write_table(
        tmp_path / "inbox" / "first.parquet", "nested_log", [nested_row]
    )
    job = LogIngest(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path / "inbox"), job.source), interval="1 second"
    )
    try:
        query.processAllAvailable()
        samples.write_table(tmp_path / "again.parquet", "nested_log", [nested_row])
        (tmp_path / "again.parquet").rename(tmp_path / "inbox" / "again.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.read(), "seq") == [(0,)]
    assert collect_sorted_tuples(job.quarantined(), "seq", "fault") == [
        (1, "time"),
        (2, "shape"),
    ]
