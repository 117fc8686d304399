"""Test crash recovery, idempotency and out-of-order input for jobs that persist results."""

import json
import os
import pickle
import pickletools
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from hintlens.jobs import clusters, ingest, studies
from hintlens.jobs.updates import StoredAttempts, StoredLog
from hintlens.operators.answers import compute_submission_signatures
from hintlens.operators.attempts import attempts_per_episode
from hintlens.operators.updates import apply_updates
from hintlens.plans import durations, files, logs, logs_sql
from hintlens.scope import Scope
from hintlens.sources import cluster_files
from hintlens.sources.stored import PartitionedTable, IncompleteWriteError
from hintlens.sources.tables import read_table
from tests import samples
from tests.brute_force import files as brute_force
from tests.compare import assert_same_rows, run_sql, table_rows, collect_sorted_tuples


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def stop(*_):
    raise SimulatedCrash


def read_output_lines(directory: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path), "t", "week int, key int, value string", ["week"]
    )
    df = spark.sql(
        "FROM VALUES (1, 1, 'a'), (1, 2, 'b'), (2, 3, 'c') t(week, key, value)"
    )
    partitioned_table.overwrite(df)
    return partitioned_table


def test_upsert_replaces_and_deletes_keys_in_a_plain_parquet_table(
    spark, table, tmp_path
):
    (tmp_path / "notes.txt").write_text("the caller's own file")
    affected_keys = spark.sql("FROM VALUES (1, 2), (2, 3) t(week, key)")
    table.upsert(
        spark.sql("SELECT 1 AS week, 2 AS key, 'B' AS value"), ["key"], affected_keys
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "t")), "key", "value"
    ) == [(1, "a"), (2, "B")]
    assert (tmp_path / "notes.txt").exists() and not list(tmp_path.glob("t/_staged/*"))


def test_recovers_partition_lost_during_upsert(spark, table, tmp_path, monkeypatch):
    def truncate_partition_and_crash(*_):
        spark.range(0).write.mode("overwrite").parquet(str(tmp_path / "t" / "week=1"))
        raise SimulatedCrash

    update_df = spark.sql("SELECT 1 AS week, 2 AS key, 'B' AS value")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "_write", truncate_partition_and_crash)
        table.upsert(update_df, ["key"])
    with pytest.raises(IncompleteWriteError):
        table.read()
    table.upsert(spark.sql("SELECT 2 AS week, 3 AS key, 'C' AS value"), ["key"])
    assert collect_sorted_tuples(table.read(), "value") == [("B",), ("C",), ("a",)]
    table.upsert(update_df.withColumn("value", lit("later")), ["key"])
    table.recover()
    assert collect_sorted_tuples(table.read(), "value") == [("C",), ("a",), ("later",)]


def test_log_ingestion_is_order_independent_and_resumes_after_crash(
    spark, awkward_data, tmp_path, monkeypatch
):
    uploads = read_table(spark, awkward_data, "log_files")
    store = ingest.LogFileStore(spark, str(tmp_path))
    store.load(uploads.filter("file_id > 50"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.files, "record", stop)
        store.load(uploads.filter("file_id < 25"))
    store.load(uploads)
    store.load(uploads)

    assert_same_rows(store.read(), brute_force.read_attempt_log(awkward_data))
    audit = [
        row
        for row in brute_force.audit_source_files(awkward_data)
        if row["source"] == "log"
    ]
    quarantined = dict(
        collect_sorted_tuples(store.files.quarantined(), "file_id", "reason")
    )
    assert quarantined.keys() == {
        row["file_id"] for row in audit if not row["readable"]
    }
    assert all(quarantined.values())
    assert store.faulty_entries.read().count() == sum(
        row["faulty"] or 0 for row in audit
    )


@pytest.mark.parametrize("newer_entries", [[], [["not a time", "1", "1", "1"]]])
def test_older_file_does_not_restore_cleared_episode(spark, tmp_path, newer_entries):
    store = ingest.LogFileStore(spark, str(tmp_path))
    for file_id, entries in (
        (2, newer_entries),
        (1, [["2024-03-04 10:00:00", "1", "1", "1"]]),
    ):
        content = pickle.dumps({("5", "1", "1"): {("1", "u1"): entries}})
        store.load(samples.table(spark, "log_files", [(file_id, "log.pkl", content)]))
    assert store.read().isEmpty()


def _write_table_as_files(data: str, name: str, directory: Path) -> str:
    """Write each table row as a file, with a modification time derived from its file_id."""
    for file in table_rows(data, name):
        path = (
            directory / f"upload {file['file_id']}" / file["path"].replace("\n", ".bak")
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(file["content"] or b"")
        os.utime(path, (0, 1_700_000_000 + file["file_id"]))
    return str(directory)


@pytest.mark.parametrize(
    ("name", "query"),
    [("log_files", "read_attempt_log"), ("cluster_files", "read_answer_clusters")],
)
def test_directory_input_matches_table_input(
    spark, awkward_data, tmp_path, name, query
):
    loaded_df = getattr(files, query)(
        spark, _write_table_as_files(awkward_data, name, tmp_path)
    )
    expected = [
        {**row, "file_id": 0} for row in getattr(brute_force, query)(awkward_data)
    ]
    assert_same_rows(loaded_df.withColumn("file_id", lit(0)), expected)


def _make_log_pickle(student_id: int, attempt: str = "1") -> bytes:
    entry = ["2024-03-04 10:00:00", attempt, "1", "1"]
    return pickle.dumps({("5", "1", "1"): {(str(student_id), "u"): [entry]}})


def _make_clusters_pickle(num_records: int) -> bytes:
    return pickle.dumps({"1": {"Digits": [("1", str(n)) for n in range(num_records)]}})


def _write_files(directory: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def test_empty_and_hidden_files_are_read_and_audited(spark, tmp_path):
    names = ["a.pkl", "_b.pkl", ".c d/e%20.pkl", "_f=1.pkl", "g._COPYING_"]
    contents = {name: _make_log_pickle(n) for n, name in enumerate(names)} | {
        "empty.pkl": b"",
        "_": b"",
    }
    input_dir = _write_files(
        tmp_path / "_in", contents | {"Week1_1_cluster.pkl": _make_clusters_pickle(2)}
    )
    assert collect_sorted_tuples(
        files.read_attempt_log(spark, input_dir), "student_id"
    ) == [(n,) for n in range(5)]
    assert collect_sorted_tuples(
        files.read_attempt_log(spark, f"{input_dir}/*[ab].pkl"), "student_id"
    ) == [(0,), (1,)]
    audit = collect_sorted_tuples(
        files.audit_source_files(spark, input_dir), "path", "source", "records"
    )
    assert sorted((path.split("/_in/")[1], *rest) for path, *rest in audit) == sorted(
        [("Week1_1_cluster.pkl", "cluster", 2)]
        + [(name, "log", 1 if content else None) for name, content in contents.items()]
    )
    files.attempts_study_from_files(
        spark, input_dir, Scope(weeks=(9, 9)), str(tmp_path)
    )
    (rejected,) = map(json.loads, read_output_lines(tmp_path / "rejected"))
    assert rejected == {
        "files": 8,
        "rejected_files": 3,
        "entries": 5,
        "rejected_entries": 0,
    }


def test_custom_order_expression_determines_latest_export(spark, tmp_path):
    input_dir = _write_files(
        tmp_path,
        {"v10.pkl": _make_log_pickle(1, "new"), "v9.pkl": _make_log_pickle(1, "old")},
    )
    os.utime(tmp_path / "v10.pkl", (0, 0))
    log = files.read_attempt_log(
        spark, input_dir, order="regexp_extract(path, 'v([0-9]+).pkl$')"
    )
    assert collect_sorted_tuples(log, "attempt", "file_id") == [("new", 10)]


def test_reloads_modified_repaired_and_emptied_cluster_files(spark, tmp_path):
    def load_and_count_by_week(*contents: bytes) -> list[tuple]:
        contents_by_name = {
            f"Week{week}_1_cluster.pkl": content
            for week, content in enumerate(contents)
        }
        members = files.read_answer_clusters(
            spark, _write_files(tmp_path / "in", contents_by_name), str(tmp_path)
        )
        return collect_sorted_tuples(members.groupBy("week_no").count())

    assert load_and_count_by_week(
        _make_clusters_pickle(1),
        _make_clusters_pickle(3)[:-9],
        _make_clusters_pickle(2),
    ) == [(0, 1), (2, 2)]
    assert load_and_count_by_week(
        _make_clusters_pickle(4), _make_clusters_pickle(3), b""
    ) == [(0, 4), (1, 3)]
    manifest = ingest.ClusterFileStore(spark, str(tmp_path)).files
    assert collect_sorted_tuples(manifest.quarantined(), "reason") == [("no content",)]
    assert load_and_count_by_week() == [(0, 4), (1, 3)] and manifest.next_load() == 2


def test_reloads_overwritten_cluster_files(spark, tmp_path):
    for answers in ([(1, 1, "7"), (2, 2, "8")], [(3, 1, "9")]):
        signatures = compute_submission_signatures(
            _make_submissions_df(spark, *answers)
        )
        cluster_files.write_cluster_files(signatures, str(tmp_path / "files"))
        members = files.read_answer_clusters(
            spark, str(tmp_path / "files"), str(tmp_path)
        )
        assert collect_sorted_tuples(members, "problem_no", "attempt") == [
            answer[1:] for answer in answers
        ]


def test_file_studies_do_not_materialize_out_of_scope_entries(
    spark, small_data, tmp_path, monkeypatch
):
    def materialize_spy(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    materialized_dfs = []
    original_materialize = studies.materialize
    monkeypatch.setattr(studies, "materialize", materialize_spy)
    files.attempts_study_from_files(spark, small_data, output=str(tmp_path))
    assert collect_sorted_tuples(
        materialized_dfs[0].select("entry.week_no").distinct()
    ) == [(5,), (None,)]


@pytest.mark.parametrize("query", [files.list_clusters, durations.cohort_sizes])
def test_scoped_query_matches_filtered_full_result(spark, small_data, query):
    scope = Scope(weeks=(5, 6), problems=(1, 2))
    expected = query(spark, small_data).filter(scope.condition())
    assert not expected.isEmpty()
    assert_same_rows(query(spark, small_data, scope), expected)


def test_cluster_ingestion_resumes_after_crash(
    spark, awkward_data, tmp_path, monkeypatch
):
    uploads = read_table(spark, awkward_data, "cluster_files")
    store = ingest.ClusterFileStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.files, "record", stop)
        store.load(uploads.filter("file_id < 2"))
    store.load(uploads)
    assert_same_rows(store.read(), brute_force.read_answer_clusters(awkward_data))
    assert store.files.quarantined().filter("reason != ''").count() == 15


def test_conform_writes_valid_entries_and_quarantines_invalid_entries(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        validation_results = ingest.conform_nested_log(
            read_table(spark, awkward_data, "nested_log"), str(tmp_path)
        )
    valid_df = validation_results.filter("fault IS NULL").drop("fault")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "entries")).select(valid_df.columns), valid_df
    )
    invalid_entries_sql = f"""
        SELECT raw.*, fault FROM ({logs_sql.FLATTEN_ATTEMPT_LOG}) raw
        JOIN ({logs_sql.CONFORM_ATTEMPT_LOG}) USING (block_id, student_pos, seq)
        WHERE fault IS NOT NULL"""
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(quarantine, run_sql(awkward_data, invalid_entries_sql))


def _make_log_files_df(spark, **event_specs: str):
    students = {
        (str(n), name): [
            [str(row[6]), *row[7:]] for row in samples.episode(n, event_spec)
        ]
        + [[]]
        for n, (name, event_spec) in enumerate(event_specs.items())
    }
    rows = [
        (1, "a.pkl", pickle.dumps({("5", "1", "1"): students})),
        (2, "b.pkl", b"made-up junk"),
    ]
    return samples.table(spark, "log_files", rows)


def test_rerun_overwrites_attempts_report(spark, tmp_path):
    studies.run_attempts_study(_make_log_files_df(spark, ann="W0 C9"), str(tmp_path))
    uploads = _make_log_files_df(spark, ann="W0 H5 C9", bo="W0 C9", cy="W0 W5 C9")
    studies.run_attempts_study(uploads, str(tmp_path))
    assert read_output_lines(tmp_path / "attempts_report") == [
        *(
            "number of problem without hint is 2",
            "total attempt is 5",
            "average is 2.5",
        ),
        *("number of problem with hint is 1", "total attempt is 1", "average is 1.0"),
    ]
    (rejected,) = map(json.loads, read_output_lines(tmp_path / "rejected"))
    assert rejected == {
        "files": 2,
        "rejected_files": 1,
        "entries": 11,
        "rejected_entries": 3,
    }


def test_rerun_overwrites_time_study_outputs(spark, tmp_path):
    studies.run_time_study(
        _make_log_files_df(spark, dee="W0 H1 C2"), str(tmp_path), Scope()
    )
    uploads = _make_log_files_df(spark, ann="W0 H5 C405", bo="W0 C90000")
    studies.run_time_study(uploads, str(tmp_path), Scope())
    hinted_df, unhinted_df = (
        spark.read.parquet(str(tmp_path / f"{name}_outcomes"))
        for name in ("hinted", "unhinted")
    )
    assert {dtype for _, dtype in hinted_df.dtypes + unhinted_df.dtypes} == {"string"}
    assert collect_sorted_tuples(hinted_df, "username", "length") == [
        ("ann", "0:06:40")
    ]
    assert collect_sorted_tuples(unhinted_df, "username", "length") == [
        ("bo", "1 day, 1:00:00")
    ]
    report = read_output_lines(tmp_path / "duration_report")
    assert len(report) == 12
    assert (
        report[1]
        == "with hint, 5 - 10 min: 1 of 1 students, share 1.000000, mean 400.0 s"
    )
    assert [
        json.loads(line)["username"] for line in read_output_lines(tmp_path / "preview")
    ] == ["ann"]


def test_rollup_report_writes_headings_before_metrics(spark, tmp_path):
    rows = samples.episode(1, "W0 C9", (10, 1, 1)) + samples.episode(
        1, "H0 C9", (9, 2, 3)
    )
    studies.write_rollup_report(
        samples.table(spark, "attempt_log", rows), str(tmp_path)
    )
    report = read_output_lines(tmp_path / "rollup_report")
    assert report[::4] == [
        *("week 9", "week 9 problem 2", "week 9 problem 2 part 3"),
        *("week 10", "week 10 problem 1", "week 10 problem 1 part 1"),
    ]
    assert report[1] == "number of problem with hint is 1"
    assert report[2:4] == ["total attempt is 1", "average is 1.0"]


def test_rerun_overwrites_json_export(spark, awkward_data, tmp_path):
    counts = [
        durations.write_outcomes_json(spark, awkward_data, scope, str(tmp_path)).count()
        for scope in (Scope(weeks=(6, 6)), Scope(weeks=(6, 6)), Scope(weeks=(40, 40)))
    ]
    assert counts[0] == counts[1] > counts[2] == 0


@pytest.mark.parametrize(
    "job", [studies.run_attempts_study_by_scope, studies.run_time_study_by_scope]
)
def test_rerun_overwrites_only_requested_scopes(
    spark, awkward_data, tmp_path, monkeypatch, job
):
    def run_job(week_by_scope: dict[int, int]) -> dict[int, list]:
        rows = [
            (scope_id, week, week, None, None, None, None)
            for scope_id, week in week_by_scope.items()
        ]
        stored_df = job(log, samples.table(spark, "study_scopes", rows), str(tmp_path))
        return {
            n: [row[1:] for row in collect_sorted_tuples(stored_df) if row[0] == n]
            for n in (1, 2, 3)
        }

    monkeypatch.setattr(studies, "SCOPES_PER_PASS", 2)
    log = read_table(spark, awkward_data, "attempt_log")
    before = run_job({1: 5, 2: 5, 3: 6})
    assert before[1] == before[2] != before[3]
    assert run_job({1: 6, 2: 40}) == {1: before[3], 2: [], 3: before[3]}


def test_merge_is_order_independent_and_idempotent(spark, awkward_data, tmp_path):
    updates = read_table(spark, awkward_data, "log_updates")
    stored_log = StoredLog(spark, str(tmp_path))
    stored_log.merge(updates.filter("update_id >= 150"))
    stored_log.merge(read_table(spark, awkward_data, "attempt_log"))
    stored_log.merge(updates.filter("update_id < 200"))
    assert_same_rows(
        stored_log.read(), run_sql(awkward_data, logs_sql.MERGE_LOG_UPDATES)
    )


@pytest.mark.parametrize(
    ("query", "table", "rows"),
    [
        (logs.merge_log_updates, "merged_log", [6, 6, 5, 7]),
        (logs.refresh_episode_attempts, "episode_attempts", [0, 0, 1, 1]),
    ],
)
def test_rerun_rewrites_only_changed_partitions(spark, tmp_path, query, table, rows):
    def run_and_diff_partitions(name: str, new_rows: list[tuple]) -> set[str]:
        samples.write_table(
            tmp_path / f"{name}.parquet" / f"{len(counts)}.parquet", name, new_rows
        )
        before = set(tmp_path.glob(f"out/{table}/*/*.parquet"))
        counts.append(query(spark, str(tmp_path), str(tmp_path / "out")).count())
        after = set(tmp_path.glob(f"out/{table}/*/*.parquet"))
        return {file.parent.name for file in before ^ after}

    counts = []
    log = [
        row for week in (1, 2) for row in samples.episode(1, "W0 W1 C2", (week, 1, 1))
    ]
    samples.write_table(
        tmp_path / "log_updates.parquet" / "none.parquet", "log_updates", []
    )
    assert run_and_diff_partitions("attempt_log", log) == {"week_no=1", "week_no=2"}
    assert run_and_diff_partitions("log_updates", []) == set()
    assert run_and_diff_partitions("log_updates", [(1, True, *log[4])]) == {"week_no=2"}
    extended_log = log + samples.episode(2, "W0 C2", (1, 1, 1))
    assert run_and_diff_partitions("attempt_log", extended_log) == {"week_no=1"}
    assert counts == rows


def test_incremental_refresh_matches_full_recompute(spark, awkward_data, tmp_path):
    log, updates = (
        read_table(spark, awkward_data, t) for t in ("attempt_log", "log_updates")
    )
    updated_log = apply_updates(log, updates)
    stored_attempts = StoredAttempts(spark, str(tmp_path))
    stored_attempts.build(log)
    assert not stored_attempts.refresh(updated_log, updates).isEmpty()
    assert stored_attempts.refresh(updated_log, updates).isEmpty()
    assert_same_rows(stored_attempts.read(), attempts_per_episode(updated_log))


def _make_submissions_df(spark, *answers: tuple[int, int, str]):
    rows = [
        (n, 1, problem, 1, "u1", samples.timestamp_at(2), "2+3", text)
        for n, problem, text in answers
    ]
    return samples.table(spark, "submissions", rows)


def test_reclustering_a_problem_preserves_other_partitions(spark, tmp_path):
    clusters.store_clusters(
        _make_submissions_df(spark, (1, 1, "5"), (2, 2, "5")), str(tmp_path)
    )
    stored_df = clusters.store_clusters(
        _make_submissions_df(spark, (3, 2, "7")), str(tmp_path)
    )
    assert collect_sorted_tuples(stored_df, "submission_id", "signature") == [
        (1, "['R']"),
        (3, "Digits"),
    ]
    assert (tmp_path / "answer_clusters" / "week_no=1" / "problem_no=2").is_dir()


def test_rerun_overwrites_cluster_files_without_duplicates(spark, tmp_path):
    first_batch = compute_submission_signatures(
        _make_submissions_df(spark, *((n << 50, 1, "5") for n in range(20)))
    )
    cluster_files.write_cluster_files(first_batch, str(tmp_path), records_per_file=10)
    assert files.lookup_cluster(spark, str(tmp_path), 1, 1, 1, "['R']").count() == 20

    second_batch = compute_submission_signatures(
        _make_submissions_df(spark, (2, 1, "3*4"), (0, 1, "7"), (11, 1, "?"))
    )
    for _ in range(2):
        cluster_files.write_cluster_files(
            second_batch, str(tmp_path), records_per_file=10
        )
    contents_by_path = {
        str(f.relative_to(tmp_path)): f.read_bytes() for f in tmp_path.glob("*/[!.]*")
    }
    record = ("2+3", "3*4", [("R.1", 3.0, "3", "3")], "u1", [], "2024-03-10 01:00:02")
    assert {
        name: pickle.loads(content) for name, content in contents_by_path.items()
    } == {
        "shard_1_of_1/Week1_1_cluster.pkl": {
            "1": {"Digits": [("2+3", "7")], "['R.1']": [record]}
        },
        "shard_1_of_2/Week1_1_cluster.pkl": {},
        "shard_2_of_2/Week1_1_cluster.pkl": {},
    }
    operations = pickletools.genops(
        contents_by_path["shard_1_of_1/Week1_1_cluster.pkl"]
    )
    referenced_globals = {
        argument for opcode, argument, _ in operations if opcode.name == "GLOBAL"
    }
    assert referenced_globals == {"collections defaultdict", "__builtin__ list"}
    members = files.lookup_cluster(spark, str(tmp_path), 1, 1, 1, "['R.1']")
    assert collect_sorted_tuples(members, "attempt", "submitted_at") == [
        ("3*4", samples.timestamp_at(2))
    ]
