"""Exact queries that can't be expressed in SQL match their brute-force implementations."""

import pytest

from hintlens.plans import attempts_sql, durations_sql
from tests import samples
from tests.brute_force import answers, files
from tests.compare import assert_same_rows, run_sql

IMPLEMENTATIONS = [
    answers.expression_nodes,
    answers.grade_submissions,
    answers.label_errors,
    answers.match_subexpressions,
    answers.cluster_answers,
    answers.write_cluster_files,
    answers.stream_cluster_sizes,
    answers.common_wrong_answers,
    answers.mistake_templates,
    answers.subexpression_miss_rates,
    answers.borrowed_answers,
    answers.signature_transitions,
    answers.expected_tries_to_correct,
    answers.answer_sharing_groups,
    answers.regrade_disagreements,
    answers.hint_effect_by_signature,
    files.read_attempt_log,
    files.union_logs,
    files.read_answer_clusters,
    files.lookup_cluster,
    files.list_clusters,
    files.cluster_archive_audit,
]


@pytest.mark.parametrize(
    ("name", "version"),
    [pytest.param(impl.__name__, impl, id=impl.__name__) for impl in IMPLEMENTATIONS],
)
def test_query_matches_brute_force(query_rows, data, name, version):
    expected = list(version(data))
    assert expected
    assert_same_rows(query_rows(name, data), expected)


@pytest.mark.parametrize("name", ["audit_source_files"])
def test_audit_matches_brute_force_and_reports_failure_reasons(query_rows, data, name):
    audit_rows = query_rows(name, data)
    for row in audit_rows:
        reason = row.pop("reason")
        assert reason is None if row["readable"] else reason
    assert_same_rows(audit_rows, files.audit_source_files(data))


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("attempts_study_from_files", attempts_sql.HINT_EFFECT_BY_ATTEMPTS),
        ("time_study_from_files", durations_sql.HINT_EFFECT_BY_TIME),
    ],
    ids=["attempts", "time"],
)
def test_study_from_files_matches_sql_on_loaded_log(
    query_rows, data, tmp_path, name, sql
):
    log = list(files.read_attempt_log(data))
    samples.write_table(tmp_path / "attempt_log.parquet", "attempt_log", log)
    expected = run_sql(str(tmp_path), sql)
    assert expected
    assert_same_rows(query_rows(name, data), expected)
