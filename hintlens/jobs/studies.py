"""End-to-end jobs for the attempts and time studies, run on raw files or for each saved scope."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, struct, when

from hintlens.functions.columns import alias_expressions
from hintlens.operators import attempts, durations, reports
from hintlens.schema import LOG_COLUMNS, QUESTION_KEY
from hintlens.scope import ATTEMPTS_STUDY_SCOPE, TIME_STUDY_SCOPE, Scope
from hintlens.session import materialize
from hintlens.sources import log_files
from hintlens.sources.exports import write_report, write_summary
from hintlens.sources.stored import PartitionedTable

# Maximum number of scopes per log scan. Scopes are job parameters embedded in the query plan.
SCOPES_PER_PASS = 200

_COHORT_OF_SCOPE = "scope_id bigint, hinted boolean"


@dataclass(frozen=True)
class AttemptsResult:
    """The attempts study's ``summary`` per cohort, and the counts of ``rejected`` input."""

    summary: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class TimeResult:
    """Time study output: a ``histogram``, an outcome ``preview`` and ``rejected`` input counts."""

    histogram: DataFrame
    preview: DataFrame
    rejected: DataFrame


def _read_scope(
    files: DataFrame, scope: Scope, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the in-scope log and input counts for all files, saving the counts as ``rejected``.

    Out-of-scope entries are reduced to counts before any shuffle or write.
    """
    entry = when(expr(scope.condition()), struct(*LOG_COLUMNS)).alias("entry")
    grouped = log_files.decode_log_files(files).groupBy(*log_files.FILE_COLUMNS, entry)
    aggregated = materialize(
        grouped.agg(*alias_expressions(**log_files.ENTRY_COUNT_AGGREGATES))
    )
    count_exprs = alias_expressions(
        files="count(DISTINCT file_id)",
        rejected_files="count(reason)",
        entries="coalesce(sum(records), 0)",
        rejected_entries="coalesce(sum(faulty), 0)",
    )
    totals = materialize(aggregated.agg(*count_exprs))
    write_summary(totals, folder, "rejected")
    return log_files.get_latest_entries(aggregated.select("file_id", "entry.*")), totals


def run_attempts_study(
    files: DataFrame, folder: str, scope: Scope = ATTEMPTS_STUDY_SCOPE
) -> AttemptsResult:
    """Run the attempts study on raw log files, overwriting ``attempts_report`` in ``folder``."""
    log, rejected = _read_scope(files, scope, folder)
    summary = materialize(attempts.hint_effect_by_attempts(log, scope))
    write_report(
        reports.format_summary_lines(summary), ["line_no"], folder, "attempts_report"
    )
    return AttemptsResult(summary, rejected)


def run_time_study(
    files: DataFrame, folder: str, scope: Scope = TIME_STUDY_SCOPE
) -> TimeResult:
    """Run the time study on raw log files, overwriting its outputs in ``folder``.

    Writes the string-typed tables ``hinted_outcomes`` and ``unhinted_outcomes``, the plain-text
    ``duration_report``, and a JSON ``preview`` of each cohort's outcomes under one hour.
    """
    log, rejected = _read_scope(files, scope, folder)
    outcomes = materialize(durations.student_outcomes(log))
    durations.hinted_outcomes(outcomes).write.parquet(
        f"{folder}/hinted_outcomes", "overwrite"
    )
    durations.unhinted_outcomes(outcomes).write.parquet(
        f"{folder}/unhinted_outcomes", "overwrite"
    )
    histogram = materialize(durations.duration_histogram(outcomes))
    sort_order = [desc("hinted"), "hi_s", desc("lo_s")]
    write_report(
        reports.format_duration_lines(histogram), sort_order, folder, "duration_report"
    )
    preview = durations.preview_outcomes(outcomes)
    write_summary(preview, folder, "preview")
    return TimeResult(histogram, preview, rejected)


def write_rollup_report(log: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``rollup_report`` with the attempts report for each week, problem and question."""
    rollup = attempts.attempt_summary_rollup(attempts.attempts_per_episode(log))
    lines = materialize(reports.format_summary(rollup))
    write_report(
        reports.add_scope_headings(lines),
        [*QUESTION_KEY, "line_no"],
        folder,
        "rollup_report",
    )
    return lines.select("scope", "line_no", "line")


def _batch_scopes(scopes: DataFrame) -> Iterator[dict[int, Scope]]:
    for rows in batched(scopes.toLocalIterator(), SCOPES_PER_PASS):
        yield {row.scope_id: Scope.from_row(row) for row in rows}


def _run_by_scope(
    study: Callable[[DataFrame, Mapping[int, Scope]], DataFrame],
    log: DataFrame,
    scopes: DataFrame,
    output_table: PartitionedTable,
) -> DataFrame:
    for scope_batch in _batch_scopes(scopes):
        output_table.overwrite(
            study(log, scope_batch), [(scope_id,) for scope_id in scope_batch]
        )
    return output_table.read()


def run_attempts_study_by_scope(
    log: DataFrame, scopes: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the ``attempts_by_scope`` partitions for ``scopes`` and return the full table."""
    schema = (
        f"{_COHORT_OF_SCOPE}, episodes bigint, attempts bigint, mean_attempts double"
    )
    output_table = PartitionedTable(
        log.sparkSession, folder, "attempts_by_scope", schema, ["scope_id"]
    )
    return _run_by_scope(attempts.attempts_by_scope, log, scopes, output_table)


def run_time_study_by_scope(
    log: DataFrame, scopes: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the ``durations_by_scope`` partitions for ``scopes`` and return the full table."""
    schema = f"{_COHORT_OF_SCOPE}, resolved bigint, in_range bigint, share double, mean_seconds double"
    output_table = PartitionedTable(
        log.sparkSession, folder, "durations_by_scope", schema, ["scope_id"]
    )
    return _run_by_scope(durations.durations_by_scope, log, scopes, output_table)
