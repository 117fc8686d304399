"""The part of the course that a study looks at."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from hintlens.schema import QUESTION_KEY

Bounds = tuple[int | None, int | None]
UNBOUNDED: Bounds = (None, None)


@dataclass(frozen=True)
class Scope:
    """Inclusive ranges of week, problem and part. ``None`` is an open bound."""

    weeks: Bounds = UNBOUNDED
    problems: Bounds = UNBOUNDED
    parts: Bounds = UNBOUNDED

    @classmethod
    def from_row(cls, row: Row) -> "Scope":
        """The scope saved in one row of ``study_scopes``."""
        return cls(
            weeks=(row.week_from, row.week_to),
            problems=(row.problem_from, row.problem_to),
            parts=(row.part_from, row.part_to),
        )

    def condition(self) -> str:
        """SQL that is true for the scope's questions, in a form that reaches the file scan."""
        tests = [
            f"{column} {comparison} {int(bound)}"
            for column, bounds in zip(
                QUESTION_KEY, (self.weeks, self.problems, self.parts)
            )
            for comparison, bound in zip((">=", "<="), bounds)
            if bound is not None
        ]
        return " AND ".join(tests) or "true"


# The questions that each study covers unless it is told otherwise.
ATTEMPTS_STUDY_SCOPE = Scope(weeks=(5, 5), problems=(1, 10), parts=(1, 10))
TIME_STUDY_SCOPE = Scope(weeks=(6, 6), problems=(1, 1), parts=(1, 9))
WHOLE_COURSE = Scope()


def select_scope(rows: DataFrame, *scopes: Scope) -> DataFrame:
    """Keep rows whose question is in any of ``scopes``. Questions without rows are skipped."""
    return rows.filter(
        " OR ".join(f"({scope.condition()})" for scope in scopes) or "false"
    )


def tag_scopes(rows: DataFrame, scopes: Mapping[int, Scope]) -> DataFrame:
    """Repeat each row once per scope that holds its question, adding ``scope_id``. No shuffle."""
    ids = ", ".join(
        f"IF({scope.condition()}, {int(scope_id)}L, NULL)"
        for scope_id, scope in scopes.items()
    )
    tagged = rows.selectExpr(
        "*", f"explode(CAST(array({ids}) AS array<bigint>)) AS scope_id"
    )
    return tagged.filter("scope_id IS NOT NULL")
