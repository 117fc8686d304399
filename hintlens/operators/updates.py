"""Incremental updates to the log: late-arriving events, regrades and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from hintlens.operators.skew import lookup_join
from hintlens.schema import EPISODE_KEY, EVENT_FIELDS, EVENT_KEY, LOG_COLUMNS


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each event key. Null IDs rank lowest."""
    latest_update = max_by(
        struct(*EVENT_FIELDS, "update_id", "deleted"), struct("update_id")
    )
    return (
        updates.groupBy(*EVENT_KEY)
        .agg(latest_update.alias("newest"))
        .select(*EVENT_KEY, "newest.*")
    )


def apply_updates(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the log without writing it. Unaffected rows are not deduplicated."""
    unchanged_rows = lookup_join(
        log, updates.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_anti"
    )
    return unchanged_rows.unionByName(
        get_latest_updates(updates).filter("NOT deleted").select(*LOG_COLUMNS)
    )


def diff_episode_attempts(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the episodes added, removed or changed between two ``attempts_per_episode`` results."""
    before, after = (
        counts.selectExpr(
            *EPISODE_KEY, f"hinted AS {prefix}_hinted", f"attempts AS {prefix}_attempts"
        )
        for prefix, counts in (("old", old_counts), ("new", new_counts))
    )
    change_expr = """
        CASE WHEN old_attempts IS NULL THEN 'added'
             WHEN new_attempts IS NULL THEN 'removed'
             WHEN old_hinted != new_hinted OR old_attempts != new_attempts THEN 'changed'
        END AS change"""
    return (
        before.join(after, EPISODE_KEY, "full")
        .selectExpr(
            *EPISODE_KEY,
            change_expr,
            "old_hinted",
            "old_attempts",
            "new_hinted",
            "new_attempts",
        )
        .filter("change IS NOT NULL")
    )
