"""Export results as text reports and JSON. Each export overwrites its own named subfolder."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from hintlens.functions.times import parse_duration
from hintlens.operators import durations
from hintlens.session import materialize

logger = logging.getLogger(__name__)

# Subfolders of the JSON export, named after the cohorts' SQL views.
HINTED_FOLDER = "hint"
UNHINTED_FOLDER = "without_hint"


def write_report(
    lines: DataFrame, order: Sequence[Column | str], folder: str, name: str
) -> None:
    """Write the ``line`` column as text, sorted by ``order`` across the part files."""
    lines.orderBy(*order).select("line").write.mode("overwrite").text(
        f"{folder}/{name}"
    )


def write_summary(rows: DataFrame, folder: str, name: str) -> None:
    """Write a small DataFrame as JSON Lines and log it at INFO level."""
    rows.write.mode("overwrite").json(f"{folder}/{name}")
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s:\n%s", name, rows.toPandas().to_string(index=False))


def write_outcomes_json(outcomes: DataFrame, folder: str) -> None:
    """Export each cohort's outcomes that took under an hour as JSON Lines with string fields."""
    in_range = materialize(durations.filter_duration(outcomes))
    cohorts = {
        HINTED_FOLDER: durations.hinted_outcomes(in_range),
        UNHINTED_FOLDER: durations.unhinted_outcomes(in_range),
    }
    for name, records in cohorts.items():
        records.write.mode("overwrite").json(f"{folder}/{name}", ignoreNullFields=False)


def read_outcomes_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read both exported cohorts into one DataFrame, parsing ``length`` into ``duration_s``."""

    def read_cohort(name: str, fields: Sequence[str], anchor_col: str) -> DataFrame:
        schema = ", ".join(f"{field} string" for field in fields)
        records = spark.read.schema(schema).json(f"{folder}/{name}", mode="FAILFAST")
        is_hinted = lit(name == HINTED_FOLDER)
        return records.withColumnRenamed(anchor_col, "anchor_timestamp").withColumn(
            "hinted", is_hinted
        )

    hinted = read_cohort(HINTED_FOLDER, durations.HINTED_FIELDS, "hint_timestamp")
    unhinted = read_cohort(
        UNHINTED_FOLDER, durations.UNHINTED_FIELDS, "first_wrong_timestamp"
    )
    return hinted.unionByName(unhinted, allowMissingColumns=True).select(
        *(
            "id",
            "username",
            "hinted",
            "anchor_timestamp",
            "hint_content",
            "wrong_attempt",
        ),
        *("answer", "first_correct_timestamp", "length"),
        parse_duration("length").alias("duration_s"),
    )
