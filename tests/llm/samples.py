"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column and variable names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    _ __ _lines count document fingerprint found hashes i item key label leaks line lines load node
    offset place score sequence_id shard size sketch slot statistics total unit weight words kept
    n_words removed_lines lang_pred tokens contaminated original part position text_hash
""".split()


def make_random_text(
    seed: int, num_words: int, alphabet: str = "aeioubdgklmnprst"
) -> str:
    """Generate random words. Texts with different seeds share no five-word shingle."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in each column, blank and long texts, and duplicate rows, IDs and texts."""
    return [
        (1, make_random_text(1, 80), "en", "web"),
        (1, make_random_text(1, 80), "en", "web"),
        (2, make_random_text(1, 80), "en", "books"),
        (3, None, "en", "web"),
        (4, "", None, "web"),
        (5, " \t\r\n\x0b\x0c\n", "en", None),
        (None, make_random_text(2, 70), "en", "web"),
        (None, None, None, None),
        (
            6,
            "\n".join(make_random_text(100 + line, 12) for line in range(3000)),
            "en",
            "web",
        ),
        (7, "x" * 50_000, "en", "web"),
        (8, "Ünï 日本語 😀 z \x00 <|endoftext|>  it's\n\n 12", "de", "web"),
        (9, make_random_text(3, 60), "de", "web"),
        (9, make_random_text(4, 60), "de", "web"),
        (-(1 << 63), "123 !?", "en", "web"),
    ]


def make_arrow_table(rows: list[tuple], schema: str = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table, padding missing trailing fields with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def save(
    data_dir, name: str, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> None:
    pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def load(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is missing from ``df``."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
