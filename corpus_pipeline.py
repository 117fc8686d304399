"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. Each result is checkpointed as Parquet in the shared scratch
directory, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from hintlens.llm import decontamination, line_dedup, near_dedup, packing, quality_model
from hintlens.llm.corpus import read_corpus_table
from hintlens.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    TOKENIZER,
)
from hintlens.llm.tokens import Vocabulary
from hintlens.session import new_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all if it is empty."""
    features = docs.select(
        "doc_id", quality_model.text_statistics("text").alias("statistics")
    )
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = quality_model.fit_quality(quality_model.with_labels(features, labels))
    return docs.filter(model.score_text("text") >= MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result.

    ``n_chars`` is updated for modified documents. Texts that were already null or blank are kept.
    """
    cleaned = line_dedup.remove_repeated_runs(_wrap_original_row(docs))
    cleaned = cleaned.filter((col("removed_lines") == 0) | col("text").rlike(r"\S"))
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("removed_lines") > 0, F.length("text"))
        length = length.cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "original.n_chars"))
    return cleaned.select(row.alias("changed")).select("changed.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per cluster of near-duplicates (5-word shingle similarity >= 80%).

    Duplicate rows are kept once. Texts with no words and rows with a null ID are not clustered.
    """
    return near_dedup.keep_representatives(
        docs, near_dedup.cluster_near_duplicates(docs)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a 13-word n-gram from one.

    N-grams catch items partly removed by line deduplication. Null and empty texts never match.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = decontamination.find_leaks(_wrap_original_row(docs), benchmark)
    return flagged.filter(~col("contaminated")).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and position. Null text yields only the end token."""
    vocabulary = Vocabulary.load(spark, TOKENIZER)
    return packing.pack_documents(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the result. Empty input yields empty output."""
    scratch_dir = new_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Nest the original row in a struct to avoid collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
