"""Runs the corpus operators with their production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from hintlens.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    near_dedup,
    quality_model,
    quality_rules,
    sharding,
    token_ledger,
)
from hintlens.llm.corpus import fold_id, read_corpus_table
from hintlens.llm.tokens import Vocabulary
from hintlens.session import materialize, new_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
MIN_QUALITY = 0.7


def token_totals(
    spark: SparkSession,
    data: str,
    batch_id: str = "first",
    tokenizer: str = TOKENIZER,
    output: str | None = None,
) -> DataFrame:
    """Commit this batch and return token and document counts by source, language and tokenizer.

    Calling again with the same ``output`` and a new ``batch_id`` upserts documents into the ledger.
    """
    docs = read_corpus_table(spark, data, "documents")
    ledger = token_ledger.TokenLedger(spark, output or new_scratch_folder(spark))
    ledger.commit(
        batch_id, token_ledger.count_tokens(docs, [Vocabulary.load(spark, tokenizer)])
    )
    return ledger.totals()


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict the language of every document, training on 80% of them and holding out the rest."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.filter(fold_id(5) != 0))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", _is_held_out(5, 0), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Remove from each document the runs of lines that occurred earlier in the corpus."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs)


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    docs = read_corpus_table(spark, data, "documents")
    statistics = quality_model.text_statistics("text").alias("statistics")
    doc_stats = materialize(docs.select("doc_id", statistics))
    labels = read_corpus_table(spark, data, "labels").filter(fold_id(4) != 2)
    model = quality_model.fit_quality(quality_model.with_labels(doc_stats, labels))
    scored = doc_stats.select(
        "doc_id", _is_held_out(4, 2), model.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def shard_manifest(spark: SparkSession, data: str, shards: int = 8) -> DataFrame:
    """Assign every document a shard and slot, balancing the shards by size in bytes."""
    docs = read_corpus_table(spark, data, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return sharding.assign_shards(docs, shards).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    docs = read_corpus_table(spark, data, "documents")
    return near_dedup.cluster_near_duplicates(docs, percent).drop("text_hash")


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matched items and positions."""
    docs = read_corpus_table(spark, data, "documents")
    flagged = decontamination.find_leaks(
        docs, read_corpus_table(spark, data, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "leaks")


def formatted_chats(spark: SparkSession, data: str) -> DataFrame:
    """Format each conversation as training text, with the spans that the loss is computed over."""
    return chat.format_chats(read_corpus_table(spark, data, "conversations"))


def rule_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate each document against the quality rules for its language and source."""
    docs = read_corpus_table(spark, data, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    doc_stats = materialize(quality_rules.measure_texts(docs).drop("text"))
    thresholds = quality_rules.fit_thresholds(quality_rules.sketch_signals(doc_stats))
    results = quality_rules.apply_thresholds(doc_stats, thresholds)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    return fold_id(num_folds).eqNullSafe(holdout_fold).alias("held_out")
