"""Incrementally maintains token totals by source, language and tokenizer version.

The ledger stores one small signed delta for each change to a document's count. An insert appends an
entry, a delete appends a retraction, and an update does both. Totals are additive, so each batch
adds the sum of its deltas to the previous totals and no text is ever recounted.

Each batch is a new folder of plain Parquet, visible only once its commit marker exists. Partially
written batches are therefore ignored, and replayed batches are detected and skipped. Entries are
periodically compacted into a snapshot sorted by ``doc_id``, so the data a batch reads scales with
the documents it touches rather than with the length of the history.
"""

import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, map_from_arrays

from hintlens.llm.batches import TextKernel, map_texts
from hintlens.llm.tokens import Encoder, Vocabulary
from hintlens.session import materialize, materialize_with_metrics
from hintlens.sources.folders import Folder

GROUP = ["source", "lang", "tokenizer"]
COUNTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, tokenizer STRING, tokens BIGINT"
)
TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, documents BIGINT, tokens BIGINT"
)
ENTRIES_SCHEMA = f"doc_id BIGINT, {TOTALS_SCHEMA}"

_COMMIT_MARKER = "committed"


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return a ``COUNTS_SCHEMA`` row per input row and vocabulary. Null and empty texts count 0."""

    def create_kernel() -> TextKernel:
        encoders = [Encoder(vocabulary) for vocabulary in vocabularies]
        return lambda texts: pa.array(
            zip(*(encoder.count(texts).to_pylist() for encoder in encoders)),
            pa.list_(pa.int64()),
        )

    versions = lit([vocabulary.version for vocabulary in vocabularies])
    counts = map_from_arrays(
        versions, map_texts("text", create_kernel, "ARRAY<BIGINT>")
    )
    doc_counts = docs.select("doc_id", "source", "lang", counts.alias("counts"))
    by_version = explode("counts").alias("tokenizer", "tokens")
    return doc_counts.select("doc_id", "source", "lang", by_version)


class TokenLedger:
    """A ledger stored in the ``token_ledger`` subfolder of ``folder``. Supports a single writer.

    A batch that would read more than ``max_folders`` entry folders compacts them first.
    """

    def __init__(self, spark: SparkSession, folder: str, max_folders: int = 32):
        self.spark, self.max_folders = spark, max_folders
        self.folder = Folder(spark, f"{folder}/token_ledger")

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [name.split("+")[1] for name in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``TOTALS_SCHEMA`` rows as of the latest batch. Null is a valid source or language.

        Groups with no remaining documents are omitted, and an empty ledger returns no rows.
        """
        return self._read(self._commits()[-1:], "totals", TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` was already committed.

        First delete the documents whose ``doc_id`` is in ``deleted``, for all tokenizers; unknown
        ids are ignored. Then upsert ``counts`` on ``doc_id`` and ``tokenizer``. Duplicate rows in
        ``counts`` are all counted. A null count is treated as 0, and a row with a null id can be
        inserted but never updated or deleted.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(
                f"a batch id holds only letters, digits and _.-, unlike {batch_id!r}"
            )
        if batch_id in self.batches():
            return False
        commits = self._commits()
        name = f"{len(commits):010d}+{batch_id}+{uuid.uuid4().hex}"
        batch = self.folder / name

        empty_df = self._read([], "counts", COUNTS_SCHEMA)
        deltas = (empty_df if counts is None else counts).select(
            col("doc_id").cast("bigint"),
            *GROUP,
            lit(1).alias("documents"),
            coalesce("tokens", lit(0)).alias("tokens"),
        )
        if commits:
            deltas = materialize(deltas)
            deletes = empty_df if deleted is None else deleted
            deltas = deltas.unionByName(self._retractions(commits, deltas, deletes))
        entries = _sum_deltas(deltas, ["doc_id", *GROUP]).sortWithinPartitions("doc_id")
        entries.write.parquet(f"{batch.uri}/entries")

        changes = self._read([name], "entries", ENTRIES_SCHEMA).drop("doc_id")
        _sum_deltas(self.totals().unionByName(changes), GROUP).write.parquet(
            f"{batch.uri}/totals"
        )
        batch.mark(_COMMIT_MARKER)
        return True

    def _retractions(
        self, commits: list[str], counts: DataFrame, deleted: DataFrame
    ) -> DataFrame:
        """Return negated copies of all entries that a batch replaces or deletes."""
        keys = counts.select("doc_id", "tokenizer").unionByName(
            deleted.select("doc_id"), allowMissingColumns=True
        )
        affected_keys, id_bounds = materialize_with_metrics(
            keys.distinct().toDF("id", "version"), low="min(id)", high="max(id)"
        )
        # The range filter is pushed down to Parquet, so a batch of new ids reads no earlier entries.
        in_range = col("doc_id").between(id_bounds["low"], id_bounds["high"])
        existing = self._read(
            self._compacted(commits), "entries", ENTRIES_SCHEMA
        ).filter(in_range)
        join_condition = expr(
            "doc_id = id AND (version IS NULL OR version = tokenizer)"
        )
        negated = {"documents": -col("documents"), "tokens": -col("tokens")}
        return existing.join(affected_keys, join_condition, "left_semi").withColumns(
            negated
        )

    def _compacted(self, commits: list[str]) -> list[str]:
        """Return at most ``max_folders`` folders covering all ``commits``, compacting if needed."""
        folders = commits
        if snapshots := self._marked("*/snapshot+*"):
            num_compacted = commits.index(snapshots[-1].split("/")[0]) + 1
            folders = [snapshots[-1], *commits[num_compacted:]]
        if len(folders) <= self.max_folders:
            return folders
        name = f"{commits[-1]}/snapshot+{uuid.uuid4().hex}"
        snapshot = self.folder / name
        entries = _sum_deltas(
            self._read(folders, "entries", ENTRIES_SCHEMA), ["doc_id", *GROUP]
        )
        sorted_entries = entries.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id"
        )
        sorted_entries.write.parquet(f"{snapshot.uri}/entries")
        snapshot.mark(_COMMIT_MARKER)
        return [name]

    def _commits(self) -> list[str]:
        return self._marked("*")

    def _marked(self, pattern: str) -> list[str]:
        markers = self.folder.glob(f"{pattern}/{_COMMIT_MARKER}")
        return [path.removesuffix(f"/{_COMMIT_MARKER}") for path in markers]

    def _read(self, commits: Sequence[str], table: str, schema: str) -> DataFrame:
        paths = [f"{self.folder.uri}/{name}/{table}" for name in commits]
        return self.spark.read.schema(schema).parquet(*paths)


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = [F.sum(measure).alias(measure) for measure in ("documents", "tokens")]
    return deltas.groupBy(*keys).agg(*sums).filter("documents != 0 OR tokens != 0")
