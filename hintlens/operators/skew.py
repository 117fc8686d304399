"""Windows and joins that stay parallel under data skew.

A shared account, a popular question or the cluster of correct answers can each make up a third of a
table. Standard aggregations handle this because Spark partially aggregates before the shuffle. A
standard window or join would send every row of a hot key to a single task, so the library uses
these operators instead.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hintlens.functions.columns import alias_expressions
from hintlens.session import estimate_input_bytes, materialize, materialize_with_metrics

# Each block of a group holds at most 2**14 rows.
BLOCK_BITS = 14

# Block boundaries sampled from `outline` per shuffle partition, and the cap on their total.
CUTS_PER_PARTITION = 16
MAX_CUTS = 1 << 16

# Broadcast thresholds. Each row adds about 100 bytes of hash table overhead, however narrow it is.
BROADCAST_BYTES = 32 << 20
BROADCAST_ROWS = 1 << 19

# A salted join salts this many of the most frequent keys in a sample, in proportion to frequency.
HOT_KEYS = 1000
HOT_KEY_SAMPLE = 0.02
MAX_SALTS = 8192

# Target stored input bytes per shuffle partition, and the cap on the resulting partition count.
PARTITION_BYTES = 16 << 20
MAX_PARTITIONS = 1 << 15

# Maximum partitions a task can write without buffering (spark.shuffle.sort.bypassMergeThreshold).
STREAMED_PARTITIONS = 200

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of the SQL expression ``value`` that ignores nulls and merges across blocks."""

    kind: Literal["sum", "last"]
    value: str
    whole_group: bool = False

    def over(self, window_spec: str, value: str) -> str:
        """Build SQL that aggregates ``value`` over a window's preceding rows, or all its rows."""
        frame_end = "UNBOUNDED FOLLOWING" if self.whole_group else "1 PRECEDING"
        agg_expr = f"sum({value})" if self.kind == "sum" else f"last({value}, true)"
        return f"{agg_expr} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def combine(self, carry_expr: str, local_expr: str) -> str:
        """Build SQL that merges any carry-over from other blocks with the block-local result."""
        if self.whole_group:
            return f"coalesce({carry_expr}, {local_expr})"
        if self.kind == "last":
            return f"coalesce({local_expr}, {carry_expr})"
        return f"coalesce({carry_expr}, 0) + coalesce({local_expr}, 0)"


def count_before(condition: str = "true") -> MergeableAggregate:
    """Count the preceding rows in the group that match ``condition``."""
    return MergeableAggregate("sum", f"IF({condition}, 1, 0)")


def count_in_group(condition: str = "true") -> MergeableAggregate:
    """Count all rows in the group that match ``condition``."""
    return MergeableAggregate("sum", f"IF({condition}, 1, 0)", whole_group=True)


def last_before(value: str, condition: str = "true") -> MergeableAggregate:
    """Take the last non-null ``value`` from the preceding rows that match ``condition``."""
    return MergeableAggregate("last", f"IF({condition}, {value}, NULL)")


@dataclass(frozen=True)
class SkewSafeWindow:
    """An exact ordered window that splits skewed groups across tasks.

    Each group is split into blocks of consecutive rows, and the window is evaluated within each
    block. Only one summary row per block is sent to a single task to compute the values carried
    between blocks.

    Attributes:
        keys: Partition columns. Must not be null.
        order: Sort columns. Must be unique within a group.
        blocks: Optional non-null columns that increase with ``order`` and bound the block size.
            If omitted, rows are first globally sorted and numbered, which costs a shuffle but
            handles any ties and gaps.
        divided: SQL predicate that must hold for every group with multiple blocks. Block summaries
            are computed only for matching groups.
        copies: Whether to deduplicate identical rows. This reuses the window's shuffle, except for
            groups matching ``divided``, which are deduplicated earlier with ``distinct``.
        distinct: Deduplication function for those groups. Must preserve every column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[str] = ()
    descending: bool = False
    divided: str = "true"
    copies: bool = False
    distinct: Callable[[DataFrame], DataFrame] = DataFrame.distinct

    def scan(
        self,
        rows: DataFrame,
        outline: DataFrame | None = None,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Add one column per window aggregate to ``rows``.

        To avoid globally sorting wide rows, pass a cheap source of the key and order columns as
        ``outline``. It only determines block boundaries, so it may contain duplicates or otherwise
        differ from ``rows``.
        """
        if not self.blocks:
            rows_with_blocks = (
                self._cut(rows) if outline is None else self._cut_like(rows, outline)
            )
            split_condition = self.divided if outline is None else "_divided"
            window = replace(self, blocks=["_block"], divided=split_condition)
            return window.scan(rows_with_blocks, **aggregates).drop(
                "_block", "_divided"
            )
        block_key = [*self.keys, *self.blocks]
        # Spark would infer this filter for only one side of the join, preventing shuffle reuse.
        not_null_condition = " AND ".join(
            f"{column} IS NOT NULL" for column in block_key
        )
        rows = rows.filter(not_null_condition)
        skewed_rows = rows.filter(self.divided)
        if self.copies:
            # A heavily duplicated row skews its group, so deduplicate skewed groups before the
            # shuffle can send all the duplicates to one task.
            skewed_rows = self.distinct(skewed_rows).filter(not_null_condition)
            non_skewed_rows = rows.filter(f"NOT ({self.divided})")
            rows = self._first_copies(
                non_skewed_rows.union(skewed_rows).drop("_divided"), block_key
            )

        summary_exprs = {name: self._summary(agg) for name, agg in aggregates.items()}
        cross_block_window = self._window(self.keys, self.blocks)
        carry_exprs = {
            f"_carried_{name}": agg.over(cross_block_window, name)
            for name, agg in aggregates.items()
        }
        carry_values = (
            skewed_rows.groupBy(*block_key)
            .agg(*alias_expressions(**summary_exprs))
            .select(
                *block_key,
                *alias_expressions(
                    **carry_exprs,
                    _blocks=count_in_group().over(cross_block_window, "1"),
                ),
            )
            .filter("_blocks > 1")
        )

        local_window = self._window(block_key, self.order)
        local_exprs = {
            f"_local_{name}": agg.over(local_window, agg.value)
            for name, agg in aggregates.items()
        }
        merged_exprs = {
            name: agg.combine(f"_carried_{name}", f"_local_{name}")
            for name, agg in aggregates.items()
        }
        return (
            rows.select("*", *alias_expressions(**local_exprs))
            .join(carry_values, block_key, "left")
            .select(*rows.columns, *alias_expressions(**merged_exprs))
        )

    def _first_copies(self, rows: DataFrame, block: Sequence[str]) -> DataFrame:
        value_columns = [
            column for column in rows.columns if column not in (*block, *self.order)
        ]
        # A window buffers its whole partition, so partition by the order columns too. Descending
        # windows skip this: Spark sorts partition keys ascending, which would force a second sort.
        partition_columns = block if self.descending else [*block, *self.order]
        window_spec = self._window(partition_columns, [*self.order, *value_columns])
        is_first = alias_expressions(
            _first=f"rank() OVER ({window_spec}) = row_number() OVER ({window_spec})"
        )
        return (
            rows.repartition(*block)
            .select("*", *is_first)
            .filter("_first")
            .drop("_first")
        )

    def _cut(self, rows: DataFrame) -> DataFrame:
        sort_columns = [*self.keys, *self.order]
        sorted_rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        block_id = shiftright(monotonically_increasing_id(), BLOCK_BITS)
        # Range boundaries are sampled, so materialize the block IDs before they are read twice.
        return materialize(sorted_rows.withColumn("_block", block_id))

    def _cut_like(self, rows: DataFrame, outline: DataFrame) -> DataFrame:
        """Assign block IDs using boundaries sampled at random from ``outline``.

        Skewed groups get many boundaries, while typical groups get none.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_boundaries = min(CUTS_PER_PARTITION * num_partitions, MAX_CUTS)
        sort_key = f"struct({', '.join(self.order)})"
        sampled_rows = (
            outline.select(*self.keys, *self.order)
            .orderBy(rand(0))
            .limit(num_boundaries)
        )
        boundaries = sampled_rows.groupBy(*self.keys).agg(
            *alias_expressions(_cuts=f"sort_array(collect_set({sort_key}))")
        )
        rows_with_blocks = lookup_join(rows, boundaries, self.keys, "left").withColumn(
            "_block", lit(0)
        )
        # Binary search for the number of boundaries at or before each row.
        for step in (1 << bit for bit in reversed(range(num_boundaries.bit_length()))):
            boundary_reached = f"get(_cuts, _block + {step - 1}) <= {sort_key}"
            rows_with_blocks = rows_with_blocks.withColumn(
                "_block", expr(f"_block + IF({boundary_reached}, {step}, 0)")
            )
        return rows_with_blocks.select(
            *rows.columns, "_block", *alias_expressions(_divided="_cuts IS NOT NULL")
        )

    def _window(self, partition_columns: Sequence[str], order: Sequence[str]) -> str:
        direction = "DESC" if self.descending else "ASC"
        order_by = "ORDER BY " + ", ".join(f"{column} {direction}" for column in order)
        return (
            f"PARTITION BY {', '.join(partition_columns)} {order_by}"
            if partition_columns
            else order_by
        )

    def _summary(self, agg: MergeableAggregate) -> str:
        if agg.kind == "sum":
            return f"sum({agg.value})"
        agg_function = "min_by" if self.descending else "max_by"
        sort_key = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        return f"{agg_function}({agg.value}, IF({agg.value} IS NULL, NULL, {sort_key}))"


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate a shuffle partition count from input size, with the session setting as a minimum."""
    configured_partitions = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        configured_partitions,
        min(estimate_input_bytes(rows) // PARTITION_BYTES + 1, MAX_PARTITIONS),
    )


def repartition_input_splits(rows: DataFrame, key: str) -> DataFrame:
    """Repartition freshly read ``rows`` by ``key`` into partitions of bounded size.

    Above ``STREAMED_PARTITIONS`` partitions, a task would buffer its whole input split in memory.
    Inputs that may need more are therefore shuffled twice: adaptive query execution splits the
    first shuffle's partitions into small tasks, and only those tasks buffer their rows.
    """
    num_partitions = estimate_shuffle_partitions(rows)
    max_single_shuffle_bytes = STREAMED_PARTITIONS * PARTITION_BYTES
    if (
        num_partitions <= STREAMED_PARTITIONS
        or 0 < estimate_input_bytes(rows) <= max_single_shuffle_bytes
    ):
        return rows.hint("rebalance", min(num_partitions, STREAMED_PARTITIONS), key)
    # Use a temporary key column, or Spark would optimize away the first of two adjacent shuffles.
    rebalanced_rows = rows.withColumn("_key", col(key)).hint(
        "rebalance", STREAMED_PARTITIONS, "_key"
    )
    return rebalanced_rows.drop("_key").hint("rebalance", num_partitions, key)


def aggregate_small_groups(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Compute SQL ``aggregates`` for ``keys`` that have few rows each, keeping task size bounded.

    A standard aggregation uses the session's fixed partition count, and each task sorts its share
    of all groups. Here the partition count scales with the input, and adaptive query execution
    coalesces small partitions.
    """
    # Rebalance on a hash: using the keys directly causes a second shuffle if one is a constant.
    rebalanced_rows = rows.withColumn("_hash", F.hash(*keys)).hint(
        "rebalance", estimate_shuffle_partitions(rows), "_hash"
    )
    return (
        rebalanced_rows.groupBy(*keys, "_hash")
        .agg(*alias_expressions(**aggregates))
        .drop("_hash")
    )


def pre_deduplicate(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, ahead of global deduplication.

    When rows are shuffled without partial aggregation, as in streaming, every duplicate of a
    repeatedly sent row would otherwise reach one task. Only one batch is held in memory at a time.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


class LookupTable:
    """A lookup table with a few rows per key, for joining to data with potentially skewed keys.

    The table's size is measured as it is materialized. Within ``BROADCAST_BYTES`` and
    ``BROADCAST_ROWS``, it is broadcast to avoid shuffling the other side. Larger tables use a
    shuffle join with the hottest keys salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        row_bytes_expr = " + ".join(
            _bytes(f"`{field.name}`", field.dataType) for field in table.schema
        )
        total_bytes_expr = f"coalesce(sum({row_bytes_expr}), 0)"
        self.table, metrics = materialize_with_metrics(
            table, size=total_bytes_expr, rows="count(*)"
        )
        self.keys = list(keys)
        self._bytes = metrics["size"]
        self._rows = metrics["rows"]

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self._bytes == 0

    def join_to(
        self, rows: DataFrame, how: JoinType = "inner", outline: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows``, as the left side, to this table.

        Hot key detection evaluates ``rows`` a second time, unless ``outline`` provides a cheaper
        source of approximately the same keys.
        """
        if self._bytes <= BROADCAST_BYTES and self._rows <= BROADCAST_ROWS:
            return rows.join(broadcast(self.table), self.keys, how)
        if how == "left_semi":
            rows = self._likely_matches(rows)
        return self._salted_join(rows, how, rows if outline is None else outline)

    def _likely_matches(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` without shuffling them, keeping every match and a few false positives.

        The join keys are broadcast as a bounded-size Bloom filter: each sets three bits of one word.
        """
        if rows.select(*self.keys).dtypes != self.table.select(*self.keys).dtypes:
            return rows  # Equal values of different types have different hashes.
        key_hash = f"xxhash64({', '.join(self.keys)})"
        word_index = alias_expressions(
            _word=f"pmod({key_hash} >> 18, {BROADCAST_ROWS})"
        )
        bit_mask = " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
        bloom_filter = materialize(
            self.table.groupBy(*word_index).agg(
                *alias_expressions(_bits=f"bit_or({bit_mask})")
            )
        )
        probed_rows = rows.select("*", *word_index).join(
            broadcast(bloom_filter), "_word"
        )
        return probed_rows.filter(f"(({bit_mask}) & ~_bits) = 0").drop("_word", "_bits")

    def _salted_join(
        self, rows: DataFrame, how: JoinType, outline: DataFrame
    ) -> DataFrame:
        """Join with the most frequent keys salted, replicating their lookup rows for each salt.

        Sampling only determines which keys are salted; it does not affect the join result.
        """
        keys = self.keys
        key_counts = (
            outline.select(*keys).sample(HOT_KEY_SAMPLE, seed=0).groupBy(*keys).count()
        )
        hot_keys = key_counts.orderBy(desc("count")).limit(HOT_KEYS)
        salt_count_expr = f"int(least(ceil(count / {HOT_KEY_SAMPLE}D / {1 << BLOCK_BITS}), {MAX_SALTS}))"
        salt_counts = broadcast(
            materialize(
                hot_keys.select(*keys, *alias_expressions(_salts=salt_count_expr))
            )
        )
        num_salts = coalesce("_salts", lit(1))
        # Rows with a null join key never match, so they can take any salt.
        has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
        # The input partition ID spreads out even identical rows and is stable across task retries.
        row_hash = F.hash(spark_partition_id(), *rows.columns)
        salt = pmod(row_hash, when(has_null_key, MAX_SALTS).otherwise(num_salts))
        salted_rows = (
            rows.join(salt_counts, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))
        replicated_table = (
            self.table.join(salt_counts, keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def _bytes(value: str, kind: DataType) -> str:
    """Build SQL that estimates the in-row size in bytes of a ``value`` of data type ``kind``."""
    if isinstance(kind, StructType):
        field_sizes = [
            _bytes(f"{value}.`{field.name}`", field.dataType) for field in kind
        ]
        return f"({' + '.join(['8L', *field_sizes])})"
    if isinstance(kind, (ArrayType, MapType)):
        return f"(8L + coalesce(8L * size({value}) + octet_length(string({value})), 0))"
    if isinstance(kind, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({value}), 0))"
    return "8L"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`LookupTable`."""
    return LookupTable(table, keys).join_to(rows, how)
