"""Partitions a corpus into equal-sized shards that colocate similar documents, using only SQL.

Each document is a point whose coordinates are its metadata and length. A k-d tree splits each node
along its widest dimension at the byte-weighted median, until every leaf is one shard. Exact medians
are computed from running sums for all nodes of a level at once, so no node has to fit in a task.
The tree uses only ids and coordinates; texts are shuffled once, to join their shard assignments.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    log,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from hintlens.functions.columns import alias_expressions
from hintlens.llm.corpus import document_key, unique_column_name, with_struct_fields
from hintlens.operators.skew import (
    MergeableAggregate,
    SkewSafeWindow,
    count_before,
    lookup_join,
)
from hintlens.session import materialize, materialize_with_metrics

# Identical texts stay in one shard unless their total size exceeds this fraction of a shard.
WHOLE_GROUP_SHARE = 0.1


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous index within the shard) to each document.

    The shard count is ``shards`` if given, otherwise it is derived from ``target_bytes``. ``size``
    is the text's UTF-8 byte length plus 1, so null and empty texts have size 1. Texts are never
    split: one larger than a shard can leave others undersized or empty. Slots follow ``doc_id``.

    Null is a valid coordinate, and ties are broken by text hash, so one source may span many
    shards. Rows with the same id and text are deduplicated. Empty input produces empty output.
    """
    if (shards is not None and shards < 1) or target_bytes < 1:
        raise ValueError("shards and target_bytes must be positive")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    axes = [*(_to_coordinate(docs, name) for name in dimensions), log(size)]
    coordinates = {f"axis{i}": axis for i, axis in enumerate(axes)}
    min_coordinates = [F.min(axis).alias(axis) for axis in coordinates]

    points = docs.select(
        document_key().alias("document"),
        size.alias("size"),
        *(axis.alias(name) for name, axis in coordinates.items()),
    )
    documents, metrics = materialize_with_metrics(
        points.groupBy("document").agg(F.min("size").alias("size"), *min_coordinates),
        size="coalesce(sum(size), 1)",
        **{axis: f"max({axis}) - min({axis})" for axis in coordinates},
    )
    shards = shards or math.ceil(metrics["size"] / target_bytes)

    documents = _with_assignment_units(
        documents, WHOLE_GROUP_SHARE * metrics["size"] / shards
    )
    units = documents.groupBy("unit").agg(F.sum("size").alias("size"), *min_coordinates)
    units = materialize(units.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    for _ in range(math.ceil(math.log2(shards))):
        units = materialize(
            _split_tree_level(
                units, {axis: metrics[axis] or 1.0 for axis in coordinates}
            )
        )

    assigned = documents.join(units.select("unit", "shard"), "unit")
    assigned = materialize(assigned.select("document", "size", "shard"))
    with_slots = SkewSafeWindow(["shard"], ["document"]).scan(
        assigned, slot=count_before()
    )
    join_key = unique_column_name(docs)
    assignment_col = f"{join_key}_"
    assignments = with_slots.select(
        col("document").alias(join_key),
        struct("size", "shard", "slot").alias(assignment_col),
    )
    joined = (
        docs.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(assignments, join_key)
    )
    return with_struct_fields(joined, col(assignment_col)).drop(
        join_key, assignment_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with files sorted by ``slot``."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _to_coordinate(docs: DataFrame, name: str) -> Column:
    """Convert a column to a coordinate. Non-finite numbers become 0; non-numerics are hashed."""
    if not isinstance(docs.schema[name].dataType, NumericType):
        return F.hash(name).cast("double")
    value = col(name).cast("double")
    return when(F.abs(value) < math.inf, value).otherwise(0.0)


def _with_assignment_units(documents: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add ``unit``, the key shared by documents that must be assigned to the same shard.

    Identical texts share a unit, unless their total size exceeds ``max_group_bytes``, in which case
    each document gets its own.
    """
    documents = documents.withColumn("text_hash", col("document.text_hash"))
    group_sizes = documents.groupBy("text_hash").agg(F.sum("size").alias("weight"))
    oversized_groups = group_sizes.filter(col("weight") > max_group_bytes)
    joined = lookup_join(documents, oversized_groups, ["text_hash"], "left")
    member = when(col("weight").isNotNull(), col("document.doc_id"))
    return joined.withColumn("unit", struct("text_hash", member.alias("member")))


def _split_tree_level(units: DataFrame, extents: dict[str, float]) -> DataFrame:
    """Split one tree level. A node is represented by its first ``shard`` and ``leaves`` count.

    Widths are normalized by the corpus ``extents``. With an odd number of leaves, the split point
    moves from the median so that each child gets bytes in proportion to its leaves.
    """
    widths = array(
        *((F.max(axis) - F.min(axis)) / extent for axis, extent in extents.items())
    )
    nodes = units.groupBy("shard").agg(
        F.sum("size").alias("weight"), widths.alias("widths")
    )
    split_coordinate = f"array({', '.join(extents)})[int(array_position(widths, array_max(widths))) - 1]"
    projected = lookup_join(units, nodes, ["shard"]).withColumn(
        "along", expr(split_coordinate)
    )
    window = SkewSafeWindow(["shard"], ["along", "unit"])
    running_totals = window.scan(
        projected.drop("widths"), below=MergeableAggregate("sum", "size")
    )

    left_leaves = "int(leaves DIV 2)"
    is_left = f"below + size / 2 < weight * ({left_leaves} / leaves)"
    children = alias_expressions(
        shard=f"IF({is_left}, shard, shard + {left_leaves})",
        leaves=f"IF({is_left}, {left_leaves}, leaves - {left_leaves})",
    )
    return running_totals.select("unit", "size", *extents, *children)
