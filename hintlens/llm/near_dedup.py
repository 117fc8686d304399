"""Clusters near-duplicate documents with a Chosen Path similarity join on their shingle sets.

See Christiani, Pagh and Sivertsen (2018), "Scalable and Robust Set Similarity Join".

1. Reduce each shingle set to its MinHash tokens and deduplicate identical sets.
2. At each tree node, sample some token positions and split the documents by their values there.
   Oversized nodes are split recursively, unless their documents are too similar for a split to
   separate them; these are *dense nodes*. Similar documents tend to share a path, and enough
   independent trees are built for a pair at the threshold to share a leaf or dense node with the
   target probability.
3. Compare all pairs in each leaf on their tokens to get candidate groups. Merge overlapping groups
   and dense nodes into pools, so that a text is fetched about once rather than once per tree.
4. Hash-partition each pool into blocks and replicate its most typical document, the *hub*, to every
   block. Verify the pairs within each block on full shingle sets and emit only a spanning forest.
5. This connects most of a pool into one component, the *core*, where further links are redundant.
   Most of the remaining, *unmatched* documents have too many exclusive shingles to match any member
   and are pruned. The rest are compared with the whole pool, one pair of blocks at a time.

A pool of any size therefore gets exactly the components of an all-pairs comparison, at a cost of
its block count times the number of unmatched blocks left after pruning. No step emits all pairs,
and every leaf and block has a bounded load.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from hintlens.functions.columns import alias_expressions
from hintlens.llm.batches import (
    binary_array,
    map_texts,
    lengths_to_offsets,
    get_bytes_and_offsets,
    readable,
    struct_array,
    rebatch_by_key,
)
from hintlens.llm.components import connected_components, local_components
from hintlens.llm.corpus import document_key, unique_column_name
from hintlens.llm.shingles import SHINGLE_WORDS, shingle_sets
from hintlens.operators.skew import LookupTable, lookup_join
from hintlens.session import materialize, materialize_with_metrics

TOKENS = 128
BRANCH_TOKENS = 2
# Expected number of a node's branches on which a pair at the threshold collides. Above 1, the
# probability that the pair shares at least one path does not vanish with depth.
GROWTH = 1.25
# A node is dense if its mean pairwise similarity reaches this fraction of the threshold. Any other
# node passes on at most GROWTH * MASS_SHARE ** 2 of its pairs, so trees have logarithmic depth.
MASS_SHARE = 0.75
MAX_DEPTH = 200
# A pair is a candidate unless its matching token count is more than this many standard deviations
# below the count expected at the threshold.
SKETCH_DEVIATIONS = 4.5

# A document's load is 1 per SHINGLES_PER_LOAD shingles, capped at MAX_DOCUMENT_LOAD.
SHINGLES_PER_LOAD = 4096
MAX_DOCUMENT_LOAD = 32
LEAF_LOAD = 256
# Maximum number of partner blocks that one task replicates a block to.
PARTNERS_PER_TASK = 256

_SLICE_BYTES = 1 << 20
_SIGNS = TOKENS // BRANCH_TOKENS
_SKETCH = (
    "n_shingles BIGINT, digest BINARY, tokens ARRAY<INT>, sketch BINARY, signs BIGINT"
)
_BLOCK = pa.struct(dict.fromkeys(["ids", "sizes", "shingles", "holders"], pa.binary()))
_HOLDERS = pa.list_(pa.struct({"shingle": pa.int64(), "doc_id": pa.int64()}))
_LINKS = pa.list_(pa.struct({"one": pa.int64(), "other": pa.int64()}))


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = SHINGLE_WORDS,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    A document is represented by its distinct shingles of ``width`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity, computed
    on 64-bit hashes of all shingles, is at least ``percent`` percent. The minimum id in a component
    is its ``component_id``, and that document is kept. A link at the threshold is found with
    probability ``recall`` regardless of corpus or cluster size, and more similar pairs are far less
    likely to be missed.

    Texts that are null or have no words are never linked. Rows are deduplicated by id, keeping the
    text with the lowest hash. Rows with a null id are dropped. Empty input returns no rows.
    """
    if not 0 < percent <= 100 or not 0 < recall < 1:
        raise ValueError("percent must be from 1 to 100, and recall between 0 and 1")
    docs = docs.select(col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    docs = docs.withColumn("text_hash", xxhash64("text"))
    sketches = materialize(_sketch_documents(docs, width, seed))

    members = _with_canonical_ids(sketches)
    load = least(ceil(col("n_shingles") / SHINGLES_PER_LOAD), lit(MAX_DOCUMENT_LOAD))
    deduped = sketches.join(members.where("doc_id = first"), "row", "left_semi")
    deduped = materialize(deduped.drop("row", "digest").withColumn("load", load))

    leaves, dense_nodes = _grow_trees(
        deduped, percent / 100, num_trees_for_recall(percent / 100, recall), seed
    )
    groups = _find_candidate_groups(
        reduce(DataFrame.unionByName, leaves), deduped, percent / 100
    )
    pools = _build_candidate_pools(
        reduce(DataFrame.unionByName, dense_nodes, groups), deduped
    )
    components = _find_verified_components(
        pools, _fetch_pool_texts(pools, docs), percent, width
    )

    members = members.withColumn("node", coalesce("first", "doc_id"))
    component = coalesce("component", "node")
    return members.join(components, "node", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        (col("doc_id") == component).alias("kept"),
    )


def keep_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per kept document, and one per distinct text with a null id."""
    join_key = unique_column_name(docs)
    kept_col = f"{join_key}_"
    # A nullable hash would give the keys different types, and the cast would cost a second shuffle.
    text_hash = coalesce("text_hash", lit(0)).alias("text_hash")
    kept_keys = (
        clusters.where("kept")
        .select(struct("doc_id", text_hash), "kept")
        .toDF(join_key, kept_col)
    )
    flagged = (
        docs.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(kept_keys, join_key, "left")
    )
    return flagged.where(col(kept_col) | col("doc_id").isNull()).drop(
        join_key, kept_col
    )


def num_trees_for_recall(similarity: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` at ``similarity``, at any depth."""
    collision_prob = similarity**BRANCH_TOKENS
    extra_branch_prob, branches = math.modf(GROWTH / collision_prob)
    survival_prob = 1.0
    for _ in range(MAX_DEPTH):
        branch_miss_prob = 1 - collision_prob * survival_prob
        survival_prob = 1 - branch_miss_prob**branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    tree_miss_prob = 1 - collision_prob * survival_prob
    return (
        math.ceil(math.log(1 - recall) / math.log(tree_miss_prob))
        if tree_miss_prob
        else 1
    )


def _sketch_documents(docs: DataFrame, width: int, seed: int) -> DataFrame:
    # Multiplying by an odd number permutes the 32-bit integers.
    permutations = (
        np.random.default_rng(seed).integers(0, 1 << 32, (TOKENS, 1), np.uint32) | 1
    )

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts.cast(pa.large_binary()).to_pylist(), width)
        tokens = np.full((len(sets), TOKENS), np.iinfo(np.uint32).max, np.uint32)
        for signature, shingles in zip(tokens, sets):
            for start in range(0, len(shingles), 1024):
                permuted = permutations * shingles[start : start + 1024].astype(
                    np.uint32
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * TOKENS
        parities = (
            np.bitwise_count(tokens).reshape(-1, _SIGNS, BRANCH_TOKENS).sum(axis=2) % 2
        )
        return struct_array(
            n_shingles=np.fromiter(map(len, sets), np.int64),
            digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
            tokens=pa.ListArray.from_arrays(offsets, tokens.ravel().view(np.int32)),
            # One byte per token is enough to estimate similarity.
            sketch=binary_array(tokens.ravel().astype(np.uint8), offsets),
            # One parity bit per BRANCH_TOKENS tokens, used to estimate similarity within a node.
            signs=np.packbits(parities.astype(bool)).view(np.int64),
        )

    sketch = map_texts("text", lambda: sketch_batch, _SKETCH, _SLICE_BYTES)
    sketched = docs.select("doc_id", "text_hash", sketch.alias("measured"))
    row_id = monotonically_increasing_id().alias("row")
    return sketched.select(row_id, "doc_id", "text_hash", "measured.*")


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Select one ``row`` per document and add ``first``, the minimum id with the same shingles."""
    min_row = F.min(struct("text_hash", "row", "n_shingles", "digest")).alias("chosen")
    documents = materialize(
        sketches.groupBy("doc_id").agg(min_row).select("doc_id", "chosen.*")
    )
    canonical_ids = (
        documents.where("n_shingles > 0")
        .groupBy("digest")
        .agg(*alias_expressions(first="min(doc_id)"))
    )
    return materialize(
        documents.join(materialize(canonical_ids), "digest", "left").drop("digest")
    )


def _split_nodes(rows: DataFrame, branches: Column) -> DataFrame:
    """Explode each row into ``branches`` child nodes, each hashed on separately sampled tokens."""
    positions = (
        f"int(pmod(xxhash64(node, branch, {i}), {TOKENS}))"
        for i in range(BRANCH_TOKENS)
    )
    child_sql = (
        f"xxhash64(node, branch, {', '.join(f'tokens[{pos}]' for pos in positions)})"
    )
    rows = rows.withColumn("branches", branches)
    children = expr(f"transform(sequence(1, branches), branch -> {child_sql})")
    return rows.select("doc_id", "load", "signs", explode(children).alias("node"))


def _grow_trees(
    sketches: DataFrame, similarity: float, num_trees: int, seed: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the trees; return the members of non-singleton leaves and of dense nodes, per level."""
    extra_branch_prob, branches = math.modf(GROWTH / similarity**BRANCH_TOKENS)
    fan_out = int(branches) + (
        pmod(xxhash64("node"), 1000) < 1000 * extra_branch_prob
    ).cast("int")
    typicality = alias_expressions(
        typicality=f"documents * ({_SIGNS} - bit_count(signs ^ usual_signs))"
    )

    assignments = _split_nodes(sketches.withColumn("node", lit(seed)), lit(num_trees))
    leaves = []
    dense_nodes = []
    for _ in range(MAX_DEPTH):
        sizes = assignments.groupBy("node").agg(
            *alias_expressions(total="sum(load)", documents="count(*)")
        )
        sizes, metrics = materialize_with_metrics(
            sizes.where("documents > 1"), most="max(total)"
        )
        assignments = assignments.join(sizes, "node")
        if (metrics["most"] or 0) <= LEAF_LOAD:
            return [*leaves, assignments], dense_nodes
        assignments = materialize(assignments)
        leaves.append(assignments.where(col("total") <= LEAF_LOAD))

        oversized = assignments.where(col("total") > LEAF_LOAD)
        nodes, metrics = materialize_with_metrics(
            _summarize_nodes(oversized, similarity), done="every(is_mass)"
        )
        oversized = lookup_join(oversized, nodes, ["node"])
        dense_nodes.append(
            oversized.where("is_mass").select("doc_id", "load", "root", *typicality)
        )
        if metrics["done"]:
            return leaves, dense_nodes
        to_split = oversized.where("NOT is_mass").select("doc_id", "node")
        sketches = materialize(sketches.drop("sketch").join(to_split, "doc_id", "semi"))
        assignments = materialize(
            _split_nodes(to_split.join(sketches, "doc_id"), fan_out)
        )
    raise RuntimeError(f"nodes are still crowded after {MAX_DEPTH} levels")


def _summarize_nodes(oversized: DataFrame, similarity: float) -> DataFrame:
    """Return each node's minimum id ``root``, majority bits ``usual_signs`` and ``is_mass`` flag.

    ``is_mass`` marks dense nodes. The mean square of the per-bit sign means estimates the
    probability that two members collide on a branch.
    """
    bit_sums_sql = ", ".join(f"sum(getbit(signs, {bit}))" for bit in range(_SIGNS))
    nodes = oversized.groupBy("node", "documents").agg(
        *alias_expressions(root="min(doc_id)", ones=f"array({bit_sums_sql})")
    )
    collision_prob_sql = f"aggregate(ones, 0D, (sum, n) -> sum + pow(2 * n / documents - 1, 2)) / {_SIGNS}"
    majority_sql = "aggregate(reverse(ones), 0L, (bits, n) -> shiftleft(bits, 1) | int(2 * n > documents))"
    is_dense = expr(collision_prob_sql) >= (MASS_SHARE * similarity) ** BRANCH_TOKENS
    return nodes.select(
        "node",
        "root",
        *alias_expressions(usual_signs=majority_sql),
        is_dense.alias("is_mass"),
    )


def _find_candidate_groups(
    leaves: DataFrame, sketches: DataFrame, similarity: float
) -> DataFrame:
    """Return the members of each leaf's candidate groups, with the minimum id as ``root``."""
    stddev = math.sqrt(TOKENS * similarity * (1 - similarity))
    compare = partial(
        _compare_leaves, agreeing=TOKENS * similarity - SKETCH_DEVIATIONS * stddev
    )
    rows = leaves.select(col("node").alias("leaf"), "doc_id")
    rows = rows.join(sketches.select("doc_id", "load", "sketch"), "doc_id")
    rows = rows.repartition("leaf").sortWithinPartitions("leaf", "doc_id")
    groups = rows.mapInArrow(compare, "doc_id LONG, load LONG, root LONG")
    return materialize(groups).withColumn("typicality", lit(1))


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], agreeing: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "leaf"):
        leaf_ids = batch["leaf"].to_numpy()
        sketches = get_bytes_and_offsets(batch["sketch"])[0].reshape(-1, TOKENS)
        rows = np.arange(len(batch))
        max_offsets = np.searchsorted(leaf_ids, leaf_ids, side="right") - rows - 1
        src, dst = [rows[:0]], [rows[:0]]
        for offset in range(1, max_offsets.max() + 1):
            rows = rows[max_offsets[rows] >= offset]
            matches = rows[
                (sketches[rows] == sketches[rows + offset]).sum(axis=1) >= agreeing
            ]
            src.append(matches)
            dst.append(matches + offset)
        root = local_components(len(batch), np.concatenate(src), np.concatenate(dst))
        members = batch.select(["doc_id", "load"])
        members = members.append_column("root", batch["doc_id"].take(root))
        yield members.filter(np.bincount(root)[root] > 1)


def _num_blocks_sql(load: str) -> str:
    """Return SQL for the number of blocks needed for ``load``, at half of ``LEAF_LOAD`` each."""
    return f"ceil(2 * ({load}) / {LEAF_LOAD})"


def _build_candidate_pools(groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the members of each ``pool``, with its number of ``blocks`` and its ``hub``.

    Each group is assigned to the pool of the minimum id that shares any group with its root, so a
    group is never split across pools.
    """
    root_to_pool = groups.groupBy("doc_id").agg(F.min("root")).toDF("root", "pool")
    pooled = groups.join(materialize(root_to_pool), "root").groupBy(
        "pool", "doc_id", "load"
    )
    members = materialize(pooled.agg(*alias_expressions(typicality="sum(typicality)")))
    pools = members.groupBy("pool").agg(
        *alias_expressions(
            blocks=_num_blocks_sql("sum(load)"),
            hub="min_by(doc_id, struct(-typicality, doc_id))",
        )
    )
    members = members.join(materialize(pools), "pool").drop("typicality")
    return materialize(
        members.join(sketches.select("doc_id", "text_hash", "n_shingles"), "doc_id")
    )


def _fetch_pool_texts(pools: DataFrame, docs: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "text_hash"]
    texts = lookup_join(
        docs, pools.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    texts = texts.dropDuplicates(["doc_id"]).select(
        "doc_id", readable("text").alias("text")
    )
    return materialize(texts)


def _find_verified_components(
    pools: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return the connected components formed by the verified links within each pool."""
    block_cols = alias_expressions(
        doc_id="explode(array(doc_id, hub))", block="pmod(xxhash64(doc_id), blocks)"
    )
    assignments = materialize(pools.select("pool", *block_cols).distinct())
    components = connected_components(
        _find_intra_block_links(assignments.join(texts, "doc_id"), percent, width)
    )

    assignments = LookupTable(
        _reassign_unmatched_blocks(pools.where("blocks > 1"), components), ["doc_id"]
    )
    if not assignments.is_empty():
        unresolved = pools.join(assignments.table, ["pool", "doc_id"], "semi")
        candidates = _prune_candidates(
            unresolved,
            _count_exclusive_shingles(assignments.join_to(texts), width),
            percent,
        )
        assignments = LookupTable(
            _reassign_unmatched_blocks(candidates, components), ["doc_id"]
        )
    if assignments.is_empty():
        return components
    links = _links_between(assignments.join_to(texts), percent, width)
    return connected_components(components.union(links))


def _reassign_unmatched_blocks(pools: DataFrame, components: DataFrame) -> DataFrame:
    """Reassign blocks in pools with unmatched documents: unmatched blocks first, then core blocks.

    Each block is compared with the pool's first ``partners`` blocks, so core blocks are never
    compared with each other.
    """
    members = pools.join(components.toDF("doc_id", "component"), "doc_id", "left")
    members = members.select(
        "pool",
        "doc_id",
        "load",
        *alias_expressions(component="coalesce(component, doc_id)"),
    )
    layout_aggs = alias_expressions(
        core="min_by(component, struct(-load, component))",
        cores=_num_blocks_sql("max(load)"),
        strays=_num_blocks_sql("sum(load) - max(load)"),
    )
    component_loads = members.groupBy("pool", "component").agg(
        *alias_expressions(load="sum(load)")
    )
    layouts = materialize(
        component_loads.groupBy("pool").agg(*layout_aggs).where("strays > 0")
    )
    hash_sql = "xxhash64(doc_id)"
    block_cols = alias_expressions(
        block=f"IF(component = core, strays + pmod({hash_sql}, cores), pmod({hash_sql}, strays))",
        partners="IF(component = core, strays, strays + cores)",
    )
    return members.join(layouts, "pool").select("pool", "doc_id", *block_cols)


def _count_exclusive_shingles(seated: DataFrame, width: int) -> DataFrame:
    """Count the shingles exclusive to each document within its pool, omitting zero counts."""

    def find_exclusive_owners(block: dict[str, bytes]) -> list[tuple]:
        ids, shingles = (
            np.frombuffer(block[field], np.int64) for field in ("ids", "shingles")
        )
        bitmap = np.frombuffer(block["holders"], np.uint8).reshape(len(shingles), -1)
        _, bit_length = np.frexp(bitmap.max(axis=1))
        doc_index = 8 * (bitmap.argmax(axis=1) + 1) - bit_length
        owner_ids = np.where(
            np.bitwise_count(bitmap).sum(axis=1) == 1, ids[doc_index], None
        )
        return list(zip(shingles.tolist(), owner_ids.tolist()))

    owners = _map_blocks(seated, find_exclusive_owners, _HOLDERS, width).select(
        "pool", inline("result")
    )
    shingles = owners.groupBy("pool", "shingle").agg(
        *alias_expressions(doc_id="min(doc_id)", blocks="count(*)")
    )
    return (
        shingles.where("blocks = 1 AND doc_id IS NOT NULL")
        .groupBy("pool", "doc_id")
        .count()
    )


def _prune_candidates(
    members: DataFrame, exclusive_counts: DataFrame, percent: int
) -> DataFrame:
    """Drop members whose set size and exclusive shingle count rule out every link.

    A document can share only its non-exclusive shingles, which gives an upper bound, ``reach``, on
    the set size of a match. Two documents can be linked only if each is within the other's bound.
    """
    bound_sql = (
        f"(100 * n_shingles - {100 + percent} * coalesce(count, 0)) DIV {percent}"
    )
    members = members.join(exclusive_counts, ["pool", "doc_id"], "left").withColumn(
        "reach", expr(bound_sql)
    )
    members = materialize(members)
    size_bounds = members.selectExpr(
        "pool", "stack(2, n_shingles, reach, reach, 0L) AS (size, reach)"
    )
    # One row per size, with the maximum bound among members of that size or smaller.
    running_max = alias_expressions(
        reach="size", furthest="max(reach) OVER (PARTITION BY pool ORDER BY size)"
    )
    sizes = size_bounds.groupBy("pool", "size").agg(
        *alias_expressions(reach="max(reach)")
    )
    with_bounds = lookup_join(
        members, sizes.select("pool", *running_max), ["pool", "reach"]
    )
    return with_bounds.where("n_shingles <= furthest")


def _map_blocks(
    seated: DataFrame, func: Callable, return_type: pa.DataType, width: int
) -> DataFrame:
    """Apply ``func`` to each block's full shingle sets and return one ``result`` row per block."""

    def process_batch(texts: pa.Array, ids: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.list_(pa.large_binary())), ids)
        encoded = (
            _encode_block(doc_ids.as_py(), shingle_sets(doc_texts.as_py(), width))
            for doc_texts, doc_ids in pairs
        )
        return pa.array(map(func, encoded), return_type)

    members = collect_list(struct("doc_id", "text")).alias("members")
    blocks = seated.groupBy(*seated.drop("doc_id", "text").columns).agg(members)
    # Mark the UDF nondeterministic so a filter Spark infers on the result does not run it twice.
    block_udf = arrow_udf(
        process_batch, from_arrow_type(return_type)
    ).asNondeterministic()
    return blocks.withColumn(
        "result", block_udf("members.text", "members.doc_id")
    ).drop("members")


def _encode_block(ids: list[int], sets: list[np.ndarray]) -> dict[str, bytes]:
    """Encode a block as its distinct shingles and a bitmap of the documents that contain each.

    Near duplicates share most of their shingles, so each shingle is stored only once.
    """
    sizes = np.fromiter(map(len, sets), np.int64)
    shingles, rows = np.unique(np.concatenate(sets), return_inverse=True)
    bitmap = np.zeros((len(shingles), math.ceil(len(sets) / 8)), np.uint8)
    for doc_index, shingle_rows in enumerate(
        np.split(rows, lengths_to_offsets(sizes)[1:-1])
    ):
        bitmap[shingle_rows, doc_index // 8] |= 0x80 >> doc_index % 8
    fields = np.array(ids, np.int64), sizes, shingles, bitmap
    return {name: values.tobytes() for name, values in zip(_BLOCK.names, fields)}


def _find_intra_block_links(seated: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare all pairs within each block and return the spanning forest links."""
    forests = _map_blocks(
        seated,
        lambda block: _build_spanning_forest(block, block, percent),
        _LINKS,
        width,
    )
    return forests.select(inline("result"))


def _links_between(seated: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare each block with its ``partners`` and return the spanning forest links."""

    def verify_pairs(block_pairs: pa.Array) -> pa.Array:
        pairs = (block_pair.as_py() for block_pair in block_pairs)
        return pa.array(
            (_build_spanning_forest(pair[0], pair[-1], percent) for pair in pairs),
            _LINKS,
        )

    chunk_starts = expr(f"sequence(0, partners - 1, {PARTNERS_PER_TASK})")
    partner_ids = expr(
        f"sequence(first, least(first + {PARTNERS_PER_TASK}, partners) - 1)"
    )
    paired_blocks = (
        _map_blocks(seated, dict, _BLOCK, width)
        .withColumn("first", explode(chunk_starts))
        .repartition("pool", "block", "first")
        .withColumn("other", explode(partner_ids))
        .groupBy("pool", least("block", "other"), greatest("block", "other"))
        .agg(collect_list("result").alias("sets"))
    )
    return paired_blocks.select(
        inline(arrow_udf(verify_pairs, from_arrow_type(_LINKS))("sets"))
    )


def _build_spanning_forest(
    one: dict, other: dict, percent: int, chunk_size: int = 8192
) -> list[tuple]:
    """Return a spanning forest of the similarity graph between the documents of two blocks."""
    ids, sizes, shingles = (
        [np.frombuffer(block[field], np.int64) for block in (one, other)]
        for field in ("ids", "sizes", "shingles")
    )
    _, *common_rows = np.intersect1d(*shingles, assume_unique=True, return_indices=True)
    bitmaps = [
        np.frombuffer(block["holders"], np.uint8).reshape(len(block_shingles), -1)[rows]
        for block, block_shingles, rows in zip((one, other), shingles, common_rows)
    ]
    overlap = np.zeros((len(ids[0]), len(ids[1])), np.int64)
    for start in range(0, len(common_rows[0]), chunk_size):
        left, right = (
            np.unpackbits(
                bitmap[start : start + chunk_size], axis=1, count=len(doc_ids)
            ).astype(np.float32)
            for bitmap, doc_ids in zip(bitmaps, ids)
        )
        overlap += (left.T @ right).astype(np.int64)

    left, right = np.nonzero(
        100 * overlap >= percent * (sizes[0][:, None] + sizes[1] - overlap)
    )
    members, inverse = np.unique(np.concatenate(ids), return_inverse=True)
    roots = members[
        local_components(len(members), inverse[left], inverse[len(ids[0]) + right])
    ]
    return [
        link for link in zip(members.tolist(), roots.tolist()) if link[0] != link[1]
    ]
