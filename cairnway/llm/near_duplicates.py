"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets collapse into one node. Nodes that share an index key form a
bucket, and every pair within the Hamming radius shares at least one bucket. Enumerating those pairs
would be quadratic in the size of a near-duplicate cluster, so they are resolved in two passes:

1. Compare each node with two near neighbours. This merges most of a cluster into one group.
2. Search buckets that still contain multiple groups exhaustively, in bounded tiles, skipping only
   pairs within the bucket's largest group. A node whose signature is close to one in another group
   is compared with that group's members. A dominant group, which fills most of a bucket, is
   excluded from the tiles: the bucket's other nodes are compared with its members directly, once
   across all the buckets they share.

Every edge is verified on the full shingle sets, and every pair within the radius is resolved.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.llm import minhash
from cairnway.llm.arrays import sanitise_text, make_text_udf
from cairnway.llm.columns import index_range
from cairnway.llm.findings import join_findings, row_key, unique_column_name
from cairnway.llm.minhash import MinHash
from cairnway.operators.graphs import connected_components
from cairnway.operators.joins import lookup_join
from cairnway.sources.scratch import ScratchTable, materialize, materialize_and_measure

# Approximate number of signatures per tile side, and of shingles a task holds in memory.
TILE_SIDE = 1024
BLOCK_SHINGLES = 500_000

# The first pass samples one in this many keys. The second pass catches any pairs it misses.
_NEIGHBOUR_KEY_STEP = 4
# Minimum node count for a bucket's dominant group, which must also hold over half of the bucket.
_FAMILY = 16
# Approximate memory overhead per buffered document, measured in shingles.
_DOCUMENT_WEIGHT = 100


def near_duplicate_groups(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    yields one shingle. A null or blank text yields none and never matches. ``component_id`` is the
    smallest id in the connected component, and the document with that id is kept.

    Each row is evaluated on its own text, even if ids are duplicated. Null ids sort last. Other
    columns are ignored.
    """
    return _assign_duplicate_groups(docs, scheme).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with repeated rows deduplicated."""
    counts = (
        _assign_duplicate_groups(docs, scheme)
        .groupBy("row")
        .agg(F.count_if("kept").alias("kept_rows"))
    )
    duplicates, has_repeated_rows = materialize_and_measure(
        counts.where("kept_rows != 1"), F.bool_or(F.col("kept_rows") > 1)
    )
    count_col = unique_column_name(docs, "kept_rows")
    flagged = join_findings(
        docs, row_key(), duplicates, lambda n: F.struct(n.alias(count_col))
    )
    deduped = flagged.where(F.col(count_col).isNull())
    if has_repeated_rows:
        deduped = deduped.union(
            flagged.where(F.col(count_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(count_col)


def _assign_duplicate_groups(docs: DataFrame, scheme: MinHash) -> DataFrame:
    texts = docs.select(row_key().alias("row"), "text")
    sketch_udf = make_text_udf(
        scheme.sketch, "n_shingles long, fingerprint binary, signature binary"
    )
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchTable(df))

        sketches = stage(
            texts.select("row", sketch_udf("text").alias("s")).select("row", "s.*")
        )
        shingle_sets = stage(_distinct_shingle_sets(sketches))
        entries = stage(_colliding_bucket_entries(shingle_sets, scheme))
        nodes = stage(_join_node_texts(shingle_sets, entries, texts))

        singletons = nodes.select(
            "node", F.col("node").alias("group"), F.lit(1).alias("weight")
        )
        edges = _verify_candidates(
            _nearest_neighbour_candidates(entries, nodes, scheme),
            singletons,
            nodes,
            scheme,
        )
        groups = stage(_assign_weighted_groups(nodes, connected_components(edges)))
        unresolved = stage(_unresolved_bucket_entries(entries, groups))
        dominant_candidates = unresolved.where("has_family").select(
            "node", "group", "largest.*"
        )
        candidates = stage(
            _candidates_within_radius(unresolved, nodes, scheme)
            .union(dominant_candidates)
            .distinct()
        )
        merges = connected_components(
            _verify_candidates(candidates, groups, nodes, scheme)
        )

        component_ids = _component_ids(shingle_sets, groups, merges)
        assigned = lookup_join(
            sketches.drop("signature"), component_ids, ["fingerprint"], "left"
        )
        assigned = assigned.withColumn(
            "component_id", F.coalesce("component_id", "row.doc_id")
        )
        is_canonical = F.col("row.doc_id").eqNullSafe(F.col("component_id"))
        return materialize(
            assigned.select(
                "row", "n_shingles", "component_id", is_canonical.alias("kept")
            )
        )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set, with its smallest id and a representative ``row``."""
    return (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(
            F.min("row").alias("row"),
            F.min("row.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _colliding_bucket_entries(shingle_sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``key``, ``node`` and a random ``neighbour`` for index entries whose keys collide."""
    entries = shingle_sets.select("node", "signature").mapInArrow(
        partial(minhash.index_entries, scheme=scheme), "key long, salt long, node long"
    )
    window = Window.partitionBy("key", "salt").orderBy("order")
    return (
        entries.repartition("key", "salt")
        .withColumn("order", F.xxhash64("key", "node"))
        .withColumns(
            {
                "neighbour": F.lag("node").over(window),
                "next": F.lead("node").over(window),
            }
        )
        .where(F.coalesce("neighbour", "next").isNotNull() | (F.col("salt") != 0))
        .select("key", "node", "neighbour")
    )


def _join_node_texts(
    shingle_sets: DataFrame, entries: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each node that appears in a bucket to its text. Later steps read only these texts."""
    colliding = lookup_join(
        shingle_sets, entries.select("node").distinct(), ["node"], "left_semi"
    )
    matched = lookup_join(texts, colliding.select("row", "node"), ["row"])
    node_texts = matched.groupBy("node").agg(
        sanitise_text(F.first("text")).alias("text")
    )
    return colliding.select("node", "n_shingles", "signature").join(node_texts, "node")


def _nearest_neighbour_candidates(
    entries: DataFrame, nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    """Pair each node with its nearest bucket predecessor and successor by Hamming distance."""

    def hamming_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((scheme.unpacked(left) != scheme.unpacked(right)).sum(axis=1))

    signatures = nodes.select("node", "signature")
    endpoints = F.array(F.col("node"), F.col("neighbour"))
    pair = F.struct("distance", F.sort_array(endpoints).alias("nodes"))
    nearest = (
        entries.where(F.pmod("key", F.lit(_NEIGHBOUR_KEY_STEP)) == 0)
        .select("node", "neighbour")
        .distinct()
        .join(signatures, "node")
        .join(signatures.toDF("neighbour", "other"), "neighbour")
        .withColumn(
            "distance", F.arrow_udf(hamming_distance, "long")("signature", "other")
        )
        .select(pair.alias("pair"), F.posexplode(endpoints).alias("side", "chooser"))
        .groupBy("chooser", "side")
        .agg(F.min("pair").alias("pair"))
        .where(F.col("pair.distance") <= scheme.radius)
        .selectExpr("pair.nodes[0] AS node", "pair.nodes[1] AS target")
        .distinct()
    )
    return materialize(nearest).selectExpr(
        "node", "node AS `group`", "target", "1 AS weight"
    )


def _assign_weighted_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return each node's ``group`` and the group's ``weight``, a memory estimate in shingles."""
    members = nodes.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group"), "n_shingles"
    )
    weight = F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    return lookup_join(members, members.groupBy("group").agg(weight), ["group"]).drop(
        "n_shingles"
    )


def _unresolved_bucket_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the entries of buckets with multiple groups, excluding any dominant group.

    Each entry includes its bucket's ``largest`` group, whether that group is dominant
    (``has_family``), and the ``rows`` and ``columns`` of the tile grid. Near duplicates share many
    keys, so buckets with identical members are deduplicated.
    """
    members = lookup_join(entries.select("key", "node"), groups, ["node"])
    largest = F.max(F.struct("size", F.struct("group", "weight").alias("largest")))
    num_others = F.col("size") - F.col("top.size")
    has_dominant = F.col("top.size") >= F.greatest(num_others + 1, F.lit(_FAMILY))
    buckets = (
        members.groupBy("key", "group", "weight")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("digest"))
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            largest.alias("top"),
            F.bit_xor("digest").alias("digest"),
        )
        .where(num_others > 0)
        .groupBy("digest", "size", "top")
        .agg(F.min("key").alias("key"))
        .select(
            "key",
            "top.largest",
            has_dominant.alias("has_family"),
            _parts(num_others, TILE_SIDE).alias("rows"),
            _parts(
                F.when(has_dominant, num_others).otherwise(F.col("size")), TILE_SIDE
            ).alias("columns"),
        )
    )
    in_dominant_group = F.col("has_family") & (F.col("group") == F.col("largest.group"))
    return lookup_join(members, buckets, ["key"], where=~in_dominant_group)


def _candidates_within_radius(
    unresolved: DataFrame, nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    """Generate candidates covering each bucket's unresolved pairs within the Hamming radius.

    Every entry is replicated as a resident (build side) across one column of its bucket's tile
    grid. Entries outside the largest group are also replicated as probes across one row.
    """
    n_rows, n_cols = F.col("rows"), F.col("columns")
    column = F.pmod(F.hash("node"), n_cols)
    row = F.when(
        F.col("group") != F.col("largest.group"), F.pmod(F.hash("node", "key"), n_rows)
    )
    resident_cells = F.transform(index_range(n_rows), lambda i: i * n_cols + column)
    probe_cells = F.array_compact(
        F.transform(index_range(n_cols), lambda j: row * n_cols + j)
    )
    cell = F.col("cell")
    # Group by node to join each signature once. The list is bounded: at most one entry per key.
    node_entries = F.collect_list(F.struct(*unresolved.drop("node").columns)).alias(
        "entries"
    )
    tiles = (
        unresolved.groupBy("node")
        .agg(node_entries)
        .join(nodes.select("node", "signature"), "node")
        .select("node", "signature", F.inline("entries"))
        .withColumn("cell", F.explode(F.array_union(resident_cells, probe_cells)))
        .select(
            F.xxhash64("key", cell).alias("tile"),
            row.eqNullSafe(F.floor(cell / n_cols)).alias("is_probe"),
            (column == cell % n_cols).alias("is_resident"),
            *("key", "node", "group", "weight", "signature"),
        )
    )
    search_tiles = partial(minhash.near_groups, scheme=scheme)
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_tiles, "node long, `group` long, target long, weight long")
    )


def _verify_candidates(
    candidates: DataFrame, groups: DataFrame, nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return edges between groups for candidates whose node matches a member of ``target``.

    A target's members are hash-partitioned into a number of blocks determined by its ``weight``,
    and each candidate is replicated to all of those blocks.
    """
    num_blocks = _parts(F.col("weight"), BLOCK_SHINGLES)
    probes = candidates.select(
        "node",
        "group",
        "target",
        F.explode(index_range(num_blocks)).alias("block"),
        F.lit(True),
    )
    targets = candidates.select(F.col("target").alias("group")).distinct()
    members = lookup_join(groups, targets, ["group"], "left_semi")
    block = F.pmod(F.hash("node"), num_blocks)
    residents = members.select(
        "node", "group", F.col("group").alias("target"), block, F.lit(False)
    )
    return (
        probes.union(residents)
        .toDF("node", "group", "target", "block", "is_probe")
        .join(nodes.select("node", "text"), "node")
        .repartition("target", "block")
        .sortWithinPartitions("target", "block", "is_probe")
        .mapInArrow(
            partial(minhash.confirmed_links, scheme=scheme), "source long, target long"
        )
        .withColumn("region", F.col("target"))
    )


def _component_ids(
    shingle_sets: DataFrame, groups: DataFrame, merges: DataFrame
) -> DataFrame:
    """Map ``fingerprint`` to ``component_id`` for sets that have duplicates or are in a bucket."""
    merged = lookup_join(groups, merges.toDF("group", "merged"), ["group"], "left")
    members = (
        shingle_sets.join(merged, "node", "left")
        .where(F.col("group").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "first_id",
            F.coalesce("merged", "group", "node").alias("component"),
        )
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return lookup_join(members, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )


def _parts(total: Column, part_size: int) -> Column:
    return F.ceil(total / part_size)
