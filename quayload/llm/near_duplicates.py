"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents with the same shingle set become one node, and nodes that match on a band share a bucket.
A bucket's full set of pairs is never materialized. Members are first compared with its smallest
node (the pivot), which connects a group of near duplicates in linear time. Only members still in
different components are then compared, in tiles of bounded size, so no edge is lost however large
the bucket is. In hot buckets caused by a shared template, an exact similarity bound first prunes
the members that cannot match any other.

Each tile is processed in two passes: the first prunes pairs by signature, and the second uses the
remaining nodes' texts to verify edges against the full shingle sets.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from quayload.llm.components import find_component_roots
from quayload.llm.minhash import SIGNATURE_TYPE, MinHash
from quayload.llm.rows import select_keyed_texts, row_key, unique_column_name
from quayload.llm.scratch import Scratch, stored
from quayload.llm.tasks import Rows, chunk_rows, map_groups, map_rows

# A node takes one slot in a block per this many shingles, which also bounds a tile's size in bytes.
_SHINGLES_PER_SLOT = 4096
# Tile count is quadratic in a bucket's blocks, so buckets with more than this are pruned first.
_HOT_BUCKET_BLOCKS = 8
_TILE_MEMBER_SCHEMA = "tile string, band int, block long, node long, label long"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true if it equals ``doc_id``. A task compares two blocks of about ``block_size``
    nodes at a time. Block size does not affect results.

    A text shorter than a shingle counts as one shingle. A null or wordless text has no shingles and
    forms its own group. Long texts are not truncated. Null ids sort last. Duplicate rows each get
    an output row, and rows that share only an id are separate documents. Other columns are ignored,
    and empty input returns an empty result.
    """
    component_id = col("leader.doc_id")
    return _with_canonical_docs(docs, minhash, block_size).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Keep the lowest-id row of each group from `find_near_duplicate_groups`, with all columns.

    Ties are broken by the smaller text hash. Among rows with the same id and text, an arbitrary one
    is kept.
    """
    key_col = unique_column_name(docs, "key")
    canonical_keys = _with_canonical_docs(docs, minhash, block_size).select(
        col("leader.key").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )


def _with_canonical_docs(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return, for each row, the id and key of its group's canonical document as ``leader``."""
    texts = select_keyed_texts(docs)
    doc_ref = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    with Scratch() as scratch:
        schema = (
            "key binary, doc_id long, n_shingles long, set_key binary, signature binary"
        )
        sketches = scratch.store(map_rows(texts, _sketch, schema, minhash))
        by_shingle_set = sketches.filter("n_shingles > 0").groupBy(
            "set_key", "n_shingles", "signature"
        )
        nodes = by_shingle_set.agg(F.min(doc_ref).alias("first"))
        nodes = scratch.store(nodes.withColumn("node", monotonically_increasing_id()))

        roots = _cluster_nodes(nodes, texts, minhash, block_size, scratch)
        labelled = scratch.store(
            _with_component_labels(nodes.select("node", "set_key", "first"), roots)
        )
        canonical_docs = scratch.store(
            labelled.groupBy("label").agg(F.min("first").alias("leader"))
        )
        canonical_by_set = labelled.join(canonical_docs, "label").select(
            "set_key", "leader"
        )
        canonical_doc = coalesce("leader", doc_ref).alias("leader")
        joined = sketches.join(canonical_by_set, "set_key", "left")
        return stored(joined.select("doc_id", "n_shingles", canonical_doc))


def _cluster_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Find all verified edges and return their component roots (see `find_component_roots`)."""
    members = _find_bucket_members(nodes, minhash, scratch)
    candidate_nodes = nodes.join(members, "node", "left_semi").select(
        "node", "signature", "first.key"
    )
    candidate_texts = texts.join(candidate_nodes, "key").select(
        "node", "signature", "text"
    )
    candidates = scratch.store(candidate_texts.dropDuplicates(["node"]))

    def find_edges(tile_members: DataFrame) -> DataFrame:
        with_signatures = tile_members.join(candidates.drop("text"), "node")
        to_verify = map_groups(
            with_signatures, ["tile"], _prune_tile, _TILE_MEMBER_SCHEMA, minhash
        ).join(candidates, "node")
        return map_groups(
            to_verify, ["tile"], _verify_tile, "node long, root long", minhash
        )

    def label_and_find_unresolved(
        rows: DataFrame, roots: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        labelled = scratch.store(_with_component_labels(rows, roots))
        return labelled, scratch.store(_find_unresolved_buckets(labelled, block_size))

    roots = find_component_roots(find_edges(_build_pivot_tiles(members)), scratch)
    members, buckets = label_and_find_unresolved(members, roots)
    hot_buckets = buckets.filter(col("minors") > _HOT_BUCKET_BLOCKS)
    if not hot_buckets.isEmpty():
        retained = _prune_bucket_members(
            members.join(hot_buckets, "bucket", "left_semi"),
            candidates,
            minhash,
            scratch,
        )
        roots = find_component_roots(
            find_edges(_build_pivot_tiles(retained)).union(roots), scratch
        )
        other_members = members.join(hot_buckets, "bucket", "left_anti")
        members, buckets = label_and_find_unresolved(
            other_members.unionByName(retained), roots
        )
    return find_component_roots(
        find_edges(_remaining_tiles(members, buckets)).union(roots), scratch
    )


def _find_bucket_members(
    nodes: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return the members of each multi-node LSH bucket, with its smallest node as ``pivot``."""
    band_bytes = minhash.band_size * SIGNATURE_TYPE.itemsize
    band = explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    )
    n_slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    banded = nodes.select("*", band).select(
        "node", n_slots, "band", bucket.alias("bucket")
    )
    bounds = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    multi_node_buckets = scratch.store(
        bounds.filter(col("pivot") < col("last")).drop("last")
    )
    return scratch.store(banded.join(multi_node_buckets, "bucket"))


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per node to compare it with its buckets' pivots (at most one per band)."""
    non_pivots = members.filter(col("node") != col("pivot"))
    pivots = non_pivots.groupBy(col("node").alias("owner")).agg(
        collect_set("pivot").alias("all")
    )
    tile_members = pivots.select(
        "owner", explode(array_append("all", col("owner"))).alias("node")
    )
    return tile_members.select(
        col("owner").cast("string").alias("tile"),
        lit(0).alias("band"),
        (col("node") == col("owner")).cast("long").alias("block"),
        "node",
        col("node").alias("label"),
    )


def _find_unresolved_buckets(members: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that span multiple components.

    ``major`` is the label of the largest component. ``majors`` and ``minors`` are the numbers of
    blocks needed for that component and for all the others, respectively.
    """
    sizes = members.groupBy("bucket", "label").agg(F.sum("places").alias("places"))
    buckets = sizes.groupBy("bucket").agg(
        max_by("label", "places").alias("major"),
        ceil(F.max("places") / block_size).alias("majors"),
        ceil((F.sum("places") - F.max("places")) / block_size).alias("minors"),
    )
    return buckets.filter("minors > 0")


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Keep the members that could still match within their bucket and make the likeliest the pivot.

    A shingle that occurs in only one component is private: it adds to the union of any new pair but
    not to its intersection. A node's Jaccard similarity is therefore bounded by its best case
    against the member with the fewest private shingles.
    """
    nodes = (
        members.select("node", "label")
        .distinct()
        .join(candidates.drop("signature"), "node")
    )
    schema = "node long, label long, shingles array<long>"
    shingle_sets = scratch.store(map_rows(nodes, _list_shingles, schema, minhash))
    node_shingles = shingle_sets.select(
        "node", "label", explode("shingles").alias("shingle")
    )
    shared_flags = node_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    counts = node_shingles.join(
        scratch.store(shared_flags.filter("is_shared")), "shingle", "left"
    ).groupBy("node")
    n_shared = count("is_shared")
    counts = counts.agg(
        n_shared.alias("shared"), (count("*") - n_shared).alias("private")
    )

    with_counts = scratch.store(members.join(counts, "node"))
    pivots = with_counts.groupBy("bucket").agg(
        F.min(struct("private", "node")).alias("best")
    )
    min_union_size = col("shared") + col("private") + col("best.private")
    can_match = col("shared") >= floor(minhash.threshold * min_union_size)
    retained = with_counts.join(scratch.store(pivots), "bucket").filter(can_match)
    return scratch.store(
        retained.withColumn("pivot", col("best.node")).select(members.columns)
    )


def _remaining_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members with different labels in each given bucket.

    Each bucket is hash-partitioned into blocks, and a tile is a pair of blocks. The last blocks are
    reserved for the largest component, so they do not need to be compared with each other.
    """
    unresolved = members.join(buckets, "bucket")
    is_major = col("label") == col("major")
    node_hash = xxhash64("node")
    minor_blocks = col("minors")
    major_blocks = col("majors")
    block = when(is_major, minor_blocks + pmod(node_hash, major_blocks)).otherwise(
        pmod(node_hash, minor_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_major, minor_blocks).otherwise(minor_blocks + major_blocks) - 1
    )
    tile_members = unresolved.select(
        "*", block.alias("block"), explode(paired_blocks).alias("faced")
    )
    tile = concat_ws(" ", "bucket", least("block", "faced"), greatest("block", "faced"))
    return tile_members.select(tile.alias("tile"), "band", "block", "node", "label")


def _sketch(rows: Rows, minhash: MinHash) -> Rows:
    for chunk in chunk_rows(rows):
        for row, shingles in zip(
            chunk, minhash.shingle_sets([row.text for row in chunk])
        ):
            set_key = (
                blake2b(shingles, digest_size=16).digest() if len(shingles) else row.key
            )
            yield row.key, row.doc_id, len(shingles), set_key, minhash.signature(
                shingles
            )


def _list_shingles(rows: Rows, minhash: MinHash) -> Rows:
    for chunk in chunk_rows(rows):
        for row, shingles in zip(
            chunk, minhash.shingle_sets([row.text for row in chunk])
        ):
            yield row.node, row.label, shingles.view(np.int64)


def _find_candidate_pairs(members: list, minhash: MinHash) -> np.ndarray:
    """Return a tile's pairs that pass the Bayesian test and did not collide in an earlier band."""
    blocks, labels = np.array([(member.block, member.label) for member in members]).T
    sides = np.arange(len(members)) if blocks.min() == blocks.max() else blocks
    pairs = np.argwhere((sides[:, None] < sides) & (labels[:, None] != labels))
    signatures = np.stack(
        [np.frombuffer(member.signature, SIGNATURE_TYPE) for member in members]
    )
    pairs = minhash.survivors(signatures, pairs)

    bands = signatures.view(f"V{minhash.band_size * SIGNATURE_TYPE.itemsize}")
    for band in bands.T[: members[0].band if len(pairs) else 0]:
        pairs = pairs[band[pairs[:, 0]] != band[pairs[:, 1]]]
    return pairs


def _prune_tile(rows: Rows, minhash: MinHash) -> Rows:
    members = list(rows)
    for member in (
        members[index] for index in np.unique(_find_candidate_pairs(members, minhash))
    ):
        yield member.tile, member.band, member.block, member.node, member.label


def _verify_tile(rows: Rows, minhash: MinHash) -> Rows:
    """Yield a spanning forest of the verified edges between a tile's component labels."""
    members = list(rows)
    labels = [member.label for member in members]
    shingles = minhash.shingle_sets([member.text for member in members])
    for left, right in _find_candidate_pairs(members, minhash).tolist():
        if labels[left] != labels[right] and minhash.are_similar(
            shingles[left], shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
            yield high, low
