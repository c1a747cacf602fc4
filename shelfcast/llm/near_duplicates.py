"""Cluster near-duplicate documents using b-bit MinHash with exact verification.

Documents with identical shingle sets are deduplicated first, and those that share an LSH band go
into the same bucket. Four passes then cover every pair in a bucket without enumerating the pairs:

1. Compare each member with its bucket's leader. This is linear and connects most of any cluster.
2. In large buckets, compare each member that is still unconnected with a few blocks of the others.
   This is also linear, and connects a large cluster whose leader happens to be an outlier.
3. A passage quoted by many dissimilar texts leaves many components in one bucket. Count shingles
   to prune members with too much unique text to be similar to any other, then compare the rest
   with the member that has the least unique text. This is linear as well.
4. In buckets that still have multiple components, compare the members outside the largest
   component with all members.

Comparisons run in tiles of bounded size, in two stages. The first uses only signatures to filter a
tile to the members that may have a match. The second fetches the text of those members and returns
a spanning forest of verified links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import PassthroughColumns, short_text_hash
from shelfcast.llm.components import LINK_DDL, connected_components
from shelfcast.llm.groups import salted_join, aggregate_by_key
from shelfcast.llm.minhash import SKETCH_DDL, MinHash
from shelfcast.llm.runtime import configure_workers, checkpoint_to_parquet
from shelfcast.llm.words import to_flat_bytes, lengths_to_offsets, slice_by_bytes

# Target shingle count for one side of a tile, and the minimum that each document counts toward it.
TILE_SHINGLES = 1 << 20
MIN_DOCUMENT_SHINGLES = 1 << 10
# With up to this many blocks outside a bucket's largest component, all-pairs beats pruning on cost.
MAX_ALL_PAIRS_BLOCKS = 2

_TILE_KEYS = ["group", "row", "column"]
_TILE_ASSIGNMENT_DDL = (
    "group bigint, row bigint, column bigint, member bigint, component bigint,"
    " is_left boolean, is_right boolean"
)
_TILE_ASSIGNMENT_COLUMNS = [*_TILE_KEYS, "member", "component", "is_left", "is_right"]


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    The component id is the smallest id reachable through a chain of similar texts, and only that
    document is kept. Texts with no words are never linked. Rows with a null id are never linked and
    always kept. Rows that share an id form a single node with the links of all their texts.
    """
    configure_workers(docs.sparkSession)

    @F.arrow_udf(SKETCH_DDL)
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [minhash.sketch(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), short_text_hash("text").alias("tag"), "text"
    )
    sketches = texts.select("doc_id", "tag", compute_sketches("text").alias("sketch"))
    sketches = checkpoint_to_parquet(
        sketches.select(
            "doc_id", "tag", "sketch.*", F.monotonically_increasing_id().alias("member")
        ),
        "sketches",
    )
    roots = _find_duplicate_components(
        sketches.where("n_shingles > 0 and doc_id is not null"), texts, minhash
    )
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, deduplicated by id and text."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).where("not kept").select("doc_id")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    retained_docs = passthrough.rows.join(duplicate_ids, "doc_id", "left_anti")
    dedup_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    ranked_docs = retained_docs.withColumn("copy", F.row_number().over(dedup_window))
    return passthrough.restore(ranked_docs.where("copy = 1"))


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    duplicate_digests = aggregate_by_key(
        sketches, "digest", min_rows=2, first=F.min(F.struct("doc_id", "member"))
    )
    exact_duplicates = salted_join(
        sketches.select("digest", "doc_id", "member"),
        duplicate_digests,
        "digest",
        "member",
    )
    exact_duplicates = checkpoint_to_parquet(
        exact_duplicates.where("member != first.member").selectExpr(
            "member", "doc_id", "first.doc_id as root"
        ),
        "exact-copies",
    )
    bands = sketches.join(exact_duplicates, "member", "left_anti").select(
        F.explode("bands").alias("bucket"), "member"
    )
    bucket_leaders = aggregate_by_key(
        bands, "bucket", min_rows=2, leader=F.min("member")
    )
    buckets = checkpoint_to_parquet(
        salted_join(bands, bucket_leaders, "bucket", "member"), "buckets"
    )

    weight = F.greatest("n_shingles", F.lit(MIN_DOCUMENT_SHINGLES)).alias("weight")
    members = (
        sketches.join(buckets.select("member").distinct(), "member", "left_semi")
        .join(texts, ["doc_id", "tag"])
        .select("member", "doc_id", "n_shingles", weight, "signature", "text")
    )
    members = checkpoint_to_parquet(members.dropDuplicates(["member"]), "candidates")

    links = _link_bucket_members(buckets, members, minhash)
    return connected_components(links.union(exact_duplicates.select("doc_id", "root")))


def _link_bucket_members(
    buckets: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Run the four passes and return links that connect all similar members of each bucket."""
    leader_links = checkpoint_to_parquet(
        _link_tile_members(_build_leader_tiles(buckets, members), members, minhash),
        "leader-links",
    )
    roots = connected_components(leader_links)

    large_buckets = buckets.where(
        F.col("n_rows") > TILE_SHINGLES // MIN_DOCUMENT_SHINGLES
    )
    if not large_buckets.isEmpty():
        tiles = _build_remaining_tiles(
            _get_unresolved_members(large_buckets, members, roots), all_pairs=False
        )
        roots = connected_components(
            roots.union(_link_tile_members(tiles, members, minhash))
        )

    unresolved = _get_unresolved_members(buckets, members, roots)
    needs_pruning = F.col("outside") > MAX_ALL_PAIRS_BLOCKS
    if not unresolved.where(needs_pruning).isEmpty():
        candidates = _prune_candidates(
            unresolved.where(needs_pruning), members, minhash
        )
        tiles = _build_leader_tiles(candidates, members)
        roots = connected_components(
            roots.union(_link_tile_members(tiles, members, minhash))
        )
        unpruned = unresolved.where(~needs_pruning).select("bucket", "member")
        unresolved = _get_unresolved_members(
            unpruned.union(candidates.select("bucket", "member")), members, roots
        )

    return roots.union(
        _link_tile_members(_build_remaining_tiles(unresolved), members, minhash)
    )


def _build_leader_tiles(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Build tiles that compare each leader with the distinct members of all buckets it leads."""
    pairs = buckets.where("member != leader").select("leader", "member").distinct()
    pairs = checkpoint_to_parquet(
        pairs.join(members.select("member", "weight"), "member"), "followers"
    )
    block_counts = aggregate_by_key(
        pairs, "leader", blocks=F.ceil(F.sum("weight") / TILE_SHINGLES)
    )
    tile_assignments = salted_join(pairs, block_counts, "leader", "member").selectExpr(
        "leader as group",
        "0L as row",
        "pmod(xxhash64(member), blocks) as column",
        "explode(array(leader, member)) as component",
    )
    return tile_assignments.distinct().selectExpr(
        "*",
        "component as member",
        "component = group as is_left",
        "component != group as is_right",
    )


def _get_unresolved_members(
    buckets: DataFrame, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of multi-component buckets, each with its current ``component``."""
    member_components = members.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select("member", "weight", F.coalesce("root", "doc_id").alias("component"))
    bucket_members = checkpoint_to_parquet(
        buckets.select("bucket", "member").join(member_components, "member"),
        "labelled-buckets",
    )
    return checkpoint_to_parquet(
        salted_join(
            bucket_members,
            _find_multi_component_buckets(bucket_members),
            "bucket",
            "member",
        ),
        "unsettled",
    )


def _prune_candidates(
    unresolved: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each bucket's members that may still match, and the ``leader`` to compare with first.

    A shingle is unique if no other component contains it. For two members of different components,
    the intersection is at most the shared shingles of either, and the difference is at least the
    unique shingles of both. A member is therefore pruned only if it would miss the threshold even
    against the bucket's lowest unique shingle count.
    """

    @F.arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            minhash.shingle_sets(texts[chunk]) for chunk in slice_by_bytes(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                for hashes, offsets in shingle_sets
            ]
        )

    shingles = members.join(
        unresolved.select("member", "component").distinct(), "member"
    ).select(
        "member",
        "component",
        "n_shingles",
        F.explode(extract_shingles("text")).alias("shingle"),
    )
    spans_components = F.min("component") < F.max("component")
    shared_shingles = aggregate_by_key(
        shingles, "shingle", min_rows=2, is_shared=spans_components
    ).where("is_shared")
    shingle_counts = (
        salted_join(shingles, shared_shingles, "shingle", "member")
        .groupBy("member", "n_shingles")
        .agg(F.count("*").alias("n_shared"))
        .selectExpr("member", "n_shared", "n_shingles - n_shared as n_own")
    )
    members_with_counts = checkpoint_to_parquet(
        unresolved.select("bucket", "member").join(shingle_counts, "member"),
        "shingle-counts",
    )
    bucket_leaders = aggregate_by_key(
        members_with_counts, "bucket", least=F.min(F.struct("n_own", "member"))
    )
    min_union_size = F.col("n_shared") + F.col("n_own") + F.col("least.n_own")
    candidates = salted_join(
        members_with_counts, bucket_leaders, "bucket", "member"
    ).where(100 * F.col("n_shared") >= minhash.percent * min_union_size)
    return checkpoint_to_parquet(
        candidates.selectExpr("bucket", "member", "least.member as leader"), "hopeful"
    )


def _build_remaining_tiles(unresolved: DataFrame, all_pairs: bool = True) -> DataFrame:
    """Build tiles covering all pairs in each unresolved bucket, except within its largest component.

    Members outside that component are hashed into the first blocks, and members inside it into the
    rest. Each outside block is paired with itself and with every later block. If ``all_pairs`` is
    false, a block is paired only with itself, the first outside block and the first inside block.
    """
    block_sql = (
        "if(component = largest, outside + pmod(xxhash64(member), inside),"
        " pmod(xxhash64(member), outside))"
    )
    partners_sql = "sequence(0, if(block < outside, outside + inside, outside) - 1)"
    if not all_pairs:
        limited_partners_sql = "if(block < outside, array(0, block, outside), array())"
        partners_sql = (
            f"if(block in (0, outside), {partners_sql}, {limited_partners_sql})"
        )
    return (
        unresolved.withColumn("block", F.expr(block_sql))
        .withColumn("partner", F.explode(F.expr(partners_sql)))
        .selectExpr(
            "bucket as group",
            "least(block, partner) as row",
            "greatest(block, partner) as column",
            "member",
            "component",
            "block <= partner as is_left",
            "block >= partner as is_right",
        )
    )


def _find_multi_component_buckets(bucket_members: DataFrame) -> DataFrame:
    """Find buckets with multiple components, with block counts inside and outside the ``largest``.

    Texts just below the similarity threshold collide in many buckets, so buckets with identical
    members are deduplicated.
    """
    component_stats = bucket_members.groupBy("bucket", "component").agg(
        F.count("*").alias("n_rows"),
        F.sum("weight").alias("weight"),
        F.bit_xor(F.xxhash64("member")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("weight").alias("total"),
        F.bit_xor("roster").alias("roster"),
        F.max(F.struct("weight", "component")).alias("largest"),
    )
    multi_component_buckets = bucket_stats.where(
        "largest.weight < total"
    ).dropDuplicates(["largest", "total", "roster"])
    block_counts = multi_component_buckets.selectExpr(
        "bucket",
        "n_rows",
        "largest.component as largest",
        f"ceil((total - largest.weight) / {TILE_SHINGLES}) as outside",
        f"ceil(largest.weight / {TILE_SHINGLES}) as inside",
    )
    return checkpoint_to_parquet(block_counts, "mixed-buckets")


def _link_tile_members(
    tile_assignments: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links that connect the similar left and right members of each tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_candidate_pairs(tile, minhash)
        candidate_indices = np.union1d(
            left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
        )
        return tile.select(_TILE_ASSIGNMENT_COLUMNS).take(candidate_indices)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, minhash)

    with_signatures = tile_assignments.join(
        members.select("member", "signature"), "member"
    )
    candidates = with_signatures.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, _TILE_ASSIGNMENT_DDL
    )
    return (
        candidates.join(members, "member")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify_candidates, LINK_DDL)
    )


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices, and a mask of unconnected pairs that may be similar."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    signatures = to_flat_bytes(tile["signature"].combine_chunks())[0].reshape(
        tile.num_rows, -1
    )
    components = tile["component"].to_numpy()
    is_close = (
        minhash.estimates(signatures[left], signatures[right]) >= minhash.min_estimate
    )
    return left, right, is_close & (components[left, None] != components[right])


def _verify_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    left, right, candidate_mask = _find_candidate_pairs(tile, minhash)
    texts = tile["text"].combine_chunks()
    shingle_sets = [
        minhash.shingle_sets(texts[chunk]) for chunk in slice_by_bytes(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_sets])
    distinct_hashes, shingle_ids = np.unique(
        np.concatenate([hashes for hashes, _ in shingle_sets]), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    links = []
    for row, is_candidate in zip(left, candidate_mask):
        candidates = right[is_candidate & (components[right] != components[row])]
        if not len(candidates):
            continue
        has_shingle = np.zeros(len(distinct_hashes), bool)
        has_shingle[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        n_common = np.add.reduceat(
            has_shingle[shingle_ids], offsets[:-1], dtype=np.int64
        )[candidates]
        matches = candidates[
            100 * n_common
            >= minhash.percent * (sizes[row] + sizes[candidates] - n_common)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        links += [
            (doc_ids[row], match_id) for match_id in doc_ids[matches[first_indices]]
        ]
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "root"])
