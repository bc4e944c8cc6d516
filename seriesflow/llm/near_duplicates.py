"""Near-duplicate detection using min-max hash LSH, with exact verification on full shingle sets.

1. Compute sketches in one pass and pick one representative per distinct shingle set.
2. Bucket representatives by band key. Merge overlapping buckets into candidate groups so that
   each text is shuffled roughly once rather than once per band.
3. Split each group into blocks of bounded size. Each task shingles the texts of a tile (a pair of
   blocks), verifies candidates in memory, and emits at most one link per document. Candidate pairs
   are never materialized as rows.
4. Compare adjacent blocks first. This fully resolves groups of up to three blocks and connects
   large near-duplicate clusters in linear time.
5. In larger groups, prune documents that share too few shingles with other components, e.g. when
   many texts have only one passage in common. Compare the remaining documents outside the largest
   component with all other remaining documents.
"""

from __future__ import annotations

import itertools
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.columns import unique_column_name, with_struct_fields
from seriesflow.llm.components import LINKS_SCHEMA, connected_components
from seriesflow.llm.joins import join_groups
from seriesflow.llm.minmax_hash import SimilarityConfig
from seriesflow.llm.text_arrays import to_list_array, apply_text_udf, slice_batches
from seriesflow.session import broadcast_if_small
from seriesflow.sources.tables import materialize

SHINGLES_PER_BLOCK = 1_000_000
# Per-document overhead, measured in shingles. This also bounds the number of rows per block.
_ROW_OVERHEAD_SHINGLES = 250
# In a ring of up to three blocks, all blocks are adjacent to each other.
_RING_BLOCKS = 3
# Sample 1% of documents to detect skewed buckets (roughly 1,000 documents or more).
_DRAW_ONE_IN, _HUGE_BUCKET_DRAWS = 100, 10


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component; the document with that id is kept.
    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle
    counts as a single shingle. Rows with null or blank text or a null id are never linked and are
    always kept; a null id gives a null component. Duplicate rows get identical results. Different
    texts with the same id are compared separately and their components are merged. Other columns
    are ignored, and empty input gives an empty result. `block_shingles` does not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    sketch = apply_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles long, digest_high long, digest_low long, keys array<long>",
        text=F.col("text"),
    )
    sketches = materialize(with_struct_fields(texts, sketch).drop("text"), "sketches")

    digest_cols = ["digest_high", "digest_low"]
    can_link = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    linkable = sketches.filter(can_link)
    id_bounds = linkable.groupBy(digest_cols).agg(
        F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
    )
    duplicates = join_groups(
        linkable, id_bounds.filter("root != last"), digest_cols
    ).filter("doc_id != root")
    duplicates = materialize(duplicates.select("doc_id", "text_hash", "root"), "copies")

    duplicate_keys = broadcast_if_small(duplicates.drop("root"))
    representatives = linkable.join(
        duplicate_keys, ["doc_id", "text_hash"], "left_anti"
    )
    duplicate_links = duplicates.select(F.col("doc_id").alias("node"), "root")
    roots = _build_components(
        texts, representatives, duplicate_links, similarity, block_shingles
    )

    component_id = F.coalesce("root", "doc_id")
    return sketches.join(
        roots, can_link & (F.col("doc_id") == F.col("node")), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all their columns.

    For duplicate ids, keep the row whose text sorts first. All rows with a null id are kept.
    """
    results = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    results = results.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    # Most documents are unique, so joining against only the duplicates often avoids shuffling texts.
    duplicates = materialize(results.filter("NOT kept OR n_rows > 1"), "duplicates")
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )

    repeated_ids = broadcast_if_small(duplicates.filter("kept").select("doc_id"))
    row_number_col = unique_column_name(docs, "number")
    window = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())
    repeated = docs.join(repeated_ids, "doc_id", "left_semi")
    deduplicated = repeated.withColumn(
        row_number_col, F.row_number().over(window)
    ).filter(F.col(row_number_col) == 1)
    return unique_docs.unionByName(deduplicated.drop(row_number_col))


def _build_components(
    texts: DataFrame,
    representatives: DataFrame,
    known_links: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compute connected components over `known_links` and all links between representatives."""
    members = materialize(_build_candidate_groups(representatives), "candidates")
    texts = materialize(_get_candidate_texts(texts, members), "candidate-texts")

    blocked = materialize(_assign_blocks(members, ["group"], block_shingles), "blocks")
    block, n_blocks = F.col("block"), F.col("blocks")
    ring_tile_ids = F.when(n_blocks <= 2, F.array(F.lit(0))).otherwise(
        F.array(block, (block + 1) % n_blocks)
    )
    tiles = blocked.select("group", F.explode(ring_tile_ids).alias("tile"), "doc_id")
    links = _verify_candidates(tiles, texts, similarity)
    roots = connected_components(links.unionByName(known_links))

    large_groups = blocked.filter(n_blocks > _RING_BLOCKS).select(*members.columns)
    if large_groups.isEmpty():
        return roots
    tiles = _build_remaining_tiles(
        _find_unresolved_members(large_groups, roots, texts, similarity), block_shingles
    )
    return connected_components(
        _verify_candidates(tiles, texts, similarity).unionByName(roots)
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Assign documents to groups so that any two with a common band key share a `group`.

    A bucket's leader is its smallest id. Its group is the smallest leader among the buckets that
    contain that id. A single hop merges a cluster's buckets without chaining random collisions.
    """
    with_leaders = _with_bucket_leaders(representatives).groupBy("leader", "doc_id")
    with_leaders = with_leaders.agg(F.max("n_shingles").alias("n_shingles"))
    with_leaders = materialize(with_leaders, "leaders")
    groups = with_leaders.groupBy("doc_id").agg(F.min("leader").alias("group"))
    grouped = join_groups(
        with_leaders, groups.withColumnRenamed("doc_id", "leader"), ["leader"]
    )
    return grouped.groupBy("group", "doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )


def _with_bucket_leaders(representatives: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's `leader`.

    Band keys are shuffled once. Skewed keys, which would overload a task, use an aggregation and
    join instead of a window. They are detected by sampling; both paths produce the same rows.
    """
    entries = representatives.select(
        F.explode("keys").alias("key"), "doc_id", "n_shingles"
    )
    sampled = entries.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_DRAW_ONE_IN)) == 0)
    skewed_keys = (
        sampled.groupBy("key")
        .count()
        .filter(F.col("count") >= _HUGE_BUCKET_DRAWS)
        .select("key")
    )
    skewed_keys = broadcast_if_small(materialize(skewed_keys, "huge-buckets"))
    leaders = (
        entries.join(skewed_keys, "key")
        .groupBy("key")
        .agg(F.min("doc_id").alias("leader"))
    )
    skewed_entries = entries.join(
        broadcast_if_small(materialize(leaders, "buckets")), "key"
    )

    bucket_window = Window.partitionBy("key")
    regular_entries = entries.join(skewed_keys, "key", "left_anti").withColumns(
        {
            "leader": F.min("doc_id").over(bucket_window),
            "size": F.count("*").over(bucket_window),
        }
    )
    return regular_entries.filter("size > 1").drop("size").unionByName(skewed_entries)


def _get_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members' distinct non-blank texts, which are much smaller than their shingle sets."""
    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    non_blank = candidate_texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return non_blank.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text")


def _assign_blocks(
    members: DataFrame, keys: list[str], block_shingles: int
) -> DataFrame:
    """Hash-partition each `keys` group, adding the block count `blocks` and block index `block`."""
    total_shingles = F.sum(F.col("n_shingles") + _ROW_OVERHEAD_SHINGLES)
    n_blocks = F.least(F.ceil(total_shingles / block_shingles), F.count("*")).cast(
        "int"
    )
    with_counts = join_groups(
        members, members.groupBy(*keys).agg(n_blocks.alias("blocks")), keys
    )
    return with_counts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still link to a different `component`.

    A member must be in a group with multiple components and share enough shingles with other components.
    """
    labelled = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.select(
        *members.columns, F.coalesce("root", "doc_id").alias("component")
    )
    labelled = materialize(_filter_cross_component(labelled, "group"), "crowded")

    member_texts = texts.join(
        broadcast_if_small(labelled["doc_id", "component"].distinct()), "doc_id"
    )
    shingle_set = apply_text_udf(
        partial(_compute_shingles, similarity),
        "shingles array<long>",
        text=F.col("text"),
    )
    shingles = with_struct_fields(member_texts, shingle_set).select(
        "doc_id",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_counts = (
        _filter_cross_component(shingles, "shingle").groupBy("doc_id", "size").count()
    )

    def can_meet_threshold(other_size: Column) -> Column:
        return similarity.is_linked(F.col("count"), F.col("size") + other_size)

    # Similarity upper bound: the best match has only the shared shingles, but at least the group's minimum size.
    candidates = labelled.join(
        shared_counts.filter(can_meet_threshold(F.col("count"))), "doc_id"
    )
    candidates = materialize(candidates, "unsettled")
    min_sizes = candidates.groupBy("group").agg(F.min("size").alias("smallest"))
    unresolved = join_groups(candidates, min_sizes, ["group"])
    unresolved = unresolved.filter(can_meet_threshold(F.greatest("count", "smallest")))
    return materialize(unresolved.select(*labelled.columns).distinct(), "unsettled")


def _filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in more than one component."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("is_spread")
    )
    shared_keys = materialize(key_flags.filter("is_spread").select(key), "spread-keys")
    return join_groups(rows, broadcast_if_small(shared_keys), [key], "left_semi")


def _build_remaining_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing each member outside its group's largest component with all other members."""
    largest = members.groupBy("group", "component").count().groupBy("group")
    largest = largest.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    flagged = join_groups(members, largest, ["group"])
    flagged = flagged.withColumn("outside", F.col("component") != F.col("largest"))
    blocked = materialize(
        _assign_blocks(flagged, ["group", "outside"], block_shingles), "blocks"
    )

    # Block ids count up from 0 outside the largest component and down from -1 inside it.
    is_outside = F.col("outside")
    n_blocks = F.col("blocks")
    block_bounds = blocked.groupBy("group").agg(
        F.min(F.when(~is_outside, -n_blocks)).alias("lowest"),
        F.max(F.when(is_outside, n_blocks - 1)).alias("highest"),
    )
    block_id = F.when(is_outside, F.col("block")).otherwise(-1 - F.col("block"))
    paired_block_ids = F.sequence(
        F.when(is_outside, F.col("lowest")).otherwise(0), "highest"
    )

    def encode_tile_id(other_id: Column) -> Column:
        return F.shiftleft(F.least(block_id, other_id).cast("long"), 32) + F.greatest(
            block_id, other_id
        )

    unresolved = join_groups(
        blocked, block_bounds.filter("highest IS NOT NULL"), ["group"]
    )
    return unresolved.select(
        "group",
        F.explode(F.transform(paired_block_ids, encode_tile_id)).alias("tile"),
        "doc_id",
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates per tile and link each document to the smallest id in its local component."""

    def find_links(tile: pa.Table) -> pa.Table:
        features = [
            _compute_shingles_and_keys(similarity, batch)
            for batch in slice_batches(tile.to_batches())
        ]
        features = pa.concat_tables(map(pa.table, features))
        ids = tile["doc_id"].to_numpy()
        shingles = features["shingles"].combine_chunks()
        offsets = shingles.offsets.to_numpy().astype(np.int64)
        keys = (
            features["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        labels = similarity.components(
            shingles.flatten().to_numpy(), offsets - offsets[0], keys
        )
        min_ids = np.full(len(ids), ids.max())
        np.minimum.at(min_ids, labels, ids)
        is_linked = min_ids[labels] != ids
        return pa.table({"node": ids[is_linked], "root": min_ids[labels][is_linked]})

    tiled_texts = texts.join(broadcast_if_small(tiles), "doc_id")
    links = tiled_texts.groupBy("group", "tile").applyInArrow(find_links, LINKS_SCHEMA)
    return materialize(links, "links")


def _compute_sketches(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> dict[str, Any]:
    shingles, offsets = similarity.shingle_sets(rows["text"])
    shingle_sets = (shingles[start:end] for start, end in itertools.pairwise(offsets))
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    return {
        "n_shingles": np.diff(offsets),
        "digest_high": digests[0::2],
        "digest_low": digests[1::2],
        "keys": _compute_band_keys(similarity, shingles, offsets),
    }


def _compute_shingles(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> dict[str, Any]:
    shingles, offsets = similarity.shingle_sets(rows["text"])
    return {"shingles": to_list_array(shingles.view(np.int64), offsets)}


def _compute_shingles_and_keys(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> dict[str, Any]:
    shingles, offsets = similarity.shingle_sets(rows["text"])
    return {
        "shingles": to_list_array(shingles.view(np.int64), offsets),
        "keys": _compute_band_keys(similarity, shingles, offsets),
    }


def _compute_band_keys(
    similarity: SimilarityConfig, shingles: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    keys = similarity.band_keys(shingles, offsets)
    return to_list_array(keys.ravel(), np.arange(len(offsets)) * similarity.bands)
