"""Near-duplicate clustering using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets 20 half
keys of two minhashes each, and every pair of half keys forms the key of one table: 190 tables from
40 minhashes instead of 760. Two documents with Jaccard similarity 0.75 fail to collide in any table
with probability 2 in a million, and less often at higher similarity. Every edge is verified
against the full shingle sets.

Candidate pairs are never materialized, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated up front.
2. Buckets that share a central document form a *group*, which is split into *blocks* of bounded
   size. A task compares the texts in a block exactly (see ``tiles``) and returns only edges that
   merge components. Nearly every group fits in one block and needs no further work. A cluster of
   near-identical documents, however large, is connected through leaders replicated to its blocks.
3. In a multi-block group, each block of members outside the largest component is compared with
   every other block.
4. If many members are outside that component, as when unrelated documents quote the same passage,
   the group is first split by prefix filtering, which provably loses no edges.

The cost is quadratic in the number of blocks only for a very large set of documents that are almost
entirely boilerplate yet remain unconnected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from orderlens.llm import batches as arrays
from orderlens.llm import shingles, tiles
from orderlens.llm.components import connected_components
from orderlens.llm.corpus import broadcast_if_small, select_document_bytes, materialize
from orderlens.scratch import Scratch

# Minimum shingle count per document when sizing blocks, which also bounds documents per block.
MIN_DOCUMENT_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match when ``100 * shingle intersection >= percent * union``.

    The last two settings affect only performance: a block holds about ``block_shingles`` shingles,
    and a group is split by prefix filtering when the members outside its largest component fill
    more than ``crowded_blocks`` blocks.
    """

    percent: int = 75
    words_per_shingle: int = 5
    half_keys: int = 20
    hashes_per_half: int = 2
    block_shingles: int = 1 << 19
    crowded_blocks: int = 8

    def miss_probability(self) -> float:
        """Return the probability that a pair at the threshold shares fewer than two half keys."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        n = self.half_keys
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return list(shingles.compute_shingle_sets(texts, self.words_per_shingle))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``.

    Null texts and texts without words have no shingles and match nothing, not even each other.
    Texts are never truncated. The document with the smallest id in each cluster is kept.
    """
    texts = select_document_bytes(docs)
    with Scratch(docs.sparkSession) as scratch:
        signatures = materialize(_compute_signatures(texts, config), scratch)
        first_aggs = [first(name).alias(name) for name in ("n", "halves")]
        unique_sets = (
            signatures.filter("n > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *first_aggs)
        )
        unique_sets = materialize(unique_sets, scratch)

        members = _build_candidate_groups(
            _find_bucket_leaders(unique_sets, scratch), config, scratch
        )
        edges = _find_similar_pairs(
            _build_intra_block_tiles(members), texts, config, scratch
        )
        components = connected_components(edges, scratch)

        large_groups = members.filter("blocks > 1").select("group", "doc_id", "weight")
        if not large_groups.isEmpty():
            blocks = _reblock_by_component(
                _with_component_id(large_groups, components), config, scratch
            )
            blocks = _split_skewed_groups(blocks, texts, config, scratch)
            edges = _find_similar_pairs(
                _build_block_pair_tiles(blocks), texts, config, scratch
            )
            components = connected_components(components.unionByName(edges), scratch)

        clusters = _with_component_id(
            unique_sets.select("digest", "doc_id"), components
        ).drop("doc_id")
        component_id = coalesce("component", "doc_id")
        return materialize(
            signatures.join(clusters, "digest", "left").select(
                "doc_id",
                col("n").alias("n_shingles"),
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's shingle count ``n``, shingle set ``digest`` and half keys."""
    multipliers = shingles.generate_permutations(
        config.half_keys * config.hashes_per_half
    )

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingle_sets = config.sets(chunk["text"])
            minhashes = [
                shingles.compute_minhashes(shingle_set, multipliers)
                for shingle_set in shingle_sets
            ]
            half_keys = np.zeros(len(shingle_sets) * config.half_keys, np.uint64)
            for column in np.reshape(minhashes, (-1, config.hashes_per_half)).T:
                half_keys = arrays.mix64(half_keys + column)
            half_keys = half_keys.view(np.int64).reshape(len(shingle_sets), -1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n": [len(shingle_set) for shingle_set in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in shingle_sets
                    ],
                    "halves": list(half_keys),
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id long, n long, digest binary, halves array<long>"
    )


def _join_aggregates(
    df: DataFrame, aggregates: DataFrame, join_key: str, scratch: Scratch
) -> DataFrame:
    """Join a DataFrame with aggregates computed from it.

    The aggregates are materialized first. Otherwise the join would reuse the aggregation's
    partitioning, and Spark could no longer split a skewed key across several tasks.
    """
    return df.join(broadcast_if_small(materialize(aggregates, scratch)), join_key)


def _find_bucket_leaders(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``leader`` of a document's buckets, its ``fame`` and the shared ``tables`` count.

    A table key can collide only if both its halves do, so keys are built only from half keys that
    occur more than once. A bucket's leader is the member with the highest ``fame``: the summed
    frequency of its shared half keys, plus a hash-based tie-breaker.
    """
    half_keys = signatures.select("doc_id", "n", explode("halves").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().filter("count > 1")
    members = (
        _join_aggregates(half_keys, shared_half_keys, "half", scratch)
        .groupBy("doc_id", "n")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("fame"),
        )
    )
    members = materialize(members.filter(size("halves") > 1), scratch)
    keyed = members.select("*", posexplode("halves").alias("at", "first")).select(
        "doc_id",
        "n",
        (col("fame") + pmod(xxhash64("doc_id"), lit(1024)) / 1024).alias("fame"),
        "first",
        explode(F.slice("halves", col("at") + 2, size("halves"))).alias("second"),
    )
    keyed = keyed.select(
        "doc_id", "n", "fame", xxhash64("first", "second").alias("key")
    )
    leaders = keyed.groupBy("key").agg(
        max_by("doc_id", "fame").alias("leader"),
        F.max("fame").alias("fame"),
        count("*").alias("size"),
    )
    with_leaders = _join_aggregates(
        keyed.drop("fame"), leaders.filter("size > 1").drop("size"), "key", scratch
    )
    collision_counts = with_leaders.groupBy("doc_id", "n", "leader", "fame").agg(
        count("*").alias("tables")
    )
    return materialize(collision_counts, scratch)


def _build_candidate_groups(
    leaders: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each ``group``'s members with their ``weight``, ``closest`` leader and ``blocks`` count.

    A bucket is assigned to the group of its leader's own highest-``fame`` leader. This merges a
    cluster's many buckets into one group, so a text is not shuffled once per bucket.
    """
    leader_groups = (
        leaders.groupBy("doc_id").agg(max_by("leader", "fame")).toDF("leader", "group")
    )
    shared_tables = when(col("leader") != col("doc_id"), col("tables")).otherwise(0)
    weight = least(greatest("n", lit(MIN_DOCUMENT_WEIGHT)), lit(config.block_shingles))
    members = (
        _join_aggregates(leaders, leader_groups, "leader", scratch)
        .groupBy("group", "doc_id", weight.alias("weight"))
        .agg(max_by("leader", shared_tables).alias("closest"))
    )
    members = materialize(members, scratch)
    block_counts = members.groupBy("group").agg(
        _block_count(F.sum("weight"), config).alias("blocks")
    )
    return _join_aggregates(members, block_counts, "group", scratch)


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.select(
        col("high").alias("doc_id"), col("low").alias("component")
    )
    joined = df.join(broadcast_if_small(roots), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _block_count(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(weight / config.block_shingles)


def _hash_to_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id", "group"), num_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, containing its members and their closest leaders."""
    member_or_leader = explode(array("doc_id", "closest")).alias("doc_id")
    assignments = members.select(
        "group", _hash_to_block("blocks").alias("tile"), member_or_leader
    ).distinct()
    return assignments.withColumn("component", col("doc_id"))


def _reblock_by_component(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the members of multi-component groups, each assigned a new ``block``.

    A group has ``blocks`` blocks in total. The first ``outside`` of them hold every component
    except the largest.
    """
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    num_outside_blocks = _block_count(F.sum("weight") - F.max("weight"), config)
    layouts = component_weights.groupBy("group").agg(
        max_by("component", "weight").alias("main"),
        num_outside_blocks.alias("outside"),
        (num_outside_blocks + _block_count(F.max("weight"), config)).alias("blocks"),
    )
    main_block = col("outside") + _hash_to_block(col("blocks") - col("outside"))
    block = when(col("component") == col("main"), main_block).otherwise(
        _hash_to_block("outside")
    )
    multi_component = _join_aggregates(
        members, layouts.filter("outside > 0"), "group", scratch
    )
    return materialize(multi_component.withColumn("block", block), scratch)


def _build_block_pair_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside the largest component with itself and later blocks."""
    block = col("block")
    other_block = col("other")
    num_pairs = when(block < col("outside"), col("blocks")).otherwise(col("outside"))
    tile = least(block, other_block) * col("blocks") + greatest(block, other_block)
    paired = blocks.withColumn("other", explode(sequence(lit(0), num_pairs - 1)))
    return paired.withColumn("tile", tile)


def _split_skewed_groups(
    blocks: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``blocks`` with each skewed group split into subgroups that share a prefix key.

    Shingles that recur in a group's first block serve as its boilerplate template. This affects
    only how well the group splits, not correctness. Keys with identical members form one group.
    """
    is_skewed = col("outside") > config.crowded_blocks
    if blocks.filter(is_skewed).isEmpty():
        return blocks
    carry_cols = ["doc_id", "weight", "component"]

    def build_template(block: pa.Table) -> pa.Table:
        boilerplate = tiles.find_shared_shingles(
            config.sets(block["text"].combine_chunks())
        )
        return block.select(["group", "blocks"])[:1].append_column(
            "of", [[boilerplate.tobytes()]]
        )

    def compute_prefix_keys(block: pa.Table, template: pa.Table) -> pa.Table:
        boilerplate = np.frombuffer(b"".join(template["of"].to_pylist()), np.uint64)
        shingle_sets = config.sets(block["text"].combine_chunks())
        keys = [
            tiles.prefix_filter_keys(s, boilerplate, config.percent).view(np.int64)
            for s in shingle_sets
        ]
        keys = pa.array(keys, pa.list_(pa.int64()))
        rows = block.select(["group", *carry_cols]).take(keys.value_parent_indices())
        return rows.append_column("key", keys.flatten())

    skewed_texts = texts.join(broadcast_if_small(blocks.filter(is_skewed)), "doc_id")
    templates = skewed_texts.filter("block = 0").groupBy("group")
    templates = templates.applyInArrow(
        build_template, "group long, blocks long, of binary"
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    templates = materialize(templates, scratch).withColumn("block", block_ids)
    keyed = skewed_texts.groupBy("group", "block").cogroup(
        templates.groupBy("group", "block")
    )
    keyed = keyed.applyInArrow(
        compute_prefix_keys,
        ", ".join(f"{n} long" for n in ["group", *carry_cols, "key"]),
    )
    keyed = materialize(
        keyed.select(xxhash64("group", "key").alias("key"), *carry_cols), scratch
    )
    key_groups = keyed.groupBy("key").agg(
        bit_xor(xxhash64("doc_id")).alias("group"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    regrouped = _join_aggregates(keyed, key_groups.filter("is_mixed"), "key", scratch)
    regrouped = materialize(regrouped.select("group", *carry_cols).distinct(), scratch)
    return blocks.filter(~is_skewed).unionByName(
        _reblock_by_component(regrouped, config, scratch)
    )


def _find_similar_pairs(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Shuffle each text to its assigned tiles and return the edges found as ``high, low`` ids."""
    fields = ["group", "tile", "doc_id", "component"]

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in arrays.iter_text_chunks(batches):
            columns = (chunk[name].to_pylist() for name in fields)
            yield from zip(*columns, config.sets(chunk["text"]), strict=True)

    def iter_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[list[int]]:
        for _, tile in groupby(iter_members(batches), itemgetter(0, 1)):
            _, _, doc_ids, components, shingle_sets = zip(*tile, strict=True)
            for i, j in tiles.find_spanning_edges(
                shingle_sets, components, config.percent
            ):
                yield sorted([doc_ids[i], doc_ids[j]], reverse=True)

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 10_000):
            yield pa.record_batch(list(np.array(edges, np.int64).T), ["high", "low"])

    tiled_texts = texts.join(
        broadcast_if_small(materialize(assignments.select(fields), scratch)), "doc_id"
    )
    partitioned = tiled_texts.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "doc_id"
    )
    return partitioned.mapInArrow(compare_tiles, "high long, low long")
