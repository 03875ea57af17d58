"""Fixity (integrity) auditing of WARC replicas using Merkle trees.

The leaves of a replica's tree are SHA-256 hashes of each record's stored bytes. The levels above
group records by start offset into ordered 64 KiB and 4 MiB ranges, then into files, then into file
buckets by hash of the file name (the ``SHELF`` level), and finally the root. Nodes are keyed by
location rather than ordinal, so two replicas' trees align even when records or files are missing.

A tree is a few percent of the size of its replica, and an audit compares only trees. They can be
built where each replica is stored, or retained to audit a replica against an earlier snapshot.
"""

import hashlib
from collections.abc import Generator, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm.corpus import broadcast_if_small, materialize
from orderlens.llm.warc import (
    BufferedFileReader,
    RecordSpan,
    iter_files,
    read_files,
    spans,
)
from orderlens.scratch import Scratch

ROOT, SHELF, FILE, WIDE_RANGE, NARROW_RANGE, RECORD = range(6)
# Per level, a node covers all offsets that differ only in this many low bits.
OFFSET_BITS = {RECORD: 0, NARROW_RANGE: 16, WIDE_RANGE: 22, FILE: 63}
NUM_FILE_BUCKETS = 4096

NODE_ARROW_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "is_record": pa.bool_(),
        "uri": pa.string(),
    }
)
NODE_SCHEMA = from_arrow_schema(NODE_ARROW_SCHEMA)
NODE_KEY = ("file", "offset")


def build_merkle_tree(spark: SparkSession, folder: str, tree_path: str) -> DataFrame:
    """Build and return the Merkle tree of ``folder``, written to ``tree_path`` partitioned by level.

    Byte ranges that are not readable records also become leaves, so every byte of every file is
    covered, including hidden files. An empty file has one leaf; a folder with no files has no nodes.
    """

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, reader in iter_files(batches):
            for nodes in batched(_build_file_nodes(file_name, reader), 10_000):
                yield pa.record_batch(list(zip(*nodes, strict=True)), NODE_ARROW_SCHEMA)

    with Scratch(spark) as scratch:
        nodes = read_files(spark, folder, scratch).mapInArrow(hash_files, NODE_SCHEMA)
        nodes.write.partitionBy("level").parquet(tree_path)
    bucket_nodes = _build_parent_nodes(
        read_merkle_tree(spark, tree_path).where(col("level") == FILE), FILE
    )
    upper_nodes = bucket_nodes.unionByName(_build_parent_nodes(bucket_nodes, SHELF))
    upper_nodes = (
        read_merkle_tree(spark, tree_path)
        .limit(0)
        .unionByName(upper_nodes, allowMissingColumns=True)
    )
    upper_nodes.write.mode("append").partitionBy("level").parquet(tree_path)
    return read_merkle_tree(spark, tree_path)


def read_merkle_tree(spark: SparkSession, tree_path: str) -> DataFrame:
    return spark.read.schema(NODE_SCHEMA).parquet(tree_path)


def audit_replica(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return every span that differs between the ``expected`` and ``actual`` Merkle trees.

    The comparison starts at the roots and descends only into mismatched nodes. Identical replicas
    need only their two root rows compared and produce no findings.

    Returns ``file``, ``offset``, the record's ``uri``, both lengths and digests, and a
    ``finding``: ``altered`` (a different readable record), ``unreadable``, ``missing`` (no span
    starts at that offset, including when the record is inside a corrupt range) or ``unexpected``.
    """
    with Scratch(expected.sparkSession) as scratch:
        mismatches = _find_mismatched_nodes(expected, actual, ROOT, None)
        for level in range(SHELF, RECORD + 1):
            parents = materialize(mismatches.select(*NODE_KEY), scratch)
            if parents.isEmpty():
                return materialize(_classify_mismatches(mismatches).limit(0))
            mismatches = _find_mismatched_nodes(
                expected, actual, level, broadcast_if_small(parents)
            )
        return materialize(_classify_mismatches(mismatches))


def _find_mismatched_nodes(
    expected: DataFrame, actual: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    left, right = (
        _get_child_nodes(tree, level, parents) for tree in (expected, actual)
    )
    joined = left.alias("e").join(right.alias("a"), list(NODE_KEY), "full")
    return joined.where("NOT e.digest <=> a.digest")


def _get_child_nodes(
    tree: DataFrame, level: int, parents: DataFrame | None
) -> DataFrame:
    nodes = tree.where(col("level") == level)
    if parents is None:
        return nodes
    parent_keys = parents.toDF("parent_file", "parent_offset")
    file, offset = _parent_key(level)
    join_condition = (file == col("parent_file")) & (offset == col("parent_offset"))
    return nodes.join(parent_keys, join_condition, "left_semi")


def _parent_key(level: int) -> tuple[Column, Column]:
    """Return the parent's key. Above file level, ``file`` is empty and ``offset`` is a bucket id."""
    if level > FILE:
        bits = OFFSET_BITS[level - 1]
        return col("file"), shiftleft(shiftright("offset", bits), bits)
    bucket = (
        pmod(xxhash64("file"), lit(NUM_FILE_BUCKETS))
        if level == FILE
        else lit(0).cast("long")
    )
    return lit(""), bucket


def _build_parent_nodes(nodes: DataFrame, level: int) -> DataFrame:
    """Build the parents of file or bucket nodes by hashing their sorted child keys and digests."""
    file, offset = _parent_key(level)
    child = concat_ws(":", F.hex("file"), "offset", F.hex("digest"))
    children = array_join(sort_array(collect_list("child")), ",")
    return (
        nodes.select(file.alias("file"), offset.alias("offset"), child.alias("child"))
        .groupBy(*NODE_KEY)
        .agg(unhex(sha2(children, 256)).alias("digest"))
        .withColumn("level", lit(level - 1))
    )


def _build_file_nodes(file_name: str, reader: BufferedFileReader) -> Iterator[tuple]:
    """Yield one file's tree nodes. Leaves and internal nodes are hashed with different prefixes."""

    def build_subtree(
        level: int, offset: int, node_spans: Iterable[RecordSpan]
    ) -> Generator[tuple, None, bytes]:
        """Stream the nodes covering ``node_spans`` in post-order and return their root's digest."""
        hasher = hashlib.sha256(b"\x00" if level == RECORD else b"\x01")
        metadata = [None] * 3
        if level == RECORD:
            ((_, *metadata),) = node_spans
            for block in reader.blocks(offset, offset + metadata[0]):
                hasher.update(block)
        else:
            bits = OFFSET_BITS[level + 1]
            for start, child_spans in groupby(
                node_spans, lambda span: span.offset >> bits << bits
            ):
                hasher.update(
                    start.to_bytes(8)
                    + (yield from build_subtree(level + 1, start, child_spans))
                )
        yield level, file_name, offset, hasher.digest(), *metadata
        return hasher.digest()

    return build_subtree(FILE, 0, spans(reader))


def _classify_mismatches(mismatches: DataFrame) -> DataFrame:
    finding = (
        when(col("a.digest").isNull(), "missing")
        .when(~col("a.is_record"), "unreadable")
        .when(col("e.digest").isNull(), "unexpected")
        .otherwise("altered")
    )
    return mismatches.select(
        *NODE_KEY,
        coalesce("e.uri", "a.uri").alias("uri"),
        finding.alias("finding"),
        col("e.length").alias("expected_length"),
        col("a.length").alias("actual_length"),
        lower(F.hex("e.digest")).alias("expected_digest"),
        lower(F.hex("a.digest")).alias("actual_digest"),
    )
