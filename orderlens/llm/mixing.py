"""Weighted source mixing using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks, and the mix has one slot per block. For
weight w, block k (zero-based) is released at slot floor(k/w) and is due before slot ceil((k+1)/w).
Each slot is assigned to the released block with the earliest deadline. This guarantees that after
any t slots, every source has received more than w*t - 1 and fewer than w*t + 1 of them.

Weights use exact, arbitrary-precision arithmetic. The schedule is split into segments that are
computed in parallel (see ``pfair``), so neither it nor the corpus is ever scanned sequentially.
"""

import math
import statistics
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from orderlens.llm import pfair
from orderlens.llm.corpus import documents, materialize, get_shuffle_partitions
from orderlens.scratch import Scratch
from orderlens.sources.datasets import create_small_df

MAX_SOURCES = 100_000
DOCUMENTS_PER_SLICE = 500_000

# Longer schedules use longer segments, which bounds the number of troughs the driver collects.
SLOTS_PER_SEGMENT = 100_000
MAX_SEGMENTS = 4096

_SLOT_COLUMNS = ("source_no", "block", "release", "deadline", "slot", "first")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    docs_per_block: int = 4,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents into ``slots`` blocks so that every prefix follows ``weights``.

    By default the mix ends at the first slot that an exhausted source cannot fill. If ``slots``
    extends past that point, the source's slots stay empty; documents are never repeated. A source's
    last block may be partial. Null is a valid source, and deadline ties are broken by source order.

    Returns ``doc_id``, ``source``, the source's ``weight``, its ``block`` number and ``in_mix``.
    Documents in the mix also have their block's ``release``, ``deadline`` and ``slot``, and a
    contiguous zero-based ``position``. Sources without a positive weight are excluded from the mix.
    """
    spark = docs.sparkSession
    sources = sorted(
        (s for s, w in weights.items() if w > 0), key=lambda s: (s is not None, s)
    )
    schedule = pfair.PfairSchedule(
        to_integer_shares([weights[source] for source in sources])
    )
    rows = [
        (name, i, schedule.shares[i] / schedule.period)
        for i, name in enumerate(sources)
    ]
    source_lookup = broadcast(
        create_small_df(spark, rows, "named string, source_no long, weight double")
    )
    numbered = _number_within_source(documents(docs, "source"), seed)
    numbered = numbered.join(
        source_lookup, col("source").eqNullSafe(col("named")), "left"
    )
    doc_counts = dict(numbered.groupBy("source_no").count().collect())
    source_sizes = [doc_counts.get(i, 0) for i in range(len(sources))]

    first_empty_blocks = enumerate(-(-size // docs_per_block) for size in source_sizes)
    num_slots = (
        min((schedule.deadline(*block) for block in first_empty_blocks), default=0)
        if slots is None
        else slots
    )
    assignments = _assign_slots(
        spark, schedule, num_slots if sources else 0, source_sizes, docs_per_block
    )
    if slots is None:
        first_empty_slot = (
            assignments.filter("first IS NULL").agg(F.min("slot")).first()[0]
        )
        assignments = assignments.filter(col("slot") < first_empty_slot)
    return (
        numbered.withColumn("block", expr(f"number div {docs_per_block}"))
        .join(assignments, ["source_no", "block"], "left")
        .select(
            "doc_id",
            "source",
            coalesce("weight", lit(0.0)).alias("weight"),
            "block",
            "release",
            "deadline",
            "slot",
            (col("first") + col("number") % docs_per_block).alias("position"),
            col("slot").isNotNull().alias("in_mix"),
        )
    )


def _assign_slots(
    spark: SparkSession,
    schedule: pfair.PfairSchedule,
    num_slots: int,
    source_sizes: list[int],
    docs_per_block: int,
) -> DataFrame:
    """Return each slot's block and the position of its ``first`` document (null if empty)."""
    segment_size = max(SLOTS_PER_SEGMENT, math.ceil(num_slots / MAX_SEGMENTS))
    segment_starts = spark.range(
        0, num_slots, segment_size, max(1, math.ceil(num_slots / segment_size))
    )

    def iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[range]:
        starts = (start for batch in batches for start in batch["id"].to_pylist())
        return (range(start, min(start + segment_size, num_slots)) for start in starts)

    def find_troughs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in iter_segments(batches):
            troughs = schedule.troughs(segment.start, segment.stop)
            yield pa.record_batch({"start": [segment.start], "troughs": [troughs]})

    trough_rows = segment_starts.mapInArrow(
        find_troughs, "start long, troughs array<array<long>>"
    ).collect()
    prefix_troughs = list(
        accumulate(
            (row.troughs for row in sorted(trough_rows)), pfair.followed_by, initial=[]
        )
    )

    def iter_slot_rows(segment: range) -> Iterator[tuple]:
        served = schedule.served_before(
            segment.start, prefix_troughs[segment.start // segment_size]
        )
        position = sum(
            min(count * docs_per_block, size)
            for count, size in zip(served, source_sizes)
        )
        for slot, block_key in zip(
            segment, schedule.turns(served, segment), strict=True
        ):
            num_docs = min(
                max(source_sizes[block_key[0]] - block_key[1] * docs_per_block, 0),
                docs_per_block,
            )
            window = schedule.release(*block_key), min(
                schedule.deadline(*block_key), 2**63 - 1
            )
            yield *block_key, *window, slot, position if num_docs else None
            position += num_docs

    def schedule_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
        for segment in iter_segments(batches):
            for rows in batched(iter_slot_rows(segment), 10_000):
                yield pa.record_batch(list(zip(*rows, strict=True)), schema)

    return materialize(
        segment_starts.mapInArrow(
            schedule_segments, ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
        )
    )


def compute_tempered_block_counts(
    docs: DataFrame, docs_per_block: int = 4, exponent: float = 0.5
) -> dict[str | None, int]:
    """Return a block count per source, downsampling large sources so they do not dominate the mix.

    Sources up to the median size are used in full. A source r times the median size contributes
    ``median * r ** exponent`` documents. Pass the result to ``mix_sources`` as ``weights``, and its
    sum as ``slots``.
    """
    doc_counts = documents(docs, "source").groupBy("source").count()
    source_sizes = dict(doc_counts.limit(MAX_SOURCES + 1).collect())
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"At most {MAX_SOURCES} sources can be mixed; group them first."
        )
    median = statistics.median(source_sizes.values() or [1])
    return {
        source: math.ceil(
            min(size, median * (size / median) ** exponent) / docs_per_block
        )
        for source, size in source_sizes.items()
    }


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers in the exact ratio of ``weights``, parsed as decimal strings."""
    if len(weights) > MAX_SOURCES:
        raise ValueError(
            f"At most {MAX_SOURCES} sources can be mixed; group them first."
        )
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    return [int(weight / total * period) for weight in exact_weights]


def _number_within_source(docs: DataFrame, seed: int) -> DataFrame:
    """Assign each document a zero-based ``number`` within its source, in seeded random order.

    Rows are partitioned into slices by the leading bits of their hash. Each slice is numbered
    independently and offset by the total size of the preceding slices, so a large source is spread
    over many small tasks.
    """
    with Scratch(docs.sparkSession) as scratch:
        sort_key = xxhash64("doc_id", lit(seed)).alias("drawn")
        hashed = materialize(
            docs.select("doc_id", col("source").cast("string"), sort_key), scratch
        )
        num_slices = hashed.count() // DOCUMENTS_PER_SLICE
        num_slices = max(num_slices, 4 * get_shuffle_partitions(docs.sparkSession))
        sliced = hashed.withColumn(
            "slice", shiftright("drawn", 64 - num_slices.bit_length())
        )

        source_window = Window.partitionBy("source").orderBy("slice")
        offsets = sliced.groupBy("source", "slice").count()
        offsets = offsets.select(
            col("source").alias("of_source"),
            col("slice").alias("of_slice"),
            (F.sum("count").over(source_window) - col("count")).alias("before"),
        )
        slice_window = Window.partitionBy("source", "slice").orderBy("drawn", "doc_id")
        ranked = sliced.withColumn("within", row_number().over(slice_window))
        ranked = ranked.join(offsets, expr("source <=> of_source AND slice = of_slice"))
        number = col("before") + col("within") - 1
        return materialize(ranked.select("doc_id", "source", number.alias("number")))
