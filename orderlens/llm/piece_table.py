"""Piece tables as Spark columns, representing text as spans of two immutable buffers.

A table is an array of ``(buffer, start, length)`` descriptors, measured in bytes. The ``TEXT``
buffer is a column of the row, and ``ADDED`` is a constant shared by all rows. Splitting and
reordering only modify descriptors; bytes are read when a table is rendered or hashed. A null table
yields null.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    concat,
    element_at,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
)

from orderlens.llm import batches as arrays

TEXT, ADDED = 0, 1


def piece(buffer: Column | int, start: Column | int, length: Column | int) -> Column:
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def from_text(text: Column) -> Column:
    """Return a single-piece table spanning all of ``text``, or null if ``text`` is null."""
    return when(text.isNotNull(), array(piece(TEXT, 0, octet_length(text))))


def split_pieces(pieces: Column, offsets: Column) -> Column:
    """Split the last descriptor at each of the ascending byte ``offsets`` into its buffer.

    Every split adds exactly one piece, possibly empty, so piece indices are stable.
    """

    def split_last(acc: Column, offset: Column) -> Column:
        last = element_at(acc, -1)
        buffer = last["buffer"]
        start = last["start"]
        end = last["start"] + last["length"]
        parts = array(
            piece(buffer, start, offset - start), piece(buffer, offset, end - offset)
        )
        return concat(F.slice(acc, 1, size(acc) - 1), parts)

    nullable_pieces = pieces.cast("array<struct<buffer: int, start: int, length: int>>")
    return aggregate(offsets, nullable_pieces, split_last)


def permute(pieces: Column, order: Sequence[int]) -> Column:
    """Reorder the pieces by the zero-based indices in ``order``."""
    return array(*(pieces[index] for index in order))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render(pieces: Column, text: Column, added: bytes = b"") -> Column:
    """Concatenate the pieces into the text that the table represents."""

    def read_piece(descriptor: Column) -> Column:
        buffer = when(descriptor["buffer"] == TEXT, text.cast("binary")).otherwise(
            lit(added)
        )
        return substring(buffer, descriptor["start"] + 1, descriptor["length"]).cast(
            "string"
        )

    return array_join(transform(pieces, read_piece), "")


def sha256(pieces: Column, text: Column, added: bytes = b"") -> Column:
    """Return the hex digest of the ``render`` output, hashed incrementally without building it."""

    @arrow_udf("string")
    def hash_pieces(tables: pa.Array, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.to_flat_bytes(texts)
        buffers = {TEXT: memoryview(data), ADDED: memoryview(added)}
        rows = pc.list_parent_indices(tables).to_numpy()
        buffer_ids, starts, lengths = (
            field.to_numpy() for field in tables.flatten().flatten()
        )
        starts = starts + (buffer_ids == TEXT) * offsets[rows]
        digests = [hashlib.sha256() for _ in range(len(tables))]
        descriptors = (
            values.tolist() for values in (rows, buffer_ids, starts, starts + lengths)
        )
        for row, buffer_id, start, end in zip(*descriptors, strict=True):
            digests[row].update(buffers[buffer_id][start:end])
        hex_digests = pa.array([digest.hexdigest() for digest in digests], pa.string())
        return pc.if_else(tables.is_valid(), hex_digests, None)

    return hash_pieces(pieces, text.cast("binary"))
