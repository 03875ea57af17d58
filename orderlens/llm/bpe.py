"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively halved, ignoring word boundaries, into small leaves. The leaves are
distributed across the cluster and encoded independently. Adjacent encodings are then merged bottom-up:
a window around the boundary is re-encoded, and doubled until it shares a token with each side.

The result is exact. Whether the pre-tokenizer pattern splits at a position depends only on the few
surrounding characters, and within a pre-token a token sequence is the BPE encoding if and only if
every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Two
encodings can therefore be spliced at any token that covers the same byte range in both, provided it
is far enough from where either text was truncated.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from orderlens.llm import batches as arrays
from orderlens.llm.corpus import documents, text_as_bytes
from orderlens.llm.tokenizing import CHUNK_BYTES, CachingEncoder

LEAF_BYTES = 1 << 14
DECODE_CHUNK_TOKENS = 1 << 19

# The pre-tokenizer pattern inspects at most five characters, of up to four bytes each, around a split.
PATTERN_LOOKAHEAD = 20

# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

ENCODED_SCHEMA = "doc_id long, ids array<int>"


def encode(
    docs_df: DataFrame, tokenizer_json: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, identical to tokenizing each whole text in one call.

    A text of up to ``leaf_bytes`` is a single leaf and is encoded without a shuffle. The leaves of
    longer texts are shuffled, so one very large text is spread over many tasks. Null and empty texts
    produce no ids, and invalid UTF-8 is replaced with U+FFFD. No special tokens are added, but a
    special token that appears literally in a text is encoded as that token.
    """
    byte_table = TokenByteTable(tokenizer_json)

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LeafEncoder(tokenizer_json, byte_table.special)
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            yield chunk.drop_columns("text").append_column(
                "ids", encoder.encode(chunk["text"])
            )

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_leaves(chunk, leaf_bytes)
            for chunk in arrays.iter_text_chunks(batches)
        )

    def merge_encodings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_leaves(batches, EncodingMerger(tokenizer_json, byte_table))

    texts_df = documents(docs_df, "text").withColumn("text", make_valid_utf8("text"))
    texts_df = texts_df.select("doc_id", text_as_bytes())
    is_long = octet_length("text") > leaf_bytes
    long_docs_df = (
        texts_df.filter(is_long)
        .mapInArrow(split_texts, "doc_id long, leaf long, leaves long, text binary")
        .hint("rebalance", "doc_id", "leaf")
        .mapInArrow(
            encode_leaves, "doc_id long, leaf long, leaves long, ids array<int>"
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "leaf")
        .mapInArrow(merge_encodings, ENCODED_SCHEMA)
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_leaves, ENCODED_SCHEMA)
        .unionByName(long_docs_df)
    )


def decode(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Special tokens are included. A null list decodes to empty text, null and unknown ids are skipped,
    and invalid UTF-8, such as from a sequence truncated mid-character, is replaced with U+FFFD.
    """
    byte_table = TokenByteTable(tokenizer_json)
    ids_df = encoded_df.drop("text")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in arrays.slice_by_size(
                token_counts + 1, DECODE_CHUNK_TOKENS
            ):
                data, offsets = byte_table.spell(
                    batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                )
                texts = arrays.from_flat_bytes(
                    data, offsets[arrays.lengths_to_offsets(token_counts[row_slice])]
                )
                yield batch[row_slice].append_column("text", texts)

    decoded_df = ids_df.mapInArrow(
        decode_batches, StructType([*ids_df.schema]).add("text", "binary")
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


class TokenByteTable:
    """Maps token ids to bytes. Rejects tokenizers for which splicing would not be exact."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        model_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
        unsupported += map(model.get, model_options)
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(
                "Only a plain byte-level BPE vocabulary keeps every byte of a text."
            )

        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable)
        }
        id_to_bytes = {
            n: text.translate(unicode_to_byte).encode("latin-1")
            for text, n in model["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        # The last entry is an empty placeholder for unknown ids.
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self.special = [token["content"] for token in added_tokens]
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array(list(map(len, tokens)), np.int32)
        self._starts = arrays.lengths_to_offsets(self._lengths).astype(np.int32)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the tokens and their boundary offsets."""
        unknown_id = len(self._lengths) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        lengths = self._lengths[ids]
        return self._data[
            arrays.expand_ranges(self._starts[ids], lengths)
        ], arrays.lengths_to_offsets(lengths)


class LeafEncoder:
    """Encodes short texts with a word cache, or with the full tokenizer if they contain a special token."""

    def __init__(self, tokenizer_json: str, special_tokens: list[str]) -> None:
        self._vocabulary = tokenizer_json
        self._special = special_tokens
        self._by_word = self._whole = None

    def encode(self, texts: pa.Array) -> pa.Array:
        self._by_word = self._by_word or CachingEncoder(self._vocabulary)
        ids, offsets = self._by_word.encode(texts)
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
        has_special = np.zeros(len(texts), bool)
        for token in self._special:
            has_special |= arrays.as_objects(pc.match_substring(texts, token))
        if not has_special.any():
            return id_lists
        self._whole = self._whole or _tokenizer(self._vocabulary)
        reencoded = [
            _ids(self._whole, text) for text in texts.filter(has_special).to_pylist()
        ]
        row_indices = np.arange(len(texts))
        row_indices[has_special] = len(texts) + np.arange(len(reencoded))
        return pa.concat_arrays([id_lists, pa.array(reencoded, id_lists.type)]).take(
            row_indices
        )


class EncodingMerger:
    """Merges the encodings of two adjacent texts, recovering their bytes from the token ids."""

    def __init__(self, tokenizer_json: str, byte_table: TokenByteTable) -> None:
        self._tokenizer = _tokenizer(tokenizer_json)
        self._spell = byte_table.spell
        max_special_bytes = max(
            (len(token.encode()) for token in byte_table.special), default=0
        )
        self._reach = PATTERN_LOOKAHEAD + max_special_bytes

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Splice two encodings, growing each side's window until it shares a token or covers that side."""
        window_sizes = [self._reach, self._reach]
        while True:
            left_tail = left[-window_sizes[0] :]
            right_head = right[: window_sizes[1]]
            data, offsets = self._spell(np.concatenate([left_tail, right_head]))
            # A token may end inside a multi-byte character, where the text cannot be split.
            char_boundaries = offsets[np.append(data, 0)[offsets] >> 6 != 2]
            is_covered = len(left_tail) == len(left), len(right_head) == len(right)
            boundary = offsets[len(left_tail)]
            start = char_boundaries[0]
            end = offsets[-1] if is_covered[1] else max(char_boundaries[-2], boundary)
            window_ids = _ids(self._tokenizer, data[start:end].tobytes())
            window_offsets = start + self._spell(window_ids)[1]

            left_match = (
                (0, 0)
                if is_covered[0]
                else self._shared(offsets, window_offsets, start, boundary)
            )
            end_indices = len(offsets) - 1, len(window_ids)
            right_match = (
                end_indices
                if is_covered[1]
                else self._shared(offsets, window_offsets, boundary, end)
            )
            if left_match and right_match:
                unchanged = (
                    left[: len(left) - len(left_tail) + left_match[0]],
                    right[right_match[0] - len(left_tail) :],
                )
                return np.concatenate(
                    [
                        unchanged[0],
                        window_ids[left_match[1] : right_match[1]],
                        unchanged[1],
                    ]
                )
            window_sizes = [
                size if found else 2 * size
                for size, found in zip(window_sizes, (left_match, right_match))
            ]

    def _shared(
        self, offsets: np.ndarray, window_offsets: np.ndarray, start: int, end: int
    ) -> tuple[int, int] | None:
        """Return both indices of the first shared token at least ``_reach`` bytes inside the range, or None."""
        is_interior = (offsets[:-1] >= start + self._reach) & (
            offsets[1:] <= end - self._reach
        )
        token_idx = np.flatnonzero(is_interior)
        window_idx = np.searchsorted(window_offsets, offsets[token_idx], "right") - 1
        is_match = (window_offsets[window_idx] == offsets[token_idx]) & (
            window_offsets[window_idx + 1] == offsets[token_idx + 1]
        )
        return next(
            zip(
                token_idx[is_match].tolist(), window_idx[is_match].tolist(), strict=True
            ),
            None,
        )


def _split_into_leaves(batch: pa.RecordBatch, leaf_bytes: int) -> pa.RecordBatch:
    """Split each text evenly into a power-of-two number of leaves, aligned back to character boundaries."""
    data, offsets = arrays.to_flat_bytes(batch["text"])
    sizes = np.diff(offsets)
    leaf_counts = np.array(
        [1 << ((size - 1) // leaf_bytes).bit_length() for size in sizes.tolist()]
    )
    row_indices = np.repeat(np.arange(len(batch)), leaf_counts)
    leaf_indices = arrays.expand_ranges(np.zeros_like(leaf_counts), leaf_counts)
    leaf_starts = (
        offsets[row_indices]
        + sizes[row_indices] * leaf_indices // leaf_counts[row_indices]
    )
    while (is_continuation_byte := data[leaf_starts] >> 6 == 2).any():
        leaf_starts -= is_continuation_byte
    texts = arrays.from_flat_bytes(data, np.append(leaf_starts, len(data)))
    columns = [
        batch["doc_id"].take(row_indices),
        leaf_indices,
        leaf_counts[row_indices],
        texts,
    ]
    return pa.record_batch(columns, ["doc_id", "leaf", "leaves", "text"])


def _merge_leaves(
    batches: Iterable[pa.RecordBatch], merger: EncodingMerger
) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted leaves bottom-up, holding at most one left subtree per level."""
    stack = []
    for batch in batches:
        doc_ids, roots = [], []
        leaf_metadata = (
            batch[name].to_pylist() for name in ("doc_id", "leaf", "leaves")
        )
        for doc_id, leaf_index, leaf_count, ids in zip(
            *leaf_metadata, batch["ids"], strict=True
        ):
            node = ids.values.to_numpy()
            node_index = leaf_index
            while node_index % 2:
                node = merger.join(stack.pop(), node)
                node_index = node_index // 2
            if leaf_index + 1 < leaf_count:
                stack.append(node)
            else:
                doc_ids.append(doc_id)
                roots.append(node)
        columns = [pa.array(doc_ids, pa.int64()), pa.array(roots, pa.list_(pa.int32()))]
        yield pa.record_batch(columns, ["doc_id", "ids"])


def _tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    return np.array(
        tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.int32
    )
