"""Compute token ids and counts using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlens.llm import batches as arrays
from orderlens.llm.corpus import documents, text_as_bytes

CHUNK_BYTES = 3 << 20
REMEMBERED_WORDS = 1_000_000

# Covers every kind of word boundary at which ``CachingEncoder`` splits text.
PROBE_TEXT = "Word's end. A b,c\n\nd.\n e  f\tÉté à camelCase 12 3.5 x... y,  z (q).\r\n漢 字 <a> .b "

# Latin letters, which are normalised independently of their context.
LETTERS = "".join(
    letter for letter in map(chr, range(ord("A"), 0x100)) if letter.isalpha()
)


def read_vocabulary(filename: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class CachingEncoder:
    """Batch text encoder that tokenizes each distinct word once and caches its token ids.

    Word-level vocabularies never merge a word with the whitespace or punctuation after it, so a
    text's ids are the concatenation of its words' ids. A word of only Latin letters needs no
    splitting and is passed directly to the model. If a probe text shows that these assumptions do
    not hold for a vocabulary, the encoder falls back to tokenizing whole texts. Special token
    literals are treated as ordinary text, and invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def __init__(self, vocabulary: str) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._pre_token(letter) for letter in " " + LETTERS
        }
        self._forget()
        probe = pa.array([PROBE_TEXT.encode()])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        return self._encode_words(texts) if self._by_word else self._encode(texts)

    def _pre_token(self, text: str) -> str:
        """Normalise and pre-tokenize ``text`` into the form the model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for chunk in arrays.slice_by_size(
            pc.binary_length(texts).to_numpy() + 8, 1 << 15
        ):
            strings = [
                text.decode(errors="replace")
                for text in arrays.as_objects(texts[chunk])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), "<u4"))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), arrays.lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        ids, offsets = [], [0]
        for word in arrays.as_objects(words.view(pa.string())):
            ids += [token.id for token in tokenize(word.translate(translation_table))]
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_flat_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.from_flat_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        text_offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, offsets)
        ]
        return self._ids[arrays.expand_ranges(starts, lengths)], text_offsets

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        pattern = f"^ ?[{LETTERS}]+$"
        new_words = words.take(misses).view(pa.string())
        is_latin = arrays.as_objects(pc.match_substring_regex(new_words, pattern))
        for rows, encode in (misses[is_latin], self._encode_letters), (
            misses[~is_latin],
            self._encode,
        ):
            cache_indices[rows] = len(self._words) + np.arange(len(rows))
            ids, offsets = encode(words.take(rows))
            self._words = pa.concat_arrays([self._words, words.take(rows)])
            self._offsets = np.concatenate(
                [self._offsets, offsets[1:] + len(self._ids)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word offsets, including leading spaces. Only splits between known character types."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # 0xC3 is the UTF-8 lead byte of accented Latin letters and the multiply and divide signs.
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7) & (data[1:] >> 6 == 2)
    )
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_visible = is_visible_ascii | is_letter
    is_space = data == 0x20
    is_newline = data == 0x0A
    is_punctuation = (
        is_visible_ascii & ~is_letter & ((data < ord("0")) | (data > ord("9")))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space | is_newline)[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible_ascii[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible_ascii[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def count_tokens(
    docs: DataFrame, vocabulary: str, carry: Iterable[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and ``n_tokens`` (0 for null or empty text)."""
    passthrough_cols = [
        name for name in carry if name not in ("doc_id", "text", "n_tokens")
    ]
    texts = documents(docs, "text", *passthrough_cols).select(
        "doc_id", *passthrough_cols, text_as_bytes()
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary)
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            counts = np.diff(encoder.encode(chunk["text"])[1])
            yield chunk.drop_columns("text").append_column("n_tokens", pa.array(counts))

    return texts.mapInArrow(
        count_partition, texts.drop("text").schema.add("n_tokens", "long")
    )
