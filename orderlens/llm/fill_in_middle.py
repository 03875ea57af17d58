"""The fill-in-the-middle (FIM) transformation, implemented with piece tables.

A document is split into prefix, middle and suffix, and the middle is moved to the end, after a
sentinel, so that a left-to-right model learns infilling. Split points and format are derived from a
hash of the seed and ``doc_id``, so task retries and reruns produce the same examples. No text is
shuffled, and an example is only six small descriptors until its ``output`` is evaluated.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from orderlens.llm import piece_table
from orderlens.llm.corpus import documents

PLAIN_FORMAT = "plain"

# Indices of the three document pieces and the three sentinels, and their order in each format.
PREFIX, MIDDLE, SUFFIX, BEFORE_PREFIX, BEFORE_MIDDLE, BEFORE_SUFFIX = range(6)
PIECE_ORDERS = {
    "psm": (BEFORE_PREFIX, PREFIX, BEFORE_SUFFIX, SUFFIX, BEFORE_MIDDLE, MIDDLE),
    "spm": (BEFORE_SUFFIX, SUFFIX, BEFORE_PREFIX, PREFIX, BEFORE_MIDDLE, MIDDLE),
}


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: ``percent`` of documents are transformed, ``spm_percent`` of those suffix-first.

    The ``sentinels`` mark the start of the prefix, middle and suffix. They must not contain each
    other or overlap each other or themselves, or a false match could form at a piece boundary.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        is_nested = any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            a.endswith(b[:size]) for a, b in pairs for size in range(1, len(b))
        ):
            raise ValueError(
                f"These sentinels cannot always be told apart: {self.sentinels}"
            )

    @property
    def buffer(self) -> bytes:
        """The add buffer that the sentinel descriptors point into."""
        return "".join(self.sentinels).encode()


def apply_fim(docs_df: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Convert each document to a training example, splitting its full text at code point boundaries.

    Returns ``doc_id``, ``text``, its length ``n`` in code points, the format (``form``),
    ``prefix_chars``, ``middle_chars``, the ``pieces`` and the rendered ``output``. Null text is
    treated as empty. Texts that are empty or contain a sentinel stay ``plain``: a single piece, with
    null for both character counts. If the two split points coincide, the middle is empty.
    """
    text, n = col("text"), col("n")
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    hashes = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    middle_start, middle_end = (
        func(hashes[0] % (n + 1), hashes[1] % (n + 1)) for func in (least, greatest)
    )
    is_ineligible = greatest(
        n == 0, *(text.contains(sentinel) for sentinel in config.sentinels)
    )
    fim_format = (
        when(is_ineligible | (hashes[2] % 100 >= config.percent), PLAIN_FORMAT)
        .when(hashes[3] % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )

    sentinel_sizes = [len(sentinel.encode()) for sentinel in config.sentinels]
    sentinel_spans = zip(accumulate(sentinel_sizes, initial=0), sentinel_sizes)
    sentinel_pieces = array(
        *(piece_table.piece(piece_table.ADDED, *span) for span in sentinel_spans)
    )
    split_offsets = (
        octet_length(left(text, col(column).cast("int")))
        for column in ("first", "second")
    )
    all_pieces = concat(
        piece_table.split_pieces(piece_table.from_text(text), array(*split_offsets)),
        sentinel_pieces,
    )
    pieces_by_format = {
        name: piece_table.permute(col("cut"), order)
        for name, order in PIECE_ORDERS.items()
    }
    is_fim = col("form") != PLAIN_FORMAT
    return (
        documents(docs_df, "text")
        .withColumn("text", coalesce(text.cast("string"), lit("")))
        .withColumns({"n": length(text).cast("long"), "digest": digest})
        .withColumns({"form": fim_format, "first": middle_start, "second": middle_end})
        .withColumn("cut", all_pieces)
        .withColumn(
            "pieces", _select_by_format(pieces_by_format, piece_table.from_text(text))
        )
        .select(
            "doc_id",
            "text",
            "n",
            "form",
            when(is_fim, col("first")).alias("prefix_chars"),
            when(is_fim, col("second") - col("first")).alias("middle_chars"),
            "pieces",
            piece_table.render(col("pieces"), text, config.buffer).alias("output"),
        )
    )


def invert_fim(examples_df: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Add the original text as ``restored``, and its piece table over ``output`` as ``restored_pieces``.

    Only ``output`` and ``form`` are read. The output is split before and after each sentinel, and the
    format's permutation is inverted. A null format is treated as plain. Both columns are null if the
    output is null, the format is unknown, or the output lacks the format's sentinels in order with the
    first at offset 0 (for example, after truncation). A repeated sentinel is treated as ordinary text.
    """
    output = col("output")
    pieces = col("restored_pieces")
    sentinel_sizes = [len(sentinel.encode()) for sentinel in config.sentinels]
    sentinel_starts = [
        octet_length(substring_index(output, sentinel, 1))
        for sentinel in config.sentinels
    ]

    def restore_pieces(order: tuple[int, ...], starts: Column) -> Column:
        sentinel_indices = [
            index - BEFORE_PREFIX for index in order if index >= BEFORE_PREFIX
        ]
        first_offset, *split_offsets = (
            starts[i] + delta
            for i in sentinel_indices
            for delta in (0, sentinel_sizes[i])
        )
        # A missing sentinel starts at the end of the output, so its end offset is out of bounds.
        order_checks = (
            low <= high
            for low, high in pairwise([*split_offsets, octet_length(output)])
        )
        output_pieces = piece_table.split_pieces(
            piece_table.from_text(output), array(*split_offsets)
        )
        original_pieces = piece_table.permute(
            output_pieces, piece_table.invert_permutation(order)[:BEFORE_PREFIX]
        )
        return when(least(first_offset == 0, *order_checks), original_pieces)

    # restored_pieces temporarily holds the sentinel start offsets, so the output is searched only once.
    pieces_by_format = {
        name: restore_pieces(order, pieces) for name, order in PIECE_ORDERS.items()
    }
    return (
        examples_df.withColumn("restored_pieces", array(*sentinel_starts))
        .withColumn(
            "restored_pieces",
            _select_by_format(pieces_by_format, piece_table.from_text(output)),
        )
        .withColumn("restored", piece_table.render(pieces, output))
    )


def _select_by_format(
    pieces_by_format: dict[str, Column], plain_pieces: Column
) -> Column:
    fim_format = coalesce("form", lit(PLAIN_FORMAT))
    choices = pieces_by_format | {PLAIN_FORMAT: plain_pieces}
    return coalesce(
        *(when(fim_format == name, pieces) for name, pieces in choices.items())
    )
