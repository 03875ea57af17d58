"""Small synthetic corpora and DataFrame helpers for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "key",
    "count",
    "n",
    "block",
    "start",
    "length",
    "n_lines",
    "stratum",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "\x00nul\x00 and <|endoftext|> it's é é  nbsp    İ ΣΑΣ",
    "漢字" * 40,
    "😀 " * 30 + "漢字" * 40,
    "a" * 300,
    "a" * 200,
    "la " * 150,
]


def words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ba",
        "ke",
        "lu",
        "né",
        "ra",
        "sha",
        "te",
        "vu",
        "wen",
        "za",
        "fe",
        "ju",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words(rng, num_words), separators, strict=True)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.getrandbits(40)}"
    return " ".join(tokens)


def generate_corpus(seed: int = 0) -> dict[int, str | None]:
    """Generate texts by random ID, with shared lines and passages, exact and near duplicates, and edge cases."""
    rng = random.Random(seed)
    passage = random_prose(rng, 60)
    line = "All rights reserved"
    base_text = random_prose(rng, 200)
    texts = [random_prose(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [
        f"{random_prose(rng, rng.randint(0, 40))}{passage}{random_prose(rng, 20)}"
        for _ in range(25)
    ]
    texts += [
        f"{random_prose(rng, 30)}\n{variant}"
        for variant in [line, line.upper(), f" {line}\r"] * 4
    ]
    texts += [
        apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(30)
    ] + EDGE_CASE_TEXTS * 2
    ids = [
        -(2**63),
        2**63 - 1,
        2**53 + 1,
        *rng.sample(range(-500, 10_000), len(texts) - 3),
    ]
    rng.shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def make_documents_df(spark, texts, partitions=3, **columns):
    """Build a documents DataFrame from ``{doc_id: text}`` or pairs, adding ``CONFLICTING_COLUMNS``."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(columns.get("lang", [None] * len(rows)), pa.string()),
        "source": pa.array(columns.get("source", [None] * len(rows)), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    arrays |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(partitions)


def add_duplicate_and_null_ids(
    texts: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Append rows that must be dropped: exact duplicates, duplicate IDs with null text, and a null ID."""
    rows = list(texts.items())
    return (
        rows
        + rows[:5]
        + [(doc_id, None) for doc_id, _ in rows[5:8]]
        + [(None, rows[0][1])]
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_documents(spark, data_dir, texts, **columns):
    """Write the texts as the ``documents`` table in ``data_dir`` and return the directory path."""
    make_documents_df(spark, texts, **columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def load_sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
