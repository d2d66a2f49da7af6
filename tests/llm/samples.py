"""Small test corpora. All text, including the toxic vocabulary, is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.llm.corpus import WORD

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

SYLLABLES = ["ka", "lo", "mi", "né", "ru", "so", "ta", "vü", "the", "ing", "er", "an"]
TOXIC_WORDS = ["blargh", "snork", "zibble", "grumwump", "phooey"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key_id",
    "key_hash",
    "edges",
    "size",
    "label",
    "node",
    "chunk",
    "place",
    "copies",
    "a.b",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def inject_words(rng: random.Random, text: str, replacements: Iterable[str]) -> str:
    """Replace randomly chosen words in the text with the given replacements."""
    tokens = text.split(" ")
    for word in replacements:
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in words(text)]


def documents(rows: Iterable[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, source])`` tuples."""
    full_rows = (
        (doc_id, text, "xx", (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in full_rows], DOCUMENTS
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, unusual whitespace, duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 70)
    passage = generate_text(rng, 60)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "a"),
        (4, "word", "b"),
        (5, "WORD\n", "b"),
        (None, generate_text(rng, 50), "a"),
        (None, generate_text(rng, 50), None),
        (None, None, None),
        (0, generate_text(rng, 40), "é"),
        (6, duplicate_text, "b"),
        (6, duplicate_text, "b"),
        (6, generate_text(rng, 45), "b"),
        (7, f"{generate_text(rng, 30)}é{passage}é{generate_text(rng, 30)}", "Z"),
        (8, f"{generate_text(rng, 30)}©{passage}è{generate_text(rng, 30)}", "Z"),
        (9, generate_text(rng, 30_000), "a"),
        (10, "x" * 5_000, None),
        (
            11,
            "no break\x1c \x85 \x00 Straße ÉCOLE 漢字 🙂 <s> #$%\n\nline\nline\r\nline\n \n ",
            "é",
        ),
        (
            -12,
            "one two three four five six seven eight nine " * 4
            + generate_text(rng, 90),
            "b",
        ),
    ]


def make_labelled_corpus(n_docs: int = 500) -> tuple[pa.Table, pa.Table]:
    """Generate labelled documents: toxic ones contain toxic words, low-quality ones are repetitive or symbol-heavy."""
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(100, 100 + n_docs):
        text, is_toxic, is_low_quality = (
            generate_text(rng, rng.randint(40, 200)),
            rng.random() < 0.2,
            rng.random() < 0.2,
        )
        if is_low_quality and doc_id % 2:
            text = " ".join(word for word in text.split()[:12] for _ in range(12))
        elif is_low_quality:
            text = " ".join(f"{word}{rng.choice('#$%') * 3}" for word in text.split())
        rows.append(
            (
                doc_id,
                inject_words(rng, text, rng.choices(TOXIC_WORDS, k=4 * is_toxic)),
                f"s{doc_id % 4}",
            )
        )
        labels.append(
            {
                "doc_id": doc_id,
                "quality": int(not is_low_quality),
                "toxic": int(is_toxic),
            }
        )
    return documents(rows), pa.Table.from_pylist(labels, LABELS)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(documents(rows)).repartition(partitions)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def write_test_dataset(data_dir: Path, **tables: pa.Table) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in {
        "documents": DOCUMENTS,
        "labels": LABELS,
        "embeddings": EMBEDDINGS,
    }.items():
        pq.write_table(
            tables.get(name, schema.empty_table()), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.sql(query).to_arrow_table()
