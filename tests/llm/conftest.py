"""Dataset fixtures for the corpus operator tests."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from tests.llm.samples import (
    EMBEDDINGS,
    LABELS,
    documents,
    make_labelled_corpus,
    make_edge_case_rows,
    write_test_dataset,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a labelled corpus with edge-case rows in every table."""
    docs, labels = make_labelled_corpus()
    edge_case_labels = [
        (1, 0, 0),
        (2, None, 1),
        (6, 1, None),
        (6, 1, 0),
        (None, 1, 1),
        (7, 5, -1),
        (9999, 0, 1),
    ]
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.choice([-0.3, -0.01, 0.0, 0.2]) for _ in range(3)]
        for vec_id in range(-25, 90)
    }
    vectors |= {
        20: None,
        40: [0.5, None, 0.5],
        41: [math.nan, 9.0, 9.0],
        60: [-math.inf, 0.0, 0.0],
    }
    return write_test_dataset(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=pa.concat_tables([documents(make_edge_case_rows()), docs]),
        labels=pa.concat_tables(
            [pa.table(list(zip(*edge_case_labels)), schema=LABELS), labels]
        ),
        embeddings=pa.table([list(vectors), list(vectors.values())], schema=EMBEDDINGS),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_test_dataset(tmp_path_factory.mktemp("empty_corpus"))
