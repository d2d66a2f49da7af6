from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from brokerloom.llm.feistel import FeistelPermutation
from brokerloom.llm.piece_model import read_model
from brokerloom.llm.token_shards import (
    iterate_sequences,
    read_layout,
    read_token_shards,
    write_token_shards,
)
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SMALL_SHARD_CONFIG = {"sequence_length": 50, "sequences_per_shard": 300, "key": 7}
ROWS = [
    *make_edge_case_rows(),
    *((20 + n, generate_text(random.Random(n), 10 * n)) for n in range(20)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("tokens") / "shards"
    write_token_shards(
        with_conflicting_columns(make_documents_df(spark, ROWS)),
        str(path),
        **SMALL_SHARD_CONFIG,
    )
    return path


def read_shard_files(shard_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_001])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permutation = FeistelPermutation(size, key=-3)
    indices = np.arange(size)
    assert (
        sorted(permutation.forward(indices))
        == list(indices)
        == list(permutation.inverse(permutation.forward(indices)))
    )


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    order_a, order_b = (
        FeistelPermutation(20_000, key).forward(np.arange(20_000)) for key in (0, 1)
    )
    assert (order_a == order_b).mean() < 0.001
    assert (
        abs(np.corrcoef(order_a[:-1], order_a[1:])[0, 1]) < 0.03
        and abs(np.corrcoef(order_a, np.arange(20_000))[0, 1]) < 0.03
    )
    large_permutation = FeistelPermutation(10**13, key=0)
    assert (
        large_permutation.inverse(large_permutation.forward(np.array([10**13 - 1])))
        == 10**13 - 1
    )


def test_shards_contain_every_document_exactly_once(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    sequences = read_token_shards(spark, str(folder)).toArrow().sort_by("sequence_no")
    token_stream = np.concatenate(sequences["token_ids"].to_numpy())
    end_offsets = np.flatnonzero(token_stream == tokenizer.eos_id()) + 1
    assert end_offsets[-1] == len(token_stream) == read_layout(str(folder)).n_tokens
    decoded = [
        tokenizer.decode(token_ids.tolist())
        for token_ids in np.split(token_stream, end_offsets[:-1])
    ]
    assert sorted(decoded) == sorted(row[1] or "" for row in ROWS)
    assert decoded[-20:] == [row[1] for row in ROWS[-20:]]
    slots = sequences["slot"].to_pylist()
    assert slots != sorted(slots) == list(range(len(slots)))


def test_reader_resumes_from_any_slot_in_fixed_stride_files(folder):
    layout = read_layout(str(folder))
    shards = list(read_shard_files(folder).values())
    assert len(shards) == layout.n_shards > 2 and {
        len(shard) for shard in shards[:-1]
    } == {300 * 50 * 2}
    all_sequences = np.frombuffer(b"".join(shards), "<u2").reshape(
        layout.n_sequences, 50
    )
    for slot in (0, 299, 300, layout.n_sequences - 1):
        assert np.array_equal(
            np.concatenate(list(iterate_sequences(str(folder), slot))),
            all_sequences[slot:],
        )


def test_shard_files_are_independent_of_partitioning_and_wave_count(
    spark, configure, folder, tmp_path
):
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_shards(
        make_documents_df(spark, ROWS[::-1], partitions=5),
        str(tmp_path / "again"),
        **SMALL_SHARD_CONFIG,
        waves=1,
    )
    assert read_shard_files(tmp_path / "again") == read_shard_files(folder)


def test_write_raises_if_output_directory_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, ROWS), str(folder))
