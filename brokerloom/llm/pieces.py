"""SentencePiece encoding and decoding, with long documents distributed across tasks using a max-plus scan.

A text longer than one chunk is encoded in three steps (see ``piece_lattice``):

1. The transfer matrix of each chunk is computed independently.
2. A prefix scan over the text's matrices (a few values per chunk) determines the state at each chunk boundary.
3. Each chunk is backtraced independently between its entry and exit states.

Shorter texts are encoded without chunking or a shuffle. In both cases, the token ids match SentencePiece's exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerloom.llm.arrays import (
    MEGABYTE,
    slice_by_size,
    split_text_batches,
    slice_texts,
)
from brokerloom.llm.corpus import KEY_COLUMNS, with_row_key, deduplicate_by_key, store
from brokerloom.llm.piece_lattice import (
    Chunk,
    Lattice,
    find_best_path_states,
    split_into_chunks,
)
from brokerloom.llm.piece_model import PieceModel, read_model, add_leading_space
from brokerloom.operators.skew import join_many_to_one
from brokerloom.session import get_shuffle_partitions
from brokerloom.sources.scratch import ScratchSpace

CHUNK_CHARS = 2**15
ENCODE_BYTES = 6 * MEGABYTE
DECODE_TOKENS = 2**20

CHUNK_KEY = [*KEY_COLUMNS, "chunk"]
CHUNK_KEY_SCHEMA = "key_id BIGINT, key_hash BIGINT, chunk BIGINT"
CHUNK_SCHEMA = f"{CHUNK_KEY_SCHEMA}, text STRING, start BIGINT, stop BIGINT"


def encode_pieces(
    docs_df: DataFrame, model_path: str | None = None, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenise ``text``, adding or replacing the ``token_ids``, ``n_tokens`` and ``round_trip`` columns.

    ``round_trip`` indicates whether the ids decode to the original text. It is false only if the text contains
    U+2581, which the model treats as a space. A null or empty text has no ids. Duplicate rows all receive their ids,
    and ``doc_id`` may be null. Row order is preserved, except that texts longer than ``chunk_chars`` come last.
    """
    content = read_model(model_path)
    margin = PieceModel(content).longest_piece
    if chunk_chars < margin:
        raise ValueError(f"A chunk must hold the longest piece, {margin} characters")
    is_long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk_chars
    # Materialise the long documents: they are read several times, and finding them requires a full scan.
    long_docs_df = store(with_row_key(docs_df.filter(is_long)))
    long_doc_tokens_df = _encode_in_chunks(
        deduplicate_by_key(long_docs_df).select(*KEY_COLUMNS, "row.text"),
        content,
        chunk_chars,
        margin,
    )
    short_docs_df = with_row_key(docs_df.filter(~is_long)).withColumn(
        "token_ids", F.lit(None).cast("array<int>")
    )
    combined_df = short_docs_df.unionByName(
        join_many_to_one(long_docs_df, long_doc_tokens_df, KEY_COLUMNS)
    ).select("row", "token_ids")

    schema = StructType(
        [
            combined_df.schema["row"],
            *StructType.fromDDL("token_ids ARRAY<INT>, round_trip BOOLEAN"),
        ]
    )
    row = F.col("row").withField("token_ids", F.col("token_ids"))
    row = row.withField("n_tokens", F.size("token_ids").cast("long")).withField(
        "round_trip", F.col("round_trip")
    )
    return (
        combined_df.mapInArrow(partial(_encode_and_decode, content=content), schema)
        .select(row.alias("row"))
        .select("row.*")
    )


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. The text is null where ``token_ids`` is null."""
    content = read_model(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(content)
        for token_ids in batches:
            yield _decode(model, token_ids)

    return df.withColumn("text", decode("token_ids"))


def _encode_in_chunks(
    texts_df: DataFrame, content: bytes, chunk_chars: int, margin: int
) -> DataFrame:
    """Encode texts chunk by chunk and return ``token_ids`` per key. Input keys must be unique."""
    with ScratchSpace(texts_df.sparkSession) as scratch:
        chunks_df = texts_df.mapInArrow(
            partial(_chunk_texts, chunk_chars=chunk_chars, margin=margin), CHUNK_SCHEMA
        )
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(texts_df.sparkSession), *CHUNK_KEY
        )
        matrices_df = chunks_df.mapInArrow(
            partial(_add_transfer_matrices, content=content),
            f"{CHUNK_SCHEMA}, matrix ARRAY<ARRAY<DOUBLE>>",
        )
        chunks_df = store(matrices_df, scratch)
        matrices_by_doc = chunks_df.select(*CHUNK_KEY, "matrix").groupBy(*KEY_COLUMNS)
        states_df = matrices_by_doc.applyInArrow(
            _select_boundary_states, f"{CHUNK_KEY_SCHEMA}, entry BIGINT, leaving BIGINT"
        )
        with_states_df = chunks_df.drop("matrix").join(states_df, CHUNK_KEY)
        chunk_tokens_df = store(
            with_states_df.mapInArrow(
                partial(_backtrace, content=content),
                f"{CHUNK_KEY_SCHEMA}, ids ARRAY<INT>",
            )
        )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return (
        chunk_tokens_df.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.flatten(sorted_chunks["ids"]).alias("token_ids"))
    )


def _chunk_texts(
    batches: Iterable[pa.RecordBatch], chunk_chars: int, margin: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, MEGABYTE):
        for row in batch.to_pylist():
            chunks = enumerate(split_into_chunks(row.pop("text"), chunk_chars, margin))
            yield pa.RecordBatch.from_pylist(
                [row | {"chunk": index} | chunk._asdict() for index, chunk in chunks]
            )


def _build_lattices(model: PieceModel, batch: pa.RecordBatch) -> Iterator[Lattice]:
    return (
        Lattice(model, Chunk(**row)) for row in batch.select(Chunk._fields).to_pylist()
    )


def _add_transfer_matrices(
    batches: Iterable[pa.RecordBatch], content: bytes
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(content)
    for batch in split_text_batches(batches, MEGABYTE):
        matrices = [
            lattice.transfer_matrix().tolist()
            for lattice in _build_lattices(model, batch)
        ]
        yield batch.append_column("matrix", pa.array(matrices))


def _select_boundary_states(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    states = pa.array(
        find_best_path_states(
            [np.array(matrix) for matrix in chunks["matrix"].to_pylist()]
        )
    )
    return (
        chunks.select(CHUNK_KEY)
        .append_column("entry", states[:-1])
        .append_column("leaving", states[1:])
    )


def _backtrace(
    batches: Iterable[pa.RecordBatch], content: bytes
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(content)
    for batch in split_text_batches(batches, ENCODE_BYTES):
        states = (batch[name].to_pylist() for name in ("entry", "leaving"))
        head_ids, body_texts, tail_ids = zip(
            *map(Lattice.backtrace, _build_lattices(model, batch), *states)
        )
        chunk_segments = zip(
            head_ids,
            model.encode(pa.array(body_texts)).to_numpy(zero_copy_only=False),
            tail_ids,
        )
        token_ids = [
            np.concatenate(segments).astype(np.int32) for segments in chunk_segments
        ]
        yield batch.select(CHUNK_KEY).append_column(
            "ids", pa.array(token_ids, pa.list_(pa.int32()))
        )


def _encode_and_decode(
    batches: Iterable[pa.RecordBatch], content: bytes
) -> Iterator[pa.RecordBatch]:
    """Encode rows that have no token ids yet, then decode every row to check the round trip."""
    model = PieceModel(content)
    for batch in batches:
        text_field_index = [name.lower() for name in batch["row"].type.names].index(
            "text"
        )
        for batch_slice in slice_texts(
            batch["row"].field(text_field_index), ENCODE_BYTES
        ):
            rows, precomputed_ids = batch[batch_slice].columns
            texts = rows.field(text_field_index).fill_null("")
            encoded = model.encode(
                add_leading_space(pc.if_else(precomputed_ids.is_null(), texts, ""))
            )
            token_ids = pc.coalesce(precomputed_ids.cast(encoded.type), encoded)
            yield pa.record_batch(
                {
                    "row": rows,
                    "token_ids": token_ids,
                    "round_trip": pc.equal(_decode(model, token_ids), texts),
                }
            )


def _decode(model: PieceModel, token_ids: pa.ListArray) -> pa.Array:
    batch_slices = slice_by_size(
        pc.list_value_length(token_ids).fill_null(0).to_numpy(), DECODE_TOKENS
    )
    return pa.chunked_array(
        [model.decode(token_ids[batch_slice]) for batch_slice in batch_slices],
        pa.string(),
    ).combine_chunks()
