"""Write and read token ids as binary shards that are pre-shuffled into training order.

Documents, each terminated by the EOS token, are concatenated into one stream and split into fixed-length sequences.
A keyed Feistel permutation assigns each sequence a *slot*, its position in the training order. Each slot range is one
file of raw little-endian ids. A trainer reads the files sequentially and can resume at any slot with a single seek.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerloom.llm.arrays import pack_runs, lengths_to_offsets, split_text_batches
from brokerloom.llm.corpus import KEY_COLUMNS, row_key, store
from brokerloom.llm.feistel import FeistelPermutation
from brokerloom.llm.piece_model import PieceModel, read_model, add_leading_space
from brokerloom.llm.pieces import ENCODE_BYTES
from brokerloom.session import get_shuffle_partitions
from brokerloom.sources.files import Folder
from brokerloom.sources.scratch import ScratchSpace

MANIFEST_FILE = "manifest.json"
RUN_TOKENS = 2**12
READ_TOKENS = 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Shard metadata stored in the manifest, sufficient for a reader to locate any slot."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's number in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_token_shards(
    docs: DataFrame,
    path: str,
    model_path: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    key: int = 0,
    waves: int = 4,
) -> ShardLayout:
    """Tokenise ``docs`` with a SentencePiece model and write the shards and their manifest to the new folder ``path``.

    Documents are ordered by ``doc_id`` (null is treated as 0) and then by a hash of the text, so the output does not
    depend on the partitioning. A null or empty text yields a single EOS token, and duplicate rows are kept. The last
    sequence is padded with EOS tokens. For empty input, only the manifest is written.

    Shards are written in ``waves`` batches to limit how much data is shuffled at a time. Shard writes are atomic
    and idempotent under task retries, and the manifest is written last.
    ``path`` must be on a file system that both Spark and PyArrow can access.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    content = read_model(model_path)
    model = PieceModel(content)
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already")
    dtype = "<u2" if model.size <= 2**16 else "<u4"

    with ScratchSpace(spark) as scratch:
        ordered = (
            docs.select(*row_key(), "text")
            .repartitionByRange(*KEY_COLUMNS)
            .sortWithinPartitions(*KEY_COLUMNS)
        )
        tokenise = partial(_tokenise, content=content, dtype=dtype)
        runs = store(
            ordered.mapInArrow(
                tokenise, "part BIGINT, start BIGINT, size BIGINT, ids BINARY"
            ),
            scratch,
        )
        # Safe to collect: one row per range partition, regardless of the number of documents.
        totals = sorted(runs.groupBy("part").agg(F.sum("size")).collect())
        starts = list(accumulate((size for _, size in totals), initial=0))
        layout = ShardLayout(
            starts[-1], sequence_length, sequences_per_shard, dtype, model.end_id, key
        )
        offsets = pa.table(
            {
                "part": pa.array([part for part, _ in totals], pa.int64()),
                "before": np.int64(starts[:-1]),
            }
        )
        joined = runs.join(F.broadcast(spark.createDataFrame(offsets)), "part")
        fragments = _split_runs_by_sequence(
            joined.withColumn("start", F.col("before") + F.col("start")), layout
        )

        folder.create()
        wave_size = max(1, -(-layout.n_shards // waves))
        n_tasks = min(wave_size, get_shuffle_partitions(spark))
        for first_shard in range(0, layout.n_shards, wave_size):
            wave = fragments.filter(
                F.col("shard").between(first_shard, first_shard + wave_size - 1)
            )
            by_shard = wave.repartitionById(
                n_tasks,
                F.expr(f"int((shard - {first_shard}) * {n_tasks} DIV {wave_size})"),
            )
            write = partial(_write_shards, uri=folder.uri(), layout=layout)
            store(
                by_shard.sortWithinPartitions("slot", "start").mapInArrow(
                    write, "shard BIGINT"
                ),
                scratch,
            )
    folder.write_text(MANIFEST_FILE, json.dumps(asdict(layout)))
    return layout


def read_layout(uri: str) -> ShardLayout:
    """Read the manifest of a fully written shard folder, given as an absolute path or a URI."""
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def iterate_sequences(
    uri: str, start_slot: int = 0, stop_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield batches of sequences as 2-D arrays in training order, starting at ``start_slot``."""
    layout, (fs, root) = read_layout(uri), FileSystem.from_uri(uri)
    slot = start_slot
    stop_slot = (
        layout.n_sequences if stop_slot is None else min(stop_slot, layout.n_sequences)
    )
    while slot < stop_slot:
        shard, offset = divmod(slot, layout.sequences_per_shard)
        count = min(
            stop_slot - slot,
            layout.sequences_per_shard - offset,
            READ_TOKENS // layout.sequence_length + 1,
        )
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            content = file.read_at(count * layout.stride, offset * layout.stride)
        yield np.frombuffer(content, layout.dtype).reshape(
            count, layout.sequence_length
        )
        slot += count


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per sequence: ``slot``, ``shard``, ``sequence_no`` in the stream and unpadded ``token_ids``."""
    uri = Folder(spark, path).uri()
    layout = read_layout(uri)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            start_slot = shard * layout.sequences_per_shard
            for sequences in iterate_sequences(
                uri, start_slot, start_slot + layout.sequences_per_shard
            ):
                slots = np.arange(start_slot, start_slot := start_slot + len(sequences))
                seq_nos = layout.order.inverse(slots)
                mask = (
                    seq_nos[:, None] * layout.sequence_length
                    + np.arange(layout.sequence_length)
                    < layout.n_tokens
                )
                ids = pa.ListArray.from_arrays(
                    lengths_to_offsets(mask.sum(axis=1)),
                    sequences[mask].astype(np.int32),
                )
                shards = np.full(len(slots), shard)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": shards,
                        "sequence_no": seq_nos,
                        "token_ids": ids,
                    }
                )

    shards = spark.range(
        0,
        layout.n_shards,
        1,
        max(1, min(layout.n_shards, get_shuffle_partitions(spark))),
    )
    return shards.mapInArrow(
        read_partition,
        "slot BIGINT, shard BIGINT, sequence_no BIGINT, token_ids ARRAY<INT>",
    )


def _tokenise(
    batches: Iterable[pa.RecordBatch], content: bytes, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition into short runs of packed token ids, each with its ``start`` offset in the partition."""
    model = PieceModel(content)
    part = TaskContext.get().partitionId()
    n_tokens = 0
    for batch in split_text_batches(batches, ENCODE_BYTES):
        encoded = model.encode(add_leading_space(batch["text"]))
        doc_ends = np.cumsum(pc.list_value_length(encoded).to_numpy())
        ids = np.insert(
            encoded.flatten().to_numpy().astype(dtype), doc_ends, model.end_id
        )
        offsets = np.append(np.arange(0, len(ids), RUN_TOKENS), len(ids))
        metadata = {
            "part": np.full(len(offsets) - 1, part),
            "start": n_tokens + offsets[:-1],
            "size": np.diff(offsets),
        }
        yield pa.record_batch(metadata | {"ids": pack_runs(ids, offsets)})
        n_tokens += len(ids)


def _split_runs_by_sequence(runs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split runs at sequence boundaries and tag each fragment with its sequence's slot and shard."""

    @F.arrow_udf("long")
    def to_slot(seq_nos: pa.Array) -> pa.Array:
        return pa.array(layout.order.forward(seq_nos.to_numpy()))

    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    seq_no = F.expr(
        f"explode(sequence(start DIV {seq_len}, (start + size - 1) DIV {seq_len}))"
    )
    start = F.greatest(F.col("number") * seq_len - F.col("start"), F.lit(0))
    stop = F.least((F.col("number") + 1) * seq_len - F.col("start"), F.col("size"))
    ids = F.col("ids").substr(
        (start * itemsize + 1).cast("int"), ((stop - start) * itemsize).cast("int")
    )
    fragments = runs.withColumn("number", seq_no).select(
        "number", "start", ids.alias("ids")
    )
    with_slots = fragments.withColumn(
        "slot", to_slot.asNondeterministic()("number")
    ).drop("number")
    return with_slots.withColumn(
        "shard", F.expr(f"slot DIV {layout.sequences_per_shard}")
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    fragments = (
        row for batch in batches for row in zip(batch["slot"].to_pylist(), batch["ids"])
    )
    for shard, shard_fragments in groupby(
        fragments, key=lambda fragment: fragment[0] // layout.sequences_per_shard
    ):
        tmp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path, buffer_size=2**20) as file:
            for _, slot_fragments in groupby(
                shard_fragments, key=lambda fragment: fragment[0]
            ):
                sequence = b"".join(ids.as_py() for _, ids in slot_fragments)
                file.write(sequence + padding[len(sequence) :])
        fs.move(tmp_path, f"{root}/{shard_name(shard)}")
        yield pa.record_batch({"shard": [shard]})
