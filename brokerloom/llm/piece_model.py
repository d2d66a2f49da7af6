"""Executor-side SentencePiece BPE wrapper that encodes and decodes whole Arrow arrays."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from brokerloom.llm.arrays import lengths_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Appending this protobuf field to a serialised model disables the dummy prefix (the space prepended to each input).
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


def read_model(path: str | None = None) -> bytes:
    """Validate the model at ``path`` (by default the one in ``TOKENIZER_DIR``) and return its bytes for use in tasks.

    It must be a BPE model with byte fallback, no character normalisation and no pieces that span two words.
    """
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    probe = " ﬁ  Ａ\n\U0010fffd "
    if (
        processor.decode(processor.encode(probe)) != probe
        or processor.normalize("a") != f"{SPACE_MARK}a"
    ):
        raise ValueError(
            "The model must have byte fallback, add a leading space and leave characters unchanged"
        )
    if any(" " in piece.lstrip(" ") for piece in PieceModel(content).pieces):
        raise ValueError("The model has pieces that span two words")
    try:
        processor.nbest_encode(probe, nbest_size=2)
    except RuntimeError:
        return content
    raise ValueError(
        "The model can list alternative encodings, so it is a unigram model and not BPE"
    )


def add_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend the space that the model expects to each non-empty text. Nulls become empty strings."""
    return pc.if_else(
        pc.not_equal(texts, ""), pc.binary_replace_slice(texts, 0, 0, " "), texts
    ).fill_null("")


class PieceModel:
    """A SentencePiece model that operates on *fragments*: substrings of a text that already has its leading space."""

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=content + NO_DUMMY_PREFIX_PROTO
        )
        self.size, self.end_id = self._processor.vocab_size(), self._processor.eos_id()

    @cached_property
    def pieces(self) -> set[str]:
        """The vocabulary without byte and special tokens, with space markers replaced by plain spaces."""
        ids = (
            i
            for i in range(self.size)
            if not self._processor.is_byte(i) and not self._processor.is_unknown(i)
        )
        return {self._spelling(i).decode().replace(SPACE_MARK, " ") for i in ids} - {""}

    @cached_property
    def longest_piece(self) -> int:
        return max(map(len, self.pieces))

    def encode_one(self, fragment: str) -> list[int]:
        return self._processor.encode(fragment)

    def encode(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments to token ids. Merges never cross word boundaries, so each distinct word is encoded once."""
        binary_fragments = fragments.cast(pa.large_binary())
        fragment_offsets = lengths_to_offsets(
            pc.binary_length(binary_fragments).to_numpy()
        )
        text_bytes = np.frombuffer(b"".join(binary_fragments.to_pylist()), np.uint8)
        is_space = text_bytes == ord(" ")
        is_word_start = np.zeros(len(text_bytes) + 1, bool)
        # The model treats the space marker as a space, so don't split between its last byte and a following space.
        is_word_start[1:-1] = (
            is_space[1:] & ~is_space[:-1] & (text_bytes[:-1] != SPACE_MARK.encode()[-1])
        )
        is_word_start[fragment_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)],
        )

        dict_array = words.dictionary_encode()
        encoded = (
            self._processor.encode(dict_array.dictionary.to_pylist(), num_threads=1)
            if len(words)
            else []
        )
        token_counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
        distinct_word_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts),
            np.fromiter(chain.from_iterable(encoded), np.int32),
        )
        word_tokens = distinct_word_tokens.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(np.searchsorted(word_offsets, fragment_offsets)),
            word_tokens.values,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to full texts. Null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        piece_bytes = pa.ListArray.from_arrays(
            offsets, self._spellings.take(token_ids.flatten()).fill_null(b"")
        )
        space_mark = SPACE_MARK.encode()
        joined = pc.binary_join(piece_bytes, b"").to_pylist()
        texts = [
            raw.removeprefix(space_mark)
            .replace(space_mark, b" ")
            .decode(errors="replace")
            for raw in joined
        ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(map(self._spelling, range(self.size)), pa.binary())

    def _spelling(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._processor.is_control(token_id) or self._processor.is_unknown(token_id):
            return self._processor.decode([token_id]).encode()
        return piece.encode()
