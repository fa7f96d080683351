"""Encode documents as byte-level BPE token ids, decode them, and edit them in encoded form.

All three are narrow transformations: the vocabulary is broadcast and no text is shuffled.
"""

import os
from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import map_column, broadcast_to_workers, counts_to_offsets
from orderlens.llm.staging import PassthroughColumns
from orderlens.llm.vocabulary import Vocabulary

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# The pre-tokenizer these vocabularies were trained with. Tokens never cross piece boundaries.
PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space after a visible ASCII character always starts a new piece, regardless of context.
_NEXT_WORD_BOUNDARY = regex.compile(rb"[!-~] ")
_LAST_WORD_BOUNDARY = regex.compile(rb"(?r)[!-~] ")
# About 200 MB per worker.
_PIECE_CACHE_SIZE = 1_250_000
_MAX_CACHED_PIECE_LENGTH = 64


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a rank file on the submitting machine, by default the one in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
    ) as rank_file:
        return Vocabulary.parse(rank_file)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode each row's full ``text`` into ``token_ids``, without special tokens.

    With ``round_trip``, the ids are also decoded in the same pass into the binary column
    ``decoded``. Null or empty text yields an empty list. Rows are encoded independently,
    regardless of their id or any duplicates, and an empty input returns an empty result.
    """
    codec = broadcast_to_workers(docs.sparkSession, _Codec(vocabulary))
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = _unpack_token_ids(
            codec.value.encode(text or "") for text in texts.to_pylist()
        )
        return [ids, codec.value.decode(ids)] if round_trip else [ids]

    passthrough = PassthroughColumns(docs, keep)
    output_schema = ", ".join(map(" ".join, output_types.items()))
    encoded = map_column(
        docs.select("text", passthrough.packed), "text", encode, output_schema
    )
    return passthrough.restore(encoded, *output_types)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into the binary column ``decoded``.

    The result is null if the list is null or contains a null or unknown id. It is binary rather
    than a string because a truncated list may end in the middle of a multi-byte character.
    """
    codec = broadcast_to_workers(encoded.sparkSession, _Codec(vocabulary))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return encoded.withColumn("decoded", decode("token_ids"))


def splice_documents(edits: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply edits to encoded texts, re-encoding only the words around each edit.

    In each row, ``replacement`` replaces the UTF-8 byte range ``[start, end)`` of the text encoded
    by ``token_ids``; both offsets must be on character boundaries. The new ``token_ids`` match a
    full encoding of the edited text. A null ``start``, or one past the end of the text, appends.
    A null ``end`` inserts, a null ``replacement`` deletes, and null ids are treated as empty text.
    """
    codec = broadcast_to_workers(edits.sparkSession, _Codec(vocabulary))

    @F.arrow_udf("array<int>")
    def splice(
        ids: pa.Array, start: pa.Array, end: pa.Array, replacement: pa.Array
    ) -> pa.Array:
        rows = zip(ids, start.to_pylist(), end.to_pylist(), replacement.to_pylist())
        return _unpack_token_ids(
            codec.value.splice(old_ids.as_py() or [], *edit) for old_ids, *edit in rows
        )

    return edits.withColumn(
        "token_ids", splice("token_ids", "start", "end", "replacement")
    )


def _unpack_token_ids(packed: Iterable[bytes]) -> pa.Array:
    packed = list(packed)
    offsets = counts_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


class _Codec(dict):
    """Per-worker encoder and decoder. The dict caches the packed token ids of recent pieces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary
        self._tokens = pa.array(vocabulary.tokens, pa.binary())

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._vocabulary.encode(piece.encode())).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(self.__getitem__, PRETOKENIZER_PATTERN.findall(text, concurrent=False))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def splice(
        self,
        ids: list[int],
        start: int | None,
        end: int | None,
        replacement: str | None,
    ) -> bytes:
        tokens = [self._vocabulary.tokens[token_id] for token_id in ids]
        data = b"".join(tokens)
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = start if end is None else min(max(end, start), len(data))
        prev_boundary = _LAST_WORD_BOUNDARY.search(data, 0, start)
        next_boundary = _NEXT_WORD_BOUNDARY.search(data, end)
        left = prev_boundary.start() + 1 if prev_boundary else 0
        right = next_boundary.start() + 1 if next_boundary else len(data)
        token_start, token_end = np.searchsorted(
            counts_to_offsets([*map(len, tokens)]), [left, right]
        )
        reencoded = self.encode(
            data[left:start].decode() + (replacement or "") + data[end:right].decode()
        )
        return (
            array("i", ids[:token_start]).tobytes()
            + reencoded
            + array("i", ids[token_end:]).tobytes()
        )
