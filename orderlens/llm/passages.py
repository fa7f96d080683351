"""Remove repeated passages (exact substring deduplication) by doubling the window length.

A window of words can only be repeated if both its halves are. The first level fingerprints all
short windows and finds the repeated ones. Each later level doubles the length and checks only the
windows whose halves are repeated, until none remain or the target length is reached. Longer repeats
consist of repeated windows of that length, so they need no extra level. Each level passes only the
candidate *segments* of text to the next, so the rest isn't shuffled or hashed again.

Documents are staged in *blocks* of a few megabytes, and a window is identified by its block and the
offset of its first word in that block. Fingerprints are shuffled as one packed array per block and
hash bucket. They are deduplicated within each block first, so a very common passage doesn't skew
its bucket.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from orderlens.llm import batches
from orderlens.llm.batches import Words, pack, counts_to_offsets, unpack
from orderlens.llm.staging import PASSTHROUGH_STRUCT, PassthroughColumns, stage
from orderlens.operators.skew import get_shuffle_partitions
from orderlens.sources.scratch import release

WINDOW = 35
# Shorter windows repeat by chance too often to be a useful filter.
MIN_LEVEL_LENGTH = 8
_BUCKET_WINDOWS = 1 << 20
# At this chunk size, the working arrays fit in the CPU cache and need no new memory pages.
_CHUNK_BYTES = 1 << 17
_FINGERPRINT_SCHEMA = "bucket long, block long, prints binary, places binary"
_REPEAT_SCHEMA = "block long, places binary"
_SEGMENT_SCHEMA = "block long, first_word long, n_words long, text string"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = WINDOW,
    block_bytes: int = batches.SLICE_BYTES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove repeated passages from ``text``, adding ``n_words`` (original) and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere in the
    input, including in the same document. All occurrences are removed, including the first. Words
    are split on ASCII whitespace and compared without normalization, using fingerprints of more
    than 64 bits. Whitespace around a removed passage is preserved.

    Duplicate rows count as repeats regardless of their ids. Null texts stay null and have zero
    words. Texts shorter than the window are unchanged. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    passthrough = PassthroughColumns(docs, keep, beside=["text"])
    blocks = _stage_in_blocks(docs.select("text", passthrough.packed), block_bytes)
    repeats = _find_repeated_windows(blocks, window)

    def remove_repeats(block: pa.Table, block_repeats: pa.Table) -> pa.Table:
        return _remove_windows(
            _sort_block(block), _unique_positions(block_repeats), window
        )

    count_fields = StructType.fromDDL("n_words long, n_removed long")
    schema = StructType(
        [*blocks.select("text", PASSTHROUGH_STRUCT).schema, *count_fields]
    )
    result = _cogroup_by_block(blocks, repeats).applyInArrow(remove_repeats, schema)
    return passthrough.restore(result, "text", "n_words", "n_removed")


def level_lengths(window: int) -> list[int]:
    """Return the window lengths up to ``window``, each twice the previous one or one word less."""
    half = math.ceil(window / 2)
    return [*level_lengths(half), window] if half >= MIN_LEVEL_LENGTH else [window]


def _stage_in_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    block_fields = StructType.fromDDL("block long, first_word long, n_words long")
    schema = StructType([*docs.schema, *block_fields])

    def assign_blocks(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            batches.slice_batches(record_batches, "text", block_bytes), first_block_id
        ):
            word_counts = np.concatenate(
                [np.diff(words.text_words) for _, words in _iter_word_chunks(batch)]
            )
            block_columns = [
                np.full(len(batch), block_id),
                counts_to_offsets(word_counts)[:-1],
                word_counts,
            ]
            yield pa.record_batch([*batch.columns, *block_columns], names=schema.names)

    return stage(docs.mapInArrow(assign_blocks, schema))


def _iter_word_chunks(texts: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for chunk in batches.slice_batches([texts], "text", _CHUNK_BYTES):
        yield chunk, Words.of(chunk["text"])


def _cogroup_by_block(blocks: DataFrame, repeats: DataFrame) -> PandasCogroupedOps:
    return blocks.groupBy("block").cogroup(repeats.groupBy("block"))


def _find_repeated_windows(blocks: DataFrame, window: int) -> DataFrame:
    """Find and stage the start positions of repeated ``window``-word sequences in each block."""
    texts = blocks.select("block", "first_word", "n_words", "text")
    staged = []
    for length in level_lengths(window):
        n_words = texts.agg(F.sum("n_words")).first()[0] or 0
        n_buckets = max(
            math.ceil(n_words / _BUCKET_WINDOWS),
            get_shuffle_partitions(blocks.sparkSession),
        )
        level = _SearchLevel(length, window, n_buckets)
        repeats = stage(level.repeats(texts))
        if level.is_last or repeats.isEmpty():
            break
        texts = stage(level.stretches(texts, repeats))
        release(repeats, *staged)
        staged = [texts]
    release(*staged)
    return repeats


class _SearchLevel(NamedTuple):
    """One search level, which finds repeats of ``length`` words. ``window`` is the target length.

    A hash collision before the last level only keeps an extra candidate, so those levels use 32-bit
    fingerprints in addition to the bucket id. The last level uses 64 bits from a second hash.
    """

    length: int
    window: int
    buckets: int

    @property
    def is_last(self) -> bool:
        """Whether this level's windows have the target length."""
        return self.length == self.window

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return the positions (``places``) of repeated windows, in any number of rows per block."""
        fingerprints = texts.mapInArrow(self._print_all, _FINGERPRINT_SCHEMA)
        return fingerprints.groupBy("bucket").applyInArrow(
            lambda bucket: self._match(bucket), _REPEAT_SCHEMA
        )

    def stretches(self, texts: DataFrame, repeats: DataFrame) -> DataFrame:
        """Return segments of at least ``window`` words where every window of this level repeats."""
        return _cogroup_by_block(texts, repeats).applyInArrow(
            lambda block, block_repeats: self._stretches(
                _sort_block(block), _unique_positions(block_repeats)
            ),
            _SEGMENT_SCHEMA,
        )

    def _stretches(self, block: pa.Table, positions: np.ndarray) -> pa.Table:
        run_offsets = np.flatnonzero(
            batches.run_starts(positions - np.arange(len(positions)))
        )
        lengths = np.diff(run_offsets, append=len(positions)) + self.length - 1
        first_words = positions[run_offsets[lengths >= self.window]]
        lengths = lengths[lengths >= self.window]
        _, words, starts = _find_containing_texts(block, first_words)
        spans = zip(words.starts[starts], words.ends[starts + lengths - 1])
        texts = [words.data[start:end].tobytes() for start, end in spans]
        return pa.table(
            {
                "block": np.full(len(first_words), block["block"][0].as_py()),
                "first_word": first_words,
                "n_words": lengths,
                "text": pa.array(texts, block["text"].type),
            }
        )

    def _print_all(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for block_batch in batches.split_by_label(batch, batch["block"].to_numpy()):
                yield from self._print(block_batch).to_batches()

    def _windows(self, texts: pa.RecordBatch, words: Words) -> tuple[np.ndarray, ...]:
        """Return the key, fingerprint and position of each window contained in a single text."""
        window_counts = np.maximum(np.diff(words.text_words) - self.length + 1, 0)
        local_offsets = np.arange(window_counts.sum()) - np.repeat(
            counts_to_offsets(window_counts)[:-1], window_counts
        )
        starts = np.repeat(words.text_words[:-1], window_counts) + local_offsets
        positions = (
            np.repeat(texts["first_word"].to_numpy(), window_counts) + local_offsets
        )
        hashes = words.hashes()
        keys = batches.window_hashes(hashes, self.length)[starts]
        if self.is_last:
            fingerprints = batches.window_hashes(batches.mix(~hashes), self.length)[
                starts
            ]
        else:
            fingerprints = keys.astype(np.uint32)
        return keys, fingerprints, positions.astype(np.int32)

    def _print(self, docs: pa.RecordBatch) -> pa.Table:
        """Fingerprint the windows of a block's texts and partition them into hash buckets."""
        chunk_windows = (self._windows(*chunk) for chunk in _iter_word_chunks(docs))
        keys, fingerprints, positions = map(np.concatenate, zip(*chunk_windows))
        # This sort may leave equal keys non-adjacent. Each is then emitted and matched in its bucket.
        order = _argsort_by_high_bits(keys)
        keys = keys[order]
        fingerprints = fingerprints[order]
        positions = positions[order]

        is_first = batches.run_starts(keys) | batches.run_starts(fingerprints)
        is_unique = is_first & np.roll(is_first, -1)
        bucket_ids = (
            (keys[is_first] >> np.uint64(32)) * np.uint64(self.buckets)
        ) >> np.uint64(32)
        bounds = np.append(
            np.flatnonzero(batches.run_starts(bucket_ids)), len(bucket_ids)
        )
        # Windows repeated within the block need no matching, so a negative bucket bypasses it.
        block_id = docs["block"][0].as_py()
        bypass_bucket = -1 - hash((block_id,)) % self.buckets
        positions = np.concatenate([positions[is_first], positions[~is_unique]])
        return pa.table(
            {
                "bucket": np.append(
                    bucket_ids[bounds[:-1]].astype(np.int64), bypass_bucket
                ),
                "block": np.full(len(bounds), block_id),
                "prints": pack(
                    fingerprints[is_first], np.append(bounds, len(bucket_ids))
                ),
                "places": pack(positions, np.append(bounds, len(positions))),
            }
        )

    def _match(self, bucket: pa.Table) -> pa.Table:
        """Return the positions of duplicate fingerprints, or all positions for a bypass bucket."""
        positions, offsets = unpack(bucket["places"], np.int32)
        if bucket["bucket"][0].as_py() >= 0:
            fingerprints, _ = unpack(
                bucket["prints"], np.uint64 if self.is_last else np.uint32
            )
            order = (
                np.argsort(fingerprints)
                if self.is_last
                else _argsort_by_high_bits(fingerprints)
            )
            is_first = batches.run_starts(fingerprints[order])
            duplicate_indices = np.sort(order[~(is_first & np.roll(is_first, -1))])
            positions = positions[duplicate_indices]
            offsets = np.searchsorted(duplicate_indices, offsets)
        matches = pa.table(
            {"block": bucket["block"], "places": pack(positions, offsets)}
        )
        return matches.filter(np.diff(offsets) > 0)


def _argsort_by_high_bits(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned values by their highest 32 bits.

    Packing each index into its value and sorting is several times faster than ``argsort``.
    """
    indexed = np.empty((len(values), 2), "<u4")
    indexed[:, 0] = np.arange(len(values), dtype=np.uint32)
    np.right_shift(values, 8 * values.itemsize - 32, out=indexed[:, 1])
    order = indexed.view("<u8").ravel()
    order.sort()
    order &= 0xFFFFFFFF
    return order.view("<i8")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort by word offset. A text with no words shares the next text's offset and sorts first."""
    return block.sort_by([("first_word", "ascending"), ("n_words", "ascending")])


def _unique_positions(repeats: pa.Table) -> np.ndarray:
    """Return a block's repeat positions, sorted and deduplicated."""
    positions = np.sort(unpack(repeats["places"], np.int32)[0])
    return positions[batches.run_starts(positions)].astype(np.int64)


def _find_containing_texts(
    block: pa.Table, positions: np.ndarray
) -> tuple[np.ndarray, Words, np.ndarray]:
    """Find the texts that contain any of the sorted ``positions``.

    Return a mask of those texts, their words, and the positions as indices into those words.
    """
    first_words = block["first_word"].to_numpy()
    counts = np.diff(np.searchsorted(positions, first_words), append=len(positions))
    text_mask = counts > 0
    words = Words.of(block["text"].filter(text_mask))
    shifts = words.text_words[:-1] - first_words[text_mask]
    return text_mask, words, positions + np.repeat(shifts, counts[text_mask])


def _remove_windows(block: pa.Table, positions: np.ndarray, window: int) -> pa.Table:
    """Remove the windows starting at ``positions`` from a block's documents."""
    text_mask, words, starts = _find_containing_texts(block, positions)
    is_removed = _coverage_mask(len(words.starts), starts, starts + window)
    # Also drop the whitespace after a removed word, unless a retained word or another text follows.
    continues_passage = np.append(is_removed, False) & np.append(False, is_removed)
    continues_passage[words.text_words] = False
    passage_bounds = (
        words.starts[is_removed & ~continues_passage[:-1]],
        words.ends[is_removed & ~continues_passage[1:]],
    )
    run_lengths = np.diff(
        np.stack(passage_bounds, axis=1).ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[words.text_bytes[1:] - 1] = False
    byte_counts = np.add.reduceat(keep_mask, words.text_bytes[:-1], dtype=np.int32)
    texts = pack(words.data[keep_mask], counts_to_offsets(byte_counts)).cast(
        block["text"].type
    )
    n_removed = np.zeros(len(block), np.int64)
    n_removed[text_mask] = np.diff(counts_to_offsets(is_removed)[words.text_words])
    return pa.table(
        {
            "text": pc.replace_with_mask(
                block["text"].combine_chunks(), text_mask, texts
            ),
            PASSTHROUGH_STRUCT: block[PASSTHROUGH_STRUCT],
            "n_words": block["n_words"],
            "n_removed": n_removed,
        }
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of positions in any range. Ranges with the same start must have the same end."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] = 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
