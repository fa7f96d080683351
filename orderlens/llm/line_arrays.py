"""Shingle operations for line deduplication, run on Arrow batches to avoid one row per shingle."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    as_lists,
    slice_batches,
    map_column,
    mix,
    run_starts,
    counts_to_offsets,
    unpack,
    window_hashes,
)
from orderlens.llm.line_similarity import LineSimilarity
from orderlens.llm.linking import BITMAP_WORDS
from orderlens.llm.staging import stage_with_row_ids

# Short lines are hashed many times, so use smaller slices than for whole texts.
_SLICE_BYTES = 1 << 19
_EMPTY_BIN = np.uint32(2**32 - 1)
_HASH_ROUNDS = 4


def signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Stage one ``node`` per distinct line with its first ``row`` and ``number``, and ``buckets``.

    Lines are hashed map-side, so identical lines are deduplicated without shuffling any text.
    """
    compute_buckets = partial(_lsh_buckets, similarity=similarity)
    distinct_df = (
        map_column(lines, "line", compute_buckets, "buckets array<long>", _SLICE_BYTES)
        .groupBy("key", "check")
        .agg(F.min("place").alias("first"), F.first("buckets").alias("buckets"))
        .select("first.row", "first.number", "buckets")
    )
    return stage_with_row_ids(distinct_df, "node")


def alike(pairs_df: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the candidate pairs whose Jaccard similarity meets the threshold."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            slice_batches(batches, "line_a", _SLICE_BYTES), "line_b"
        ):
            scores = jaccard(batch["line_a"], batch["line_b"], similarity.shingle)
            yield batch.select(["a", "b"]).filter(scores >= similarity.threshold)

    return pairs_df.select("a", "b", "line_a", "line_b").mapInArrow(
        verify_pairs, "a long, b long"
    )


def bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the distinct shingle count and a shingle bitmap for each line."""

    def build_bitmaps(texts: pa.Array) -> list[pa.Array]:
        code_points, is_start, counts = _shingles(texts, similarity.shingle)
        hashes = window_hashes(code_points.astype(np.uint64), similarity.shingle)[
            is_start
        ]
        shingle_sets = [
            np.unique(chunk) for chunk in np.split(hashes, np.cumsum(counts)[:-1])
        ]
        bits = np.zeros((len(shingle_sets), 64 * BITMAP_WORDS), bool)
        for row, shingle_set in zip(bits, shingle_sets):
            row[shingle_set % np.uint64(len(row))] = True
        return [
            pa.array([*map(len, shingle_sets)]),
            as_lists(np.packbits(bits, axis=1).view(np.int64)),
        ]

    output_ddl = "size long, bitmap array<long>"
    return map_column(
        lines.select("node", "line"), "line", build_bitmaps, output_ddl, _SLICE_BYTES
    )


def jaccard(a: pa.Array, b: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of the shingle sets of each pair of lines.

    Each shingle is encoded as an integer key of its pair index, characters and side, so one sort
    makes matching shingles from both sides adjacent. No hashing is used: keys that would overflow
    are first replaced by their dense rank.
    """
    code_points, is_start, counts = _shingles(pa.concat_arrays([a, b]), shingle_size)
    char_ranks = np.cumsum(np.bincount(code_points) > 0)
    digits = char_ranks[code_points]
    base = int(char_ranks[-1]) + 1
    keys = np.repeat(np.tile(np.arange(len(a)), 2), counts + shingle_size - 1)[
        : len(is_start)
    ]
    for offset in range(shingle_size):
        if (int(keys.max()) + 1) * base >= 2**62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += digits[offset : offset + len(keys)]
    tagged_keys = 2 * keys[is_start]
    tagged_keys[counts[: len(a)].sum() :] += 1
    tagged_keys.sort()
    pair_offsets = counts_to_offsets(counts[: len(a)] + counts[len(a) :])[:-1]
    total_sizes, union_sizes = (
        np.add.reduceat(run_starts(x), pair_offsets)
        for x in (tagged_keys, tagged_keys >> 1)
    )
    return (total_sizes - union_sizes) / union_sizes


def _shingles(
    lines: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all code points, a mask of windows within a single line, and shingle counts per line.

    Lines shorter than a shingle are right-padded with line feeds, which never occur in a line.
    """
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    if lengths.min() < shingle_size:
        lines = pc.utf8_rpad(lines, shingle_size, "\n")
        lengths = np.maximum(lengths, shingle_size)
    code_points = np.frombuffer(
        str(unpack(lines, np.uint8)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    is_start = np.ones(len(code_points) - shingle_size + 1, bool)
    is_start[np.cumsum(lengths)[:-1, None] - np.arange(1, shingle_size)] = False
    return code_points, is_start, lengths - shingle_size + 1


def _lsh_buckets(lines: pa.Array, similarity: LineSimilarity) -> list[pa.Array]:
    """Return a bucket per line and band: a hash of its MinHash values, ending in 4 bits of each."""
    code_points, is_start, counts = _shingles(lines, similarity.shingle)
    hashes = np.ones(len(is_start), np.uint32)
    for offset in range(similarity.shingle):
        hashes *= np.uint32(0x9E3779B1)
        hashes += code_points[offset : offset + len(hashes)]
    minhashes = _minhash_signatures(hashes[is_start], counts, similarity.bins).astype(
        np.uint64
    )
    buckets = mix(np.arange(similarity.bands, dtype=np.uint64))
    low_bits = 0
    for band_row in np.split(minhashes, similarity.rows, axis=1):
        buckets = mix(buckets + band_row)
        low_bits = low_bits << 4 | band_row & 15
    return [as_lists((buckets << 4 * similarity.rows | low_bits).view(np.int64))]


def _minhash_signatures(
    hashes: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the minimum hash per line and bin. ``counts`` is the number of hashes per line.

    Each hash is assigned to one bin. Lines with empty bins are rehashed for further rounds, with
    earlier rounds taking precedence. A bin that is still empty takes the minimum over all of the
    line's shingles (Dahlgaard et al., 2017); such lines have only a few distinct shingles.
    """
    minhashes = np.full((len(counts), num_bins), _EMPTY_BIN)
    pending_lines = np.arange(len(counts))
    for _ in range(_HASH_ROUNDS):
        hashes = _fmix32(hashes)
        flat_idx = np.repeat(np.arange(len(pending_lines)) * num_bins, counts)
        flat_idx += (hashes & 0xFFFF) * num_bins >> 16
        round_mins = np.full(len(pending_lines) * num_bins, _EMPTY_BIN)
        np.minimum.at(round_mins, flat_idx, hashes)
        current = minhashes[pending_lines]
        minhashes[pending_lines] = current = np.where(
            current == _EMPTY_BIN, round_mins.reshape(-1, num_bins), current
        )
        has_empty_bins = (current == _EMPTY_BIN).any(axis=1)
        hashes = hashes[np.repeat(has_empty_bins, counts)]
        pending_lines = pending_lines[has_empty_bins]
        counts = counts[has_empty_bins]

    shingle_keys = np.sort(np.repeat(pending_lines, counts) << 32 | hashes)
    shingle_keys = shingle_keys[run_starts(shingle_keys)]
    line_idx, bin_idx = np.nonzero(minhashes == _EMPTY_BIN)
    starts = np.searchsorted(shingle_keys, line_idx << 32)
    sizes = np.searchsorted(shingle_keys, (line_idx + 1) << 32) - starts
    offsets = counts_to_offsets(sizes)[:-1]
    candidates = shingle_keys[
        np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    ]
    candidate_hashes = _fmix32(
        (candidates + np.repeat(bin_idx, sizes)).astype(np.uint32)
    )
    minhashes[line_idx, bin_idx] = np.minimum.reduceat(candidate_hashes, offsets)
    return minhashes


def _fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the bijective MurmurHash3 finalizer to 32-bit values."""
    values = values ^ (values >> 16)
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> 16
    return values
