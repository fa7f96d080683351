"""Detect near-duplicate documents with Order MinHash (Marcais et al., 2019) and banded alignment.

Each five-word shingle is tagged with its occurrence index within the text. For each of several hash
functions, the shingles with the smallest hashes are selected and kept in text order. Two texts get
the same signature only if they share those shingles in the same order, so the sketch tracks edit
similarity: a text with shuffled paragraphs has the same shingles but is not a duplicate. Candidate
pairs that share a signature are verified by word-level alignment.

Scattered edits can break every five-word shingle, so additional signatures are built from bigrams.
Texts too short for MinHash are matched by their word deletion neighbourhoods.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.alignment import hash_with_occurrence, within_edit_distance
from orderlens.llm.batches import (
    Words,
    as_lists,
    slice_batches,
    map_column,
    mix,
    counts_to_offsets,
    window_hashes,
)
from orderlens.llm.linking import (
    BITMAP_WORDS,
    join_pair_details,
    link_buckets,
    find_shared_buckets,
    drop_singleton_buckets,
)
from orderlens.llm.staging import PassthroughColumns, stage, stage_with_row_ids
from orderlens.operators.joins import join_aggregate, matching
from orderlens.sources.scratch import release

_MAX_BATCH_RANKS = 1 << 22
_SHARD_BUCKETS = 1 << 19
# Texts up to this word count have few bigrams, so they get extra bands with fewer picks.
_SHORT_TEXT_WORDS = 64
# Up to this word count, all allowed deletion variants are enumerated (at most 106 by default).
_TINY_TEXT_WORDS = 14


@dataclass(frozen=True)
class EditSimilarity:
    """Match texts if word edits leave at least ``threshold`` of the longer one unchanged.

    A fifth of the LSH ``bands`` sample ``picks`` shingles of ``shingle`` words; the rest sample
    ``picks + 1`` bigrams. Texts that share a fraction ``j`` of their shingles, in order, collide in
    a band of ``p`` picks with probability ``j ** p``. An edit breaks at most two bigrams, so ``j``
    is still 3/7 with a fifth of the words changed. By default, such texts become candidates with a
    probability above 99.99% for contiguous edits, above 99% for random edits, and about 98% if
    every fifth word differs. Similar texts of up to 14 words always become candidates. A lower
    threshold needs more bands.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 160
    picks: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle, self.bands, self.picks) < 1:
            raise ValueError(
                "Expected a threshold in (0, 1], and shingles, bands and picks"
            )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's word digest and LSH buckets: one per band, more for short texts."""
        words = Words.of(pc.utf8_lower(texts))
        hashes = words.hashes()
        seeds = mix(np.arange(1, self.bands + self.bands // 2 + 1, dtype=np.uint64))
        shingle_seeds, bigram_seeds, short_text_seeds = np.split(
            seeds, [math.ceil(self.bands / 5), self.bands]
        )
        shingles = window_hashes(hashes, self.shingle)
        bigrams = window_hashes(hashes, 2)
        digests, buckets, deletion_factors = [], [], {}
        for start, stop in pairwise(words.text_words):
            digests.append(hashlib.blake2b(hashes[start:stop], digest_size=16).digest())
            n_words, text_buckets = stop - start, []
            if n_words >= self.shingle:
                text_buckets.append(
                    _order_minhash_buckets(
                        shingles[start : stop - self.shingle + 1],
                        shingle_seeds,
                        self.picks,
                    )
                )
            if n_words >= 2:
                text_buckets.append(
                    _order_minhash_buckets(
                        bigrams[start : stop - 1], bigram_seeds, self.picks + 1
                    )
                )
            if 2 <= n_words <= _SHORT_TEXT_WORDS:
                text_buckets.append(
                    _order_minhash_buckets(
                        bigrams[start : stop - 1], short_text_seeds, self.picks
                    )
                )
            if n_words <= _TINY_TEXT_WORDS:
                if n_words not in deletion_factors:
                    deletion_factors[n_words] = _deletion_hash_factors(
                        n_words, self._edits(n_words)
                    )
                text_buckets.append(
                    np.unique(deletion_factors[n_words] @ hashes[start:stop])
                )
            buckets.append(np.concatenate(text_buckets).view(np.int64))
        offsets = counts_to_offsets([*map(len, buckets)]).astype(np.int32)
        bucket_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, np.int64), *buckets])
        )
        return [pa.array(digests, pa.binary()), bucket_lists]

    def verify(self, pairs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the node pairs ``a``, ``b`` whose ``text_a`` and ``text_b`` meet the threshold."""
        for batch in slice_batches(slice_batches(pairs, "text_a"), "text_b"):
            is_similar = [
                within_edit_distance(a, b, self._edits(max(len(a), len(b))))
                for a, b in zip(
                    _word_hashes(batch["text_a"]), _word_hashes(batch["text_b"])
                )
            ]
            yield batch.select(["a", "b"]).filter(is_similar)

    def _edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed when the longer text has ``n_words`` words."""
        return int(n_words * (1 - self.threshold) + 1e-6)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row with its duplicate cluster (``class_id``, ``class_size``) and ``kept`` flag.

    A cluster is a connected component of similar texts. Words are split on ASCII whitespace and
    compared in lower case. The row with the smallest ``doc_id`` is kept and provides the
    ``class_id``. Null ids sort last, and ties are broken by read order.

    Identical rows are duplicates of each other, as are all null and blank texts. By default, a text
    needs five words to allow one edit. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, keep, beside=["doc_id", "text"])
    return passthrough.restore(
        _flag_near_duplicates(docs, similarity, passthrough),
        "class_id",
        "class_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` flags as ``kept``, unchanged."""
    passthrough = PassthroughColumns(docs, None, beside=["doc_id", "text"])
    return passthrough.restore(
        _flag_near_duplicates(docs, similarity, passthrough).filter("kept")
    )


def _flag_near_duplicates(
    docs: DataFrame, similarity: EditSimilarity, passthrough: PassthroughColumns
) -> DataFrame:
    staged = stage_with_row_ids(docs.select("doc_id", "text", passthrough.packed))
    sketch_input = staged.select("row", "doc_id", "text")
    sketches = stage(
        map_column(
            sketch_input,
            "text",
            similarity.sketch,
            "digest binary, buckets array<long>",
        )
    )
    aggregates = [F.min("row").alias("node"), F.first("buckets").alias("buckets")]
    distinct_sketches = stage(sketches.groupBy("digest").agg(*aggregates))
    candidate_buckets = drop_singleton_buckets(
        distinct_sketches, math.ceil(_SHARD_BUCKETS / similarity.bands)
    )
    bucket_members = find_shared_buckets(candidate_buckets)
    release(candidate_buckets)
    texts = stage(
        matching(
            staged.selectExpr("row AS node", "text AS text"), bucket_members, "node"
        )
    )
    components = link_buckets(
        bucket_members,
        verify=lambda pairs: join_pair_details(pairs, texts).mapInArrow(
            similarity.verify, pairs.schema
        ),
        summarize=lambda nodes: map_column(
            texts.join(nodes, "node"),
            "text",
            _word_bitmaps,
            "size long, bitmap array<long>",
        ),
        least_overlap=lambda a, b: F.greatest(a, b) * similarity.threshold,
    )
    assignments = stage(
        sketches.join(
            distinct_sketches.join(components, "node", "left"), "digest"
        ).selectExpr("row", "doc_id", "coalesce(component, node) AS component")
    )
    release(sketches, distinct_sketches, bucket_members, texts)
    clusters = assignments.groupBy("component").agg(
        F.expr("min(struct(isnull(doc_id), doc_id, row)) AS first"),
        F.expr("count(*) AS class_size"),
    )
    flagged = join_aggregate(assignments, clusters, "component").selectExpr(
        "row", "first.doc_id AS class_id", "class_size", "row = first.row AS kept"
    )
    return staged.join(flagged, "row")


def _order_minhash_buckets(
    shingles: np.ndarray, seeds: np.ndarray, k: int
) -> np.ndarray:
    """Return one bucket per seed: the hash of its ``k`` lowest-ranked shingles, in text order."""
    factors = (seeds.astype(np.uint32) | 1)[:, None]
    occurrence_hashes = hash_with_occurrence(shingles).astype(np.uint32)
    signatures = np.empty((len(seeds), k), np.uint64)
    batch_size = max(_MAX_BATCH_RANKS // len(shingles), 1)
    for bands in (
        slice(start, start + batch_size) for start in range(0, len(seeds), batch_size)
    ):
        signatures[bands] = shingles[
            _bottom_k_indices(factors[bands] * occurrence_hashes, k)
        ]
    buckets = seeds
    for i in range(k):
        buckets = mix(buckets + signatures[:, i])
    return buckets


def _deletion_hash_factors(n_words: int, max_edits: int) -> np.ndarray:
    """Return order-sensitive hash factors for each variant with up to ``max_edits`` deletions."""
    factors = mix(np.arange(1, n_words + 1, dtype=np.uint64)) | 1
    variants = [
        indices
        for n_deleted in range(max_edits + 1)
        for indices in combinations(range(n_words), n_words - n_deleted)
    ]
    matrix = np.zeros((len(variants), n_words), np.uint64)
    for row, indices in zip(matrix, variants):
        row[list(indices)] = factors[: len(indices)]
    return matrix


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of each row's ``k`` smallest ranks. Modifies ``ranks`` in place."""
    indices = np.empty((len(ranks), k), np.intp)
    for i in range(k):
        indices[:, i] = ranks.argmin(axis=1)
        ranks[np.arange(len(ranks)), indices[:, i]] = 2**32 - 1
    return np.sort(indices)


def _word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(pc.utf8_lower(texts))
    return np.split(words.hashes(), words.text_words[1:-1])


def _word_bitmaps(texts: pa.Array) -> list[pa.Array]:
    """Return each text's word count and a bitmap of its occurrence-tagged words.

    Similar texts share most of these words, so the bitmaps can prefilter candidate pairs.
    """
    doc_hashes = _word_hashes(texts)
    bits = np.zeros((len(doc_hashes), 64 * BITMAP_WORDS), bool)
    for row, hashes in zip(bits, doc_hashes):
        row[hash_with_occurrence(hashes) % np.uint64(len(row))] = True
    return [
        pa.array([*map(len, doc_hashes)]),
        as_lists(np.packbits(bits, axis=1).view(np.int64)),
    ]
