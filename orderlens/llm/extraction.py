"""Main text extraction from web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks, and each block is encoded as a feature vector of
its tag path and hashed words. A bidirectional LSTM classifies each block as article or boilerplate,
using the whole page as context.

Training is weakly supervised and needs no manual labels. Labels are inferred for a sample of the
pages from their article and boilerplate markup, falling back to the container with the most text.
The markers are masked in some training examples so that the model also works without them.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import markup
from orderlens.llm.batches import Words, slice_batches, map_column, counts_to_offsets
from orderlens.llm.lstm import BiLstm
from orderlens.llm.markup import Block, extract_leaf_blocks
from orderlens.llm.staging import PassthroughColumns

SAMPLE_PAGES = 600
_WORD_BUCKETS = 32
_NUM_FEATURES = markup.PATH_BITS + _WORD_BUCKETS + 4
_NAME_FEATURES = slice(markup.PLAIN_BITS, markup.PATH_BITS - 3)
_MARKER_FEATURES = slice(markup.PLAIN_BITS, markup.PATH_BITS)
_BOILERPLATE_INDEX = markup.FURNITURE.bit_length() - 1
_ARTICLE_MARKER_INDICES = [
    marker.bit_length() - 1 for marker in (markup.ARTICLE, markup.CONTENT)
]
_HIDDEN_SIZE = 12
_BATCH_PAGES = 16


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Extract the article ``text`` and its length ``n_chars`` from each row's full ``html``.

    Blocks labelled as article are joined with a space in page order. Character references are
    decoded, whitespace is collapsed, and scripts, styles and comments are always excluded. A null
    or empty page produces an empty string. Rows are processed independently, regardless of ids or
    duplicates, and without a shuffle. An empty input returns an empty result.
    """

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        page_blocks = [extract_leaf_blocks(page) for page in html.to_pylist()]
        texts = [
            " ".join(
                block.text for block, is_article in zip(blocks, labels) if is_article
            )
            for blocks, labels in zip(
                page_blocks, labeller.label(vectorize_blocks(page_blocks))
            )
        ]
        return [pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())]

    passthrough = PassthroughColumns(pages, keep)
    html_df = pages.select("html", passthrough.packed)
    extracted_df = map_column(
        html_df, "html", extract_batch, "text string, n_chars long"
    )
    return passthrough.restore(extracted_df, "text", "n_chars")


def fit_block_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = SAMPLE_PAGES,
    steps: int = 400,
    seed: int = 0,
) -> BiLstm:
    """Train a labeller on at most ``sample_pages`` pages, sampled by a hash of their HTML.

    All blocks are vectorized on the executors, so no HTML is collected. Pages with ambiguous labels
    are used only if there are no others. Training is deterministic for the same pages and seed.
    """
    examples = _sample_training_data(pages, sample_pages, seed)
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[Sequence, Sequence]:
        indices = rng.integers(len(examples), size=_BATCH_PAGES)
        return tuple(zip(*(_augment_page(*examples[i], rng) for i in indices)))

    labeller = BiLstm(_NUM_FEATURES, _HIDDEN_SIZE, rng)
    labeller.fit(sample_batch, steps if examples else 0)
    return labeller


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Build a feature matrix for each page, with one row per block.

    The features are tag path, hashed words, length, link density, DOM climb and a bias term.
    """
    blocks = [block for page in pages for block in page]
    paths = b"".join(
        block.path.to_bytes(markup.PATH_BITS // 8, "little") for block in blocks
    )
    path_bits = np.unpackbits(np.frombuffer(paths, np.uint8), bitorder="little")
    words = Words.of(pa.array([block.text for block in blocks], pa.string()))
    word_counts = np.diff(words.text_words)
    flat_idx = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts)
    flat_idx += (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    term_counts = np.bincount(flat_idx, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    features = np.column_stack(
        [
            path_bits.reshape(-1, markup.PATH_BITS),
            term_counts / word_counts[:, None],
            np.log(word_counts) / 4,
            [block.linked for block in blocks],
            [min(block.climb, 4) / 2 for block in blocks],
            np.ones(len(blocks)),
        ]
    )
    return np.split(features, counts_to_offsets([*map(len, pages)])[1:-1])


def infer_weak_labels(blocks: Sequence[Block]) -> tuple[list[bool], bool]:
    """Return per-block article labels inferred from the markup, and whether they are confident.

    Pages without markers fall back to the container with the most prose, excluding inset divs.
    """
    for marker in (markup.ARTICLE, markup.CONTENT):
        labels = [
            block.path & (marker | markup.FURNITURE) == marker for block in blocks
        ]
        if any(labels):
            return labels, True
    prose = [
        block
        for block in blocks
        if not block.path & markup.FURNITURE and block.linked < 0.5
    ]
    if not prose:
        return [False] * len(blocks), True
    char_counts: Counter[int] = Counter()
    for block in prose:
        char_counts[block.container] += len(block.text)
    main_block = max(
        prose, key=lambda block: (char_counts[block.container], len(block.text))
    )
    labels = [
        block.container == main_block.container
        and not block.path & markup.FURNITURE
        and (block.tag != "div" or block.path == main_block.path)
        for block in blocks
    ]
    return labels, 2 * char_counts[main_block.container] > char_counts.total()


def _sample_training_data(
    pages: DataFrame, sample_pages: int, seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (
            page
            for batch in slice_batches(batches, "html")
            for page in batch.to_pylist()
        ):
            blocks = extract_leaf_blocks(page["html"])
            labels, is_confident = infer_weak_labels(blocks)
            if blocks:
                features = vectorize_blocks([blocks])[0].astype(np.float16).tobytes()
                example = {
                    "lot": page["lot"],
                    "clear": is_confident,
                    "labels": labels,
                    "vectors": features,
                }
                yield pa.RecordBatch.from_pylist([example])

    # Prefilter by hash to about twice the sample size, so that few pages reach the global limit.
    modulus = max(pages.count() // (2 * sample_pages), 1)
    sample = (
        pages.select(F.xxhash64(F.lit(seed), "html").alias("lot"), "html")
        .filter(F.col("lot") % modulus == 0)
        .dropDuplicates(["lot"])
        .mapInArrow(
            build_examples,
            "lot long, clear boolean, labels array<boolean>, vectors binary",
        )
        .orderBy(F.desc("clear"), "lot")
        .head(sample_pages)
    )
    return [
        (
            np.frombuffer(row.vectors, np.float16).reshape(-1, _NUM_FEATURES),
            np.array(row.labels),
        )
        for row in sample
        if row.clear == sample[0].clear
    ]


def _augment_page(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly augment a training page to simulate other sites' layouts and markup."""
    features = features.astype(float)
    labels = labels.copy()
    layout_draw, marker_draw, name_draw = rng.random(3)
    if layout_draw < 0.15 and labels.any():
        # Crop the page to the article or a prefix of it.
        article_idx = np.flatnonzero(labels)[: rng.integers(1, labels.sum() + 1)]
        features = features[article_idx]
        labels = labels[article_idx]
    if marker_draw < 0.3:
        features[:, _MARKER_FEATURES] = 0
        return features, labels
    if marker_draw < 0.7:
        # Mark random blocks as boilerplate, even if their text resembles the article.
        is_boilerplate = rng.random(len(labels)) < rng.random() ** 2
        features[is_boilerplate, _BOILERPLATE_INDEX], labels[is_boilerplate] = 1, False
    if name_draw < 0.5 and features[:, _ARTICLE_MARKER_INDICES].any():
        # Randomize tag and name features to simulate values not seen in the sample.
        features[:, : _NAME_FEATURES.stop] = (
            rng.random((len(labels), _NAME_FEATURES.stop)) < 0.05
        )
    return features, labels
