"""Language identification by Bayesian fusion of text, markup and URL signals.

The posterior of a language is the product of three terms: the likelihood of the text's letter
trigrams, the likelihood of the language declared in its markup, and a prior based on its source.
The prior is learnt from the corpus by summing the predictions for all other documents from the
same host. It is smoothed hierarchically: a host with few documents backs off to its domain, the
domain to its suffix (TLD), and the suffix to the whole corpus and its country's language.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import as_lists, slice_batches, map_column, concat_text_bytes
from orderlens.llm.staging import PassthroughColumns, stage
from orderlens.operators.grouping import known
from orderlens.operators.joins import join_aggregate

UNDETERMINED = "und"
MAX_LANGUAGES = 200
# The majority language of the sites under each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "vn": "vi",
}

_TRIGRAM_BITS = 16
_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
# Each byte appears in three trigrams, so summing trigram scores counts it three times.
_OVERLAP = 3
_LETTERS = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)
_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<(?:html\b[^<>]*?\blang|meta\b[^<>]*?content-language[^<>]*?\bcontent)"""
    r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]+)"
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]+))$"
_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed trigrams against uniform noise."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def likelihoods(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's max-normalized likelihoods and whether any is likelier than noise."""
        trigrams, offsets = _hash_trigrams(texts)
        has_trigrams = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_idx, weights in enumerate(self.weights):
            scores[has_trigrams, lang_idx] = np.add.reduceat(
                weights[trigrams], offsets[:-1][has_trigrams]
            )
        max_scores = scores.max(axis=1, keepdims=True)
        return [
            as_lists(np.exp((scores - max_scores) / _OVERLAP)),
            pa.array(max_scores[:, 0] > 0),
        ]


@dataclass(frozen=True)
class MetadataWeights:
    """Weights for the non-text signals.

    ``declared`` is the probability that a declared language is correct, and ``suffix`` that a
    country-code TLD indicates the language. ``smoothing`` is the pseudo-count given to the parent
    at each level of the prior. ``min_confidence`` is the minimum posterior to accept a document.
    """

    declared: float = 0.9
    suffix: float = 0.7
    smoothing: float = 10.0
    min_confidence: float = 0.65


def fit_text_model(docs: DataFrame, label_col: str = "lang") -> TextModel:
    """Fit a trigram model on all labelled documents, collecting only the counts to the driver.

    Rows with a null or empty label are ignored. If none remain, the model recognises no text.
    """
    labelled_df = docs.select(F.col(label_col).alias("label"), "text").filter(
        "label != ''"
    )
    languages = sorted(
        row[0] for row in labelled_df[["label"]].distinct().head(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} has more than {MAX_LANGUAGES} values; are they languages?"
        )
    if not languages:
        return TextModel((UNDETERMINED,), np.zeros((1, _TRIGRAM_BUCKETS), np.float32))
    num_cells = len(languages) * _TRIGRAM_BUCKETS

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in slice_batches(batches, "text"):
            trigrams, offsets = _hash_trigrams(batch["text"])
            lang_idx = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            np.add.at(
                counts,
                trigrams + np.repeat(lang_idx * _TRIGRAM_BUCKETS, np.diff(offsets)),
                1,
            )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "count": counts[nonzero_idx]})

    totals_df = (
        labelled_df.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cell_idx, totals = totals_df.toArrow().columns
    counts = np.bincount(cell_idx.to_numpy(), totals.to_numpy(), num_cells).reshape(
        -1, _TRIGRAM_BUCKETS
    )
    # Witten-Bell smoothing: languages with more distinct trigrams give unseen ones more mass.
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    ratios = (counts * _TRIGRAM_BUCKETS + num_distinct) / (
        counts.sum(axis=1, keepdims=True) + num_distinct
    )
    return TextModel(tuple(languages), np.log(ratios).astype(np.float32))


def declared_language(html: Column | str) -> Column:
    """Return the language code from an ``html`` or Content-Language ``meta`` tag, or null."""
    return _extract(html, _DECLARED_LANGUAGE_PATTERN)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    address: Column | None = None,
    declared: Column | None = None,
    weights: MetadataWeights = MetadataWeights(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the predicted ``language``, its ``confidence`` and an ``accepted`` flag to each row.

    ``address`` is a URL, host or source name, and ``declared`` is a language code such as the one
    from :func:`declared_language`. If either is null, or the language is unknown to the model, only
    the remaining signals are used. Ties go to the language that sorts first.

    A text that is null, has no letters, or is more likely noise than any known language is labelled
    ``und`` with confidence 0, regardless of its markup and host. Duplicate rows each count towards
    their host's prior. An empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, keep)
    predictions_df = _combine_language_signals(
        docs, model, address, declared, weights, passthrough
    )
    return passthrough.restore(predictions_df, "language", "confidence", "accepted")


def drop_unidentified(
    docs: DataFrame,
    model: TextModel,
    *,
    address: Column | None = None,
    declared: Column | None = None,
    weights: MetadataWeights = MetadataWeights(),
) -> DataFrame:
    """Return the rows that :func:`identify_languages` accepts, unchanged."""
    passthrough = PassthroughColumns(docs, None)
    return passthrough.restore(
        _combine_language_signals(
            docs, model, address, declared, weights, passthrough
        ).filter("accepted")
    )


def _combine_language_signals(
    docs: DataFrame,
    model: TextModel,
    address: Column | None,
    declared: Column | None,
    weights: MetadataWeights,
    passthrough: PassthroughColumns,
) -> DataFrame:
    null_string = F.lit(None).cast("string")
    host = _extract(F.lower(null_string if address is None else address), _HOST).alias(
        "host"
    )
    declared = (null_string if declared is None else declared).alias("declared")
    signals_df = docs.select("text", host, declared, passthrough.packed)
    languages = F.lit(list(model.languages))
    mismatch_prob = (1 - weights.declared) / max(len(model.languages) - 1, 1)

    def apply_declared_weight(likelihood: Column, language: Column) -> Column:
        is_declared = language == F.col("declared")
        return likelihood * F.when(is_declared, weights.declared).otherwise(
            mismatch_prob
        )

    # The "vote" column is the document's posterior before the host prior is applied.
    votes_df = (
        map_column(
            signals_df,
            "text",
            model.likelihoods,
            "likelihoods array<double>, legible boolean",
        )
        .withColumn(
            "joint", F.zip_with("likelihoods", languages, apply_declared_weight)
        )
        .withColumn("vote", _normalize_weights("joint"))
        .drop("likelihoods", "joint", "declared")
    )
    # Votes are read twice, but rescoring the texts is cheaper than materializing a copy of them.
    if "text" not in passthrough:
        votes_df = stage(votes_df)
    host_stats_df, corpus_votes = _aggregate_host_votes(
        votes_df.filter("legible"), len(model.languages)
    )

    def apply_prior(vote: Column, lang_idx: Column) -> Column:
        # Leave-one-out: subtract the document's own vote at every level to avoid double counting.
        prior = (F.lit(corpus_votes)[lang_idx] - vote + 1) / max(
            sum(corpus_votes) - 1 + len(corpus_votes), 1
        )
        matches_country = (languages[lang_idx] == F.col("country_language")).cast(
            "double"
        )
        prior = F.coalesce(
            weights.suffix * matches_country + (1 - weights.suffix) * prior, prior
        )
        for level in _LEVELS:
            other_votes = F.col(f"{level}_votes")[lang_idx] - vote
            total_weight = F.col(f"{level}_voters") - 1 + weights.smoothing
            prior = F.coalesce(other_votes, F.lit(0.0)) + weights.smoothing * prior
            prior /= F.coalesce(total_weight, F.lit(weights.smoothing))
        return vote * prior

    best_language = F.get(
        languages, F.expr("int(array_position(posterior, confidence)) - 1")
    )
    return (
        votes_df.join(host_stats_df, "host", "left")
        .withColumn("joint", F.when(F.col("legible"), F.transform("vote", apply_prior)))
        .withColumn("posterior", _normalize_weights("joint"))
        .withColumn("confidence", F.coalesce(F.array_max("posterior"), F.lit(0.0)))
        .withColumn("language", F.coalesce(best_language, F.lit(UNDETERMINED)))
        .withColumn(
            "accepted",
            F.col("legible") & (F.col("confidence") >= weights.min_confidence),
        )
    )


def _aggregate_host_votes(
    votes_df: DataFrame, num_languages: int
) -> tuple[DataFrame, list[float]]:
    """Return host, domain and suffix vote totals for each host, and the corpus-wide totals."""

    def sum_elementwise(column: str) -> Column:
        return F.array(
            *(F.sum(F.col(column)[lang_idx]) for lang_idx in range(num_languages))
        )

    suffix_map = F.map_from_arrays(
        F.lit([*SUFFIX_LANGUAGES]), F.lit([*SUFFIX_LANGUAGES.values()])
    )
    hosts_df = host_stats_df = stage(
        votes_df.groupBy("host")
        .agg(
            sum_elementwise("vote").alias("host_votes"),
            F.count("*").alias("host_voters"),
        )
        .withColumn("domain", _extract("host", _DOMAIN))
        .withColumn("suffix", F.substring_index("domain", ".", -1))
        .withColumn("country_language", F.try_element_at(suffix_map, "suffix"))
    )
    for level in ("domain", "suffix"):
        totals_df = (
            known(hosts_df, level)
            .groupBy(level)
            .agg(
                sum_elementwise("host_votes").alias(f"{level}_votes"),
                F.sum("host_voters").alias(f"{level}_voters"),
            )
        )
        host_stats_df = join_aggregate(host_stats_df, totals_df, level, "left")
    return stage(host_stats_df), [
        votes or 0.0 for votes in hosts_df.agg(sum_elementwise("host_votes")).first()[0]
    ]


def _normalize_weights(weights_col: str) -> Column:
    return F.aggregate(
        weights_col,
        F.lit(0.0),
        lambda total, weight: total + weight,
        lambda total: F.transform(
            weights_col, lambda weight: F.try_divide(weight, total)
        ),
    )


def _extract(text: Column | str, pattern: str) -> Column:
    return F.lower(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and the per-text offsets."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    padded = np.pad(_LETTERS[data], 1, constant_values=0x20).astype(np.uint32)
    letter_idx = np.flatnonzero(padded[1:-1] != 0x20)
    codes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[letter_idx]
    hashes = (codes * np.uint32(0x9E3779B1)) >> (32 - _TRIGRAM_BITS)
    return hashes.astype(np.intp), np.searchsorted(letter_idx, offsets)
