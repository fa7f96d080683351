"""Queries that run each corpus operator on a full warehouse table with production settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``pages``
(``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``). Where an operator
returns texts or token lists, its query reports their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.credentials import STRONG_KINDS, find_secrets
from orderlens.llm.exact_duplicates import mark_exact_duplicates
from orderlens.llm.extraction import extract_main_text, fit_block_labeller
from orderlens.llm.languages import (
    declared_language,
    fit_text_model,
    identify_languages,
)
from orderlens.llm.lines import remove_repeated_lines
from orderlens.llm.mixing import MixConfig, mix_allocation
from orderlens.llm.near_duplicates import mark_near_duplicates
from orderlens.llm.neighbours import nearest_neighbours
from orderlens.llm.passages import remove_repeated_passages
from orderlens.llm.tokenization import encode_documents, load_vocabulary
from orderlens.sources.warehouse import Warehouse

QUERY_ID_MODULUS = 50
SEARCH_RELAXATION = 2.0
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, passes=2)


def documents(spark: SparkSession, store: str) -> DataFrame:
    """Read the store's ``documents`` table."""
    return Warehouse(spark, store).read("documents")


def embedding_neighbours(spark: SparkSession, store: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    vectors = Warehouse(spark, store).read("embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    neighbours = nearest_neighbours(queries, vectors, k=5, relaxation=SEARCH_RELAXATION)
    return neighbours.orderBy("query_id", "rank")


def token_round_trip(
    spark: SparkSession, store: str, *, ranks: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = encode_documents(
        documents(spark, store),
        load_vocabulary(ranks),
        round_trip=True,
        keep=["doc_id"],
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_scan(spark: SparkSession, store: str) -> DataFrame:
    """Return each document's high-confidence secrets (counts by kind and a digest) and all spans.

    An ``assign`` span covers the whole assignment, from the name through the value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return find_secrets(
        documents(spark, store), keep=["doc_id"], with_names=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, store: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    text = F.coalesce("text", F.lit(""))
    single_spaced = F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_passages(documents(spark, store), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """Identify each document's language from its text, any embedded markup and its source."""
    docs = documents(spark, store)
    hints = {"address": F.col("source"), "declared": declared_language("text")}
    return identify_languages(docs, fit_text_model(docs), **hints, keep=["doc_id"])


def page_languages(spark: SparkSession, store: str) -> DataFrame:
    """Identify each page's language from its main text, declared language and URL."""
    pages = (
        Warehouse(spark, store)
        .read("pages")
        .withColumn("declared", declared_language("html"))
    )
    id_cols = ["page_id", "url"]
    articles = extract_main_text(
        pages, fit_block_labeller(pages), keep=[*id_cols, "declared"]
    )
    hints = {"address": F.col("url"), "declared": F.col("declared")}
    return identify_languages(
        articles, fit_text_model(documents(spark, store)), **hints, keep=id_cols
    )


def page_texts(spark: SparkSession, store: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = Warehouse(spark, store).read("pages")
    return extract_main_text(pages, fit_block_labeller(pages), keep=["page_id", "url"])


def exact_dedup(spark: SparkSession, store: str) -> DataFrame:
    """Return each document with the id of the canonical document that has the same text."""
    return mark_exact_duplicates(documents(spark, store), keep=["doc_id"])


def near_dedup(spark: SparkSession, store: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return mark_near_duplicates(documents(spark, store), keep=["doc_id"])


def line_dedup(spark: SparkSession, store: str) -> DataFrame:
    """Return each document's text without the lines that are near-duplicates of an earlier one."""
    return remove_repeated_lines(documents(spark, store), keep=["doc_id"])


def source_mix(spark: SparkSession, store: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return mix_allocation(documents(spark, store), TRAINING_MIX, keep=["doc_id"])
