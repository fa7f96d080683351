"""Build a tokenized training mix from raw documents in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py STORE OUTPUT

Each stage takes a Spark session, the previous stage's output and the store path.
All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.languages import declared_language, drop_unidentified, fit_text_model
from orderlens.llm.lines import remove_repeated_lines
from orderlens.llm.mixing import WORD, mix_sources
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.queries import TRAINING_MIX, documents
from orderlens.llm.staging import PASSTHROUGH_STRUCT, PassthroughColumns, stage
from orderlens.llm.tokenization import encode_documents, load_vocabulary
from orderlens.session import build_session
from orderlens.sources.scratch import release


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that confidently match a language in the store's labelled documents."""
    model = fit_text_model(documents(spark, sf_dir))
    language_hints = {"address": F.col("source"), "declared": declared_language("text")}
    return drop_unidentified(docs, model, **language_hints)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    passthrough = PassthroughColumns(docs, None, beside=["doc_id", "text"])
    texts = docs.select("doc_id", "text", passthrough.packed)
    deduplicated = remove_repeated_lines(texts, keep=["doc_id", PASSTHROUGH_STRUCT])
    non_empty = deduplicated.filter(F.col("text").rlike(WORD)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return passthrough.restore(non_empty, "n_chars")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document sampled twice appears in two rows."""
    return mix_sources(docs, TRAINING_MIX, position=None)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trips`` flags whether they decode back to it."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    metadata_columns = ["doc_id", "lang", "source"]
    texts = docs.select(*metadata_columns, "text", digest)
    passthrough_columns = [*metadata_columns, "digest"]
    encoded = encode_documents(
        texts, load_vocabulary(), round_trip=True, keep=passthrough_columns
    )
    return encoded.selectExpr(
        *metadata_columns,
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) = digest AS round_trips",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to a store's documents, writing each result to the shared folder."""
    docs, previous = documents(spark, sf_dir), []
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
        release(*previous)
        previous = [docs]
    return docs


def main() -> None:
    """Run the pipeline on a store and save its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("store", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded mix")
    args = parser.parse_args()
    run(build_session(), args.store).write.parquet(args.output)


if __name__ == "__main__":
    main()
