"""Test incremental BPE encoding against the tiktoken library."""

import os
import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import queries
from orderlens.llm.tokenization import (
    PRETOKENIZER_PATTERN,
    decode_documents,
    encode_documents,
    load_vocabulary,
    splice_documents,
)
from orderlens.llm.vocabulary import Vocabulary
from tests.llm.corpora import corpus
from tests.support import assert_same_rows, get_physical_plan, collect_rows

TEXT_FRAGMENTS = [*" \n\x1c\xa0'saé語😀=!", "  ", "'ll", "the", "12"]


def as_tiktoken(
    vocabulary: Vocabulary, pattern: str = PRETOKENIZER_PATTERN.pattern
) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def unsplit(request):
    vocabulary = load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return vocabulary, as_tiktoken(vocabulary, r"(?s).+")


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.text(max_size=3)
        | st.text("a=", max_size=40)
    )
)
def test_appending_preserves_encoding_of_every_prefix(unsplit, parts):
    vocabulary, encoding = unsplit
    prefixes = ["".join(parts[:count]) for count in range(len(parts) + 1)]
    table = []
    for prefix in prefixes:
        vocabulary.extend(table, prefix.encode())
    for prefix in prefixes:
        assert vocabulary.read_back(
            table, len(prefix.encode())
        ) == encoding.encode_ordinary(prefix)


@pytest.mark.parametrize("store", ["sample", "odd", "empty"])
def test_query_matches_tiktoken_and_round_trips_exactly(
    spark, corpus_stores, vocabulary, store
):
    encoding, expected = as_tiktoken(vocabulary), []
    for doc in pq.read_table(f"{corpus_stores[store]}/documents.parquet").to_pylist():
        ids = encoding.encode_ordinary(text := doc["text"] or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = queries.token_round_trip(spark, corpus_stores[store])
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(collect_rows(result_df), expected)


def test_edge_case_tokenization_matches_tiktoken(spark, vocabulary):
    rng = random.Random(1)
    encoding = as_tiktoken(vocabulary)
    texts = [
        "<|endoftext|>",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(200)),
    ]
    encoded_df = encode_documents(corpus(spark, enumerate(texts)), vocabulary)
    for row in decode_documents(encoded_df, vocabulary).collect():
        assert row.token_ids == encoding.encode_ordinary(row.text)
        assert row.decoded == row.text.encode()


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_splicing_matches_encoding_of_edited_text(spark, vocabulary):
    rng = random.Random(2)
    encode = as_tiktoken(vocabulary).encode_ordinary
    edits = [
        (None, None, None, "new", encode("new")),
        (encode("we'l"), None, None, "l", encode("we'll")),
    ]
    for _ in range(500):
        lengths = map(rng.randrange, (20, 3, 20, 3))
        prefix, old, suffix, new = (
            "".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in lengths
        )
        span = len(prefix.encode()), len((prefix + old).encode())
        edits.append(
            (
                encode(prefix + old + suffix),
                *span,
                new or None,
                encode(prefix + new + suffix),
            )
        )
    schema = "token_ids array<int>, start int, end int, replacement string, expected array<int>"
    spliced_df = splice_documents(
        spark.createDataFrame(edits, schema).coalesce(1), vocabulary
    )
    assert all(row.token_ids == row.expected for row in spliced_df.collect())


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
