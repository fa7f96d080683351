"""Tests for language ID: held-out accuracy and the effect of each signal. All URLs are fake."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import queries
from orderlens.llm.languages import (
    TextModel,
    declared_language,
    fit_text_model,
    identify_languages,
)
from tests.llm.corpora import corpus, generate_text
from tests.support import get_sample_store_path

INPUT_SCHEMA = "text string, url string, markup string"
# Assigns equal likelihood to both languages for any text that contains a letter.
UNIFORM_MODEL = TextModel(("de", "fr"), np.ones((2, 1 << 16), np.float32))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_text_model(
        corpus(
            spark,
            [(0, generate_text(rng, 3000, lang), lang) for lang in ("en", "de", "fr")],
        )
    )


def detect_languages(spark, model, rows) -> dict:
    signals = {"address": F.col("url"), "declared": declared_language("markup")}
    predictions = identify_languages(
        spark.createDataFrame(rows, INPUT_SCHEMA).coalesce(2), model, **signals
    )
    return {tuple(row[:3]): tuple(row[3:]) for row in predictions.collect()}


def test_held_out_documents_are_classified_correctly_and_accepted(spark):
    docs = queries.documents(spark, get_sample_store_path("sf0.01"))
    model = fit_text_model(docs.filter("doc_id < 500"))
    predictions = identify_languages(
        docs.filter("doc_id >= 500"), model, address=F.col("source")
    )
    assert (
        predictions.agg(F.expr("avg(int(accepted AND language = lang))")).first()[0]
        > 0.98
    )


def test_page_language_matches_url_path(spark):
    predictions = queries.page_languages(
        spark, get_sample_store_path("sf0.01")
    ).collect()
    assert np.mean([f"/{page.language}/" in page.url for page in predictions]) > 0.98


def test_markup_tld_domain_and_host_each_resolve_ambiguous_text(spark):
    french = '<HTML class="x" LANG=fr-CA>'
    german = '<meta http-equiv="Content-Language" content="de">'
    context_rows = [
        ("x", "http://a.shop.com/", french),
        ("x", "b.shop.com", german),
    ] * 30
    context_rows += [
        ("x", "http://a.news.co.nz/", french),
        ("x", "http://old.co.nz/", german),
    ] * 30
    cases = {
        (None, french): "fr",
        (None, german): "de",
        ("https://new.fr/de", None): "fr",
        ("https://new.at/fr", None): "de",
        ("https://user@A.shop.com:80/", None): "fr",
        ("http://b.shop.com", '<html lang="xx">'): "de",
        ("http://new.news.co.nz", None): "fr",
    }
    test_rows = [("y", *signals) for signals in [*cases, (None, None)]]
    predictions = detect_languages(spark, UNIFORM_MODEL, context_rows + test_rows)
    for signals, language in cases.items():
        assert predictions["y", *signals][::2] == (language, True), signals
    assert predictions["y", None, None][1:] == (pytest.approx(0.5), False)


def test_posterior_combines_smoothed_leave_one_out_prior_with_likelihood(spark):
    rows = [("x", "feed", '<html lang="fr">')] * 5 + [("y", "feed", '<html lang="fr">')]
    corpus_prior = (5 * 0.9 + 1) / (5 + 2)
    prior = (5 * 0.9 + 10 * corpus_prior) / (5 + 10)
    posterior = 0.9 * prior / (0.9 * prior + 0.1 * (1 - prior))
    assert detect_languages(spark, UNIFORM_MODEL, rows)[rows[-1]] == (
        "fr",
        pytest.approx(posterior),
        True,
    )


def test_unambiguous_text_overrides_other_signals_and_noise_is_rejected(spark, model):
    rng = random.Random(2)
    signals = ("http://site.fr/", '<html lang="fr">')
    cases = {generate_text(rng, 20, "fr"): "fr" for _ in range(40)} | {
        generate_text(rng, 20, "de").upper(): "de"
    }
    cases |= dict.fromkeys(
        [None, "", "12 + 34 = 46", "Это другой язык", "qxzj wvkq jjxq"], "und"
    )
    predictions = detect_languages(spark, model, [(text, *signals) for text in cases])
    assert {text: predictions[text, *signals][::2] for text in cases} == {
        text: (language, language != "und") for text, language in cases.items()
    }


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = fit_text_model(corpus(spark, [(1, "the text")]))
    assert detect_languages(spark, model, [("the text", None, None)]).popitem()[1] == (
        "und",
        0.0,
        False,
    )
