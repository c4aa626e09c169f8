import numpy as np
import pytest

from spotband.llm.languages import (
    LanguageModel,
    estimate_proportions,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_df,
    random_text,
    table,
    add_extra_columns,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "etaoinsh", "bb": "etaurdlm", "cc": "etçñößkz"}


def make_labeled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = [
        (random_text(1500, seed, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in (1, 2)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "dd")]
    model_dir = str(tmp_path_factory.mktemp("languages"))
    fit_language_model(make_labeled_df(spark, rows)).save(spark, model_dir)
    return LanguageModel.load(spark, model_dir)


def test_identifies_language_of_unseen_monolingual_texts(spark, model):
    cases = [(lang, n_words) for lang in ALPHABETS for n_words in (8, 200, 60_000)]
    docs = documents(
        spark,
        [random_text(n_words, 9, ALPHABETS[lang]).title() for lang, n_words in cases],
    )
    predictions = identify_languages(docs, model).collect()
    assert model.languages == list(ALPHABETS)
    assert [list(map(tuple, row.languages)) for row in predictions] == [
        [(lang, 1.0)] for lang, _ in cases
    ]
    assert min(row.score for row in predictions) > 0.95


def test_estimates_mixed_language_proportions_unless_penalty_is_high(spark, model):
    docs = documents(
        spark,
        [
            f"{random_text(120, 5, ALPHABETS['aa'])} {random_text(280, 6, ALPHABETS['bb'])}"
        ],
    )
    prediction = identify_languages(docs, model).first()
    assert dict(prediction.languages) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.03)
    assert prediction.lang_pred == "bb" and prediction.score == pytest.approx(
        0.7, abs=0.03
    )
    assert dict(identify_languages(docs, model, penalty=1e4).first().languages) == {
        "bb": 1.0
    }


def test_expectation_maximisation_converges_to_maximum_likelihood():
    likelihoods = np.random.default_rng(1).random((200, 2)) ** 4
    max_log_likelihood = max(
        np.log(likelihoods @ [weight, 1 - weight]).sum()
        for weight in np.linspace(0, 1, 2001)
    )
    assert estimate_proportions(likelihoods)[1] == pytest.approx(
        max_log_likelihood, abs=0.01
    )


def test_handles_edge_case_rows(spark, model):
    docs = add_extra_columns(
        make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "LANG_PRED",
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.text for row in predictions] == EDGE_CASE_TEXTS * 2
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_handles_empty_input_and_rejects_too_many_labels(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(make_labeled_df(spark, []))
    assert (
        identify_languages(documents(spark, ["text"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            make_labeled_df(spark, [("a", "aa"), ("b", "bb")]), max_languages=1
        )
