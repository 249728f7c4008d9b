"""Tests for language identification on held-out and mixed-language documents."""

import math
import random

import pyarrow as pa
import pytest

from tastegrid.llm.jobs import document_languages, read_table
from tastegrid.llm.kernels.mixtures import NGrams
from tastegrid.llm.kernels.texts import Texts
from tastegrid.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)

SCHEMA = "text string, lang string"


def identify(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts, 1).select(model.identify(spark)).collect()
    ]


def reference_mixture(
    segments: list[dict[str, float]],
) -> tuple[dict[str, float], float]:
    """Compute a text's language proportions and score from each segment's per-language log-likelihoods."""

    def fit_mixture(languages) -> tuple[dict[str, float], float]:
        weights = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(11):
            prev_weights, joint = weights, [
                {lang: weights[lang] * math.exp(segment[lang]) for lang in weights}
                for segment in segments
            ]
            weights = {
                lang: sum(probs[lang] / sum(probs.values()) for probs in joint)
                / len(joint)
                for lang in weights
            }
        return prev_weights, sum(math.log(sum(probs.values())) for probs in joint)

    all_weights, _ = fit_mixture(segments[0])
    ranking = sorted(all_weights, key=all_weights.get, reverse=True)
    weights, best_loglik = fit_mixture(ranking[:1])
    for candidate_weights, loglik in (
        fit_mixture(ranking[:size]) for size in range(2, len(ranking) + 1)
    ):
        if loglik <= best_loglik + 6 + math.log(len(segments)) / 2:
            break
        weights, best_loglik = candidate_weights, loglik
    top_lang = max(weights, key=weights.get)
    likelihood_ratio_sum = sum(
        math.exp(fit_mixture([lang])[1] - fit_mixture([top_lang])[1])
        for lang in ranking
        if lang not in weights
    )
    return weights, weights[top_lang] / (1 + likelihood_ratio_sum)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    rows = [
        (random_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    rows += [rows[0], (random_text(rng, 50), None), (None, "xx"), ("123", "yy")]
    return LanguageIdentifier().fit(spark.createDataFrame(rows, SCHEMA))


def test_detects_languages_and_proportions(spark, model):
    rng = random.Random(17)
    english, german, french = (
        random_text(rng, 600, lang).encode() for lang in ("en", "de", "fr")
    )
    mixes = [
        english,
        english[:3000] + german[:1000],
        french[:2000] + german[:1200] + english[:800],
        english + b" que",
    ]
    results = identify(spark, model, [mix.decode(errors="ignore") for mix in mixes])
    expected = [
        {"en": 1},
        {"en": 0.75, "de": 0.25},
        {"fr": 0.5, "de": 0.3, "en": 0.2},
        {"en": 1},
    ]
    for result, proportions in zip(results, expected):
        assert dict(result.languages) == pytest.approx(proportions, abs=0.03)
        assert (result.lang, result.score) == tuple(result.languages[0])


def test_proportions_and_scores_match_reference_expectation_maximisation(spark, model):
    rng = random.Random(20)
    mixes = [rng.sample(list(SYLLABLES), rng.randint(1, 3)) for _ in range(40)]
    texts = [
        " ".join(random_text(rng, rng.choice([1, 3, 10, 60]), lang) for lang in mix)
        for mix in mixes
    ] + ["e", "zz q"]
    results = identify(spark, model, texts)
    assert {len(result.languages) for result in results} == {1, 2, 3}
    for text, result in zip(texts, results):
        log_likelihoods = NGrams(Texts.of(pa.array([text]))).log_likelihoods(
            model.table
        )
        proportions, score = reference_mixture(
            [dict(zip(model.names, segment)) for segment in log_likelihoods.T.tolist()]
        )
        assert dict(result.languages) == pytest.approx(proportions, abs=2e-4)
        assert result.score == pytest.approx(score, abs=2e-4)


def test_bucket_count_is_independent_of_language_count(spark, model):
    train_df = spark.createDataFrame(
        [("some words", f"l{index}") for index in range(40)], SCHEMA
    ).coalesce(1)
    assert LanguageIdentifier().fit(train_df).table.shape == (len(model.table), 40)
    with pytest.raises(ValueError, match="bucket_bits"):
        LanguageIdentifier(max_model_bytes=32 << 20).fit(train_df)


def test_extra_columns_are_ignored_in_training_and_preserved(spark):
    docs = with_clashing_columns(documents(spark, ["the thing", None]))
    result_df = docs.withColumn("found", LanguageIdentifier().fit(docs).identify(spark))
    assert_clashing_columns_kept(result_df, rows := result_df.collect())
    assert [row.found.lang for row in rows] == ["en", "und"]


def test_language_count_per_document_is_not_capped(spark):
    rng = random.Random(19)
    # Synthetic languages, each named after its alphabet.
    names = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu"]

    def generate_text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(200))

    model = LanguageIdentifier().fit(
        spark.createDataFrame([(generate_text(name), name) for name in names], SCHEMA)
    )
    mixes = [names[:count] for count in (1, 5, 7)]
    for result, mix in zip(
        identify(spark, model, [" ".join(map(generate_text, mix)) for mix in mixes]),
        mixes,
    ):
        assert dict(result.languages) == pytest.approx(
            dict.fromkeys(mix, 1 / len(mix)), abs=0.02
        )


def test_edge_case_texts(spark, model):
    long_text = random_text(random.Random(18), 200_000, "de")
    texts = [None, "", "12 + 3", "— 😀", "漢字", "THE!! THING!!", long_text]
    *non_alphabetic, unseen_script, uppercase, long_result = identify(
        spark, model, texts
    )
    assert [tuple(result) for result in non_alphabetic] == [("und", 0.0, [])] * 4
    assert unseen_script.lang in model.names and unseen_script.score < long_result.score
    assert (uppercase.lang, long_result.lang, model.names) == (
        "en",
        "de",
        ["de", "en", "fr"],
    )


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageIdentifier().fit(
        spark.createDataFrame([("same words", "b"), ("same words", "a")], SCHEMA)
    )
    assert identify(spark, tied_model, ["words"])[0][:2] == ("a", 0.5)


def test_empty_training_set_and_empty_input(spark, model):
    assert (
        identify(
            spark, LanguageIdentifier().fit(spark.createDataFrame([], SCHEMA)), ["text"]
        )[0].lang
        == "und"
    )
    assert identify(spark, model, []) == []


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        document_languages(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == 1000 and all(0 <= row.score <= 1 for row in rows)
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 0
    )
