"""URL rules classify matching URLs, and the character n-gram models generalise to unmatched URLs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tastegrid.llm.jobs import URL_RULES, url_verdicts
from tastegrid.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_logistic,
    parse_host_and_path,
    classify_urls,
    match_longest_rule,
)
from tests.llm.corpus import random_text

# All URLs here are synthetic.
CASES = [
    ("https://A.COM/X?q=1#f", "a.com", "/X", "com/", ALLOW),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("x://net/es/a://b", "net", "/es/a://b", "net/es/", BLOCK),
    ("http://a.com", "a.com", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("http://É.net?/fr/", "É.net", "", None, None),
    ("http://a.net/FR/\nb", "a.net", "/FR/\nb", None, None),
    ("http://a.org/" + "x" * 200_000, "a.org", "/" + "x" * 200_000, None, None),
    ("a.com/", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def test_parses_urls_and_matches_rules(spark):
    pages_df = pages(spark, [case[0] for case in CASES]).selectExpr(
        "*", "1 AS key", "2 AS decision", "3 AS verdict"
    )
    for row, (_, host, path, rule, verdict) in zip(
        sorted(classify_urls(pages_df, URL_RULES).collect()), CASES, strict=True
    ):
        assert (row.host, row.path, row.rule, row.key, row.decision) == (
            host,
            path,
            rule,
            1,
            2,
        )
        assert row.verdict == (
            verdict or (ALLOW if row.allow_probability >= 0.5 else BLOCK)
        )


def test_models_classify_urls_without_matching_rule(spark):
    rng = random.Random(8)

    def make_url(tld, lang):
        return f"http://{random_text(rng, 1, lang)}.{tld}/{random_text(rng, 4, lang).replace(' ', '-')}"

    matched_urls = [
        make_url(tld, lang)
        for tld, lang in (("good", "en"), ("bad", "de"))
        for _ in range(300)
    ]
    unmatched_urls = [make_url("org", lang) for lang in ("en", "de") for _ in range(50)]
    rows = sorted(
        classify_urls(
            pages(spark, unmatched_urls + matched_urls),
            [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "bad")],
        ).collect()
    )
    assert (
        sum(
            row.verdict == expected
            for row, expected in zip(rows, [ALLOW] * 50 + [BLOCK] * 50)
        )
        >= 95
    )


def test_log_likelihood_ratio_matches_reference_witten_bell(spark):
    training = {ALLOW: ["abab/", "abc"], BLOCK: ["cab/", "ccb"]}

    def extract_ngrams(address):
        padded = f"  {address}\n"
        return [
            [(padded[end - size : end], padded[end]) for size in range(3)]
            for end in range(2, len(padded))
        ]

    def log_likelihood(address, verdict):
        counts_by_context = defaultdict(Counter)
        total = 0.0
        for context, symbol in (
            ngram
            for sample in training[verdict]
            for ngrams in extract_ngrams(sample)
            for ngram in ngrams
        ):
            counts_by_context[context][symbol] += 1
        for ngrams in extract_ngrams(address):
            probability = 1 / 95
            for counts, symbol in (
                (counts_by_context[context], symbol)
                for context, symbol in ngrams
                if context in counts_by_context
            ):
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total

    rows = [
        (address, verdict)
        for verdict, addresses in training.items()
        for address in addresses
    ]
    model = UrlModel.fit(
        spark.createDataFrame(rows, "address string, verdict string"),
        2,
        calibration_fold=10**9,
    )
    ratio = model.score(spark.sql("SELECT 'abxcb' AS address")).first().ratio
    assert ratio == pytest.approx(
        (log_likelihood("abxcb", ALLOW) - log_likelihood("abxcb", BLOCK)) / 6
    )


def test_calibration_recovers_a_logistic_curve():
    positive_rates = {x / 2: 1 / (1 + math.exp(1 - 1.5 * x)) for x in range(-6, 7)}
    bins = [
        (x, label, round(1e6 * abs(rate - (not label))))
        for x, rate in positive_rates.items()
        for label in (True, False)
    ]
    assert fit_logistic(bins) == pytest.approx((3, -1), abs=0.01)
    assert fit_logistic([(0.3, False, 3)]) == (0, math.log(1 / 4))
    assert all(map(math.isfinite, fit_logistic([(0.3, False, 3), (0.3, True, 1)])))


def test_handles_empty_training_data(spark):
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []
    assert classify_urls(pages(spark, ["http://a.org/"]), []).first().verdict == ALLOW


def test_job_on_sample_tables(spark, medium_dir):
    rows = url_verdicts(spark, medium_dir).collect()
    matched_rows = [row for row in rows if row.rule]
    assert len(rows) == 250 and {row.verdict for row in rows if not row.rule} == {
        ALLOW,
        BLOCK,
    }
    assert sum(
        (row.allow_probability >= 0.5) == (row.verdict == ALLOW) for row in matched_rows
    ) >= 0.85 * len(matched_rows)


def test_rule_order_breaks_length_ties_and_outputs_overwrite_existing_columns(spark):
    rules = [UrlRule(BLOCK, "a.com"), UrlRule(ALLOW, "com", "/x/")]
    pages_df = spark.createDataFrame(
        [("http://a.com/x/", "old", "old")], "url string, host string, verdict string"
    )
    assert (
        pages_df.select(
            match_longest_rule(*parse_host_and_path("url"), rules[::-1])["verdict"]
        ).first()[0]
        == ALLOW
    )
    assert classify_urls(pages_df, rules).select("host", "rule", "verdict").first() == (
        "a.com",
        "a.com/",
        BLOCK,
    )
