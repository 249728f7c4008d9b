"""URL filtering by rules and the likelihood ratio of two character language models, using only DataFrame functions.

URLs that match a rule get that rule's verdict. They also train two variable-order Markov models, for allowed
and blocked addresses, which classify all other URLs by the mean log-likelihood ratio per character.
Witten-Bell smoothing interpolates each context with the shorter ones, so a model uses as much history as its
counts support. Platt scaling on held-out addresses converts the ratio to a probability.

Edge cases: a URL that is null or has no ``://`` has an empty host and path, and is classified by the models.
Addresses are deduplicated before training. If no URL matches a rule, everything is allowed; if all matches have
the same verdict, unmatched URLs get it too. Ties between equally long rules go to the first. Very long URLs
are scored in full, and empty input returns no rows. Input columns named ``host``, ``path``, ``rule``,
``allow_probability`` or ``verdict`` are overwritten, and all others are preserved.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    translate,
    unhex,
    when,
    zeroifnull,
)

from tastegrid.functions.hashing import assign_block
from tastegrid.llm.columns import join_decisions
from tastegrid.operators.joins import lookup_join
from tastegrid.session import Scratch, materialize_as_table

ALLOW, BLOCK = "allow", "block"

# Addresses are normalized to printable ASCII, left-padded with spaces and terminated with a newline.
_ALPHABET_SIZE = 95
_HISTOGRAM_DECIMALS = 2
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def parse_host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    """
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return best_match


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, setting ``host``, ``path``, ``rule``, ``allow_probability`` and ``verdict``.

    A matching rule determines the verdict. Otherwise the URL is allowed if its probability is at least
    ``min_probability``. Other columns are preserved.
    """
    host, path = parse_host_and_path("url")
    pages = pages.withColumns({"host": host, "path": path})
    rule = match_longest_rule(col("host"), col("path"), rules)
    address = concat("host", "path")
    with Scratch() as scratch:
        addresses = scratch.store(
            pages.select(
                address.alias("address"), rule["verdict"].alias("verdict")
            ).distinct()
        )
        scored = UrlModel.fit(addresses, order).score(addresses)
        decisions = materialize_as_table(
            scored.select("key", col("allow_probability").alias("decision"))
        )
    pages, probability_col = join_decisions(pages, _key(address), decisions)
    prediction = when(col(probability_col) >= min_probability, ALLOW).otherwise(BLOCK)
    verdict = coalesce(rule["verdict"], prediction)
    outputs = {
        "rule": rule["name"],
        "allow_probability": col(probability_col),
        "verdict": verdict,
    }
    return pages.withColumns(outputs).drop(probability_col)


@dataclass(frozen=True)
class UrlModel:
    """Next-character counts per verdict for contexts of up to ``order`` characters, plus calibration parameters."""

    contexts: DataFrame
    n_counts: int
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, addresses: DataFrame, order: int = 4, calibration_fold: int = 5
    ) -> UrlModel:
        """Train on each ``address`` with a ``verdict``, holding out one in ``calibration_fold`` for calibration."""
        labelled = addresses.where(isnotnull("verdict"))
        is_held_out = assign_block(calibration_fold, "address") == 0
        contexts = materialize_as_table(
            _count_contexts(labelled.where(~is_held_out), order)
        )
        uncalibrated = cls(
            contexts, contexts.agg(F.sum(size("next"))).first()[0] or 0, order
        )

        # Fall back to calibrating on all labelled addresses if a class has no held-out examples.
        verdicts = (
            labelled.groupBy("verdict")
            .agg(F.max(is_held_out).alias("has_held_out"))
            .collect()
        )
        calibration_set = (
            labelled.where(is_held_out)
            if all(row.has_held_out for row in verdicts)
            else labelled
        )
        ratios = uncalibrated._ratios(calibration_set).join(
            calibration_set.select(_key(col("address")).alias("key"), "verdict"), "key"
        )
        # Mean log-ratios span a few hundred at most, which bounds the size of the collected histogram.
        bins = ratios.groupBy(
            F.round("ratio", _HISTOGRAM_DECIMALS), col("verdict") == ALLOW
        ).count()
        return cls(
            contexts,
            uncalibrated.n_counts,
            order,
            *fit_logistic(sorted(map(tuple, bins.collect()))),
        )

    def score(self, addresses: DataFrame) -> DataFrame:
        """Return the ``key``, mean log-likelihood ``ratio`` and ``allow_probability`` of each distinct ``address``."""
        probability = 1 / (1 + exp(-self.slope * col("ratio") - self.intercept))
        return self._ratios(addresses).withColumn(
            "allow_probability", F.round(probability, 6)
        )

    def _ratios(self, addresses: DataFrame) -> DataFrame:
        """Compute each address's mean log-likelihood ratio by scoring distinct n-grams once and joining them back."""
        ngrams = addresses.select(_key(col("address")).alias("key"), "address").select(
            "key", _grams(self.order)
        )
        contexts = _explode_contexts(ngrams.select("gram").distinct(), self.order)
        contexts = lookup_join(
            contexts, self.contexts, "context", at_most=self.n_counts
        )
        context_stats = struct(
            F.length("context"),
            col("next")[col("symbol")].alias("count"),
            "total",
            "kinds",
        )
        ngram_stats = contexts.groupBy("gram").agg(
            sort_array(collect_list(context_stats)).alias("steps")
        )
        log_ratio = log(_witten_bell_probability(ALLOW)) - log(
            _witten_bell_probability(BLOCK)
        )
        ngram_scores = materialize_as_table(
            ngram_stats.select("gram", log_ratio.alias("ratio"))
        )
        scored = lookup_join(
            ngrams, ngram_scores, "gram", "inner", at_most=ngram_scores.count()
        )
        return scored.groupBy("key").agg(F.round(avg("ratio"), 9).alias("ratio"))


def fit_logistic(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to (score, is_positive, count) bins using Newton's method.

    Targets are smoothed away from 0 and 1, which keeps the fit finite when the classes are separable.
    """
    positives, negatives = (
        sum(count for _, label, count in bins if label == class_label)
        for class_label in (True, False)
    )
    slope, intercept = 0.0, math.log((positives + 1) / (negatives + 1))
    targets = {True: (positives + 1) / (positives + 2), False: 1 / (negatives + 2)}
    for _ in range(_NEWTON_STEPS if positives and negatives else 0):
        fitted = [
            (x, targets[label], n, (1 + math.tanh((slope * x + intercept) / 2)) / 2)
            for x, label, n in bins
        ]
        g0, g1 = (
            sum(n * (target - p) * x**power for x, target, n, p in fitted)
            for power in range(2)
        )
        h0, h1, h2 = (
            sum(n * p * (1 - p) * x**power for x, _, n, p in fitted)
            for power in range(3)
        )
        h0 = h0 * (1 + 1e-9) + 1e-9
        h2 = h2 * (1 + 1e-9) + 1e-9
        steps = [
            (h0 * g1 - h1 * g0) / (h0 * h2 - h1 * h1),
            (h2 * g0 - h1 * g1) / (h0 * h2 - h1 * h1),
        ]
        damping = min(
            1, 4 / max(abs(steps[0] * x + steps[1]) + 1e-12 for x, _, _ in bins)
        )
        slope, intercept = slope + damping * steps[0], intercept + damping * steps[1]
    return slope, intercept


def _key(address: Column) -> Column:
    return unhex(substring(sha2(address, 256), 1, 32))


def _grams(order: int) -> Column:
    """Explode ``address`` into n-grams of length ``order + 1``, one per character and end marker. Digits become 0."""
    printable = regexp_replace("address", r"[^!-~]", "~")
    normalized = translate(
        printable,
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + "0" * 10,
    )
    padded = concat(lit(" " * order), normalized, lit("\n"))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))"), 1)
    ).alias("gram")


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Return one row per n-gram and context length, with that ``context`` and the final ``symbol``."""
    contexts = array(
        *[substring("gram", order + 1 - length, length) for length in range(order + 1)]
    )
    return ngrams.select(
        "*",
        substring("gram", -1, 1).alias("symbol"),
        explode(contexts).alias("context"),
    )


def _count_contexts(labelled: DataFrame, order: int) -> DataFrame:
    """Count next symbols per context and verdict, deriving lower-order counts from the highest-order n-grams."""
    verdicts = (ALLOW, BLOCK)
    ngrams = labelled.select("verdict", _grams(order)).groupBy("gram")
    ngrams = ngrams.agg(
        *[count_if(col("verdict") == verdict).alias(verdict) for verdict in verdicts]
    )
    counts = (
        _explode_contexts(ngrams, order)
        .groupBy("context", "symbol")
        .agg(*[F.sum(name).alias(name) for name in verdicts])
    )
    return counts.groupBy("context").agg(
        map_from_entries(collect_list(struct("symbol", struct(*verdicts)))).alias(
            "next"
        ),
        struct(*[F.sum(name).alias(name) for name in verdicts]).alias("total"),
        struct(*[count_if(col(name) > 0).alias(name) for name in verdicts]).alias(
            "kinds"
        ),
    )


def _witten_bell_probability(verdict: str) -> Column:
    """Compute a symbol's Witten-Bell probability, interpolating over ``steps`` from shortest to longest context."""

    def interpolate(lower_order_prob: Column, context_stats: Column) -> Column:
        count, total, n_distinct = (
            zeroifnull(context_stats[field][verdict])
            for field in ("count", "total", "kinds")
        )
        return when(
            total > 0, (count + n_distinct * lower_order_prob) / (total + n_distinct)
        ).otherwise(lower_order_prob)

    return aggregate("steps", lit(1 / _ALPHABET_SIZE), interpolate)
