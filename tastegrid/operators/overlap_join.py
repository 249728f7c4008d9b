"""Compare rows of the rating matrix with a skew join on their columns, using only DataFrame functions.

This plan handles entries that do not benefit from blocking: those of very long rows, and those of a matrix
whose columns are small relative to its number of blocks. Products are aggregated map-side, and top-k lists
are truncated before the shuffle. Each method returns the same output as the tile kernel of the same name.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    getbit,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tastegrid.functions.measures import Measure
from tastegrid.functions.scores import quantize_score
from tastegrid.kernels.entries import hub_field_name
from tastegrid.operators.joins import lookup_join, skew_join
from tastegrid.operators.ordering import HEAP_ROWS, top_per_group

_ROW_PAIR = ("row", "other")


class OverlapJoin:
    """Scores the row pairs produced by joining the entries of ``probes`` and ``candidates``.

    Entries in one of the ``hubs`` or with a null value only generate pairs; hub terms are computed from the
    hub values attached to each row. ``max_pairs`` is an upper bound on the number of pairs, if known.
    """

    def __init__(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        measure: Measure,
        hubs: list[int],
        max_pairs: int | None = None,
    ):
        self._measure = measure
        self._max_pairs = max_pairs
        self._hubs = {hub_field_name(index): hub for index, hub in enumerate(hubs)}
        self._in_hub = col("column").isin(hubs)
        request_cols = [
            name for name in ("depth", "hubs_wanted") if name in probes.columns
        ]
        norm_cols = ["norm"] if measure.with_norms else []
        value_cols = ["value", "scale", *norm_cols, *self._hubs]
        probe_value_cols = [col(name).alias(f"own_{name}") for name in value_cols]
        self._probes = probes.select(
            "row", "column", "wanted", *request_cols, *probe_value_cols
        )
        self._candidates = candidates.select(
            col("row").alias("other"), "column", *value_cols
        )
        row_attrs = [*norm_cols, "scale", *self._hubs] if hubs else norm_cols
        self._pair_fields = [
            *_ROW_PAIR,
            *request_cols,
            *row_attrs,
            *[f"own_{name}" for name in row_attrs],
        ]

    def list_pairs(self, ascending: bool, min_score: float) -> DataFrame:
        """Return the pairs that meet the minimum support and score; with ``ascending``, only where ``row < other``."""
        norm_exprs = (
            ["own_norm AS norm", "norm AS other_norm"]
            if self._measure.with_norms
            else []
        )
        pairs = self._pairs().selectExpr(*_ROW_PAIR, "support", "score", *norm_exprs)
        pairs = pairs.where(
            (col("support") >= self._measure.min_support) & (col("score") >= min_score)
        )
        return pairs.where("row < other") if ascending else pairs

    def list_nearest(self, limit: int, include_self: bool) -> DataFrame:
        """Return each probe row's top ``limit`` candidates with a positive score."""
        pairs = self._pairs().where(col("score") > self._measure.zero)
        return _collect_top_k(
            pairs if include_self else pairs.where("row != other"),
            ["row", "depth"],
            limit,
            "support",
        )

    def list_nearest_in_column(self, limit: int, min_score: float) -> DataFrame:
        """For each target entry and score variant, return the top ``limit`` other rows with a value in its column."""
        scored = (
            self._wanted_matches()
            .drop("score")
            .select("*", posexplode("scores").alias("variant", "score"))
        )
        scored = scored.where((col("score") > min_score) & expr("row != other"))
        return _collect_top_k(
            scored, ["row", "column", "variant", "rated"], limit, "value"
        )

    def total_in_column(self) -> DataFrame:
        """For each target entry, sum the scores of the rows in its column that overlap with its own row.

        For hub entries, return only the delta that the other columns add to the hub-only scores.
        """
        score_sum = F.sum(col("score") - zeroifnull("hub_score")).alias("score_sum")
        score_count = count_if(
            (col("support") > 0) & (zeroifnull("hub_support") == 0)
        ).alias("score_count")
        return (
            self._wanted_matches().groupBy("row", "column").agg(score_sum, score_count)
        )

    def _pairs(self) -> DataFrame:
        """Compute each pair's ``support``, ``scores`` and first ``score``, plus its hub-only support and score."""
        terms = self._terms(when(~self._in_hub, col("own_value")), col("value"))
        hub_sums = [lit(0)] * len(terms)
        for name in self._hubs:
            hub_sums = list(
                map(add, hub_sums, self._terms(col(f"own_{name}"), col(name)))
            )
        support, *sums = map(add, map(F.sum, terms), hub_sums)
        scores = self._measure.scores(support, sums)
        matches = skew_join(self._probes, self._candidates, "column", _ROW_PAIR)
        return matches.groupBy(*self._pair_fields).agg(
            support.alias("support"),
            array(*scores).alias("scores"),
            scores[0].alias("score"),
            hub_sums[0].alias("hub_support"),
            self._measure.scores(hub_sums[0], hub_sums[1:])[0].alias("hub_score"),
        )

    def _terms(self, probe_value: Column, candidate_value: Column) -> list[Column]:
        """Return one column's contribution to the support and to each sum, or zeros if either value is null."""
        both_present = probe_value.isNotNull() & candidate_value.isNotNull()
        terms = self._measure.terms(
            probe_value * col("own_scale"), candidate_value * col("scale")
        )
        return [
            both_present.cast("long"),
            *[zeroifnull(when(both_present, term)) for term in terms],
        ]

    def _wanted_matches(self) -> DataFrame:
        """Join each target entry to the matching rows in its column, adding their ``value`` and the pair's scores."""
        pairs = self._pairs()
        score_cols = [*_ROW_PAIR, "support", "scores", "score"]
        targets = self._probes.where(col("wanted") & ~self._in_hub)
        targets = targets.select("row", "column", isnotnull("own_value").alias("rated"))
        matches = skew_join(
            targets,
            self._candidates.select("other", "column", "value"),
            "column",
            _ROW_PAIR,
        )
        matches = lookup_join(
            matches,
            pairs.select(*score_cols),
            list(_ROW_PAIR),
            "inner",
            self._max_pairs,
        )
        if not self._hubs:
            return matches.withColumns({"hub_support": lit(0), "hub_score": lit(0.0)})

        # Hub entries are pruned from the candidates, so look for a hub's raters among all of the row's pairs.
        hub_entries = [
            struct(
                lit(hub).cast("long").alias("column"),
                isnotnull(f"own_{name}").alias("rated"),
                when(getbit("hubs_wanted", lit(index)) == 1, col(name)).alias("value"),
            )
            for index, (name, hub) in enumerate(self._hubs.items())
        ]
        hub_matches = pairs.select(
            *score_cols, "hub_support", "hub_score", inline(array(*hub_entries))
        )
        return matches.unionByName(
            hub_matches.where(isnotnull("value")), allowMissingColumns=True
        )


def _collect_top_k(
    scored: DataFrame, keys: list[str], limit: int, extra_col: str
) -> DataFrame:
    """Collect each key's top ``limit`` rows into a sorted ``lines`` array. Very long lists are split into chunks."""
    items = scored.select(
        *keys,
        quantize_score(-col("score")).cast("long").alias("cost"),
        "other",
        "score",
        extra_col,
    )
    chunks = top_per_group(items, keys, ["cost", "other"], limit).groupBy(
        *keys, ceil(col("rank") / HEAP_ROWS)
    )
    item = struct("cost", "other", "score", extra_col)
    return chunks.agg(sort_array(collect_list(item)).alias("lines")).select(
        *keys, "lines"
    )
