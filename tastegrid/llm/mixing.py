"""Mix the sources of a corpus to target weights using systematic sampling.

Each source gets a target word count, so each of its documents has ``target / source_size`` expected copies.
These are accumulated within the source, starting from a random offset, and a document is emitted once for
every integer that the cumulative sum crosses at its position. Documents are sorted by size, so a source's word
count deviates from its target by less than its longest document. The sort is range-partitioned rather than run
in a single task, and all randomness is hash-based, so results are deterministic across reruns and task retries.

Edge cases: null is treated as a separate source. Documents with no words are never sampled. Rows with the same
id, source and size are sampled together and get the same number of copies. A very long text is counted and
sampled in full, so its source may miss the target by that much. An empty table yields an empty mix. ``apply``
preserves all other columns, but overwrites an existing ``copy_number`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tastegrid.functions.hashing import DEFAULT_SEED, unit_hash
from tastegrid.llm.columns import join_decisions, word_count
from tastegrid.operators.joins import lookup_join
from tastegrid.operators.ordering import replicate_rows, with_row_index
from tastegrid.session import Scratch, materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing documents with ``doc_id``, ``source`` and ``text`` columns.

    ``weights`` maps source names to weights (unlisted sources get zero), or is a sequence cycled over the sources
    in code point order, nulls last. The mix targets ``share`` times the corpus word count. Each source is capped
    at ``max_repeats`` repetitions, and any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_repeats) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor share or max_repeats may be negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``."""
        df = replicate_rows(self._draws(docs), col("rows"), "row")
        return df.select("doc_id", "source", "size", "source_size", "target", "copies")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus with all columns and one row per copy, numbered from 1 in ``copy_number``."""
        sampled = self._draws(docs).where(col("copies") > 0)
        decisions = sampled.select(
            _sampling_key(col("size")).alias("key"), col("copies").alias("decision")
        )
        joined, copies_col = join_decisions(
            docs, _sampling_key(word_count("text")), decisions
        )
        copy_numbers = when(
            col(copies_col) > 0, sequence(lit(1), col(copies_col).cast("int"))
        )
        return joined.withColumn("copy_number", explode(copy_numbers)).drop(copies_col)

    def _draws(self, docs: DataFrame) -> DataFrame:
        sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
        with Scratch() as scratch:
            row_counts = scratch.store(
                sizes.groupBy(*sizes.columns).agg(count("*").alias("rows"))
            )
            n_words = col("size") * col("rows")
            ranked = with_row_index(
                row_counts,
                ["source", n_words, unit_hash(self.seed, "doc_id"), "doc_id"],
                "place",
            )
        # Wrap the source in an array to get a null-safe join key.
        ranked = ranked.withColumn("source_key", array("source"))
        sources = ranked.groupBy("source_key").agg(
            F.sum(n_words).alias("source_size"), F.min("place").alias("first")
        )
        sources = self._with_weights(sources)
        targets = sources.withColumn("target", self._target(sources))
        ranked = lookup_join(
            ranked, targets, "source_key", "inner", at_most=sources.count()
        )

        # Keep the integer part out of the cumulative sum, where rounding error could add an extra copy.
        expected = least(try_divide("target", "source_size"), lit(self.max_repeats))
        fraction = expected - floor(expected)
        position = col("place") - col("first")
        offset = unit_hash(self.seed, "source")
        extra_copies = floor(offset + (position + 1) * fraction) - floor(
            offset + position * fraction
        )
        return ranked.withColumn(
            "copies", when(col("size") > 0, floor(expected) + extra_copies).otherwise(0)
        )

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        source = col("source_key")[0]
        if isinstance(self.weights, Mapping):
            cases = [
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return materialize(sources).withColumn("weight", coalesce(*cases, lit(0.0)))
        pattern = array(*[lit(float(weight)) for weight in self.weights])
        indexed = with_row_index(sources, [isnull(source), source], "number")
        return indexed.withColumn(
            "weight", get(pattern, (col("number") % len(self.weights)).cast("int"))
        )

    def _target(self, sources: DataFrame) -> Column:
        """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
        size = col("source_size")
        weight = col("weight")
        max_words = (size * self.max_repeats).cast("double")
        words_per_weight = 0.0
        while True:
            is_capped = weight * words_per_weight > max_words
            remaining = F.sum(size) * self.share - F.sum(
                when(is_capped, max_words).otherwise(0)
            )
            next_words_per_weight = sources.agg(
                try_divide(remaining, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                return least(weight * words_per_weight, max_words)
            words_per_weight = next_words_per_weight


def _sampling_key(size: Column) -> Column:
    return struct("doc_id", "source", size.alias("size"))
