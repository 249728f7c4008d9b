"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

1. Documents with identical shingle sets are merged, with the smallest id as their representative.
2. Documents whose signatures match in any band are candidates. The smallest id in a bucket is its leader, and
   all documents that share a leader, across all bands, form a candidate group.
3. Each group member is verified against its leader, which resolves a cluster of any size in linear time.
4. If a group still spans several components, its members are verified pairwise in tiles.
   Every candidate pair is therefore either verified or known to be connected, and bucket sizes are never capped.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. Sets hold 64-bit hashes of whole shingles.

Edge cases: texts that are null or have no words never match, nor do rows with a null ``doc_id``, whose
component is null. ``group`` assigns components by id, so rows with the same id are linked through any of their
texts. ``deduplicate`` evaluates each of those texts separately and keeps one copy of identical rows. Very long
texts are shingled in full, and the similarity threshold is inclusive. An empty table yields no rows, and
``deduplicate`` preserves all other columns regardless of their names.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    struct,
)

from tastegrid.functions.hashing import DEFAULT_SEED
from tastegrid.kernels.arrow import numbers
from tastegrid.llm.columns import (
    join_decisions,
    apply_text_kernel,
    split_by_duplicate_id,
    text_key,
    exclude_ids,
)
from tastegrid.llm.components import connected_components
from tastegrid.llm.kernels.forest import union_find
from tastegrid.llm.kernels.shingles import (
    MAX_SIGNATURE,
    ShingleSets,
    band_keys,
    meets_threshold,
)
from tastegrid.llm.kernels.texts import Texts
from tastegrid.llm.tiles import compare_in_tiles
from tastegrid.operators.joins import lookup_join, union_all
from tastegrid.operators.ordering import with_row_index
from tastegrid.session import Scratch, materialize_as_table

# Fixed weight each set adds to a tile on top of its shingles. Bounds the row count of tiles with tiny sets.
_SET_OVERHEAD = 256


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    A pair is a candidate if all ``band_rows`` values match in any of the ``bands``. With the defaults, the false
    negative rate exactly at the threshold is about 5e-6. ``piece_shingles`` is the capacity of each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = DEFAULT_SEED
    piece_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        signature_size = self.bands * self.band_rows
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 0 < signature_size <= MAX_SIGNATURE
        ):
            raise ValueError(
                f"Needs words, a threshold in (0, 1] and a signature of at most {MAX_SIGNATURE} values"
            )

    def group(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` flag."""
        texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
        with Scratch() as scratch:
            sketch = apply_text_kernel(
                self._sketch,
                "n_shingles bigint, digest binary, keys array<bigint>",
                "text",
            )
            sketches = scratch.store(
                texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
            )
            components = connected_components(self._links(texts, sketches, scratch))
            shingle_counts = materialize_as_table(sketches.select("id", "n_shingles"))
        component_id = coalesce("component_id", "id")
        return lookup_join(shingle_counts, components, "id").select(
            col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the first row of each cluster, ordered by ``doc_id`` and then text hash, with all its columns."""
        unique_id_docs, duplicate_id_docs = split_by_duplicate_id(docs)
        if duplicate_id_docs is None:
            return exclude_ids(docs, self._later(docs))
        docs = unique_id_docs.union(duplicate_id_docs)
        keys = docs.where(isnotnull("doc_id")).select(text_key().alias("key"))
        ranks = materialize_as_table(
            with_row_index(keys, [col("key")[0], col("key")[1]], "decision")
        )
        ranked, rank_col = join_decisions(docs, text_key(), ranks)
        duplicates = self._later(ranked.select(col(rank_col).alias("doc_id"), "text"))
        return ranked.join(duplicates.toDF(rank_col), rank_col, "left_anti").drop(
            rank_col
        )

    def _later(self, docs: DataFrame) -> DataFrame:
        return materialize_as_table(
            self.group(docs).where(~col("kept")).select("doc_id")
        )

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _sketch(self, texts: Texts) -> dict:
        sets = ShingleSets.of(texts, self.shingle_words)
        keys = band_keys(
            sets.signatures(self.bands * self.band_rows, self.seed), self.bands
        )
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * self.bands, keys.ravel()
        )
        return {"n_shingles": sets.sizes, "digest": sets.digests(), "keys": key_lists}

    def _links(
        self, texts: DataFrame, sketches: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return enough verified edges to form the same connected components as all similar candidate pairs."""
        sketches = sketches.where(isnotnull("id") & (col("n_shingles") > 0))
        exact_duplicates = _link_to_min_id(
            sketches.select("digest", "id"), "digest", scratch, keep_key=True
        )
        representatives = sketches.join(
            exact_duplicates.hint("shuffle_hash"), ["id", "digest"], "left_anti"
        )
        leader_pairs = _link_to_min_id(
            representatives.select(explode("keys").alias("key"), "id"), "key", scratch
        )

        candidate_ids = leader_pairs.select(
            explode(array("id", "other_id")).alias("id")
        ).distinct()
        texts = texts.join(candidate_ids.hint("shuffle_hash"), "id", "left_semi")
        shingles = apply_text_kernel(self._shingle, "shingles array<bigint>", "text")[
            "shingles"
        ]
        sets = scratch.store(
            texts.select("id", shingles.alias("shingles")),
            **{"parquet.enable.dictionary": "false"},
        )

        leader_edges = scratch.store(self._verify_with_leaders(leader_pairs, sets))
        member_edges = self._verify_among_members(
            leader_pairs, connected_components(leader_edges), sets, scratch
        )
        return union_all([exact_duplicates.drop("digest"), leader_edges, member_edges])

    def _shingle(self, texts: Texts) -> dict:
        return {"shingles": ShingleSets.of(texts, self.shingle_words).to_arrow()}

    def _verify_with_leaders(
        self, leader_pairs: DataFrame, sets: DataFrame
    ) -> DataFrame:
        pairs = lookup_join(
            leader_pairs.join(sets, "id"),
            sets.toDF("other_id", "others"),
            "other_id",
            "inner",
        )
        total = array_size("shingles").cast("long") + array_size("others")
        # Explode a single-element array so the filter does not recompute the intersection for each reference.
        overlap = explode(
            array(array_size(array_intersect("shingles", "others")).cast("long"))
        )
        pairs = pairs.select(
            "id", "other_id", total.alias("total"), overlap.alias("shared")
        )
        shared = col("shared")
        is_similar = (shared > 0) & meets_threshold(
            shared, col("total") - shared, self._exact_threshold
        )
        return pairs.where(is_similar).select("id", "other_id")

    def _verify_among_members(
        self,
        leader_pairs: DataFrame,
        components: DataFrame,
        sets: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Find edges between the components of each candidate group, skipping pairs within its largest component."""
        members = lookup_join(
            leader_pairs.withColumnRenamed("other_id", "group"), components, "id"
        )
        members = members.withColumn("component_id", coalesce("component_id", "id"))
        sizes = members.groupBy("group", "component_id").count().groupBy("group")
        largest = F.max(struct("count", "component_id"))["component_id"]
        unresolved = sizes.agg(
            largest.alias("largest"), count("*").alias("parts")
        ).where(col("parts") > 1)
        members = lookup_join(members, unresolved, "group", "inner")
        members = members.withColumn("settled", col("component_id") == col("largest"))
        weights = sets.groupBy("id").agg(
            F.sum(array_size("shingles") + _SET_OVERHEAD).alias("weight")
        )
        members = scratch.store(members.drop("largest", "parts").join(weights, "id"))
        return compare_in_tiles(
            members,
            sets,
            self.piece_shingles,
            self._link_tile,
            "id bigint, other_id bigint",
        )

    def _link_tile(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        component_ids, labels = np.unique(
            numbers(tile["component_id"]), return_inverse=True
        )
        sets = ShingleSets.from_arrow(tile["shingles"])
        left, right = sets.similar_pairs(left, right, labels, self._exact_threshold)
        roots = component_ids[
            union_find(len(component_ids), labels[left], labels[right])
        ]
        return pa.table(
            {
                "id": component_ids[roots != component_ids],
                "other_id": roots[roots != component_ids],
            }
        )


def _link_to_min_id(
    df: DataFrame, key: str, scratch: Scratch, keep_key: bool = False
) -> DataFrame:
    """Pair each ``id`` with the smallest ``other_id`` that has the same ``key``, and store the distinct pairs."""
    buckets = df.groupBy(key).agg(
        F.min("id").alias("other_id"), count("*").alias("size")
    )
    leaders = scratch.store(buckets.where(col("size") > 1).drop("size"))
    pairs = lookup_join(df, leaders, key, "inner").where(col("id") != col("other_id"))
    return scratch.store((pairs if keep_key else pairs.drop(key)).distinct())
