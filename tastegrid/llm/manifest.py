"""Merkle manifest for a dataset: a root hash that covers every row, plus an inclusion proof for each row.

A row's leaf is the SHA-256 of its fields. Within a group (e.g. a source), leaves are ranked by id and every
``arity`` consecutive nodes are hashed into a parent until only the group's *subroot* remains. Subroots are
combined into the root in the same way, so changing one source does not affect the other subroots.

The base-``arity`` digits of a node's rank encode its path. Aggregating over one digit column at a time, with
each parent storing its children as structs, rolls a block of nodes up into one nested row. Exploding that row
gives each node its siblings without any joins between levels. Each block has a fixed number of levels and
needs one shuffle. Block roots become the nodes of the next tier, and their proofs are passed back down as one
extra row per block. A source of any size is therefore distributed over as many tasks as it has blocks.

Edge cases: a null field is encoded as ``-``, which cannot collide with a value, and an empty field as ``0:``.
Texts are hashed in full regardless of length. Null forms its own group and sorts first, as does a null id within
its group. Rows with duplicate ids each get a leaf, ordered by digest. An empty table yields an empty manifest.
Only the configured columns are read, so other column names cannot cause conflicts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tastegrid.operators.joins import lookup_join
from tastegrid.operators.ordering import with_row_index
from tastegrid.session import Scratch, materialize

# The left and right sibling digests at each level of the path from leaf to root.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"

_MAX_BLOCK_NODES = 1 << 16


@dataclass(frozen=True)
class MerkleManifest:
    """Hashes the ``fields`` of each row into one Merkle tree per ``group``, with leaves sorted by ``key``.

    A block spans ``block_levels`` levels, so it holds at most ``arity ** block_levels`` nodes.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if (
            self.arity < 2
            or self.block_levels < 1
            or self.arity**self.block_levels > _MAX_BLOCK_NODES
        ):
            raise ValueError(
                f"Needs an arity of 2 or more, and blocks of one level up to {_MAX_BLOCK_NODES} nodes"
            )

    def leaf(self, **overrides: Column) -> Column:
        """Hash a row, encoding each field as ``<UTF-8 length>:<text>``. ``overrides`` replaces fields by name."""
        texts = [overrides.get(name, col(name)).cast("string") for name in self.fields]
        parts = [
            part
            for text in texts
            for part in (concat(octet_length(text).cast("string"), lit(":")), text)
        ]
        parts[::2] = [coalesce(prefix, lit("-")) for prefix in parts[::2]]
        return digest(*parts)

    def build(self, df: DataFrame, **extra_cols: Column) -> DataFrame:
        """Return each row's key, group, ``leaf``, ``proof``, ``subroot`` and ``root``, plus any ``extra_cols``.

        Extra columns are nested alongside their leaves, so their values should be small.
        """
        cols = [
            col(self.key),
            col(self.group),
            *[value.alias(name) for name, value in extra_cols.items()],
        ]
        group = struct(self.group).alias("group")
        key = col(self.key).alias("key")
        with Scratch() as scratch:
            hashed = scratch.store(
                df.select(
                    group, key, self.leaf().alias("digest"), struct(*cols).alias("row")
                )
            )
            indexed = with_row_index(hashed, ["group", "key", "digest"], "number")

        # A tree's id is the row index of its first leaf, so trees sort in group order.
        trees = materialize(
            indexed.groupBy("group").agg(
                F.min("number").alias("tree"), F.count("*").alias("size")
            )
        )
        n_trees, max_size = trees.agg(F.count("*"), zeroifnull(F.max("size"))).first()
        leaves = lookup_join(indexed, trees, "group", "inner")
        leaves = leaves.select(
            "tree", "size", (col("number") - col("tree")).alias("rank"), "digest", "row"
        )
        proofs = self._prove(
            leaves, max_size, lambda subroots: self._prove_subroots(subroots, n_trees)
        )
        return proofs.select(
            "row.*", col("digest").alias("leaf"), "proof", "subroot", "root"
        )

    def audit(self, manifest: DataFrame, df: DataFrame, root: str) -> DataFrame:
        """Verify ``df`` against a manifest and a trusted ``root``, and return a ``status`` for each key.

        The status is ``intact`` if the key's rows match the manifest and their proofs resolve to the root,
        ``missing`` or ``added`` if the key exists on only one side, and ``changed`` otherwise.
        """
        is_verified = (
            compute_root_from_proof(col("leaf"), col("proof")) == root
        ).eqNullSafe(True)
        expected = manifest.select(
            col(self.key).alias("key"), "leaf", is_verified.alias("is_proved")
        )
        actual = df.select(self.key, self.leaf(), lit(None).cast("boolean"))
        leaf_counts = (
            expected.union(actual)
            .groupBy("key", "leaf")
            .agg(
                F.count("is_proved").alias("recorded"),
                count_if(isnull("is_proved")).alias("present"),
                count_if("is_proved").alias("proved"),
            )
        )
        status = (
            when(F.sum("present") == 0, "missing")
            .when(F.sum("recorded") == 0, "added")
            .when(bool_and(expr("recorded = present AND proved = present")), "intact")
            .otherwise("changed")
        )
        return leaf_counts.groupBy(col("key").alias(self.key)).agg(
            status.alias("status")
        )

    def changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Diff two stored manifests using only their digests, and return the changed keys with their groups.

        ``change`` is ``added``, ``removed`` or ``changed``. A key that moved is reported as removed from one group
        and added to the other. Groups with an unchanged subroot are pruned before their leaves are compared.
        """
        group = struct(self.group).alias("group")
        key = col(self.key).alias("key")
        sides = [
            manifest.select(group, key, "leaf", "subroot") for manifest in (old, new)
        ]
        leaves = (
            sides[0]
            .withColumn("sign", lit(-1))
            .union(sides[1].withColumn("sign", lit(1)))
        )
        trees = leaves.groupBy("group", "subroot").agg(
            (F.min("sign") == F.max("sign")).alias("is_lone")
        )
        changed_groups = trees.where("is_lone").select("group").distinct()
        counts = lookup_join(leaves, changed_groups, "group", "left_semi").groupBy(
            "group", "key", "leaf"
        )
        counts = counts.agg(
            count_if(col("sign") < 0).alias("old"),
            count_if(col("sign") > 0).alias("new"),
        )
        change = (
            when(F.sum("old") == 0, "added")
            .when(F.sum("new") == 0, "removed")
            .when(bool_or(col("old") != col("new")), "changed")
        )
        changed_keys = (
            counts.groupBy("group", "key")
            .agg(change.alias("change"))
            .where(isnotnull("change"))
        )
        return changed_keys.select(col("key").alias(self.key), "group.*", "change")

    def _prove_subroots(self, subroots: DataFrame, count: int) -> DataFrame:
        """Build proofs for the subroots by treating them as the leaves of a top-level tree."""

        def prove_root(root_df: DataFrame) -> DataFrame:
            empty_proof = array().cast(PROOF_TYPE)
            null_subroot = lit(None).cast("string")
            return root_df.withColumns(
                {"proof": empty_proof, "subroot": null_subroot, "root": col("digest")}
            )

        nodes = with_row_index(
            subroots.select(col("tree").alias("row"), "digest"), ["row"], "rank"
        )
        nodes = nodes.withColumns(
            {"tree": lit(0).cast("long"), "size": lit(count).cast("long")}
        )
        proofs = self._prove(nodes, count, prove_root)
        return proofs.selectExpr(
            "row AS tree", "0L AS rank", "proof", "digest AS subroot", "root"
        )

    def _prove(
        self,
        nodes: DataFrame,
        max_size: int,
        prove_roots: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add ``proof``, ``subroot`` and ``root`` to nodes, given their ``tree``, its ``size`` and their ``rank``.

        ``max_size`` is the node count of the largest tree. ``prove_roots`` adds the same columns to each tree's root.
        """
        levels = next(
            (n for n in range(1, self.block_levels) if self.arity**n >= max_size),
            self.block_levels,
        )
        width = self.arity**levels
        roots = self._roll_up(
            nodes.withColumn("node", struct("digest")), levels, nested=False
        )
        roots = materialize(
            roots.selectExpr(
                "tree", f"(size - 1) DIV {width} + 1 AS size", "block AS rank", "node.*"
            )
        )
        roots = (
            prove_roots(roots)
            if max_size <= width
            else self._prove(roots, -(-max_size // width), prove_roots)
        )

        block_proof = struct("proof", "subroot", "root").alias("above")
        members = nodes.select(
            "tree",
            "size",
            "rank",
            struct(*nodes.drop("tree", "size").columns).alias("node"),
        )
        members = members.unionByName(
            roots.select("tree", (col("rank") * width).alias("rank"), block_proof), True
        )
        blocks = self._roll_up(members, levels, nested=True).select(
            "tree", "size", "node", "above.*"
        )
        return self._unfold(blocks, levels).select(
            "tree", "node.*", "proof", "subroot", "root"
        )

    def _roll_up(self, nodes: DataFrame, levels: int, nested: bool) -> DataFrame:
        """Aggregate over the low-order digits of ``rank`` to produce one ``node`` per ``block`` of each tree."""
        digits = {
            f"digit_{level}": expr(f"rank DIV {self.arity**level} % {self.arity}")
            for level in range(levels)
        }
        df = nodes.withColumn(
            "block", expr(f"rank DIV {self.arity**levels}")
        ).repartition("tree", "block")
        df, remaining = df.withColumns(digits), list(digits)
        passthrough = [
            any_value(name, True).alias(name)
            for name in ("size", "above")
            if name in df.columns
        ]
        for level in range(levels):
            children = sort_array(
                collect_list(when(isnotnull("node"), struct(remaining.pop(0), "node")))
            )
            df = df.groupBy("tree", "block", *remaining[::-1]).agg(
                children["node"].alias("children"), *passthrough
            )
            digests = col("children.digest")
            parent = (
                when(self._has_level(level), digest(digests))
                .otherwise(digests[0])
                .alias("digest")
            )
            df = df.withColumn(
                "node", struct(parent, "children") if nested else struct(parent)
            )
        return df

    def _unfold(self, blocks: DataFrame, levels: int) -> DataFrame:
        """Explode each ``node`` into its children, level by level, prepending their siblings to ``proof``."""
        digests = col("digests")

        def with_siblings(child: Column, index: Column) -> Column:
            before = F.slice(digests, 1, index)
            after = F.slice(digests, index + 2, self.arity)
            return struct(
                child.alias("node"),
                struct(before.alias("before"), after.alias("after")).alias("step"),
            )

        passthrough = blocks.drop("node").columns
        for level in reversed(range(levels)):
            blocks = blocks.select(
                *passthrough,
                "node.children",
                col("node.children.digest").alias("digests"),
            )
            blocks = blocks.select(
                *passthrough, inline(transform("children", with_siblings))
            )
            proof = when(
                self._has_level(level), concat(array("step"), "proof")
            ).otherwise(col("proof"))
            blocks = blocks.withColumn("proof", proof)
        return blocks

    def _has_level(self, level: int) -> Column:
        """Check whether a tree has multiple nodes at ``level``. Its root passes through higher levels unchanged."""
        return col("size") > self.arity**level


def digest(*texts: Column) -> Column:
    """Return the hex SHA-256 of the concatenated strings or string arrays."""
    return sha2(concat_ws("", *texts), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        proof, leaf, lambda node, step: digest(step["before"], node, step["after"])
    )


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into an array of digests, ordered leaf to root and left to right."""
    return flatten(transform(proof, lambda step: concat(step["before"], step["after"])))
