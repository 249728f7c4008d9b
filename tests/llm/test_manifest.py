"""Tests that the manifest matches a reference Merkle tree for any block size and that audits detect changes."""

import pytest
from pyspark.sql.functions import col, lit, when

from tastegrid.llm.jobs import document_manifest, read_table
from tastegrid.llm.manifest import MerkleManifest, compute_root_from_proof
from tests.checks import physical_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.llm.merkle import build_expected_manifest

# Sizes are at or near powers of the arity. The last two names would sort in reverse order under UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "a": 3,
    "b": 4,
    "c": 9,
    "d": 10,
    "hot": 83,
    "￮": 27,
    "\U0001f600": 28,
}
ROWS = [
    (7 * n - 40, f"text {n}\nü", "en", source, n)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (2, "", "-", "a", 0),
    (2, "long " * 200_000, None, "a", None),
    *ROWS[:4],
]


def assert_matches_reference_tree(manifest, docs, arity=3):
    actual = [
        (row.leaf, [tuple(step) for step in row.proof], row.subroot, row.root)
        for row in manifest.collect()
    ]
    expected = build_expected_manifest([row.asDict() for row in docs.collect()], arity)
    assert sorted(actual) == sorted(entry[1:] for entry in expected)


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 6), (3, 2), (2, 3), (5, 1)])
def test_proofs_match_reference_tree(spark, arity, block_levels):
    docs = spark.createDataFrame(ROWS + EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    clashing_df = with_clashing_columns(docs).withColumns(
        dict.fromkeys(["digest", "group", "rank", "leaf"], lit(0))
    )
    assert_matches_reference_tree(
        MerkleManifest(arity=arity, block_levels=block_levels).build(clashing_df),
        docs,
        arity,
    )


def test_stored_manifest_of_sample_documents_matches_reference(
    spark, small_dir, tmp_path
):
    manifest = document_manifest(spark, small_dir, str(tmp_path))
    assert_matches_reference_tree(manifest, read_table(spark, small_dir, "documents"))
    assert manifest.where(
        compute_root_from_proof(col("leaf"), col("proof")) != col("root")
    ).isEmpty()


def test_single_row_and_empty_input(spark):
    (row,) = MerkleManifest().build(documents(spark, ["alone"])).collect()
    assert (row.subroot, row.root, row.proof) == (row.leaf, row.leaf, [])
    assert MerkleManifest().build(documents(spark, [])).collect() == []


def test_proofs_use_one_shuffle_and_no_join_after_ranking(spark):
    plan = physical_plan(
        MerkleManifest(block_levels=3).build(
            spark.createDataFrame(ROWS, DOCUMENTS_SCHEMA)
        )
    )
    downstream_plan = plan[: plan.index("Union")]
    assert (
        downstream_plan.count("Exchange") == 1
        and "Join" not in downstream_plan
        and "Python" not in plan
    )


def test_audit_detects_changed_missing_added_and_tampered_rows(spark):
    tree = MerkleManifest()
    texts = [(None, "no id"), *enumerate("abcdef")]
    manifest = tree.build(documents(spark, texts)).checkpoint()
    updated_docs = documents(
        spark,
        [*texts[:2], (1, "B"), *[texts[4]] * 2, (4, "forged"), texts[6], (9, "new")],
    )
    tampered_leaf = updated_docs.where("doc_id = 4").select(tree.leaf()).first()[0]
    tampered_manifest = manifest.withColumn(
        "leaf", when(col("doc_id") == 4, tampered_leaf).otherwise(col("leaf"))
    )
    assert dict(
        tree.audit(tampered_manifest, updated_docs, manifest.first().root).collect()
    ) == {
        **dict.fromkeys([None, 0, 5], "intact"),
        **dict.fromkeys([1, 3, 4], "changed"),
        2: "missing",
        9: "added",
    }


def test_manifest_diff_reports_only_modified_rows(spark):
    unchanged = [
        (n, f"text {n}", "en", source, n)
        for source in ("a", "b", None)
        for n in range(4)
    ]
    duplicate = (5, "twice", "en", "b", 5)
    before = [
        (None, "x", "en", None, 1),
        (6, "gone", "en", "c", 4),
        (7, "moves", "en", "b", 5),
        duplicate,
    ]
    after = [
        (None, "y", "en", None, 1),
        (8, None, None, "b", None),
        (7, "moves", "en", "d", 5),
        duplicate,
        duplicate,
    ]
    tree = MerkleManifest()
    old, new = (
        tree.build(
            spark.createDataFrame(unchanged + rows, DOCUMENTS_SCHEMA)
        ).checkpoint()
        for rows in (before, after)
    )
    assert {
        (key, source): change
        for key, source, change in tree.changes(old, new).collect()
    } == {
        **dict.fromkeys([(None, None), (5, "b")], "changed"),
        **dict.fromkeys([(6, "c"), (7, "b")], "removed"),
        **dict.fromkeys([(7, "d"), (8, "b")], "added"),
    }
    assert tree.changes(new, new).isEmpty()
    assert [row.change for row in tree.changes(old, old.limit(0)).collect()] == [
        "removed"
    ] * len(unchanged + before)


def test_rejects_oversized_blocks():
    with pytest.raises(ValueError):
        MerkleManifest(arity=16, block_levels=6)
