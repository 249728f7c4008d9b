"""Predefined corpus jobs. Each takes a Spark session and the input table directory, and returns row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    sha2,
    substring_index,
)

from tastegrid.llm.decontamination import mark_contamination
from tastegrid.llm.language import LanguageIdentifier
from tastegrid.llm.manifest import MerkleManifest
from tastegrid.llm.minhash import NearDuplicates
from tastegrid.llm.mixing import MixConfig
from tastegrid.llm.neighbours import NeighbourSearch
from tastegrid.llm.passages import PassageSearch
from tastegrid.llm.pivot_index import PivotIndex
from tastegrid.llm.quality import ACCEPTED_SCORE, QualityClassifier, QualityModel
from tastegrid.llm.suffix_array import mark_duplicate_spans
from tastegrid.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from tastegrid.llm.warc.pages import read_pages, write_pages
from tastegrid.llm.whitening import Whitening
from tastegrid.sources.workspace import Workspace

SOURCE_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labels of two thirds of the documents, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return QualityClassifier().fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram, and hash the matching item ids."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by the labels of its nearest neighbours."""
    score = fit_quality_model(spark, data_dir).score(spark).alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_quality_holdout().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= ACCEPTED_SCORE).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights 5, 2, 1, 5, 2, 1, ..."""
    plan = SOURCE_MIX.plan(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's 50-byte substrings that occur in an earlier document, and hash the remaining text."""
    return mark_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using a matching rule, falling back to the character models."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "allow_probability"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that also occur in an earlier document, verbatim or with up to 20% edits."""
    return PassageSearch().find(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return PivotIndex().group(read_table(spark, data_dir, "embeddings"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files with deduplicated payloads, then read them back and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = Workspace(spark, work_dir).commit(
        "archive", lambda output_dir: write_pages(pages, output_dir)
    )
    records = read_pages(
        spark, archive.location.path, payload_bytes=length("payload").cast("long")
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by sharing at least 80% of their two-word shingles."""
    return NearDuplicates(shingle_words=2).group(
        read_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on three quarters of the documents and predict every document's primary language."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=4)
    prediction = LanguageIdentifier().fit(docs.where(~is_holdout)).identify(spark)
    return docs.select(
        "doc_id",
        is_holdout.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
        array_size(prediction["languages"]).alias("n_languages"),
    )


def document_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a Merkle proof for every document, so later copies can be verified against a single root hash."""
    proofs = MerkleManifest().build(read_table(spark, data_dir, "documents"))
    return Workspace(spark, work_dir).store("manifest", proofs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings along the top eight principal components, returning one row per vector and component."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = Whitening(components=8, scale=1024, zero_point=100_000).fit(embeddings)
    exploded = model.transform(embeddings).select(
        "vec_id", "deviation", posexplode_outer("whitened")
    )
    return exploded.where(isnotnull("pos")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained).cast("array<double>")[col("pos")].alias("explained"),
        lit(model.identity_error(embeddings)).alias("identity_error"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each embedding whose id is divisible by ``query_stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return (
        NeighbourSearch(neighbours=20)
        .index(embeddings)
        .search(embeddings.where(col("vec_id") % query_stride == 0))
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
