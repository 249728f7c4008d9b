"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and reweight.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
preserve their input columns; the last one also adds ``copy_number``. Every stage processes texts without
truncation, returns an empty DataFrame for empty input, and preserves extra columns unless they are named
``copy_number``. Nulls in columns other than ``doc_id``, ``text`` and ``source`` pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.decontamination import decontaminate
from tastegrid.llm.jobs import SOURCE_MIX, fit_quality_model, read_table
from tastegrid.llm.minhash import NearDuplicates
from tastegrid.llm.suffix_array import remove_duplicate_spans
from tastegrid.sources.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts get the same score, learned from such examples. Duplicate rows are kept or dropped together.
    """
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Duplicate rows are reduced to one. Rows with no words or a null id never count as duplicates and are kept.
    """
    return NearDuplicates(shingle_words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and drop documents that become empty.

    Rows with the same id are not deduplicated against each other. Null or empty texts and null ids are kept.
    """
    return remove_duplicate_spans(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item.

    Null and empty texts never match and are kept. Each row is checked on its text alone, regardless of its id.
    """
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source's share of the words matches its weight.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are sampled together.
    """
    return SOURCE_MIX.apply(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, work_dir)
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
    return docs
