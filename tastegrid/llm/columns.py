"""Text column functions, and helpers that apply per-row decisions to DataFrames with arbitrary extra columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)

from tastegrid.llm.kernels.spans import Spans
from tastegrid.llm.kernels.texts import NON_SPACE, Texts, Words, iter_text_slices
from tastegrid.operators.joins import lookup_join
from tastegrid.session import materialize

TextKernel = Callable[..., Mapping[str, np.ndarray | pa.Array]]


def apply_text_kernel(
    kernel: TextKernel, schema: str, text: str | Column, *extra_cols: str | Column
) -> Column:
    """Run ``kernel`` as an Arrow UDF on slices of ``text`` and ``extra_cols``, returning its fields as a struct."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for rows in iter_text_slices(columns[0]):
            fields = kernel(
                Texts.of(columns[0][rows]), *[column[rows] for column in columns[1:]]
            )
            results.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        return pa.concat_arrays(results)

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(apply, schema)(text.cast("binary"), *extra_cols)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object and its class via cloudpickle. A plain broadcast needs the class installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text has a count of 0."""
    return apply_text_kernel(
        lambda texts: {"words": Words.of(texts, NON_SPACE).counts}, "words bigint", text
    )["words"]


def remove_spans(
    docs: DataFrame, spans_col: str, alphabet: bytes | None = None
) -> DataFrame:
    """Remove the spans in ``spans_col`` from ``text``, and drop ``spans_col``.

    Offsets are in bytes, or in words of ``alphabet`` if one is given. A partly covered character is
    removed entirely, and a document that loses all its text is dropped. If an ``n_chars`` column exists,
    it is updated for the modified texts.
    """

    def strip_spans(texts: Texts, span_lists: pa.Array) -> dict:
        spans = Spans.of(span_lists)
        if alphabet:
            spans = spans.in_bytes(texts, Words.of(texts, alphabet))
        return {"kept": spans.whole_characters(texts).cut_from(texts).to_arrow()}

    cleaned_col = unique_column_name(docs, "kept")
    has_spans = coalesce(array_size(spans_col) > 0, lit(False))
    updates = {"text": when(has_spans, col(cleaned_col)).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(cleaned_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(has_spans, length).otherwise(col("n_chars"))
    # Exploding a single-element array blocks filter pushdown, so the UDF runs only once per text.
    cleaned_text = explode(
        array(
            apply_text_kernel(strip_spans, "kept binary", "text", spans_col)[
                "kept"
            ].cast("string")
        )
    )
    cleaned_docs = docs.withColumn(cleaned_col, cleaned_text).where(
        ~has_spans | (col(cleaned_col) != "")
    )
    return cleaned_docs.withColumns(updates).drop(cleaned_col, spans_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_decisions(
    df: DataFrame, key: Column, decisions: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``decisions`` on ``key``. Return the result and the name of its decision column (null if unmatched)."""
    key_col = unique_column_name(df, "key")
    decision_col = unique_column_name(df, "decision")
    decisions = decisions.select(
        col("key").alias(key_col), col("decision").alias(decision_col)
    )
    return (
        lookup_join(df.withColumn(key_col, key), decisions, key_col).drop(key_col),
        decision_col,
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, preserving column order."""
    remaining_docs = docs.join(ids, "doc_id", "left_anti")
    return remaining_docs.select(
        *[f"`{name.replace('`', '``')}`" for name in docs.columns]
    )


def split_by_duplicate_id(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with a unique or null ``doc_id``, and the rest deduplicated by id and text (None if empty)."""
    counts = docs.where(isnotnull("doc_id")).groupBy("doc_id").count()
    duplicate_ids = materialize(counts.where(col("count") > 1).select("doc_id"))
    if not (n_duplicate_ids := duplicate_ids.count()):
        return docs, None
    keyed_docs = docs.select(
        "doc_id", text_key().alias("key"), struct("*").alias("row")
    )
    keyed_docs = lookup_join(
        keyed_docs, duplicate_ids, "doc_id", "left_semi", n_duplicate_ids
    )
    deduplicated = keyed_docs.groupBy("key").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return exclude_ids(docs, duplicate_ids), deduplicated.select("row.*")


def text_key() -> Column:
    """Build a composite key of ``doc_id`` and a hash of ``text``, to distinguish documents that share an id."""
    return array(col("doc_id").cast("long"), xxhash64("text"))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` as binary and its ``text_hash``, dropping rows with a null id or text."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.where(isnotnull("doc_id") & isnotnull("text")).withColumn(
        "text_hash", xxhash64("text")
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
