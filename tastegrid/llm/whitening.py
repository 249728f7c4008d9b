"""PCA whitening of embeddings using exact arithmetic.

Embeddings are quantised to integers, so the scatter matrix is an exact integer sum: it is bitwise reproducible
across partitionings and task retries, and offsets in the data cannot cause catastrophic cancellation. Then:

1. Tasks reduce the matrix to Hessenberg form modulo many primes, and their results are combined into its
   characteristic polynomial using the Chinese remainder theorem.
2. For each component, a task isolates the root in rational arithmetic and finds the corresponding null space
   by inverse iteration.

This correctly resolves eigenvalues that are repeated, or too close or too far apart for double precision. Input
rows are scanned but never shuffled, and the amount of data collected to the driver depends only on the dimension.

Edge cases: a vector is dropped if it is null or empty, has a null or non-finite entry, exceeds the 62-bit
quantisation range, or does not have the most common dimension. Rows are not deduplicated, and ids are ignored.
Zero-variance directions are excluded, so fewer than two distinct vectors yield no components. Repeated eigenvalues
get a deterministic orthonormal basis. ``transform`` preserves all input columns except those it overwrites.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col

from tastegrid.kernels.arrow import ArrowColumn, from_matrix, numbers, to_matrix
from tastegrid.llm.kernels import spectrum
from tastegrid.llm.vectors import is_bounded_vector, most_common_dimension
from tastegrid.session import parallelism
from tastegrid.sources.files import Location
from tastegrid.sources.workspace import Workspace

_GRID_LIMIT = 1 << 61
_LONG_LIMIT = 1 << 63
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class Whitening:
    """Fits up to ``components`` principal components, quantising each entry x as ``floor(scale * x) + zero_point``."""

    components: int = 8
    scale: int = 1024
    zero_point: int = 0

    def __post_init__(self) -> None:
        if self.components < 1 or self.scale < 1 or abs(self.zero_point) >= _GRID_LIMIT:
            raise ValueError(
                "Needs a positive number of components and scale, and a zero point on the grid"
            )

    def fit(self, embeddings: DataFrame) -> WhiteningModel:
        """Compute the mean and top principal components of the ``embedding`` column."""
        dimension = most_common_dimension(self.usable(embeddings.select("embedding")))
        count, sums, scatter = self._moments(
            self.usable(embeddings.select("embedding"), dimension), dimension
        )
        if not scatter.any():
            return WhiteningModel(
                self, count, sums, 0.0, np.empty(0), np.empty((dimension, 0))
            )

        spark = embeddings.sparkSession
        scatter_bc = spark.sparkContext.broadcast(scatter)
        eigvals, eigvecs = _eigenpairs(
            spark,
            scatter_bc,
            _characteristic_polynomial(spark, scatter_bc),
            self.components,
        )
        scatter_bc.destroy()
        return WhiteningModel(
            self,
            count,
            sums,
            scatter.trace() / count**2,
            eigvals / float(count) ** 2,
            eigvecs,
        )

    def usable(self, embeddings: DataFrame, dimension: int | None = None) -> DataFrame:
        """Return the rows whose vector is within the quantisation range and matches ``dimension``, if given."""
        valid_df = embeddings.where(
            is_bounded_vector("embedding", _GRID_LIMIT / self.scale)
        )
        return (
            valid_df
            if dimension is None
            else valid_df.where(array_size("embedding") == dimension)
        )

    def on_grid(self, vectors: ArrowColumn) -> np.ndarray:
        """Quantise valid vectors to an integer matrix."""
        return (
            np.floor(to_matrix(vectors).astype(np.float64) * self.scale).astype(
                np.int64
            )
            + self.zero_point
        )

    def _moments(
        self, embeddings: DataFrame, dimension: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the vector count n, the per-dimension sums and the covariance scaled by n^2, all as integers."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), spectrum.EXACT_ROWS):
                    vectors = (
                        self.on_grid(
                            batch["embedding"].slice(start, spectrum.EXACT_ROWS)
                        )
                        - self.zero_point
                    )
                    for shift, products in spectrum.product_sums(
                        _prepend_ones(vectors)
                    ):
                        entries = _upper_triangle_entries(products)
                        yield entries.append_column(
                            "shift", pa.array(np.full(len(entries), shift))
                        )

        partials = embeddings.mapInArrow(
            compute_partial_sums,
            "row bigint, column bigint, value bigint, shift bigint",
        )
        totals = (
            partials.groupBy("row", "column", "shift")
            .agg(F.sum(col("value").cast("decimal(38)")))
            .toArrow()
        )
        products = np.zeros((dimension + 1, dimension + 1), dtype=object)
        for row, column, shift, total in zip(*totals.to_pydict().values()):
            products[row, column] = products[column, row] = products[row, column] + (
                int(total) << shift
            )
        count, sums = products[0, 0], products[0, 1:]
        return (
            count,
            sums + count * self.zero_point,
            count * products[1:, 1:] - np.outer(sums, sums),
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: the training ``count`` and ``sums``, and one unit column of ``directions`` per component.

    ``variances`` are population variances in quantised units, sorted in descending order. Each direction's
    largest-magnitude entry is positive.
    """

    settings: Whitening
    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def save(self, workspace: Workspace, name: str = "whitening") -> None:
        """Save the model as JSON, which preserves its integers and doubles at full precision."""
        text = json.dumps(asdict(self), default=np.ndarray.tolist)
        workspace.commit(
            name,
            lambda path: (Location(workspace.spark, path) / _MODEL_FILE).write_text(
                text
            ),
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str = "whitening") -> WhiteningModel:
        """Load a saved model to apply exactly the same whitening to new vectors."""
        state = json.loads((workspace.require(name).location / _MODEL_FILE).read_text())
        sums = np.array(state["sums"], dtype=object)
        variances = np.array(state["variances"])
        directions = np.reshape(state["directions"], (len(sums), len(variances)))
        return cls(
            Whitening(**state["settings"]),
            state["count"],
            sums,
            state["total_variance"],
            variances,
            directions,
        )

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Drop invalid rows and add the ``whitened`` and ``deviation`` columns.

        ``whitened`` is the centred projection onto each component, in standard deviations. ``deviation`` is the
        exact squared distance from the mean times ``count`` squared, or null if that overflows a 64-bit integer.
        """
        whiten_udf = arrow_udf(
            lambda vectors: self._whiten(vectors),
            "whitened array<double>, deviation bigint",
        )
        result = whiten_udf("embedding")
        valid_df = self.settings.usable(embeddings, len(self.sums))
        return valid_df.withColumns(
            {name: result[name] for name in ("whitened", "deviation")}
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        This measures rounding error on the training data and drift on new data.
        """

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vectors in (
                _prepend_ones(to_matrix(batch["whitened"]))
                for batch in filter(len, batches)
            ):
                yield _upper_triangle_entries(vectors.T @ vectors)

        whitened = self.transform(embeddings.select("embedding")).select("whitened")
        partials = whitened.mapInArrow(
            compute_partial_sums, "row bigint, column bigint, value double"
        )
        row, column, total = map(
            numbers, partials.groupBy("row", "column").sum("value").toArrow().columns
        )
        products = np.zeros((len(self.variances) + 1,) * 2)
        products[row, column] = products[column, row] = total
        means = products / max(products[0, 0], 1)
        covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def _whiten(self, vectors: pa.Array) -> pa.Array:
        # Subtract the mean's integer part exactly, so only its fractional part is subject to rounding.
        mean_floor = self.sums // self.count
        remainder = self.sums % self.count
        shifted = self.settings.on_grid(vectors) - mean_floor.astype(np.int64)
        centred = shifted - (remainder / self.count).astype(np.float64)
        whitened = centred @ (self.directions / np.sqrt(self.variances))

        max_abs = int(np.abs(shifted).max(initial=0))
        if len(mean_floor) * max_abs * max(max_abs, self.count) >= _LONG_LIMIT:
            shifted = shifted.astype(object)
        sq_norms = (shifted * shifted).sum(axis=1)
        dots = shifted @ remainder.astype(shifted.dtype)
        exact = (
            self.count
            * (self.count * sq_norms.astype(object) - 2 * dots.astype(object))
            + remainder @ remainder
        )
        deviation = pa.array(exact, pa.int64(), mask=exact >= _LONG_LIMIT)
        return pa.StructArray.from_arrays(
            [from_matrix(whitened), deviation], ["whitened", "deviation"]
        )


def _characteristic_polynomial(spark: SparkSession, scatter: Broadcast) -> list[int]:
    primes = spectrum.select_moduli(scatter.value)

    def compute_residues(indices: pa.Array) -> pa.Array:
        return pa.array(
            [
                spectrum.characteristic_polynomial_mod(scatter.value, primes[i])
                for i in indices.to_pylist()
            ]
        )

    prime_indices = spark.range(
        len(primes), numPartitions=min(len(primes), parallelism(spark))
    )
    residues = prime_indices.select(
        "id", arrow_udf(compute_residues, "array<bigint>")("id")
    ).collect()
    return spectrum.reconstruct_from_residues(
        {primes[i]: coefficients for i, coefficients in residues}
    )


def _eigenpairs(
    spark: SparkSession, scatter: Broadcast, polynomial: list[int], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` of the largest positive eigenvalues and their eigenvectors.

    The eigenspace of a repeated eigenvalue is computed once, at its first occurrence.
    """
    count = min(limit, spectrum.count_roots_above(polynomial, Fraction(0)))

    def compute_eigenpairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            root = spectrum.isolate_root(polynomial, index)
            if root.larger == index:
                basis = spectrum.null_space(scatter.value, root).T
                indices = index + np.arange(len(basis))
                eigvals = np.full(len(basis), float(root.high))
                yield pa.record_batch(
                    {"place": indices, "root": eigvals, "direction": from_matrix(basis)}
                )

    root_indices = spark.range(count, numPartitions=min(count, parallelism(spark)))
    pairs = root_indices.mapInArrow(
        compute_eigenpairs, "place bigint, root double, direction array<double>"
    ).toArrow()
    pairs = pairs.sort_by("place")[:count]
    eigvecs = to_matrix(pairs["direction"]).T
    return numbers(pairs["root"]), eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(count)]
    )


def _prepend_ones(vectors: np.ndarray) -> np.ndarray:
    """Prepend a column of ones so the Gram matrix also contains the row count and column sums."""
    return np.insert(vectors, 0, 1, axis=1)


def _upper_triangle_entries(matrix: np.ndarray) -> pa.RecordBatch:
    row, column = np.triu_indices(len(matrix))
    return pa.record_batch({"row": row, "column": column, "value": matrix[row, column]})
