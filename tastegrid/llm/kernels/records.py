"""A lightweight columnar table backed by NumPy arrays."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tastegrid.kernels.arrow import numbers


class Records(SimpleNamespace):
    """Named column arrays. When they have equal length, indexing selects the same rows from each."""

    def __getitem__(self, rows: np.ndarray | slice) -> Records:
        return Records(**{name: values[rows] for name, values in vars(self).items()})

    @classmethod
    def of(cls, table: pa.Table) -> Records:
        """Build records from an Arrow table of numeric columns."""
        return cls(**{name: numbers(table[name]) for name in table.column_names})

    @classmethod
    def concatenate(cls, batches: list[Records]) -> Records:
        """Concatenate one or more batches row-wise."""
        return cls(
            **{
                name: np.concatenate([getattr(batch, name) for batch in batches])
                for name in vars(batches[0])
            }
        )
