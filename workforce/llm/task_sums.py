"""Arrays of a fixed size that every task adds up for itself and Spark sums over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def array_cells(total: np.ndarray) -> pa.RecordBatch:
    """A task's array as rows ``cell int, value``, without zeros."""
    at = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total.ravel()[at])], ["cell", "value"])


def summed_cells(cells: DataFrame, shape: tuple[int, ...], dtype: type = np.float64) -> np.ndarray:
    """The sum of the arrays that tasks sent as :func:`array_cells`."""
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, dtype)
    total.ravel()[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total
