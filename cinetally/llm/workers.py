"""Python functions over Arrow columns, for use in Spark tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_function(run: Callable[[pa.Array], pa.Array], kind: T.DataType) -> Callable[..., Column]:
    """A function of one column that applies ``run`` to its batches.

    Each task gives unused Arrow memory back at its end. Spark keeps Python workers for later
    tasks, and idle ones would hold it beside those.
    """
    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            yield from map(run, columns)
        finally:
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(batches, kind)
