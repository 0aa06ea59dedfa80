"""Bounded-size data sketches that can be persisted and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.columns import ColumnOrName, as_column

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    column = as_column(column)
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )
