"""Dimension lookups.

Joins carry no hints: each dimension is joined on its own, so Spark broadcasts
the small ones by their real size and shuffles a large one, splitting hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_dimension(
    fact: DataFrame, key_col: str, dim: DataFrame, id_col: str, columns: dict[str, str], how: str = "left"
) -> DataFrame:
    """Join dimension attributes onto the fact by surrogate key.

    ``columns`` maps output names to dimension columns.
    """
    side = dim.select(F.col(id_col).alias("__id"), *[F.col(src).alias(out) for out, src in columns.items()])
    return fact.join(side, F.col(key_col) == F.col("__id"), how).drop("__id")
