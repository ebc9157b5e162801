"""Surrogate keys, first-row flags and survivors.

These replace "number every row in one unordered sequence", which in Spark
would pull every row into one task, with distributed equivalents that are
repeatable for the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestar.functions.columns import as_column
from tradestar.functions.sql import quote

# Hash buckets used to spread surrogate-key numbering over many tasks.
DEFAULT_KEY_BUCKETS = 64


def surrogate_key_sql(source: str, key: str, id_col: str, group: str | None = None, buckets: int = DEFAULT_KEY_BUCKETS) -> str:
    """SQL numbering the rows of ``source`` 1..n by ``key`` (per ``group`` when given).

    ``key`` must be unique in ``source`` (within its group). Rows are hashed
    into ``buckets`` groups, numbered by key inside each, and shifted by the
    sizes of the lower buckets. The numbering work is spread over the
    buckets rather than one task, the same set of keys always gets the same
    ids, and only the bucket sizes (at most ``buckets`` rows per group) are
    broadcast back.
    """
    g = f"{quote(group)}, " if group else ""
    gp = f"PARTITION BY {quote(group)} " if group else ""
    gj = f"x.{quote(group)} = o.{quote(group)} AND " if group else ""
    k = quote(key)
    return f"""
WITH numbered AS (
    SELECT *, pmod(xxhash64({g}{k}), {buckets}) AS __bucket,
           row_number() OVER (PARTITION BY {g}pmod(xxhash64({g}{k}), {buckets}) ORDER BY {k}) AS __rn
    FROM {source} AS __src
), sizes AS (
    SELECT {g}__bucket, max(__rn) AS __size FROM numbered GROUP BY {g}__bucket
), offsets AS (
    SELECT {g}__bucket,
           coalesce(sum(__size) OVER ({gp}ORDER BY __bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS __offset
    FROM sizes
)
SELECT /*+ BROADCAST(o) */ CAST(o.__offset + x.__rn AS INT) AS {quote(id_col)}, x.*
FROM numbered x JOIN offsets o ON {gj}x.__bucket = o.__bucket
"""


def assign_surrogate_key(df: DataFrame, key_col: str, id_col: str, buckets: int = DEFAULT_KEY_BUCKETS) -> DataFrame:
    """Give each row of ``df`` a distinct integer id from 1 to the row count, ordered by ``key_col``."""
    out = df.sparkSession.sql(surrogate_key_sql("{df}", key_col, id_col, buckets=buckets), df=df)
    return out.drop("__bucket", "__rn")


def order_tuple_sql(order: Sequence[str], prefix: str = "") -> str:
    """SQL for a struct that compares like ``order``: each column ascending, nulls last."""
    fields = []
    for i, c in enumerate(order):
        fields += [f"'n{i}', {prefix}{quote(c)} IS NULL", f"'v{i}', {prefix}{quote(c)}"]
    return "named_struct(" + ", ".join(fields) + ")"


def flag_first_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag_col: str) -> DataFrame:
    """Mark exactly one row per ``keys`` group: the first by ``order``; every row is kept.

    ``order`` lists column names, each ascending with nulls last, and must
    end with a column that is unique per row, so exactly one row wins. Null
    key parts form groups of their own. Written as a map-side-combined
    ``min`` of the ordering tuple per group, joined back with null-safe keys,
    rather than a window, so a hot group (a third of all rows under one
    key) is split by AQE's skew-join handling instead of sorted in one task.
    ``df`` must read the same rows each time it is evaluated (a stored table
    or a checkpoint).
    """
    group = ", ".join(quote(k) for k in keys)
    firsts = ", ".join(f"{quote(k)} AS __k{i}" for i, k in enumerate(keys))
    on = " AND ".join(f"b.{quote(k)} <=> f.__k{i}" for i, k in enumerate(keys))
    query = f"""
SELECT b.*, coalesce({order_tuple_sql(order, 'b.')} <=> f.__first, false) AS {quote(flag_col)}
FROM {{df}} AS b
LEFT JOIN (SELECT {firsts}, min({order_tuple_sql(order)}) AS __first FROM {{df}} GROUP BY {group}) AS f
ON {on}
"""
    return df.sparkSession.sql(query, df=df)


def nulls_last_key(col) -> Column:
    """A struct that orders ascending with nulls after every value."""
    c = as_column(col)
    return F.struct(c.isNull(), c)


def pick_survivor(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Keep one whole row per ``key``: the one whose ``order`` tuple is smallest.

    Written as a ``min_by`` aggregate rather than a window, so it combines
    map-side before the shuffle and a hot key (one tariff code with a tenth
    of all rows) reaches the reducer as one partial row per task.
    ``order`` must break every tie for the survivor to be repeatable. Rows
    with a null key part are dropped unless ``keep_null_keys``, in which case
    null is a key value like any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = df
    if not keep_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    best = F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order)).alias("__best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col("__best")[c].alias(c) for c in value_cols])
