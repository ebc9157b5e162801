"""Compute new columns from whole texts in Arrow batches, keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts handed to a computation at once; bounds the Python objects alive in a task.
SLICE_ROWS = 512

Compute = Callable[[list[bytes]], Mapping[str, Sequence]]


def struct_of(ddl: str) -> T.StructType:
    """A schema from DDL, parsed without a session."""
    kinds = {
        "string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
        "boolean": T.BooleanType(), "binary": T.BinaryType(),
    }
    fields = [part.split() for part in ddl.split(",")]
    return T.StructType([T.StructField(name, kinds[kind]) for name, kind in fields])


def add_text_columns(df: DataFrame, text_col: str, ddl: str | T.StructType, make: Callable[[], Compute], keep_text: bool = True) -> DataFrame:
    """Append columns computed from the UTF-8 bytes of each row's text.

    ``make`` is called once per task and returns the computation, which maps
    a list of texts to one sequence per new column. A null text counts as
    empty. A column of ``df`` that has the name of a new one is replaced; all
    others pass through unchanged. ``keep_text=False`` leaves the text behind,
    so that it isn't sent back from the Python worker.
    """
    new = ddl if isinstance(ddl, T.StructType) else struct_of(ddl)
    kept = [f for f in df.schema.fields if f.name not in new.names and f.name != text_col]
    fields = kept + [f for f in df.schema.fields if f.name == text_col and keep_text]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text_col}`"))
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = [f.name for f in fields] + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                out = compute([t or b"" for t in batch.column(len(kept)).cast(pa.binary()).to_pylist()])
                arrays = [pa.array(out[name], type=kind) for name, kind in zip(new.names, types)]
                yield pa.RecordBatch.from_arrays(batch.columns[: len(fields)] + arrays, names=names)

    return source.mapInArrow(run, T.StructType(fields + new.fields))


def fold(docs: DataFrame, text_col: str) -> DataFrame:
    """(row, text): all other columns in one, so that none can clash with a column computed from the text."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).cast("int").alias("none")]
    return docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").alias("text"))


def unfold(df: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """The columns of ``docs`` again, from the ``row`` and ``text`` that :func:`fold` made."""
    return df.select(*[(F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
