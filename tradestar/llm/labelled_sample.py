"""A bounded sample of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: dict[int, int], id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[bytes, int]]:
    """At most ``per_class`` texts of each label, spread evenly over the ids; the same on every run.

    Rows whose id or label is null are passed over; a null text is empty.
    """
    chosen = None
    for label, most in per_class.items():
        rows = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("chosen_id"), F.lit(label).alias("label"))
        rows = rows.where("chosen_id is not null").distinct().orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(most)
        chosen = rows if chosen is None else chosen.union(rows)
    # A few thousand ids by definition, so they can go to every task.
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen_id"))
    rows = found.select("chosen_id", F.col(text_col).cast("binary").alias("text"), "label").collect()
    return [(bytes(r["text"] or b""), r["label"]) for r in sorted(rows, key=lambda r: (r["chosen_id"], r["text"] or b""))]
