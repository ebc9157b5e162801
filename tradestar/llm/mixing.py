"""Mix sources to target weights: whole epochs first, then a weighted sample without replacement.

Within a source each document draws an exponential key scaled by its quality
weight, and documents are taken in key order (Efraimidis-Spirakis sampling).
One that is larger than what is left of the source's budget is passed over,
until none of the rest fits. The order is never laid out in one place: keys
are summed in narrow steps, and only steps in which the budget runs out are
sorted.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestar.llm.text_columns import add_text_columns, fold, unfold
from tradestar.session import ensure_checkpoint_dir

#: Steps per unit of the sampling key; a step holds about this fraction of a source's documents.
STEPS = 4096

#: Documents of a source that are sorted at once where its budget runs out, up to the end of a step.
SORTED_AT_ONCE = 10_000

RUN = "after double, until double, most double"

ALPHANUMERIC = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
PLAIN = ALPHANUMERIC + b" \t\n\v\f\r" + bytes(range(128, 256))


def text_weight(text: bytes) -> float:
    """A quality weight from 0.05 to 1: the less of a text is punctuation and symbols, the higher."""
    return max(0.05, 1 - 2 * len(text.translate(None, PLAIN)) / max(1, len(text)))


def target_sizes(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> dict[str | None, Fraction]:
    """Words to take from each source, together as many as there are.

    Sources in code-point order, null last, weigh ``weights`` in turn. A
    target stops at ``most_epochs`` times its source's size, and what is above
    is shared among the others by weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, Fraction] = {}
    while rest := [s for s in names if s not in targets]:
        unit = Fraction(sum(sizes.values()) - sum(targets.values()), sum(weight[s] for s in rest))
        full = [s for s in rest if weight[s] * unit >= most_epochs * sizes[s]]
        targets |= {s: Fraction(most_epochs * sizes[s]) for s in full} or {s: weight[s] * unit for s in rest}
    return targets


def _drawn(docs: DataFrame, id_col: str, source_col: str, text_col: str, seed: int, keep_rows: bool) -> DataFrame:
    """(doc_id, source, origin, size, key, step) of each document, with its row and text if wanted."""

    def make():
        return lambda texts: {"size": [len(t.split()) for t in texts], "weight": [text_weight(t) for t in texts]}

    whole = docs if keep_rows else docs.select(*dict.fromkeys((id_col, source_col, text_col)))
    sized = add_text_columns(fold(whole, text_col), "text", "size long, weight double", make, keep_rows)
    sized = sized.withColumns({"doc_id": F.col("row").getField(id_col), "source": F.col("row").getField(source_col).cast("string")})
    # A null source is a source, so joins go by a text that is never null.
    sized = sized.withColumn("origin", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null")))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = sized.withColumn("key", -F.log(chance) / F.col("weight"))
    keyed = keyed.withColumn("step", F.floor(F.col("key") * STEPS)).drop("weight")
    return keyed if keep_rows else keyed.drop("row")


def take_fitting(table: pa.Table) -> pa.Table:
    """Go through a source's documents in key order and take each that fits what is left of the budget.

    What is taken is told in runs: all documents with ``after <= key < until``
    and at most ``most`` words. ``left`` is the budget left behind a run.
    """
    table = table.sort_by("key")
    origin, after, most, before = (table[c][0].as_py() for c in ("origin", "after", "gap", "before"))
    left, runs = most - before, []
    sizes: dict[float, list[int]] = {}
    for key, size in zip(table["key"].to_pylist(), table["size"].to_pylist()):
        sizes.setdefault(key, []).append(size)  # repeated rows go together
    for key, rows in sizes.items():
        if sum(rows) <= left:
            left -= sum(rows)
        elif min(rows) <= most:  # the run's own limit leaves out larger ones
            runs.append((origin, after, key, most, left))
            after, most = math.nextafter(key, math.inf), left
    runs.append((origin, after, math.nextafter(key, math.inf), most, left))
    return pa.table(list(map(pa.array, zip(*runs))), names=["origin", "after", "until", "most", "left"])


def sample_runs(small: DataFrame, budgets: dict[str, float]) -> dict[str, list[tuple[float, float, float]]]:
    """The runs of documents that each origin's budget takes, until no document behind them fits."""
    spark = small.sparkSession
    runs: dict[str, list[tuple[float, float, float]]] = {origin: [] for origin in budgets}
    unspent = [(origin, 0.0, float(budget)) for origin, budget in budgets.items() if budget > 0]
    while unspent:
        state = spark.createDataFrame(unspent, "origin string, after double, gap double")
        fitting = small.join(F.broadcast(state), "origin").where("key >= after and size > 0 and size <= gap")
        steps = fitting.groupBy("origin", "gap", "step").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        so_far = Window.partitionBy("origin").orderBy("step")
        steps = steps.withColumns({"before": F.sum("size").over(so_far) - F.col("size"), "seen": F.sum("n").over(so_far) - F.col("n")})
        over = steps.where("before + size > gap").withColumn("first_seen", F.min("seen").over(Window.partitionBy("origin")))
        ends = over.where(F.col("seen") - F.col("first_seen") < SORTED_AT_ONCE).groupBy("origin").agg(
            F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.min("before").alias("before")
        )
        inside = fitting.join(F.broadcast(ends), "origin").where("step between first_step and last_step")
        inside = inside.select("origin", "after", "gap", "before", "key", "size")
        found = inside.groupBy("origin").applyInArrow(take_fitting, f"origin string, {RUN}, left double").collect()
        last = {}
        for r in sorted(found, key=lambda r: r["until"]):
            runs[r["origin"]].append((r["after"], r["until"], r["most"]))
            last[r["origin"]] = (r["origin"], r["until"], r["left"])
        # Where the budget doesn't run out, all that fit are taken.
        for origin, after, gap in unspent:
            if origin not in last:
                runs[origin].append((after, math.inf, gap))
        unspent = [x for x in last.values() if x[2] > 0]
    return runs


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    keep_rows: bool = False,
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words; null text: 0), source_size, target
    (of the source), times and taken (words); with ``keep_rows`` also the
    document itself, for :func:`repeat_documents`.
    All documents are taken ``target // source_size`` times; the rest of the
    target is filled in key order, passing over documents that don't fit,
    until none does. The same input and seed give the same mix. A null source
    is a source; repeated rows draw the same key and go together; an empty
    table stays empty. Totals and a few runs of keys per source pass through
    Spark's driver.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    small = _drawn(docs, id_col, source_col, text_col, seed, keep_rows=False).checkpoint()
    totals = small.groupBy("origin", "source").agg(F.sum("size").alias("size")).collect()
    sizes, origins = {r["source"]: r["size"] for r in totals}, {r["source"]: r["origin"] for r in totals}
    targets = target_sizes(sizes, weights, most_epochs)
    rests = {origins[s]: float(t % sizes[s]) if sizes[s] else 0.0 for s, t in targets.items()}
    runs = sample_runs(small, rests)
    plan = [(origins[s], sizes[s], float(t), int(t // sizes[s]) if sizes[s] else 1, runs[origins[s]]) for s, t in targets.items()]
    # One row per source is sent to all tasks, as their totals came through the driver.
    budgets = spark.createDataFrame(plan, f"origin string, source_size long, target double, epochs int, runs array<struct<{RUN.replace(' double', ': double')}>>")

    drawn = _drawn(docs, id_col, source_col, text_col, seed, keep_rows=True) if keep_rows else small
    more = F.exists("runs", lambda r: (F.col("key") >= r["after"]) & (F.col("key") < r["until"]) & (F.col("size") <= r["most"]))
    times = F.col("epochs") + more.cast("int")
    mixed = drawn.join(F.broadcast(budgets), "origin").withColumn("times", times)
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"),
        *(["row", "text"] if keep_rows else []),
    )


def repeat_documents(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    mixed = mix_sources(docs, text_col=text_col, keep_rows=True, **settings).where("times > 0")
    return unfold(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))), docs, text_col)
