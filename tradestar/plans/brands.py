"""Spellings of one brand, found by the letter pairs they share."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradestar.operators.components import connected_components
from tradestar.session import ensure_checkpoint_dir


def plain_form(name: str) -> str:
    """A name in upper case without accents, spaces and punctuation; compatibility characters become plain ones."""
    bare = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return "".join(c for c in bare.upper() if c.isalpha() or c.isdigit())


@F.pandas_udf(StringType())
def _plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of ids whose token sets share ``least`` or more: common tokens over different ones in either.

    ``sets`` has ``id`` and ``tokens``, an array without repeats. With its tokens
    in order of rarity, a set that is similar enough to another shares at least
    two of its first few with the first few of the other, or one if it is so small
    that one can be enough. So only sets that share two rare tokens are compared.
    There are far more pairs of tokens than tokens, which keeps the sets that meet
    few even where every single token is common.
    """
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    rarity = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = tokens.join(rarity, "token").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).getField("token").alias("tokens"))
    size = F.size("tokens")
    # The fewest tokens shared with a similar set; a little less than the exact bound, so that rounding can't raise it.
    shared = F.ceil(size * least - 1e-9).cast("int")
    first = F.slice("tokens", F.lit(1), size - shared + 2)
    after = lambda i: F.slice(first, i + 2, size)
    pairs = F.flatten(F.transform(first, lambda x, i: F.transform(after(i), lambda y: F.struct(x.alias("x"), y.alias("y")))))
    single = F.transform(F.slice("tokens", F.lit(1), size - shared + 1), lambda x: F.struct(x.alias("x"), x.alias("y")))
    marks = F.when(shared < 2, F.concat(pairs, single)).otherwise(pairs)
    ranked = ranked.select("id", "tokens", size.alias("size"), marks.alias("marks")).checkpoint()
    # Small in bytes, but much to compare: a fixed number of partitions is kept, so that all tasks take part.
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rare = ranked.select("id", "tokens", "size", F.explode("marks").alias("token")).repartition(parts, "token")
    a, b = rare.alias("a"), rare.alias("b")
    near = F.expr(f"a.token = b.token AND a.id < b.id AND a.size >= b.size * {least - 1e-9} AND b.size >= a.size * {least - 1e-9}")
    common = F.size(F.array_intersect("a.tokens", "b.tokens"))
    alike = common / (F.col("a.size") + F.col("b.size") - common) >= least
    return a.join(b, near).where(alike).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def brand_name_groups(silver: DataFrame, least: float = 0.75) -> DataFrame:
    """Every brand name with the group of spellings it belongs to, named after the one with most lines.

    Names are alike if their plain forms are equal, or if these share ``least``
    of their letter pairs; a chain of alike names is one group. A name without
    letters and digits is alone, and one with a single such character is like
    its equals only.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    names = silver.where("marca_item IS NOT NULL").groupBy(F.col("marca_item").alias("marca")).agg(F.count(F.lit(1)).alias("lines"))
    names = names.withColumn("form", _plain_forms("marca")).checkpoint()
    forms = names.where("form <> ''").select("form").distinct().select("form", F.monotonically_increasing_id().alias("id")).checkpoint()
    pairs = F.transform(F.sequence(F.lit(1), F.length("form") - 1), lambda i: F.substring("form", i, F.lit(2)))
    grams = forms.where("length(form) > 1").select("id", F.array_distinct(pairs).alias("tokens"))
    roots = connected_components(similar_sets(grams, least)).withColumnRenamed("node", "id")
    rooted = forms.join(roots, "id", "left").select("form", F.coalesce("root", "id").cast("string").alias("root"))
    # A name without a form is a group of its own.
    placed = names.join(rooted, "form", "left").withColumn("root", F.coalesce("root", F.concat(F.lit("="), "marca")))
    groups = placed.groupBy("root").agg(
        F.min_by("marca", F.struct(-F.col("lines"), F.col("marca"))).alias("grupo"), F.count(F.lit(1)).alias("group_names")
    )
    return placed.join(groups, "root").select("marca", "lines", "grupo", "group_names")
