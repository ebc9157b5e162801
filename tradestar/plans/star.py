"""The star schema as a value: Silver staging, the fact and its dimensions.

A :class:`Star` is either derived lazily from a feed (every table is a plan
over the feed scan) or read from stored warehouse tables; reports and
audits take it either way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestar.functions.dates import in_year
from tradestar.operators.joins import attach_dimension
from tradestar.plans.dimensions import SPECS, build_all_dimensions, dimension_members
from tradestar.plans.fact import build_fact
from tradestar.session import ensure_checkpoint_dir

DEFAULT_BATCH_ID = "carga_manual"

# Partition column of the stored fact (yyyyMM of the registration date).
PERIOD_COL = "periodo"


@dataclass
class Star:
    """Fact table, dimensions by name and (optionally) the Silver rows they came from."""

    fact: DataFrame
    dims: dict[str, DataFrame]
    silver: DataFrame | None = None

    def attach(self, df: DataFrame, dim_name: str, columns: dict[str, str], how: str = "left") -> DataFrame:
        """Join dimension attributes onto fact rows by the dimension's key."""
        spec = SPECS[dim_name]
        return attach_dimension(df, spec.fact_key, self.dims[dim_name], spec.id_col, columns, how=how)

    def items(self, year: int | None = None) -> DataFrame:
        """Flagged fact rows (one per item), optionally registered in ``year``."""
        flagged = self.fact.where(F.col("es_primer_subitem"))
        if year is None:
            return flagged
        if PERIOD_COL in self.fact.columns:
            # Stored facts are partitioned by yyyyMM: prune folders at the scan.
            flagged = flagged.where(F.col(PERIOD_COL).between(year * 100 + 1, year * 100 + 12))
        return flagged.where(in_year("oficializacion", year))


def star_from_silver(silver: DataFrame, batch_id: str = DEFAULT_BATCH_ID, cut_lineage: bool = True) -> Star:
    """Derive dimensions and fact from Silver staging without storing tables.

    With ``cut_lineage`` (the default) Silver, the dimension value lists,
    the product and calendar dimensions and the fact are checkpointed to the
    session's checkpoint folder as they are built: every dimension and the
    fact reuse Silver, so without it each plan would repeat the whole
    cleaning many times over and grow too large to plan quickly.
    """
    members = None
    if cut_lineage:
        ensure_checkpoint_dir(silver.sparkSession)
        silver = silver.checkpoint()
        members = dimension_members(silver).checkpoint()
    dims = build_all_dimensions(silver, members=members)
    if cut_lineage:
        dims = {name: df.checkpoint() for name, df in dims.items()}
    fact = build_fact(silver, dims, batch_id)
    if cut_lineage:
        fact = fact.checkpoint()
    return Star(fact=fact, dims=dims, silver=silver)
