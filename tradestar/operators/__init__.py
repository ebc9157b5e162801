"""Generic DataFrame operators: keys, flags, survivors, lookups, top-k and shares."""

from tradestar.operators.aggregates import (
    collapse_long_tail,
    share_of_total,
    top_k,
    unpivot_measures,
)
from tradestar.operators.joins import attach_dimension
from tradestar.operators.keys import assign_surrogate_key, flag_first_row, nulls_last_key, pick_survivor

__all__ = [
    "assign_surrogate_key",
    "attach_dimension",
    "collapse_long_tail",
    "flag_first_row",
    "nulls_last_key",
    "pick_survivor",
    "share_of_total",
    "top_k",
    "unpivot_measures",
]
