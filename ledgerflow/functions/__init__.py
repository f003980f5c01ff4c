"""Column-expression helpers shared by the operators (all JVM-side)."""

from ledgerflow.functions.numeric import div, mean_exact, round_even
from ledgerflow.functions.timefmt import (
    boundary_diff, epoch_seconds, python_list_text, ts_text, year_month,
)

__all__ = [
    "div", "mean_exact", "round_even", "boundary_diff", "epoch_seconds",
    "python_list_text", "ts_text", "year_month",
]
