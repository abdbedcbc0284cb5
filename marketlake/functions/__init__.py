"""Column-level helpers shared by the operators."""

from marketlake.functions.columns import (
    as_of_date,
    as_of_literal,
    conform,
    day_of,
    half_up,
    hours_before,
    days_before,
    lookback,
)
from marketlake.functions.series import (
    first_per_key,
    last_per_key,
    row_frame_aggregates,
)

__all__ = [
    "as_of_date",
    "as_of_literal",
    "conform",
    "day_of",
    "days_before",
    "first_per_key",
    "half_up",
    "hours_before",
    "last_per_key",
    "lookback",
    "row_frame_aggregates",
]
