"""Native Spark column expressions shared by the cleaning and analytics jobs."""

from reelstat.functions.numeric import (
    epoch_to_ntz,
    mean_from_tenths,
    percent_half_up,
    round_mean_half_up,
    round_ratio_half_up,
    sample_stddev_from_tenths,
    tenths,
)
from reelstat.functions.text import (
    MISSING_VALUE_WORDS,
    null_if_missing,
    strip,
    trailing_year,
    without_trailing_year,
)

__all__ = [
    "MISSING_VALUE_WORDS",
    "epoch_to_ntz",
    "mean_from_tenths",
    "null_if_missing",
    "percent_half_up",
    "round_mean_half_up",
    "round_ratio_half_up",
    "sample_stddev_from_tenths",
    "strip",
    "tenths",
    "trailing_year",
    "without_trailing_year",
]
