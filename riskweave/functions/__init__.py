"""Column expressions shared by the jobs."""

from riskweave.functions.columns import (
    hash_unit,
    logistic_probability,
    measure,
    present,
    utc_date,
    utc_hour,
)

__all__ = ["hash_unit", "logistic_probability", "measure", "present", "utc_date", "utc_hour"]
