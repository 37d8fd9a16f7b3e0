"""Column expressions used across the jobs (all JVM-side, no Python UDFs)."""

from riskweave.functions.parsing import (
    integral_code, parse_decimal, parse_iso_utc, parse_iso_utc_strict, strip_ws,
)
from riskweave.functions.scalar import (
    clamp_log1p, nan_as_null, utc_day_of_month, utc_hour, utc_month, utc_year,
)

__all__ = [
    "integral_code", "parse_decimal", "parse_iso_utc", "parse_iso_utc_strict", "strip_ws",
    "clamp_log1p", "nan_as_null", "utc_day_of_month", "utc_hour", "utc_month", "utc_year",
]
