"""Column expressions: every function here returns a Spark ``Column`` built from built-ins."""

from .bands import BANDS, backfill, case_count, classify
from .rates import INDICATORS, Indicator
from .text import MISSING_MARKERS, UNKNOWN, fill_unknown, normalize_slash, null_if_marker, title_case

__all__ = [
    "BANDS", "backfill", "case_count", "classify", "INDICATORS", "Indicator",
    "MISSING_MARKERS", "UNKNOWN", "fill_unknown", "normalize_slash", "null_if_marker", "title_case",
]
