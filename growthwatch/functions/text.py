"""Text cleaning expressions: missing markers, title case, parent-name slashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in exported spreadsheets: the dash used by the
# health posts plus the usual spreadsheet / dataframe spellings of a missing value.
MISSING_MARKERS = ("-", "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

UNKNOWN = "Tidak Diketahui"  # "unknown", the fill value for parents and health posts

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str, markers=MISSING_MARKERS) -> Column:
    """NULL when the cell equals a marker exactly; no trimming or case folding."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def is_missing(c: Column | str, markers=MISSING_MARKERS) -> Column:
    """True when the value is NULL or exactly a missing marker."""
    c = _col(c)
    return c.isNull() | c.isin(*markers)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter that is first or follows a non-letter; lower-case all other letters.

    Unlike ``initcap`` on the whole text, any non-letter (digit, dot, apostrophe, slash, hyphen) starts a
    new word, so 'm.rizki' gives 'M.Rizki'. Nothing is trimmed. Runs in the JVM.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), F.lit(0))
    return F.array_join(F.transform(runs, F.initcap), "")


def normalize_slash(c: Column | str) -> Column:
    """Drop one space before and after each '/', then write it as ' / '."""
    c = _col(c)
    return F.replace(F.replace(F.replace(c, F.lit(" /"), F.lit("/")), F.lit("/ "), F.lit("/")), F.lit("/"), F.lit(" / "))


def fill_unknown(c: Column | str, markers=MISSING_MARKERS) -> Column:
    """'Tidak Diketahui' when the value is NULL or a missing marker, else the value unchanged."""
    c = _col(c)
    return F.when(is_missing(c, markers), F.lit(UNKNOWN)).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing number: Spark orders NaN above every value, so it must not reach a comparison."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
