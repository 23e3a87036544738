"""Cleaning of the three normalised tables before the star schema is built.

Every job is a row-wise projection or filter (no shuffle), except the birth-size
median, which is one global aggregate, and the location de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.bands import backfill
from ..functions.text import (
    MISSING_MARKERS,
    fill_unknown as fill_unknown_col,
    nan_to_null,
    normalize_slash,
    null_if_marker,
    title_case,
)
from ..schemas import LABEL_COLS, SCORE_COLS


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def sentinel_to_null(df: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Every string cell exactly equal to a missing marker becomes NULL."""
    return df.withColumns({c: null_if_marker(c, markers) for c in _string_cols(df)})


def title_case_strings(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.withColumns({c: title_case(c) for c in (cols if cols is not None else _string_cols(df))})


def usable_reading() -> F.Column:
    """Weight and height present, not NaN and not 0; a reading date present. Negatives stay."""
    berat, tinggi = nan_to_null("berat"), nan_to_null("tinggi")
    return (berat.isNotNull() & tinggi.isNotNull() & (berat != 0) & (tinggi != 0)
            & F.col("tanggal_pengukuran").isNotNull())


def drop_invalid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with usable weight, height and date; values are unchanged."""
    return readings.where(usable_reading())


def birth_medians(children: DataFrame) -> DataFrame:
    """Exact table-wide medians of birth weight and length (NaN and NULL ignored).

    One row: ``bb_lahir_median``, ``tb_lahir_median``, ``n_bb``, ``n_tb``. The medians
    are exact (mean of the two middle values for an even count); ``quantiles.exact_medians``
    picks the method by a checked count of distinct values.
    """
    from .quantiles import exact_medians

    m = exact_medians(children, ["bb_lahir", "tb_lahir"])
    (bb, n_bb), (tb, n_tb) = m["bb_lahir"], m["tb_lahir"]
    return children.sparkSession.createDataFrame(
        [(bb, tb, n_bb, n_tb)], "bb_lahir_median double, tb_lahir_median double, n_bb bigint, n_tb bigint")


def clean_children(children: DataFrame, markers=MISSING_MARKERS, medians: tuple | None = None,
                   flag_imputed: bool = False) -> DataFrame:
    """Markers to NULL, title case, median birth size, unknown parents, ' / ' spacing.

    ``medians`` may pass precomputed (bb_lahir, tb_lahir) medians; otherwise they
    are computed from ``children``. With ``flag_imputed`` it adds ``_imputed``: a birth
    size of the row was missing and is filled from a median.
    """
    if medians is None:
        from .quantiles import exact_medians

        m = exact_medians(children, ["bb_lahir", "tb_lahir"])
        medians = (m["bb_lahir"][0], m["tb_lahir"][0])
    bb_med, tb_med = medians
    out = title_case_strings(sentinel_to_null(children, markers))
    if flag_imputed:
        out = out.withColumn("_imputed", nan_to_null("bb_lahir").isNull() | nan_to_null("tb_lahir").isNull())
    return out.withColumns({
        "bb_lahir": F.coalesce(nan_to_null("bb_lahir"), F.lit(bb_med).cast("double")),
        "tb_lahir": F.coalesce(nan_to_null("tb_lahir"), F.lit(tb_med).cast("double")),
        "nama_ortu": normalize_slash(F.coalesce(F.col("nama_ortu"), F.lit("Tidak Diketahui"))),
    })


def clean_readings(readings: DataFrame, markers=MISSING_MARKERS, given_flags: bool = False) -> DataFrame:
    """Drop unusable readings, NaN scores to NULL, fill missing labels from the bands.

    A given label is kept as spelled even when it disagrees with the score. No title
    case and no de-duplication. Row-wise only, so it fuses into the scan's stage.
    With ``given_flags`` it adds ``given_<label>``: the label was present, not filled.
    """
    out = sentinel_to_null(readings, markers).where(usable_reading())
    out = out.withColumns({c: nan_to_null(c) for c in ["berat", "tinggi", *SCORE_COLS]})
    if given_flags:
        out = out.withColumns({f"given_{lab}": F.col(lab).isNotNull() for lab in LABEL_COLS})
    return out.withColumns({lab: backfill(lab, f"zs_{lab}", lab, markers) for lab in LABEL_COLS})


def clean_locations(places: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Markers to NULL, exact repeated rows removed, title case, unknown health post.

    De-duplication includes the id, so two ids for one place both stay.
    """
    out = sentinel_to_null(places, markers).dropDuplicates()
    out = title_case_strings(out)
    return out.withColumn("posyandu", F.coalesce(F.col("posyandu"), F.lit("Tidak Diketahui")))


def title_case_names(children: DataFrame) -> DataFrame:
    return children.select("balita_id", title_case("nama").alias("nama"), title_case("nama_ortu").alias("nama_ortu"))


def normalize_parent_slash(children: DataFrame) -> DataFrame:
    return children.select("balita_id", normalize_slash("nama_ortu").alias("nama_ortu"))


def fill_unknown(children: DataFrame, places: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Parent names and health posts with missing values replaced by 'Tidak Diketahui'."""
    a = children.select(F.lit("balita").alias("src"), F.col("balita_id").alias("id"),
                        fill_unknown_col("nama_ortu", markers).alias("value"))
    b = places.select(F.lit("lokasi").alias("src"), F.col("lokasi_id").alias("id"),
                      fill_unknown_col("posyandu", markers).alias("value"))
    return a.unionByName(b)


def classify_bands(readings: DataFrame) -> DataFrame:
    """The band label of each of a reading's three z-scores (NaN and out-of-range give NULL)."""
    from ..functions.bands import classify

    return readings.select("pengukuran_id", *[classify(f"zs_{lab}", lab).alias(f"{lab}_band") for lab in LABEL_COLS])


def backfill_labels(readings: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Labels with missing ones filled from the bands; ``filled`` counts labels actually filled."""
    from ..functions.bands import classify
    from ..functions.text import is_missing

    filled = sum(F.when(is_missing(lab, markers) & classify(f"zs_{lab}", lab).isNotNull(), 1).otherwise(0)
                 for lab in LABEL_COLS)
    return readings.select("pengukuran_id", *[backfill(lab, f"zs_{lab}", lab, markers).alias(lab) for lab in LABEL_COLS],
                           filled.cast("int").alias("filled"))


def case_counts(readings: DataFrame) -> DataFrame:
    """jumlahkasus of each reading from its own scores."""
    from ..functions.bands import case_count

    return readings.select("pengukuran_id", case_count().alias("jumlahkasus"))
