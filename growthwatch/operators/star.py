"""The star schema: one nutrition fact table and five dimensions.

Dimensions keep the source ids (the fact refers to source ids, so renumbering
them would misalign joins; ``positional_dimension_ids`` reproduces that mistake
for inspection). ``dim_pengukuran`` is as large as the fact: it is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import case_count
from ..schemas import PLACE_COLS
from .keys import dense_ids

TRIPLE = ["bb_u", "tb_u", "bb_tb"]
STATUS_COLS = ["bb_u_status", "tb_u_status", "bb_tb_status"]


def build_dim_date(clean_readings: DataFrame) -> DataFrame:
    """Each observed reading date with its year, month and day (not a full calendar)."""
    d = (clean_readings.where(F.col("tanggal_pengukuran").isNotNull())
         .select(F.col("tanggal_pengukuran").alias("date_id")).distinct())
    # one row per calendar day with data: a few thousand rows however large the readings grow
    return d.select("date_id", F.year("date_id").alias("year"), F.month("date_id").alias("month"),
                    F.dayofmonth("date_id").alias("day")).orderBy("date_id")


def build_dim_lokasi(clean_locations: DataFrame) -> DataFrame:
    return clean_locations.select("lokasi_id", *PLACE_COLS)


def build_dim_pengukuran(clean_readings: DataFrame) -> DataFrame:
    return clean_readings.select("pengukuran_id", "usia_saat_ukur", "berat", "tinggi",
                                 "zs_bb_u", "zs_tb_u", "zs_bb_tb")


def build_dim_balita(clean_children: DataFrame) -> DataFrame:
    return clean_children.select("balita_id", "nik", "nama", "jk", "tgl_lahir", "bb_lahir", "tb_lahir")


def known_readings(clean_readings: DataFrame, children: DataFrame) -> DataFrame:
    """Cleaned readings of a known child, with the child's ``lokasi_id`` (inner join on balita_id).

    Cleaning keeps every child row and never changes ids, so the raw child table gives
    the same keys as the cleaned one without computing the birth-size medians.
    """
    kids = children.select("balita_id", "lokasi_id")
    return clean_readings.join(kids, "balita_id", "inner")


def build_dim_status(known: DataFrame) -> DataFrame:
    """Observed label triples numbered by their smallest pengukuran_id; NULL equals NULL."""
    firsts = known.groupBy(*TRIPLE).agg(F.min("pengukuran_id").alias("_first"))
    numbered = dense_ids(firsts, ["_first"], "status_gizi_id")
    return numbered.select("status_gizi_id", *[F.col(a).alias(b) for a, b in zip(TRIPLE, STATUS_COLS)])


def attach_status(known: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Look up status_gizi_id by the reading's label triple, NULL matching NULL."""
    d = dim_status.select("status_gizi_id", *STATUS_COLS)
    cond = [known[a].eqNullSafe(d[b]) for a, b in zip(TRIPLE, STATUS_COLS)]
    return known.join(d, cond, "left").drop(*STATUS_COLS)


def build_fact_gizi(known: DataFrame, dim_status: DataFrame, with_fact_id: bool = True) -> DataFrame:
    """One row per cleaned reading of a known child, keyed by source ids.

    ``fact_id`` numbers the rows 1..N in ascending pengukuran_id.
    """
    f = attach_status(known, dim_status).select(
        "pengukuran_id", "balita_id", "lokasi_id",
        F.col("tanggal_pengukuran").alias("date_id"), "status_gizi_id",
        case_count().alias("jumlahkasus"),
    )
    if not with_fact_id:
        return f
    f = dense_ids(f, ["pengukuran_id"], "fact_id")
    return f.select("fact_id", "pengukuran_id", "balita_id", "lokasi_id", "date_id", "status_gizi_id", "jumlahkasus")


def star_view(fact: DataFrame, dim_date: DataFrame, dim_balita: DataFrame, dim_lokasi: DataFrame,
              dim_pengukuran: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Each fact with its date parts, child, place, scores and labels (left joins on source ids)."""
    return (fact
            .join(dim_date.select("date_id", "year", "month"), "date_id", "left")
            .join(dim_balita.select("balita_id", "nik", "jk"), "balita_id", "left")
            .join(dim_lokasi.select("lokasi_id", "desa_kel", "posyandu"), "lokasi_id", "left")
            .join(dim_pengukuran.select("pengukuran_id", "zs_bb_u", "zs_tb_u", "zs_bb_tb"), "pengukuran_id", "left")
            .join(dim_status, "status_gizi_id", "left")
            .select("fact_id", "pengukuran_id", "balita_id", "date_id", "year", "month", "nik", "jk",
                    "desa_kel", "posyandu", "zs_bb_u", "zs_tb_u", "zs_bb_tb",
                    *STATUS_COLS, "jumlahkasus"))


def positional_dimension_ids(dim: DataFrame, id_col: str) -> DataFrame:
    """Renumber a dimension 1..N in ascending source id, as a positional export does."""
    return dense_ids(dim.withColumnRenamed(id_col, "_source_id"), ["_source_id"], id_col).drop("_source_id")
