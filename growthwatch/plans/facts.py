"""Facts as the reports see them.

Reports read the fact joined to its dimensions on source ids. Because the ids are
unique and the status and reading dimensions are projections of the same cleaned
reading, the report rows can be built straight from the cleaned readings joined
to the child (for ``lokasi_id`` and sex) and, only when a report needs places, to
the cleaned locations. That avoids materialising the star for an ad-hoc report;
``facts_from_warehouse`` reads a published star instead and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import case_count
from ..functions.text import null_if_marker, title_case
from ..operators.cleaning import clean_locations, clean_readings
from ..operators.star import STATUS_COLS, TRIPLE
from ..schemas import PLACE_COLS
from ..sources.tables import Sources

FACT_COLS = ["pengukuran_id", "balita_id", "lokasi_id", "date_id", "usia_saat_ukur", "berat", "tinggi",
             "zs_bb_u", "zs_tb_u", "zs_bb_tb", *STATUS_COLS, "jumlahkasus"]


def facts_from_sources(src: Sources, places: bool = False, sex: bool = False) -> DataFrame:
    """Fact rows with scores and labels; add place columns and/or the child's sex on request."""
    r = clean_readings(src.pengukuran)
    kids = src.balita.select("balita_id", "lokasi_id", *(["jk"] if sex else []))
    if sex:
        kids = kids.withColumn("jk", title_case(null_if_marker("jk")))
    f = r.join(kids, "balita_id", "inner").select(
        "pengukuran_id", "balita_id", "lokasi_id", F.col("tanggal_pengukuran").alias("date_id"),
        "usia_saat_ukur", "berat", "tinggi", "zs_bb_u", "zs_tb_u", "zs_bb_tb",
        *[F.col(a).alias(b) for a, b in zip(TRIPLE, STATUS_COLS)],
        case_count().alias("jumlahkasus"), *(["jk"] if sex else []),
    )
    if places:
        f = f.join(clean_locations(src.lokasi).select("lokasi_id", *PLACE_COLS), "lokasi_id", "left")
    return f


def facts_from_warehouse(star: dict[str, DataFrame], places: bool = False, sex: bool = False) -> DataFrame:
    """The same rows as ``facts_from_sources``, read from published star tables."""
    f = (star["fact_gizi"]
         .join(star["dim_pengukuran"], "pengukuran_id", "left")
         .join(star["dim_status"], "status_gizi_id", "left"))
    if sex:
        f = f.join(star["dim_balita"].select("balita_id", "jk"), "balita_id", "left")
    cols = FACT_COLS + (["jk"] if sex else [])
    f = f.select(*cols)
    if places:
        f = f.join(star["dim_lokasi"].select("lokasi_id", *PLACE_COLS), "lokasi_id", "left")
    return f
