"""Table schemas of the growth-monitoring data model.

Column names are the data contract of the source system (Indonesian), so they
are kept as they are: ``balita`` is a child under five, ``pengukuran`` a
measurement, ``lokasi`` a place, ``nik`` an identity number, ``jk`` the sex,
``berat``/``tinggi`` weight/height and ``zs_*`` z-scores.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, L, I = T.StringType(), T.DoubleType(), T.DateType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLACE_COLS = ["prov", "kab_kota", "kec", "pukesmas", "desa_kel", "posyandu"]
# The location step compares only these five; a new post in a stored village is not a new place.
PLACE_MATCH_COLS = ["prov", "kab_kota", "kec", "pukesmas", "desa_kel"]
CHILD_COLS = ["nik", "nama", "jk", "tgl_lahir", "bb_lahir", "tb_lahir", "nama_ortu"]
READING_COLS = [
    "usia_saat_ukur", "tanggal_pengukuran", "berat", "tinggi",
    "bb_u", "zs_bb_u", "tb_u", "zs_tb_u", "bb_tb", "zs_bb_tb",
]
SCORE_COLS = ["zs_bb_u", "zs_tb_u", "zs_bb_tb"]
LABEL_COLS = ["bb_u", "tb_u", "bb_tb"]

STAGING = _struct(
    ("nik", S), ("nama", S), ("jk", S), ("tgl_lahir", DT), ("bb_lahir", D), ("tb_lahir", D),
    ("nama_ortu", S), ("prov", S), ("kab_kota", S), ("kec", S), ("pukesmas", S),
    ("desa_kel", S), ("posyandu", S), ("alamat", S), ("usia_saat_ukur", S),
    ("tanggal_pengukuran", DT), ("berat", D), ("tinggi", D), ("bb_u", S), ("zs_bb_u", D),
    ("tb_u", S), ("zs_tb_u", D), ("bb_tb", S), ("zs_bb_tb", D),
)

LOKASI = _struct(
    ("lokasi_id", L), ("prov", S), ("kab_kota", S), ("kec", S), ("pukesmas", S),
    ("desa_kel", S), ("posyandu", S),
)

BALITA = _struct(
    ("balita_id", L), ("nik", S), ("nama", S), ("jk", S), ("tgl_lahir", DT),
    ("bb_lahir", D), ("tb_lahir", D), ("nama_ortu", S), ("lokasi_id", L),
)

PENGUKURAN = _struct(
    ("pengukuran_id", L), ("balita_id", L), ("usia_saat_ukur", S), ("tanggal_pengukuran", DT),
    ("berat", D), ("tinggi", D), ("bb_u", S), ("zs_bb_u", D), ("tb_u", S), ("zs_tb_u", D),
    ("bb_tb", S), ("zs_bb_tb", D),
)

BOUNDARY = _struct(
    ("gid_0", S), ("name_0", S), ("gid_1", S), ("name_1", S), ("gid_2", S), ("name_2", S),
    ("gid_3", S), ("name_3", S), ("gid_4", S), ("name_4", S), ("varname_4", S),
    ("type_4", S), ("engtype_4", S), ("cc_4", S), ("geometry", T.BinaryType()),
)

FACT_GIZI = _struct(
    ("fact_id", L), ("pengukuran_id", L), ("balita_id", L), ("lokasi_id", L),
    ("date_id", DT), ("status_gizi_id", L), ("jumlahkasus", I),
)
DIM_BALITA = _struct(
    ("balita_id", L), ("nik", S), ("nama", S), ("jk", S), ("tgl_lahir", DT),
    ("bb_lahir", D), ("tb_lahir", D),
)
DIM_LOKASI = LOKASI
DIM_PENGUKURAN = _struct(
    ("pengukuran_id", L), ("usia_saat_ukur", S), ("berat", D), ("tinggi", D),
    ("zs_bb_u", D), ("zs_tb_u", D), ("zs_bb_tb", D),
)
DIM_STATUS = _struct(
    ("status_gizi_id", L), ("bb_u_status", S), ("tb_u_status", S), ("bb_tb_status", S),
)
DIM_DATE = _struct(("date_id", DT), ("year", I), ("month", I), ("day", I))

SOURCE_SCHEMAS = {
    "dataset": STAGING,
    "dataset_late": STAGING,
    "lokasi": LOKASI,
    "balita": BALITA,
    "pengukuran": PENGUKURAN,
    "batas_desa": BOUNDARY,
}

STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_lokasi": DIM_LOKASI,
    "dim_pengukuran": DIM_PENGUKURAN,
    "dim_status": DIM_STATUS,
    "dim_balita": DIM_BALITA,
    "fact_gizi": FACT_GIZI,
}

# Length limits of the normalised tables, in characters.
LENGTH_LIMITS = {
    "nik": 16, "nama": 50, "jk": 1, "nama_ortu": 50,
    "prov": 45, "kab_kota": 45, "kec": 55, "pukesmas": 45, "desa_kel": 45, "posyandu": 45,
    "usia_saat_ukur": 45, "bb_u": 45, "tb_u": 45, "bb_tb": 45,
}
