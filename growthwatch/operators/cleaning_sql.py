"""DuckDB SQL stating what each cleaning job returns."""

from __future__ import annotations

from ..functions.sql_text import (
    CLEAN_BALITA_CTE, CLEAN_LOKASI_CTE, CLEAN_PENGUKURAN_CTE, MARKERS_SQL, band, case_count, marker_null,
    nan_null, title,
)

READING_COLS = ("pengukuran_id, balita_id, usia_saat_ukur, tanggal_pengukuran, berat, tinggi, "
                "bb_u, zs_bb_u, tb_u, zs_tb_u, bb_tb, zs_bb_tb")

CLEAN_READINGS_SQL = f"WITH {CLEAN_PENGUKURAN_CTE}\nSELECT {READING_COLS} FROM clean_pengukuran"

CLEAN_CHILDREN_SQL = f"WITH {CLEAN_BALITA_CTE}\nSELECT * FROM clean_balita"

CLEAN_LOCATIONS_SQL = f"WITH {CLEAN_LOKASI_CTE}\nSELECT * FROM clean_lokasi"

DROP_INVALID_READINGS_SQL = f"""SELECT * FROM pengukuran
WHERE {nan_null('berat')} IS NOT NULL AND {nan_null('tinggi')} IS NOT NULL AND berat <> 0 AND tinggi <> 0
  AND tanggal_pengukuran IS NOT NULL"""

SENTINEL_TO_NULL_SQL = f"""SELECT balita_id, {marker_null('nik')} AS nik, {marker_null('nama')} AS nama,
  {marker_null('jk')} AS jk, tgl_lahir, bb_lahir, tb_lahir, {marker_null('nama_ortu')} AS nama_ortu, lokasi_id
FROM balita"""

FILL_UNKNOWN_SQL = f"""SELECT 'balita' AS src, balita_id AS id,
  CASE WHEN nama_ortu IS NULL OR nama_ortu IN {MARKERS_SQL} THEN 'Tidak Diketahui' ELSE nama_ortu END AS value
FROM balita
UNION ALL
SELECT 'lokasi' AS src, lokasi_id AS id,
  CASE WHEN posyandu IS NULL OR posyandu IN {MARKERS_SQL} THEN 'Tidak Diketahui' ELSE posyandu END AS value
FROM lokasi"""

BIRTH_MEDIANS_SQL = f"""SELECT CAST(median({nan_null('bb_lahir')}) AS DOUBLE) AS bb_lahir_median,
  CAST(median({nan_null('tb_lahir')}) AS DOUBLE) AS tb_lahir_median,
  count({nan_null('bb_lahir')}) AS n_bb, count({nan_null('tb_lahir')}) AS n_tb
FROM balita"""

TITLE_CASE_NAMES_SQL = f"SELECT balita_id, {title('nama')} AS nama, {title('nama_ortu')} AS nama_ortu FROM balita"

NORMALIZE_PARENT_SLASH_SQL = """SELECT balita_id,
  replace(replace(replace(nama_ortu, ' /', '/'), '/ ', '/'), '/', ' / ') AS nama_ortu
FROM balita"""

CLASSIFY_BANDS_SQL = f"""SELECT pengukuran_id, {band('z1', 'bb_u')} AS bb_u_band, {band('z2', 'tb_u')} AS tb_u_band,
  {band('z3', 'bb_tb')} AS bb_tb_band
FROM (SELECT pengukuran_id, {nan_null('zs_bb_u')} AS z1, {nan_null('zs_tb_u')} AS z2, {nan_null('zs_bb_tb')} AS z3
      FROM pengukuran) x"""

BACKFILL_LABELS_SQL = f"""SELECT pengukuran_id,
  COALESCE(l1, {band('z1', 'bb_u')}) AS bb_u, COALESCE(l2, {band('z2', 'tb_u')}) AS tb_u,
  COALESCE(l3, {band('z3', 'bb_tb')}) AS bb_tb,
  CAST((l1 IS NULL AND {band('z1', 'bb_u')} IS NOT NULL)::INT + (l2 IS NULL AND {band('z2', 'tb_u')} IS NOT NULL)::INT
       + (l3 IS NULL AND {band('z3', 'bb_tb')} IS NOT NULL)::INT AS INTEGER) AS filled
FROM (SELECT pengukuran_id, {marker_null('bb_u')} AS l1, {marker_null('tb_u')} AS l2, {marker_null('bb_tb')} AS l3,
        {nan_null('zs_bb_u')} AS z1, {nan_null('zs_tb_u')} AS z2, {nan_null('zs_bb_tb')} AS z3 FROM pengukuran) x"""

CASE_COUNT_SQL = f"""SELECT pengukuran_id, {case_count()} AS jumlahkasus
FROM (SELECT pengukuran_id, {nan_null('zs_bb_u')} AS zs_bb_u, {nan_null('zs_tb_u')} AS zs_tb_u,
        {nan_null('zs_bb_tb')} AS zs_bb_tb FROM pengukuran) x"""
