"""DuckDB SQL stating the final result of each streaming job, computed over the whole table at once."""

from __future__ import annotations

from ..functions.sql_text import month_of, nan_null, rates_select

STREAM_STAGING_TO_READINGS_SQL = """SELECT DISTINCT nik, tanggal_pengukuran, usia_saat_ukur, berat, tinggi,
  bb_u, zs_bb_u, tb_u, zs_tb_u, bb_tb, zs_bb_tb
FROM dataset d
WHERE tanggal_pengukuran IS NULL OR NOT EXISTS (
  SELECT 1 FROM pengukuran p JOIN balita b ON p.balita_id = b.balita_id
  WHERE b.nik = d.nik AND p.tanggal_pengukuran = d.tanggal_pengukuran)"""

STREAM_MONTHLY_RATES_SQL = f"""SELECT {month_of('tanggal_pengukuran')} AS month, count(*) AS n_readings, {rates_select()}
FROM (SELECT tanggal_pengukuran, {nan_null('berat')} AS berat, {nan_null('tinggi')} AS tinggi,
        {nan_null('zs_bb_u')} AS zs_bb_u, {nan_null('zs_tb_u')} AS zs_tb_u, {nan_null('zs_bb_tb')} AS zs_bb_tb
      FROM dataset) d
WHERE berat IS NOT NULL AND tinggi IS NOT NULL AND berat <> 0 AND tinggi <> 0 AND tanggal_pengukuran IS NOT NULL
GROUP BY 1"""

_PLACE_NULL = " OR ".join(f"{c} IS NULL" for c in ["prov", "kab_kota", "kec", "pukesmas", "desa_kel", "posyandu"])
STREAM_QUARANTINE_SQL = f"""SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN NOT COALESCE(regexp_full_match(nik, '[0-9]{{16}}'), false) THEN 'nik_format'
    WHEN tanggal_pengukuran IS NULL THEN 'no_date'
    WHEN {nan_null('berat')} IS NULL OR {nan_null('tinggi')} IS NULL OR berat = 0 OR tinggi = 0 THEN 'bad_measure'
    WHEN {_PLACE_NULL} THEN 'null_place'
    ELSE 'ok' END AS reason
  FROM dataset) t GROUP BY reason"""
