"""DuckDB SQL stating what each star-schema build returns."""

from __future__ import annotations

from ..functions.sql_text import CLEAN_BALITA_CTE, CLEAN_LOKASI_CTE, CLEAN_PENGUKURAN_CTE, case_count

DIM_DATE_SQL = f"""WITH {CLEAN_PENGUKURAN_CTE}
SELECT DISTINCT tanggal_pengukuran AS date_id, CAST(year(tanggal_pengukuran) AS INTEGER) AS year,
  CAST(month(tanggal_pengukuran) AS INTEGER) AS month, CAST(day(tanggal_pengukuran) AS INTEGER) AS day
FROM clean_pengukuran WHERE tanggal_pengukuran IS NOT NULL"""

DIM_LOKASI_SQL = f"WITH {CLEAN_LOKASI_CTE}\nSELECT lokasi_id, prov, kab_kota, kec, pukesmas, desa_kel, posyandu FROM clean_lokasi"

DIM_PENGUKURAN_SQL = f"""WITH {CLEAN_PENGUKURAN_CTE}
SELECT pengukuran_id, usia_saat_ukur, berat, tinggi, zs_bb_u, zs_tb_u, zs_bb_tb FROM clean_pengukuran"""

DIM_BALITA_SQL = f"""WITH {CLEAN_BALITA_CTE}
SELECT balita_id, nik, nama, jk, tgl_lahir, bb_lahir, tb_lahir FROM clean_balita"""

_KNOWN = f"""{CLEAN_PENGUKURAN_CTE},
known AS (SELECT r.*, b.lokasi_id FROM clean_pengukuran r JOIN balita b ON r.balita_id = b.balita_id),
dim_status AS (
  SELECT CAST(row_number() OVER (ORDER BY first_id) AS BIGINT) AS status_gizi_id,
    bb_u AS bb_u_status, tb_u AS tb_u_status, bb_tb AS bb_tb_status
  FROM (SELECT bb_u, tb_u, bb_tb, min(pengukuran_id) AS first_id FROM known GROUP BY ALL) t),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY k.pengukuran_id) AS BIGINT) AS fact_id, k.pengukuran_id, k.balita_id,
    k.lokasi_id, k.tanggal_pengukuran AS date_id, s.status_gizi_id, {case_count('k.')} AS jumlahkasus
  FROM known k LEFT JOIN dim_status s ON k.bb_u IS NOT DISTINCT FROM s.bb_u_status
    AND k.tb_u IS NOT DISTINCT FROM s.tb_u_status AND k.bb_tb IS NOT DISTINCT FROM s.bb_tb_status)"""

DIM_STATUS_SQL = f"WITH {_KNOWN}\nSELECT * FROM dim_status"

FACT_GIZI_SQL = f"WITH {_KNOWN}\nSELECT * FROM fact"

STAR_VIEW_SQL = f"""WITH {_KNOWN}, {CLEAN_BALITA_CTE}, {CLEAN_LOKASI_CTE}
SELECT f.fact_id, f.pengukuran_id, f.balita_id, f.date_id,
  CAST(year(f.date_id) AS INTEGER) AS year, CAST(month(f.date_id) AS INTEGER) AS month,
  b.nik, b.jk, l.desa_kel, l.posyandu, r.zs_bb_u, r.zs_tb_u, r.zs_bb_tb,
  s.bb_u_status, s.tb_u_status, s.bb_tb_status, f.jumlahkasus
FROM fact f
LEFT JOIN clean_balita b ON f.balita_id = b.balita_id
LEFT JOIN clean_lokasi l ON f.lokasi_id = l.lokasi_id
LEFT JOIN clean_pengukuran r ON f.pengukuran_id = r.pengukuran_id
LEFT JOIN dim_status s ON f.status_gizi_id = s.status_gizi_id"""

FACT_POSITIONAL_KEYS_SQL = f"""WITH {_KNOWN},
pos_dim AS (SELECT row_number() OVER (ORDER BY pengukuran_id) AS pos, zs_tb_u FROM clean_pengukuran)
SELECT k.pengukuran_id, k.zs_tb_u AS zs_tb_u_source, p.zs_tb_u AS zs_tb_u_positional
FROM known k LEFT JOIN pos_dim p ON k.pengukuran_id = p.pos"""

REFRESH_WAREHOUSE_SQL = f"""WITH {_KNOWN}
SELECT 'dim_date' AS tbl, count(DISTINCT tanggal_pengukuran) AS n_rows FROM clean_pengukuran
UNION ALL SELECT 'dim_lokasi', count(*) FROM (SELECT DISTINCT * FROM lokasi)
UNION ALL SELECT 'dim_pengukuran', count(*) FROM clean_pengukuran
UNION ALL SELECT 'dim_status', count(*) FROM dim_status
UNION ALL SELECT 'dim_balita', count(*) FROM balita
UNION ALL SELECT 'fact_gizi', count(*) FROM fact"""
