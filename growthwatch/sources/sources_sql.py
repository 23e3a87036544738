"""DuckDB SQL stating what the source and sink jobs return."""

from __future__ import annotations

BOUNDARY_SCAN_SQL = """SELECT gid_4, name_0, name_3, name_4, type_4, geometry, CAST(octet_length(geometry) AS INTEGER) AS n_bytes
FROM batas_desa"""

SNAPSHOT_TABLES_SQL = """SELECT 'lokasi' AS tbl, count(*) AS n_rows FROM lokasi
UNION ALL SELECT 'pengukuran', count(*) FROM pengukuran
UNION ALL SELECT 'balita', count(*) FROM balita"""

CSV_ROUNDTRIP_SQL = """SELECT pengukuran_id, balita_id, NULLIF(usia_saat_ukur, '') AS usia_saat_ukur, tanggal_pengukuran,
  berat, tinggi, NULLIF(bb_u, '') AS bb_u, zs_bb_u, NULLIF(tb_u, '') AS tb_u, zs_tb_u, NULLIF(bb_tb, '') AS bb_tb, zs_bb_tb
FROM pengukuran"""
