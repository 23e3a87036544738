"""DuckDB SQL stating how many rows one staging batch adds to each normalised table.

Which new row gets which id is open, but the counts are exact.
"""

from __future__ import annotations

_PLACES = ["prov", "kab_kota", "kec", "pukesmas", "desa_kel", "posyandu"]
_READ = ["usia_saat_ukur", "tanggal_pengukuran", "berat", "tinggi", "bb_u", "zs_bb_u", "tb_u", "zs_tb_u",
         "bb_tb", "zs_bb_tb"]


def _eq(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in cols)


def _long(cols_limits: dict[str, int]) -> str:
    return " OR ".join(f"COALESCE(length({c}) > {n}, false)" for c, n in cols_limits.items())


NORMALISE_BATCH_SQL = f"""WITH tuples AS (SELECT DISTINCT {', '.join(_PLACES)} FROM dataset),
new_loc AS (SELECT * FROM tuples t WHERE NOT EXISTS (SELECT 1 FROM lokasi l WHERE {_eq('t', 'l', _PLACES[:5])})),
places AS (SELECT lokasi_id, {', '.join(_PLACES)} FROM lokasi
  UNION ALL SELECT (SELECT COALESCE(max(lokasi_id), 0) FROM lokasi) + row_number() OVER (), * FROM new_loc),
unseen AS (SELECT * FROM dataset d WHERE NOT EXISTS (SELECT 1 FROM balita b WHERE b.nik = d.nik)),
cand_kids AS (SELECT DISTINCT u.nik, u.nama, u.jk, u.tgl_lahir, u.bb_lahir, u.tb_lahir, u.nama_ortu, p.lokasi_id
  FROM unseen u JOIN places p ON {_eq('u', 'p', _PLACES)}),
ok_kids AS (SELECT * FROM cand_kids WHERE NOT ({_long({'nik': 16, 'nama': 50, 'nama_ortu': 50})})),
kids AS (SELECT balita_id, nik FROM balita
  UNION ALL SELECT (SELECT COALESCE(max(balita_id), 0) FROM balita) + row_number() OVER (), nik FROM ok_kids),
cand_read AS (SELECT DISTINCT k.balita_id, {', '.join('d.' + c for c in _READ)}
  FROM dataset d JOIN kids k ON d.nik = k.nik
  WHERE NOT EXISTS (SELECT 1 FROM pengukuran p WHERE p.balita_id = k.balita_id
                    AND p.tanggal_pengukuran = d.tanggal_pengukuran)),
ok_read AS (SELECT * FROM cand_read WHERE NOT ({_long({'usia_saat_ukur': 45, 'bb_u': 45, 'tb_u': 45, 'bb_tb': 45})}))
SELECT 'lokasi' AS tbl, (SELECT count(*) FROM lokasi) AS rows_before, (SELECT count(*) FROM new_loc) AS rows_added,
  CAST(0 AS BIGINT) AS rejected
UNION ALL SELECT 'balita', (SELECT count(*) FROM balita), (SELECT count(*) FROM ok_kids),
  (SELECT count(*) FROM cand_kids) - (SELECT count(*) FROM ok_kids)
UNION ALL SELECT 'pengukuran', (SELECT count(*) FROM pengukuran), (SELECT count(*) FROM ok_read),
  (SELECT count(*) FROM cand_read) - (SELECT count(*) FROM ok_read)"""
