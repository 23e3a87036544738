"""DuckDB SQL stating what each data-quality view and constraint check returns."""

from __future__ import annotations

from ..functions.sql_text import CLEAN_PENGUKURAN_CTE, band
from ..schemas import LENGTH_LIMITS
from .constraints import STAGING_LENGTH_COLS, TABLE_LENGTH_COLS
from .quality import EQUIVALENT_LABELS

NIK_CONFLICTS_SQL = """SELECT nik, count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT nik, nama, jk, tgl_lahir, bb_lahir, tb_lahir, nama_ortu, count(*) AS n FROM dataset GROUP BY ALL) t
GROUP BY nik HAVING count(*) >= 2"""

SAME_DAY_READINGS_SQL = """SELECT nik, tanggal_pengukuran, count(*) AS n_readings, CAST(sum(n) AS BIGINT) AS n_rows FROM (
  SELECT nik, tanggal_pengukuran, usia_saat_ukur, berat, tinggi, bb_u, zs_bb_u, tb_u, zs_tb_u, bb_tb, zs_bb_tb,
    count(*) AS n
  FROM dataset WHERE tanggal_pengukuran IS NOT NULL GROUP BY ALL) t
GROUP BY nik, tanggal_pengukuran HAVING count(*) >= 2"""

DISTINCT_STAGING_SQL = "SELECT DISTINCT * FROM dataset"

_PLACES = ["prov", "kab_kota", "kec", "pukesmas", "desa_kel", "posyandu"]
_FIVE = _PLACES[:5]
LOST_STAGING_ROWS_SQL = f"""WITH tuples AS (SELECT DISTINCT {', '.join(_PLACES)} FROM dataset),
added AS (SELECT * FROM tuples t WHERE NOT EXISTS (
  SELECT 1 FROM lokasi l WHERE {' AND '.join(f't.{c} = l.{c}' for c in _FIVE)})),
places AS (SELECT {', '.join(_PLACES)} FROM lokasi UNION ALL SELECT * FROM added),
lost AS (SELECT * FROM dataset d WHERE NOT EXISTS (
  SELECT 1 FROM places p WHERE {' AND '.join(f'd.{c} = p.{c}' for c in _PLACES)}))
SELECT desa_kel, posyandu,
  CASE WHEN {' OR '.join(f'{c} IS NULL' for c in _PLACES)} THEN 'null_place' ELSE 'unmatched_post' END AS reason,
  count(*) AS n_rows, count(DISTINCT nik) AS n_nik
FROM lost GROUP BY ALL"""

ORPHAN_READINGS_SQL = f"""WITH {CLEAN_PENGUKURAN_CTE}
SELECT 'null_child' AS reason, count(*) AS n_rows, CAST(0 AS BIGINT) AS n_children
FROM clean_pengukuran WHERE balita_id IS NULL
UNION ALL
SELECT 'unknown_child', count(*), count(DISTINCT balita_id) FROM clean_pengukuran r
WHERE balita_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM balita b WHERE b.balita_id = r.balita_id)"""

LABEL_SPELLING_GROUPS_SQL = f"""WITH {CLEAN_PENGUKURAN_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{lab}' AS indicator, {lab} AS label, count(*) AS n_rows, count_if(given_{lab}) AS n_given "
    f"FROM clean_pengukuran GROUP BY {lab}" for lab in ["bb_u", "tb_u", "bb_tb"])


def _disagreement(lab: str) -> str:
    mapped = f"{lab}"
    for old, new in EQUIVALENT_LABELS[lab].items():
        mapped = f"CASE WHEN {lab} = '{old}' THEN '{new}' ELSE {mapped} END"
    b = band(f"zs_{lab}", lab)
    return (f"SELECT pengukuran_id, '{lab}' AS indicator, {lab} AS given_label, {b} AS band_label, "
            f"zs_{lab} AS score FROM clean_pengukuran WHERE given_{lab} AND zs_{lab} IS NOT NULL "
            f"AND {b} IS NOT NULL AND {mapped} <> {b}")


LABEL_SCORE_DISAGREEMENT_SQL = f"WITH {CLEAN_PENGUKURAN_CTE}\n" + "\nUNION ALL\n".join(
    _disagreement(lab) for lab in ["bb_u", "tb_u", "bb_tb"])


def _row_checks(tbl: str, not_null: list[str], cols: list[str]) -> list[str]:
    out = [f"SELECT '{tbl}' AS tbl, '{c}' AS col, 'not_null' AS rule, count_if({c} IS NULL) AS n_rows FROM {tbl}"
           for c in not_null]
    out += [f"SELECT '{tbl}', '{c}', 'length', count_if(COALESCE(length({c}) > {LENGTH_LIMITS[c]}, false)) FROM {tbl}"
            for c in cols]
    return out


_CHECKS = (_row_checks("dataset", ["nik"], STAGING_LENGTH_COLS)
           + [q for t, cols in TABLE_LENGTH_COLS.items() for q in _row_checks(t, [], cols)]
           + [f"SELECT '{t}', '{k}', 'primary_key', CAST(COALESCE(sum(CASE WHEN {k} IS NULL OR n > 1 THEN n ELSE 0 END), 0)"
              f" AS BIGINT) FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k}) g"
              for t, k in [("lokasi", "lokasi_id"), ("balita", "balita_id"), ("pengukuran", "pengukuran_id")]]
           + ["SELECT 'balita', 'lokasi_id', 'foreign_key', count(*) FROM balita c WHERE lokasi_id IS NOT NULL "
              "AND NOT EXISTS (SELECT 1 FROM lokasi p WHERE p.lokasi_id = c.lokasi_id)",
              "SELECT 'pengukuran', 'balita_id', 'foreign_key', count(*) FROM pengukuran c WHERE balita_id IS NOT NULL "
              "AND NOT EXISTS (SELECT 1 FROM balita p WHERE p.balita_id = c.balita_id)"])
CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_CHECKS)

IGNORED_CORRECTIONS_SQL = """
WITH given AS (
  SELECT DISTINCT b.balita_id, d.tanggal_pengukuran, d.berat, d.tinggi
  FROM dataset d JOIN balita b ON b.nik = d.nik
)
SELECT g.balita_id, g.tanggal_pengukuran, g.berat, g.tinggi, count(*) AS n_stored,
       last(p.berat ORDER BY p.pengukuran_id) AS stored_berat,
       last(p.tinggi ORDER BY p.pengukuran_id) AS stored_tinggi
FROM given g JOIN pengukuran p ON p.balita_id = g.balita_id AND p.tanggal_pengukuran = g.tanggal_pengukuran
GROUP BY ALL
HAVING NOT bool_or(p.berat IS NOT DISTINCT FROM g.berat AND p.tinggi IS NOT DISTINCT FROM g.tinggi)
"""
