"""The column rules of ``functions`` written as DuckDB SQL text.

Used to state, in plain SQL over the same tables, what a job must return, so
tests can compare a job with an independent formulation.
"""

from __future__ import annotations

from .bands import BANDS, NORMAL_RANGE
from .rates import INDICATORS, MET_TEMPLATE, MISSED_TEMPLATE, Indicator, target_text
from .text import MISSING_MARKERS

MARKERS_SQL = "(" + ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS) + ")"
PERIOD_SQL = "year(date_id) = 2022 AND month(date_id) = 10"


def marker_null(c: str) -> str:
    return f"CASE WHEN {c} IN {MARKERS_SQL} THEN NULL ELSE {c} END"


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda w: CASE WHEN regexp_matches(w, '^\\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")


def band(c: str, index: str) -> str:
    whens = " ".join(f"WHEN {c} >= {lo} AND {c} < {hi} THEN '{label}'" for label, lo, hi in BANDS[index])
    return f"CASE {whens} END"


def outside(c: str, score: str) -> str:
    lo, hi = NORMAL_RANGE[score]
    return f"CASE WHEN {c} < {lo} OR {c} > {hi} THEN 1 ELSE 0 END"


def case_count(prefix: str = "") -> str:
    return "CAST(" + " + ".join(outside(f"{prefix}{s}", s) for s in NORMAL_RANGE) + " AS INTEGER)"


def past(ind: Indicator) -> str:
    return f"{ind.score} {ind.op} {ind.cutoff}"


def rate_of(k: str, n: str) -> str:
    return f"CAST({k} AS DOUBLE) / NULLIF(CAST({n} AS DOUBLE), 0) * 100"


def rate(ind: Indicator) -> str:
    return rate_of(f"count_if({past(ind)})", f"count({ind.score})")


def hundredths(k: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN (20000 * CAST({k} AS BIGINT) + {n}) // (2 * CAST({n} AS BIGINT)) END"


def short_label(h: str) -> str:
    return (f"CASE WHEN {h} IS NULL THEN NULL WHEN {h} % 100 = 0 THEN CAST({h} // 100 AS VARCHAR) || '%' "
            f"WHEN {h} % 10 = 0 THEN CAST({h} // 100 AS VARCHAR) || '.' || CAST(({h} % 100) // 10 AS VARCHAR) || '%' "
            f"ELSE CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || '%' END")


def fixed_label(h: str) -> str:
    """Two decimals; rates never reach 1,000 so no thousands separator is needed."""
    return (f"CASE WHEN {h} IS NOT NULL THEN CAST({h} // 100 AS VARCHAR) || '.' "
            f"|| lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || '%' END")


def _msg(template, ind: Indicator, label: str) -> str:
    head, tail = (t.format(name=ind.title, target=target_text(ind.target)) for t in template)
    return f"'{head}' || {label} || '{tail}'"


def met(ind: Indicator, r: str, label: str) -> str:
    return f"CASE WHEN {r} IS NOT NULL AND NOT ({r} > {ind.target}) THEN {_msg(MET_TEMPLATE, ind, label)} END"


def missed(ind: Indicator, r: str, label: str) -> str:
    return f"CASE WHEN {r} IS NOT NULL AND NOT ({r} < {ind.target}) THEN {_msg(MISSED_TEMPLATE, ind, label)} END"


def counts_select(inds=INDICATORS) -> str:
    return ", ".join(f"count_if({past(i)}) AS {i.key}_k, count({i.score}) AS {i.key}_n" for i in inds)


def rates_select(inds=INDICATORS) -> str:
    return ", ".join(f"{rate(i)} AS {i.key}" for i in inds)


def month_of(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


CLEAN_PENGUKURAN_CTE = f"""clean_pengukuran AS (
  SELECT pengukuran_id, balita_id, usia_saat_ukur, tanggal_pengukuran, berat, tinggi,
    COALESCE(bb_u, {band('zs_bb_u', 'bb_u')}) AS bb_u, zs_bb_u,
    COALESCE(tb_u, {band('zs_tb_u', 'tb_u')}) AS tb_u, zs_tb_u,
    COALESCE(bb_tb, {band('zs_bb_tb', 'bb_tb')}) AS bb_tb, zs_bb_tb,
    given_bb_u, given_tb_u, given_bb_tb
  FROM (SELECT pengukuran_id, balita_id, {marker_null('usia_saat_ukur')} AS usia_saat_ukur, tanggal_pengukuran,
          {nan_null('berat')} AS berat, {nan_null('tinggi')} AS tinggi,
          {marker_null('bb_u')} AS bb_u, {nan_null('zs_bb_u')} AS zs_bb_u,
          {marker_null('tb_u')} AS tb_u, {nan_null('zs_tb_u')} AS zs_tb_u,
          {marker_null('bb_tb')} AS bb_tb, {nan_null('zs_bb_tb')} AS zs_bb_tb,
          {marker_null('bb_u')} IS NOT NULL AS given_bb_u, {marker_null('tb_u')} IS NOT NULL AS given_tb_u,
          {marker_null('bb_tb')} IS NOT NULL AS given_bb_tb
        FROM pengukuran) x
  WHERE berat IS NOT NULL AND tinggi IS NOT NULL AND berat <> 0 AND tinggi <> 0 AND tanggal_pengukuran IS NOT NULL)"""

CLEAN_LOKASI_CTE = f"""clean_lokasi AS (
  SELECT lokasi_id, {title('prov')} AS prov, {title('kab_kota')} AS kab_kota, {title('kec')} AS kec,
    {title('pukesmas')} AS pukesmas, {title('desa_kel')} AS desa_kel,
    COALESCE({title('posyandu')}, 'Tidak Diketahui') AS posyandu
  FROM (SELECT DISTINCT lokasi_id, {marker_null('prov')} AS prov, {marker_null('kab_kota')} AS kab_kota,
          {marker_null('kec')} AS kec, {marker_null('pukesmas')} AS pukesmas, {marker_null('desa_kel')} AS desa_kel,
          {marker_null('posyandu')} AS posyandu FROM lokasi) x)"""

_BB = nan_null("bb_lahir")
_TB = nan_null("tb_lahir")
CLEAN_BALITA_CTE = f"""clean_balita AS (
  SELECT balita_id, {title('nik')} AS nik, {title('nama')} AS nama, {title('jk')} AS jk, tgl_lahir,
    COALESCE(bb_lahir, (SELECT median({_BB}) FROM balita)) AS bb_lahir,
    COALESCE(tb_lahir, (SELECT median({_TB}) FROM balita)) AS tb_lahir,
    replace(replace(replace(COALESCE({title('nama_ortu')}, 'Tidak Diketahui'), ' /', '/'), '/ ', '/'), '/', ' / ')
      AS nama_ortu, lokasi_id
  FROM (SELECT balita_id, {marker_null('nik')} AS nik, {marker_null('nama')} AS nama, {marker_null('jk')} AS jk,
          tgl_lahir, {_BB} AS bb_lahir, {_TB} AS tb_lahir, {marker_null('nama_ortu')} AS nama_ortu, lokasi_id
        FROM balita) x)"""

FACTS_CTE = CLEAN_PENGUKURAN_CTE + f""",
facts AS (
  SELECT r.pengukuran_id, r.balita_id, b.lokasi_id, r.tanggal_pengukuran AS date_id, r.berat, r.tinggi,
    r.zs_bb_u, r.zs_tb_u, r.zs_bb_tb, r.bb_u AS bb_u_status, r.tb_u AS tb_u_status, r.bb_tb AS bb_tb_status,
    {case_count('r.')} AS jumlahkasus, {title(marker_null('b.jk'))} AS jk
  FROM clean_pengukuran r JOIN balita b ON r.balita_id = b.balita_id)"""

FACTS_PLACES_CTE = FACTS_CTE + ",\n" + CLEAN_LOKASI_CTE + """,
fp AS (
  SELECT f.*, l.prov, l.kab_kota, l.kec, l.pukesmas, l.desa_kel, l.posyandu
  FROM facts f LEFT JOIN clean_lokasi l ON f.lokasi_id = l.lokasi_id)"""
