"""DuckDB SQL stating what each analysis returns (approximate and forecast jobs have none)."""

from __future__ import annotations

from ..functions.sql_text import FACTS_CTE, FACTS_PLACES_CTE, PERIOD_SQL, counts_select, month_of, rate, rate_of, rates_select
from ..functions import rates as R

WEIGHT_CHANGE_BETWEEN_READINGS_SQL = f"""WITH {FACTS_CTE},
dated AS (SELECT pengukuran_id, balita_id, date_id, berat FROM facts WHERE date_id IS NOT NULL),
days AS (SELECT balita_id, date_id, arg_max(berat, pengukuran_id) AS day_berat FROM dated GROUP BY ALL),
prev AS (SELECT balita_id, date_id, lag(date_id) OVER w AS prev_date, lag(day_berat) OVER w AS prev_berat
         FROM days WINDOW w AS (PARTITION BY balita_id ORDER BY date_id))
SELECT d.pengukuran_id, d.balita_id, d.date_id, d.berat, p.prev_date, p.prev_berat,
  d.berat - p.prev_berat AS weight_change, CAST(d.date_id - p.prev_date AS INTEGER) AS days_between
FROM dated d LEFT JOIN prev p ON d.balita_id = p.balita_id AND d.date_id = p.date_id"""

CHILD_LATEST_STATUS_SQL = f"""WITH {FACTS_CTE}
SELECT balita_id, date_id, pengukuran_id, bb_u_status, tb_u_status, bb_tb_status, zs_tb_u, zs_tb_u < -2 AS stunted
FROM facts WHERE date_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY balita_id ORDER BY date_id DESC, pengukuran_id DESC) = 1"""

PERSISTENT_STUNTING_CHILDREN_SQL = f"""WITH {FACTS_CTE}
SELECT balita_id, count(zs_tb_u) AS n_scored, count_if(zs_tb_u < -2) AS n_stunted,
  min(date_id) FILTER (WHERE zs_tb_u < -2) AS first_stunted, max(date_id) FILTER (WHERE zs_tb_u < -2) AS last_stunted
FROM facts GROUP BY balita_id HAVING count_if(zs_tb_u < -2) >= 2"""

MONTHLY_COVERAGE_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT desa_kel, {month_of('date_id')} AS month, count(DISTINCT balita_id) AS n_children, count(*) AS n_readings,
  count(*) - count(DISTINCT (balita_id, date_id)) AS n_repeat
FROM fp WHERE date_id IS NOT NULL GROUP BY ALL"""

STUNTING_BY_SEX_MONTH_SQL = f"""WITH {FACTS_CTE}
SELECT {month_of('date_id')} AS month, jk, count(zs_tb_u) AS n_scored, {rate(R.STUNTING)} AS stunting
FROM facts WHERE date_id IS NOT NULL GROUP BY ALL"""

YEARLY_PREVALENCE_CHANGE_SQL = f"""WITH {FACTS_CTE},
y AS (SELECT CAST(year(date_id) AS INTEGER) AS year, {rate(R.STUNTING)} AS stunting FROM facts
      WHERE date_id IS NOT NULL GROUP BY 1)
SELECT y.year, y.stunting, y.stunting - p.stunting AS change FROM y LEFT JOIN y p ON p.year = y.year - 1"""

PREVALENCE_BY_DISTRICT_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT CASE grouping(prov, kab_kota, kec) WHEN 0 THEN 'kec' WHEN 1 THEN 'kab_kota' WHEN 3 THEN 'prov' ELSE 'all' END
    AS level, prov, kab_kota, kec, count(*) AS n_readings, {rate(R.STUNTING)} AS stunting
FROM fp WHERE {PERIOD_SQL} GROUP BY ROLLUP (prov, kab_kota, kec)"""

PREVALENCE_BY_HEALTH_POST_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT desa_kel, posyandu, count(*) AS n_readings, count(DISTINCT balita_id) AS n_children, {rates_select()}
FROM fp WHERE {PERIOD_SQL} GROUP BY ALL"""

VILLAGE_MONTHLY_PREVALENCE_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT desa_kel, {month_of('date_id')} AS month, count(*) AS n_readings, {rates_select()}
FROM fp WHERE date_id IS NOT NULL GROUP BY ALL"""

VILLAGE_KPI_ALL_PERIODS_SQL = f"""WITH {FACTS_PLACES_CTE},
agg AS (SELECT desa_kel, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
          {counts_select()} FROM fp WHERE date_id IS NOT NULL GROUP BY ALL)
""" + "\nUNION ALL\n".join(
    f"SELECT desa_kel, year, month, '{i.key}' AS indicator, {i.key}_n AS n_scored, "
    f"{rate_of(f'{i.key}_k', f'{i.key}_n')} AS rate, {rate_of(f'{i.key}_k', f'{i.key}_n')} <= {i.target} AS met, "
    f"{rate_of(f'{i.key}_k', f'{i.key}_n')} >= {i.target} AS missed FROM agg" for i in R.INDICATORS)

_AGE = ("CASE WHEN regexp_full_match(r.usia_saat_ukur, '\\d+ Bulan') "
        "THEN CAST(regexp_extract(r.usia_saat_ukur, '^(\\d+) Bulan$', 1) AS INTEGER) "
        "WHEN regexp_full_match(r.usia_saat_ukur, '\\d+ Tahun - \\d+ Bulan - \\d+ Hari') "
        "THEN 12 * CAST(regexp_extract(r.usia_saat_ukur, '^(\\d+) Tahun', 1) AS INTEGER) "
        "+ CAST(regexp_extract(r.usia_saat_ukur, 'Tahun - (\\d+) Bulan', 1) AS INTEGER) END")
_BANDS = [("0-5", 0, 6), ("6-11", 6, 12), ("12-23", 12, 24), ("24-35", 24, 36), ("36-47", 36, 48),
          ("48-59", 48, 60), ("60+", 60, 100000)]
AGE_BAND_PREVALENCE_SQL = f"""WITH {FACTS_CTE},
aged AS (SELECT f.*, {_AGE} AS age FROM facts f JOIN clean_pengukuran r ON f.pengukuran_id = r.pengukuran_id)
SELECT CASE {' '.join(f"WHEN age >= {lo} AND age < {hi} THEN '{b}'" for b, lo, hi in _BANDS)} END AS age_band,
  count(*) AS n_readings, {rates_select()}
FROM aged GROUP BY 1"""

STUNTING_TRANSITIONS_SQL = f"""WITH {FACTS_CTE},
days AS (SELECT balita_id, date_id, arg_max(zs_tb_u < -2, pengukuran_id) AS stunted FROM facts
         WHERE date_id IS NOT NULL AND zs_tb_u IS NOT NULL GROUP BY ALL),
steps AS (SELECT date_id, stunted, lag(stunted) OVER (PARTITION BY balita_id ORDER BY date_id) AS was FROM days)
SELECT {month_of('date_id')} AS month, count_if(NOT was AND stunted) AS became_stunted,
  count_if(was AND NOT stunted) AS recovered, count_if(was AND stunted) AS stayed_stunted,
  count_if(NOT was AND NOT stunted) AS stayed_not_stunted
FROM steps WHERE was IS NOT NULL GROUP BY 1"""

HEALTH_POST_REPORTING_GAPS_SQL = f"""WITH {FACTS_PLACES_CTE},
per_post AS (SELECT prov, kab_kota, kec, pukesmas, desa_kel, posyandu, min({month_of('date_id')}) AS first_month, max({month_of('date_id')}) AS last_month,
  count(DISTINCT {month_of('date_id')}) AS months_with_data, count(*) AS n_readings
  FROM fp WHERE date_id IS NOT NULL GROUP BY ALL)
SELECT prov, kab_kota, kec, pukesmas, desa_kel, posyandu, first_month, last_month, months_with_data,
  CAST(date_diff('month', first_month, last_month) + 1 - months_with_data AS BIGINT) AS months_missing, n_readings
FROM per_post"""

SKDN_BY_VILLAGE_MONTH_SQL = f"""WITH {FACTS_PLACES_CTE},
kids AS (SELECT b.balita_id, l.desa_kel, {month_of('b.tgl_lahir')} AS born
         FROM balita b LEFT JOIN clean_lokasi l ON b.lokasi_id = l.lokasi_id WHERE b.tgl_lahir IS NOT NULL),
dated AS (SELECT fp.*, {month_of('date_id')} AS month FROM fp JOIN kids k ON k.balita_id = fp.balita_id
          WHERE date_id IS NOT NULL AND k.born <= {month_of('date_id')}
            AND {month_of('date_id')} < k.born + INTERVAL 60 MONTH),
weighed AS (SELECT desa_kel, month, count(DISTINCT balita_id) AS d FROM dated GROUP BY ALL),
eligible AS (SELECT w.desa_kel, w.month, count(k.balita_id) AS s FROM weighed w
             LEFT JOIN kids k ON k.desa_kel IS NOT DISTINCT FROM w.desa_kel
               AND k.born <= w.month AND w.month < k.born + INTERVAL 60 MONTH
             GROUP BY ALL),
per_child AS (SELECT desa_kel, balita_id, month, arg_max(berat, (date_id, pengukuran_id)) AS w FROM dated
              WHERE berat IS NOT NULL GROUP BY ALL),
gained AS (SELECT c.desa_kel, c.month, count(*) AS n FROM per_child c JOIN per_child p
           ON p.balita_id = c.balita_id AND p.desa_kel IS NOT DISTINCT FROM c.desa_kel
             AND p.month + INTERVAL 1 MONTH = c.month
           WHERE c.w > p.w GROUP BY ALL)
SELECT w.desa_kel, w.month, CAST(COALESCE(e.s, 0) AS BIGINT) AS s, w.d, CAST(COALESCE(g.n, 0) AS BIGINT) AS n,
  {rate_of('w.d', 'COALESCE(e.s, 0)')} AS d_over_s, {rate_of('COALESCE(g.n, 0)', 'w.d')} AS n_over_d
FROM weighed w
LEFT JOIN eligible e ON e.desa_kel IS NOT DISTINCT FROM w.desa_kel AND e.month = w.month
LEFT JOIN gained g ON g.desa_kel IS NOT DISTINCT FROM w.desa_kel AND g.month = w.month"""

IMPLAUSIBLE_ZSCORES_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT desa_kel, {month_of('date_id')} AS month, count(*) AS n_readings,
  count_if(COALESCE(zs_tb_u < -6 OR zs_tb_u > 6, false)) AS n_flag_tb_u,
  count_if(COALESCE(zs_bb_u < -6 OR zs_bb_u > 5, false)) AS n_flag_bb_u,
  count_if(COALESCE(zs_bb_tb < -5 OR zs_bb_tb > 5, false)) AS n_flag_bb_tb,
  count_if(COALESCE(zs_tb_u < -6 OR zs_tb_u > 6, false) OR COALESCE(zs_bb_u < -6 OR zs_bb_u > 5, false)
           OR COALESCE(zs_bb_tb < -5 OR zs_bb_tb > 5, false)) AS n_flagged
FROM fp WHERE date_id IS NOT NULL GROUP BY ALL"""

TIME_TO_RECOVERY_SQL = f"""WITH {FACTS_CTE},
days AS (SELECT balita_id, date_id, arg_max(zs_tb_u, pengukuran_id) < -2 AS stunted FROM facts
         WHERE date_id IS NOT NULL AND zs_tb_u IS NOT NULL GROUP BY ALL),
starts AS (SELECT balita_id, date_id FROM (SELECT *, lag(stunted) OVER (PARTITION BY balita_id ORDER BY date_id) AS was FROM days)
           WHERE stunted AND NOT COALESCE(was, false)),
episodes AS (SELECT s.balita_id, s.date_id, min(d.date_id) FILTER (NOT d.stunted) AS recovered, max(d.date_id) AS last
             FROM starts s JOIN days d ON d.balita_id = s.balita_id AND d.date_id >= s.date_id GROUP BY ALL),
lengths AS (SELECT CAST(date_diff('day', date_id, COALESCE(recovered, last)) AS INTEGER) AS days, recovered IS NOT NULL AS done FROM episodes),
risk AS (SELECT l.days, (SELECT count(*) FROM lengths x WHERE x.days >= l.days) AS n_at_risk,
           count_if(done) AS n_recovered, count_if(NOT done) AS n_unfinished FROM lengths l GROUP BY l.days)
SELECT r.days, r.n_at_risk, r.n_recovered, r.n_unfinished,
  (SELECT product(1 - x.n_recovered / x.n_at_risk) FROM risk x WHERE x.days <= r.days) AS still_stunted
FROM risk r"""

SMOOTHED_VILLAGE_RATES_SQL = f"""WITH {FACTS_PLACES_CTE},
village AS (SELECT prov, kab_kota, kec, desa_kel, count(*) AS n, avg(CASE WHEN zs_tb_u < -2 THEN 1.0 ELSE 0 END) AS p
            FROM fp WHERE {PERIOD_SQL} AND zs_tb_u IS NOT NULL GROUP BY ALL),
district AS (SELECT prov, kab_kota, kec, sum(n) AS total, count(*) AS villages, sum(n * p) / sum(n) AS m FROM village GROUP BY ALL),
both_ AS (SELECT v.*, d.total, d.villages, d.m FROM village v JOIN district d ON v.prov IS NOT DISTINCT FROM d.prov
          AND v.kab_kota IS NOT DISTINCT FROM d.kab_kota AND v.kec IS NOT DISTINCT FROM d.kec),
spread AS (SELECT prov, kab_kota, kec, greatest(0, sum(n * (p - m) ** 2) / any_value(total) - any_value(m * (1 - m) * villages / total)) AS v
           FROM both_ GROUP BY ALL)
SELECT b.prov, b.kab_kota, b.kec, b.desa_kel, b.n AS n_scored, 100 * b.p AS rate, 100 * b.m AS district_rate,
  100 * CASE WHEN s.v < 1e-12 THEN b.m ELSE b.m + (b.p - b.m) * s.v / (s.v + b.m * (1 - b.m) / b.n) END AS smoothed
FROM both_ b JOIN spread s ON b.prov IS NOT DISTINCT FROM s.prov AND b.kab_kota IS NOT DISTINCT FROM s.kab_kota
  AND b.kec IS NOT DISTINCT FROM s.kec"""
