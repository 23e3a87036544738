"""DuckDB SQL stating what each dashboard report returns, over the source tables."""

from __future__ import annotations

from ..functions import rates as R
from ..functions.sql_text import (
    FACTS_CTE, FACTS_PLACES_CTE, PERIOD_SQL, counts_select, fixed_label, hundredths, met, missed,
    month_of, rate_of, rates_select, short_label,
)


def _kpi_sql(ind: R.Indicator) -> str:
    k, n = "k", "n"
    r = rate_of(k, n)
    label = short_label(hundredths(k, n))
    return f"""WITH {FACTS_CTE},
agg AS (SELECT count_if({ind.score} {ind.op} {ind.cutoff}) AS k, count({ind.score}) AS n FROM facts WHERE {PERIOD_SQL})
SELECT {r} AS rate, {label} AS rate_label,
  CASE WHEN {r} < {ind.target} THEN {r} END AS below_target,
  CASE WHEN {r} > {ind.target} THEN {r} END AS above_target,
  {met(ind, r, label)} AS met_message, {missed(ind, r, label)} AS missed_message
FROM agg"""


KPI_STUNTING_SQL = _kpi_sql(R.STUNTING)
KPI_WASTING_SQL = _kpi_sql(R.WASTING)
KPI_UNDERWEIGHT_SQL = _kpi_sql(R.UNDERWEIGHT)
KPI_OVERWEIGHT_SQL = _kpi_sql(R.OVERWEIGHT)

MONTHLY_TREND_SQL = f"""WITH {FACTS_CTE}
SELECT {month_of('date_id')} AS month, {rates_select()}
FROM facts WHERE date_id IS NOT NULL GROUP BY 1"""


def _long_kpi_rows(keys: str, cols: list[str]) -> str:
    parts = []
    for i in R.INDICATORS:
        k, n = f"{i.key}_k", f"{i.key}_n"
        r = rate_of(k, n)
        label = short_label(hundredths(k, n))
        exprs = {"n_scored": n, "rate": r, "rate_label": label,
                 "met_message": met(i, r, label), "missed_message": missed(i, r, label)}
        sel = ", ".join(f"{exprs[c]} AS {c}" for c in cols)
        parts.append(f"SELECT {keys}, '{i.key}' AS indicator, {sel} FROM agg")
    return "\nUNION ALL\n".join(parts)


KPI_ALL_PERIODS_SQL = f"""WITH {FACTS_CTE},
agg AS (SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month, {counts_select()}
        FROM facts WHERE date_id IS NOT NULL GROUP BY 1, 2)
{_long_kpi_rows('year, month', ['n_scored', 'rate', 'rate_label', 'met_message', 'missed_message'])}"""

KPI_LATEST_MONTH_SQL = f"""WITH {FACTS_CTE},
agg AS (SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month, {counts_select()}
        FROM facts WHERE year(date_id) = 2022
          AND month(date_id) = (SELECT max(month(date_id)) FROM facts WHERE year(date_id) = 2022)
        GROUP BY 1, 2)
SELECT indicator, year, month, rate, rate_label, met_message, missed_message FROM (
{_long_kpi_rows('year, month', ['rate', 'rate_label', 'met_message', 'missed_message'])}) t"""

PERCENT_LABELS_SQL = f"""WITH {FACTS_CTE},
agg AS (SELECT {month_of('date_id')} AS month, {counts_select()} FROM facts WHERE date_id IS NOT NULL GROUP BY 1)
""" + "\nUNION ALL\n".join(
    f"SELECT month, '{i.key}' AS measure, {short_label(hundredths(f'{i.key}_k', f'{i.key}_n'))} AS short_label, "
    f"{fixed_label(hundredths(f'{i.key}_k', f'{i.key}_n'))} AS fixed_label FROM agg WHERE {i.key}_n > 0"
    for i in R.INDICATORS)

PREVALENCE_BY_VILLAGE_SQL = f"""WITH {FACTS_PLACES_CTE},
wide AS (SELECT desa_kel, {rates_select()} FROM fp WHERE {PERIOD_SQL} GROUP BY desa_kel)
""" + "\nUNION ALL\n".join(f"SELECT desa_kel, '{i.key}' AS measure, {i.key} AS value FROM wide" for i in R.INDICATORS)

SELECT_MEASURES_SQL = PREVALENCE_BY_VILLAGE_SQL

READINGS_BY_VILLAGE_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT desa_kel, count(*) AS n_readings FROM fp WHERE {PERIOD_SQL} GROUP BY desa_kel
ORDER BY n_readings DESC, desa_kel ASC NULLS LAST"""

CHILDREN_BY_SEX_SQL = f"""WITH {FACTS_CTE}
SELECT jk, count(DISTINCT balita_id) AS n_children FROM facts WHERE {PERIOD_SQL} GROUP BY jk"""


def _status_counts_sql(index: str) -> str:
    return f"""WITH {FACTS_CTE}
SELECT {index}_status, count(zs_{index}) AS n FROM facts WHERE {PERIOD_SQL} GROUP BY {index}_status"""


STATUS_COUNTS_BB_TB_SQL = _status_counts_sql("bb_tb")
STATUS_COUNTS_BB_U_SQL = _status_counts_sql("bb_u")
STATUS_COUNTS_TB_U_SQL = _status_counts_sql("tb_u")

_ST = R.STUNTING
_ST_RATE = rate_of("k", "n")
_ST_LABEL = short_label(hundredths("k", "n"))
STUNTING_BY_BOUNDARY_SQL = f"""WITH {FACTS_PLACES_CTE},
v AS (SELECT desa_kel, count_if(zs_tb_u < -2) AS k, count(zs_tb_u) AS n FROM fp
      WHERE {PERIOD_SQL} AND desa_kel IS NOT NULL GROUP BY desa_kel),
s AS (SELECT name_4, list_sort(list(geometry) FILTER (WHERE geometry IS NOT NULL)) AS shapes FROM batas_desa GROUP BY name_4)
SELECT v.desa_kel, {_ST_RATE} AS rate, {met(_ST, _ST_RATE, _ST_LABEL)} AS met_message,
  {missed(_ST, _ST_RATE, _ST_LABEL)} AS missed_message,
  COALESCE(s.shapes, []::BLOB[]) AS shapes, CAST(len(COALESCE(s.shapes, []::BLOB[])) AS INTEGER) AS n_shapes
FROM v LEFT JOIN s ON v.desa_kel = s.name_4"""

CASE_COUNT_DISTRIBUTION_SQL = f"""WITH {FACTS_PLACES_CTE}
SELECT desa_kel, jumlahkasus, count(*) AS n_readings, count(DISTINCT balita_id) AS n_children
FROM fp WHERE {PERIOD_SQL} GROUP BY desa_kel, jumlahkasus"""

PERIOD_DOMAIN_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month, count(*) AS n_facts
FROM facts WHERE date_id IS NOT NULL GROUP BY 1, 2"""

DATE_RANGE_FLAG_SQL = f"""WITH {FACTS_CTE}
SELECT CAST(year(date_id) AS INTEGER) AS year,
  count_if(COALESCE(date_id BETWEEN DATE '2018-01-01' AND DATE '2023-08-31', false)) AS n_in,
  count_if(NOT COALESCE(date_id BETWEEN DATE '2018-01-01' AND DATE '2023-08-31', false)) AS n_out
FROM facts GROUP BY 1"""

