"""Dashboard reports over the nutrition facts.

Each function takes fact rows (``plans.facts``) and returns a DataFrame. Period
reports keep one calendar month, given as a date range so the filter reaches the
Parquet scan; ``month="latest"`` takes the year's last month with data. All rates are partial-aggregatable counts combined after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rates as R
from ..functions.dates import SAVED_RANGE, in_month, in_year, month_start
from ..session import scalar

DEFAULT_YEAR, DEFAULT_MONTH = 2022, 10


def indicators(underweight_target: float | None = None) -> tuple[R.Indicator, ...]:
    if underweight_target is None:
        return R.INDICATORS
    return tuple(i.with_target(underweight_target) if i.key == "underweight" else i for i in R.INDICATORS)


def period(facts: DataFrame, year: int = DEFAULT_YEAR, month: int | str = DEFAULT_MONTH) -> DataFrame:
    """The facts of one month. ``"latest"`` is the year's last month with data, or no rows if it has none."""
    if month == "latest":
        month = scalar(facts.where(in_year("date_id", year)).agg(F.max(F.month("date_id")).alias("month")))["month"]
        if month is None:
            return facts.where(F.lit(False))
    return facts.where(in_month("date_id", year, month))


def _rate_aggs(inds=R.INDICATORS) -> list[Column]:
    return [R.rate(i).alias(i.key) for i in inds]


def _count_aggs(inds=R.INDICATORS) -> list[Column]:
    return [c for i in inds for c in R.counts(i)]


def _kpi_fields(ind: R.Indicator) -> dict[str, Column]:
    k, n = F.col(f"{ind.key}_k"), F.col(f"{ind.key}_n")
    r = R.rate_from(k, n)
    label = R.short_label(R.hundredths(f"{ind.key}_k", f"{ind.key}_n"))
    return {
        "n_scored": n, "rate": r, "rate_label": label,
        "below_target": R.below_target(r, ind), "above_target": R.above_target(r, ind),
        "met_message": R.met_message(r, label, ind), "missed_message": R.missed_message(r, label, ind),
    }


def _long_kpis(agg: DataFrame, keys: list[str], fields: list[str], inds=R.INDICATORS) -> DataFrame:
    """One row per indicator from per-group counts, in a single projection + inline."""
    structs = [F.struct(F.lit(i.key).alias("indicator"),
                        *[v.alias(k) for k, v in _kpi_fields(i).items() if k in fields]) for i in inds]
    return agg.select(*keys, F.inline(F.array(*structs)))


# -- single-indicator KPI cards ----------------------------------------------------------

def kpi(facts: DataFrame, ind: R.Indicator, year: int = DEFAULT_YEAR, month: int | str = DEFAULT_MONTH) -> DataFrame:
    """One row: rate, label, below/above target and the met/missed messages."""
    agg = period(facts, year, month).agg(*R.counts(ind))
    f = _kpi_fields(ind)
    return agg.select(*[f[c].alias(c) for c in
                        ["rate", "rate_label", "below_target", "above_target", "met_message", "missed_message"]])


def kpi_stunting(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH):
    return kpi(facts, R.STUNTING, year, month)


def kpi_wasting(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH):
    return kpi(facts, R.WASTING, year, month)


def kpi_underweight(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH, target: float = 13):
    return kpi(facts, R.UNDERWEIGHT.with_target(target), year, month)


def kpi_overweight(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH):
    return kpi(facts, R.OVERWEIGHT, year, month)


def kpi_all_periods(facts: DataFrame, underweight_target: float = 13) -> DataFrame:
    """The four KPI cards for every month with data, precomputed in one aggregation."""
    agg = (facts.where(F.col("date_id").isNotNull())
           .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
           .agg(*_count_aggs()))
    return _long_kpis(agg, ["year", "month"],
                      ["n_scored", "rate", "rate_label", "met_message", "missed_message"],
                      indicators(underweight_target))


def kpi_latest_month(facts: DataFrame, year: int = DEFAULT_YEAR, underweight_target: float = 13) -> DataFrame:
    """The four KPI cards for the last month with data in ``year`` (no rows if none)."""
    monthly = (facts.where(in_year("date_id", year))
               .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
               .agg(*_count_aggs()))
    # at most twelve rows, so a global window is bounded
    latest = (monthly.withColumn("_last", F.max("month").over(Window.partitionBy("year")))
              .where(F.col("month") == F.col("_last")).drop("_last"))
    out = _long_kpis(latest, ["year", "month"], ["rate", "rate_label", "met_message", "missed_message"],
                     indicators(underweight_target))
    return out.select("indicator", "year", "month", "rate", "rate_label", "met_message", "missed_message")


# -- monthly trend ------------------------------------------------------------------------

def monthly_counts(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("date_id").isNotNull())
            .groupBy(month_start("date_id").alias("month")).agg(*_count_aggs()))


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Four rates per calendar month over all dated facts (no period filter)."""
    return (facts.where(F.col("date_id").isNotNull())
            .groupBy(month_start("date_id").alias("month")).agg(*_rate_aggs()))


def percent_labels(facts: DataFrame) -> DataFrame:
    """Short ('7.3%') and fixed ('7.30%') labels of each monthly rate."""
    agg = monthly_counts(facts)
    structs = []
    for i in R.INDICATORS:
        h = R.hundredths(f"{i.key}_k", f"{i.key}_n")
        structs.append(F.struct(F.lit(i.key).alias("measure"), R.short_label(h).alias("short_label"),
                                R.fixed_label(h).alias("fixed_label")))
    return agg.select("month", F.inline(F.array(*structs))).where(F.col("short_label").isNotNull())


# -- period sheets ------------------------------------------------------------------------

def village_rates(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    return period(facts, year, month).groupBy("desa_kel").agg(*_rate_aggs())


def prevalence_by_village(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Four rates per village in long form (desa_kel, measure, value); NULL values kept."""
    wide = village_rates(facts, year, month)
    return wide.unpivot(["desa_kel"], [i.key for i in R.INDICATORS], "measure", "value")


def select_measures(facts: DataFrame, measures=("stunting", "wasting", "underweight", "overweight"),
                    year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """The listed measures of ``prevalence_by_village``; an empty list gives no rows."""
    measures = list(measures)
    if not measures:
        return prevalence_by_village(facts, year, month).where(F.lit(False))
    return prevalence_by_village(facts, year, month).where(F.col("measure").isin(*measures))


def readings_by_village(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Readings (not children) per village, largest first."""
    return (period(facts, year, month).groupBy("desa_kel").agg(F.count(F.lit(1)).alias("n_readings"))
            .orderBy(F.desc("n_readings"), F.asc_nulls_last("desa_kel")))


def children_by_sex(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    return period(facts, year, month).groupBy("jk").agg(F.count_distinct("balita_id").alias("n_children"))


def status_counts(facts: DataFrame, index: str, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Non-missing scores per stored label spelling of one index ('bb_tb', 'bb_u', 'tb_u')."""
    label = f"{index}_status"
    return period(facts, year, month).groupBy(label).agg(F.count(f"zs_{index}").alias("n"))


def status_counts_bb_tb(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH):
    return status_counts(facts, "bb_tb", year, month)


def status_counts_bb_u(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH):
    return status_counts(facts, "bb_u", year, month)


def status_counts_tb_u(facts, year=DEFAULT_YEAR, month=DEFAULT_MONTH):
    return status_counts(facts, "tb_u", year, month)


def shapes_by_name(boundaries: DataFrame) -> DataFrame:
    """Boundary shapes gathered per village name, sorted by bytes (no geometric union)."""
    return (boundaries.groupBy(F.col("name_4"))
            .agg(F.sort_array(F.collect_list("geometry")).alias("shapes")))


def stunting_by_boundary(facts: DataFrame, boundaries: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH,
                         ind: R.Indicator = R.STUNTING) -> DataFrame:
    """Stunting rate and messages per named village, with the boundary shapes of that name.

    Both sides are aggregated to one row per name before the join, so a name with two
    boundary rows cannot repeat a village's facts.
    """
    agg = (period(facts, year, month).where(F.col("desa_kel").isNotNull())
           .groupBy("desa_kel").agg(*R.counts(ind)))
    f = _kpi_fields(ind)
    villages = agg.select("desa_kel", f["rate"].alias("rate"), f["met_message"].alias("met_message"),
                          f["missed_message"].alias("missed_message"))
    shapes = shapes_by_name(boundaries)
    out = villages.join(shapes, villages.desa_kel == shapes.name_4, "left")
    empty = F.array().cast("array<binary>")
    shapes_col = F.coalesce(F.col("shapes"), empty)
    return out.select("desa_kel", "rate", "met_message", "missed_message",
                      shapes_col.alias("shapes"), F.size(shapes_col).alias("n_shapes"))


def case_count_distribution(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    return (period(facts, year, month).groupBy("desa_kel", "jumlahkasus")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count_distinct("balita_id").alias("n_children")))


def period_domain(facts: DataFrame) -> DataFrame:
    """The (year, month) pairs a report user can pick, with their fact counts."""
    return (facts.where(F.col("date_id").isNotNull())
            .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_facts")))


def date_range_flag(facts: DataFrame, lo=SAVED_RANGE[0], hi=SAVED_RANGE[1]) -> DataFrame:
    """Facts inside / outside the saved date range, per year (NULL year its own group)."""
    inside = F.coalesce(F.col("date_id").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return (facts.groupBy(F.year("date_id").alias("year"))
            .agg(F.count_if(inside).alias("n_in"), F.count_if(~inside).alias("n_out")))
