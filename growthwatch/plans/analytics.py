"""Analyses over the nutrition facts beyond the dashboard sheets.

Per-child work is aggregated before any window: a window only ever runs over one
row per (child, day), so a child with very many readings cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rates as R
from ..functions.dates import month_start
from ..functions.text import nan_to_null
from ..operators import cleaning, star
from ..operators.components import connected_components
from ..schemas import PLACE_COLS
from ..session import materialize, scalar
from ..sources.tables import Sources
from .reports import DEFAULT_MONTH, DEFAULT_YEAR, _count_aggs, _rate_aggs, period

STUNT = R.STUNTING


def weight_change_between_readings(facts: DataFrame) -> DataFrame:
    """Each dated reading with the child's previous reading day, its weight and the change."""
    dated = facts.where(F.col("date_id").isNotNull()).select("pengukuran_id", "balita_id", "date_id", "berat")
    days = (dated.groupBy("balita_id", "date_id")
            .agg(F.max_by("berat", "pengukuran_id").alias("day_berat")))
    w = Window.partitionBy("balita_id").orderBy("date_id")
    prev = days.select("balita_id", "date_id", F.lag("date_id").over(w).alias("prev_date"),
                       F.lag("day_berat").over(w).alias("prev_berat"))
    out = dated.join(prev, ["balita_id", "date_id"], "left")
    return out.select("pengukuran_id", "balita_id", "date_id", "berat", "prev_date", "prev_berat",
                      (F.col("berat") - F.col("prev_berat")).alias("weight_change"),
                      F.datediff("date_id", "prev_date").alias("days_between"))


def child_latest_status(facts: DataFrame) -> DataFrame:
    """Each child's latest dated reading (ties to the largest id) with labels and stunting flag."""
    latest = (facts.where(F.col("date_id").isNotNull()).groupBy("balita_id")
              .agg(F.max(F.struct("date_id", "pengukuran_id", *star.STATUS_COLS, "zs_tb_u")).alias("r")))
    return latest.select("balita_id", "r.date_id", "r.pengukuran_id", *[f"r.{c}" for c in star.STATUS_COLS],
                         "r.zs_tb_u", (F.col("r.zs_tb_u") < STUNT.cutoff).alias("stunted"))


def persistent_stunting_children(facts: DataFrame, min_stunted: int = 2) -> DataFrame:
    """Children with at least ``min_stunted`` stunted readings, with first and last stunted day."""
    stunted = STUNT.past()
    agg = facts.groupBy("balita_id").agg(
        F.count("zs_tb_u").alias("n_scored"), F.count_if(stunted).alias("n_stunted"),
        F.min(F.when(stunted, F.col("date_id"))).alias("first_stunted"),
        F.max(F.when(stunted, F.col("date_id"))).alias("last_stunted"))
    return agg.where(F.col("n_stunted") >= min_stunted)


def monthly_coverage(facts: DataFrame) -> DataFrame:
    """Children measured, readings taken and same-day repeats per village and month."""
    dated = facts.where(F.col("date_id").isNotNull())
    return (dated.groupBy("desa_kel", month_start("date_id").alias("month"))
            .agg(F.count_distinct("balita_id").alias("n_children"), F.count(F.lit(1)).alias("n_readings"),
                 (F.count(F.lit(1)) - F.count_distinct("balita_id", "date_id")).alias("n_repeat")))


def stunting_by_sex_month(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("date_id").isNotNull())
            .groupBy(month_start("date_id").alias("month"), "jk")
            .agg(F.count("zs_tb_u").alias("n_scored"), R.rate(STUNT).alias("stunting")))


def yearly_prevalence_change(facts: DataFrame) -> DataFrame:
    """Stunting per year and its change from the previous calendar year."""
    yearly = (facts.where(F.col("date_id").isNotNull()).groupBy(F.year("date_id").alias("year"))
              .agg(R.rate(STUNT).alias("stunting")))
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("stunting").alias("_prev"))
    return (yearly.join(prev, "year", "left")
            .select("year", "stunting", (F.col("stunting") - F.col("_prev")).alias("change")))


LEVELS = {0: "kec", 1: "kab_kota", 3: "prov", 7: "all"}


def prevalence_by_district(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    """Stunting at every level of the place hierarchy in one rollup aggregation."""
    agg = (period(facts, year, month).rollup("prov", "kab_kota", "kec")
           .agg(F.count(F.lit(1)).alias("n_readings"), R.rate(STUNT).alias("stunting"),
                F.grouping_id().alias("_gid")))
    level = F.lit(None).cast("string")
    for gid, name in LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return agg.select(level.alias("level"), "prov", "kab_kota", "kec", "n_readings", "stunting")


def prevalence_by_health_post(facts: DataFrame, year=DEFAULT_YEAR, month=DEFAULT_MONTH) -> DataFrame:
    return (period(facts, year, month).groupBy("desa_kel", "posyandu")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.count_distinct("balita_id").alias("n_children"),
                 *_rate_aggs()))


def village_monthly_prevalence(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("date_id").isNotNull())
            .groupBy("desa_kel", month_start("date_id").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), *_rate_aggs()))


def village_kpi_all_periods(facts: DataFrame, underweight_target: float = 13) -> DataFrame:
    """Each indicator's rate and met/missed flags for every village and month."""
    agg = (facts.where(F.col("date_id").isNotNull())
           .groupBy("desa_kel", F.year("date_id").alias("year"), F.month("date_id").alias("month"))
           .agg(*_count_aggs()))
    structs = []
    for i in R.INDICATORS:
        if i.key == "underweight":
            i = i.with_target(underweight_target)
        r = R.rate_from(f"{i.key}_k", f"{i.key}_n")
        structs.append(F.struct(F.lit(i.key).alias("indicator"), F.col(f"{i.key}_n").alias("n_scored"),
                                r.alias("rate"), (r <= i.target).alias("met"), (r >= i.target).alias("missed")))
    return agg.select("desa_kel", "year", "month", F.inline(F.array(*structs)))


# -- approximate aggregates -----------------------------------------------------------------

def approx_children_by_village(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct children per village by HyperLogLog++ (fixed memory per group), capped by readings."""
    agg = facts.groupBy("desa_kel").agg(F.count(F.lit(1)).alias("n_readings"),
                                        F.approx_count_distinct("balita_id", rsd).alias("_est"))
    return agg.select("desa_kel", "n_readings",
                      F.least(F.col("_est"), F.col("n_readings")).cast("double").alias("children_est"))


def approx_zscore_quantiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of height-for-age per month by a mergeable quantile sketch (rank error 1/accuracy)."""
    scored = facts.where(F.col("date_id").isNotNull() & F.col("zs_tb_u").isNotNull())
    agg = (scored.groupBy(month_start("date_id").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("zs_tb_u", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return agg.select("month", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


def approx_birth_medians(children: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Birth-size medians from a quantile sketch: bounded memory for very large registers."""
    bb, tb = nan_to_null("bb_lahir"), nan_to_null("tb_lahir")
    return children.agg(F.percentile_approx(bb, 0.5, accuracy).alias("bb_lahir_med"),
                        F.percentile_approx(tb, 0.5, accuracy).alias("tb_lahir_med"),
                        F.count(bb).alias("n_bb"), F.count(tb).alias("n_tb"))


# -- forecast -------------------------------------------------------------------------------

def _month_index(m):
    """Months since year 0, as the regression's x axis."""
    return (F.year(m) * 12 + F.month(m) - 1).cast("double")


def stunting_rate_forecast(facts: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly stunting with a linear trend plus month-of-year seasonality, projected ``horizon`` months.

    The model is fitted with Spark's regression aggregates over the monthly series;
    rows are the observed months (kind 'actual', with the fitted value) followed by the
    forecast months (kind 'forecast'), with a band of two residual standard deviations.
    """
    monthly = (facts.where(F.col("date_id").isNotNull())
               .groupBy(month_start("date_id").alias("month")).agg(R.rate(STUNT).alias("stunting"))
               .where(F.col("stunting").isNotNull())
               .withColumn("t", _month_index(F.col("month"))))
    monthly = materialize(monthly)  # one row per month; reused by every step of the fit
    fit = scalar(monthly.agg(F.regr_slope("stunting", "t").alias("slope"),
                             F.regr_intercept("stunting", "t").alias("intercept"),
                             F.max("month").alias("last_month")))
    slope, intercept = F.lit(fit["slope"] or 0.0), F.lit(fit["intercept"] or 0.0)
    trended = monthly.withColumn("trend", intercept + slope * F.col("t"))
    season = (trended.groupBy(F.month("month").alias("moy"))
              .agg(F.avg(F.col("stunting") - F.col("trend")).alias("seasonal")))
    fitted = (trended.join(season, F.month("month") == season.moy, "left")
              .withColumn("fitted", F.col("trend") + F.coalesce(F.col("seasonal"), F.lit(0.0))))
    sd = scalar(fitted.agg(F.stddev(F.col("stunting") - F.col("fitted")).alias("sd")))["sd"] or 0.0
    actual = fitted.select("month", F.lit("actual").alias("kind"), "stunting", "fitted")
    future = (monthly.agg(F.max("month").alias("last_month"))
              .select("last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
              .select(F.add_months("last_month", F.col("h")).alias("month"))
              .where(F.col("month").isNotNull()))
    future = (future.join(season, F.month("month") == season.moy, "left")
              .select("month", F.lit("forecast").alias("kind"), F.lit(None).cast("double").alias("stunting"),
                      (intercept + slope * _month_index(F.col("month"))
                       + F.coalesce(F.col("seasonal"), F.lit(0.0))).alias("fitted")))
    out = actual.unionByName(future)
    return out.select("month", "kind", "stunting", "fitted",
                      (F.col("fitted") - 2 * F.lit(sd)).alias("lower"), (F.col("fitted") + 2 * F.lit(sd)).alias("upper"))


# -- keys and identities --------------------------------------------------------------------

def fact_positional_keys(src: Sources) -> DataFrame:
    """Each fact's own height-for-age score and the one a positional reading dimension gives it.

    A positional export renumbers dim_pengukuran 1..N in ascending source id while the
    fact keeps source ids, so after any dropped reading the join picks another reading.
    """
    clean_r = cleaning.clean_readings(src.pengukuran)
    facts = star.known_readings(clean_r, src.balita).select("pengukuran_id", F.col("zs_tb_u").alias("zs_tb_u_source"))
    dim = star.positional_dimension_ids(star.build_dim_pengukuran(clean_r), "pengukuran_id")
    dim = dim.select(F.col("pengukuran_id").alias("_pos"), F.col("zs_tb_u").alias("zs_tb_u_positional"))
    return (facts.join(dim, facts.pengukuran_id == dim._pos, "left")
            .select("pengukuran_id", "zs_tb_u_source", "zs_tb_u_positional"))


def child_identity_clusters(children: DataFrame) -> DataFrame:
    """Connected components of child records linked by identity number or by (name, birth date, place).

    Links are never expanded into pairs: every record is linked to the smallest id that
    shares its identity number, and to the smallest that shares its name, birth date and place.
    """
    nodes = children.select("balita_id", "nik", F.lower(F.trim(F.col("nama"))).alias("_name"), "tgl_lahir", "lokasi_id")
    links = []
    for key in (["nik"], ["_name", "tgl_lahir", "lokasi_id"]):
        known = nodes.dropna(subset=key)
        first = known.groupBy(*key).agg(F.min("balita_id").alias("b"))
        links.append(known.join(first, key).select(F.col("balita_id").alias("a"), "b"))
    found = connected_components(links[0].union(links[1]))
    named = (children.select("balita_id").join(found.withColumnRenamed("id", "balita_id"), "balita_id", "left")
             .select("balita_id", F.coalesce("component", "balita_id").alias("cluster_id")))
    sizes = named.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster_id").select("balita_id", "cluster_id", "cluster_size")


# -- further analyses -----------------------------------------------------------------------

# Age groups used for under-five growth reporting, in months: (label, lower inclusive, upper exclusive).
AGE_BANDS = [("0-5", 0, 6), ("6-11", 6, 12), ("12-23", 12, 24), ("24-35", 24, 36), ("36-47", 36, 48),
             ("48-59", 48, 60), ("60+", 60, 100000)]


def age_in_months(c: str = "usia_saat_ukur") -> F.Column:
    """Age text to whole months: 'N Bulan' gives N, 'Y Tahun - M Bulan - D Hari' gives 12Y + M; else NULL."""
    months_only = F.regexp_extract(F.col(c), r"^(\d+) Bulan$", 1)
    years = F.regexp_extract(F.col(c), r"^(\d+) Tahun - (\d+) Bulan - (\d+) Hari$", 1)
    months = F.regexp_extract(F.col(c), r"^(\d+) Tahun - (\d+) Bulan - (\d+) Hari$", 2)
    return (F.when(months_only != "", months_only.cast("int"))
            .when(years != "", years.cast("int") * 12 + months.cast("int")))


def age_band(months: F.Column) -> F.Column:
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (months >= lo) & (months < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def age_band_prevalence(facts: DataFrame) -> DataFrame:
    """The four rates per age band at measurement (NULL band when the age text cannot be read)."""
    return (facts.groupBy(age_band(age_in_months()).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("n_readings"), *_rate_aggs()))


def stunting_transitions(facts: DataFrame) -> DataFrame:
    """Per month, children whose stunting status changed since their previous reading day.

    A child's status on a day is that of the day's reading with the largest id; days
    without a height-for-age score are skipped. One window over one row per (child, day).
    """
    days = (facts.where(F.col("date_id").isNotNull() & F.col("zs_tb_u").isNotNull())
            .groupBy("balita_id", "date_id")
            .agg(F.max_by(STUNT.past(), "pengukuran_id").alias("stunted")))
    w = Window.partitionBy("balita_id").orderBy("date_id")
    steps = days.withColumn("was", F.lag("stunted").over(w)).where(F.col("was").isNotNull())
    return (steps.groupBy(month_start("date_id").alias("month"))
            .agg(F.count_if(~F.col("was") & F.col("stunted")).alias("became_stunted"),
                 F.count_if(F.col("was") & ~F.col("stunted")).alias("recovered"),
                 F.count_if(F.col("was") & F.col("stunted")).alias("stayed_stunted"),
                 F.count_if(~F.col("was") & ~F.col("stunted")).alias("stayed_not_stunted")))


def health_post_reporting_gaps(facts: DataFrame) -> DataFrame:
    """Per health post: first and last month with readings, and the months between with none."""
    per_post = (facts.where(F.col("date_id").isNotNull())
                .groupBy(*PLACE_COLS)
                .agg(F.min(month_start("date_id")).alias("first_month"),
                     F.max(month_start("date_id")).alias("last_month"),
                     F.count_distinct(month_start("date_id")).alias("months_with_data"),
                     F.count(F.lit(1)).alias("n_readings")))
    span = F.months_between("last_month", "first_month").cast("long") + 1
    return per_post.select(*PLACE_COLS, "first_month", "last_month", "months_with_data",
                           (span - F.col("months_with_data")).alias("months_missing"), "n_readings")


def skdn_by_village_month(facts: DataFrame, children: DataFrame, places: DataFrame) -> DataFrame:
    """Health-post weighing indicators per village and month.

    * s: children of the village under five in the month (born in or before it, and the
      month is less than 60 months after the birth month); children without a birth date
      are not counted;
    * d: those of them weighed in the month;
    * n: those of them weighed this month and last month whose weight rose (latest reading of
      each month);
    * d_over_s, n_over_d: the ratios in percent (NULL when the denominator is 0).

    Eligibility is counted from +1/-1 events per child (birth month, 60 months later)
    summed along the months of each village, so no children x months grid is built.
    """
    village = places.select("lokasi_id", "desa_kel")
    kids = (children.where(F.col("tgl_lahir").isNotNull()).select("balita_id", "lokasi_id", "tgl_lahir")
            .join(village, "lokasi_id", "left"))
    born = month_start("tgl_lahir")
    events = (kids.select("desa_kel", born.alias("month"), F.lit(1).alias("delta"))
              .unionByName(kids.select("desa_kel", F.add_months(born, 60).alias("month"), F.lit(-1).alias("delta"))))
    counted = kids.select("balita_id", born.alias("born"))
    dated = (facts.where(F.col("date_id").isNotNull()).withColumn("month", month_start("date_id"))
             .join(counted, "balita_id").where((F.col("born") <= F.col("month"))
                                               & (F.col("month") < F.add_months("born", 60))))
    weighed = dated.groupBy("desa_kel", "month").agg(F.count_distinct("balita_id").alias("d"))
    grid = (events.unionByName(weighed.select("desa_kel", "month", F.lit(0).alias("delta")))
            .groupBy("desa_kel", "month").agg(F.sum("delta").alias("delta")))
    # one row per (village, month with an event or a weighing): a few hundred per village
    eligible = grid.select("desa_kel", "month", F.sum("delta").over(
        Window.partitionBy("desa_kel").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    per_child = (dated.where(F.col("berat").isNotNull()).groupBy("desa_kel", "balita_id", "month")
                 .agg(F.max_by("berat", F.struct("date_id", "pengukuran_id")).alias("w")))
    # the village follows from the child, so child and month identify the previous month's weight
    prev = per_child.select("balita_id", F.add_months("month", 1).alias("month"), F.col("w").alias("w_prev"))
    gained = (per_child.join(prev, ["balita_id", "month"])
              .where(F.col("w") > F.col("w_prev"))
              .groupBy("desa_kel", "month").agg(F.count(F.lit(1)).alias("n")))
    key = ["desa_kel", "month"]
    null_safe = [weighed[k].eqNullSafe(eligible[k]) for k in key]
    out = weighed.join(eligible, null_safe, "left").select(weighed.desa_kel, weighed.month, "s", "d")
    out = out.join(gained, [out[k].eqNullSafe(gained[k]) for k in key], "left").select(
        out.desa_kel, out.month, F.coalesce("s", F.lit(0)).cast("long").alias("s"), "d",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return out.select("desa_kel", "month", "s", "d", "n",
                      R.rate_from("d", "s").alias("d_over_s"), R.rate_from("n", "d").alias("n_over_d"))


# Plausibility limits for z-scores used when screening growth data (WHO flagging rules):
# height-for-age outside [-6, 6], weight-for-age outside [-6, 5], weight-for-height outside [-5, 5].
PLAUSIBLE = {"zs_tb_u": (-6, 6), "zs_bb_u": (-6, 5), "zs_bb_tb": (-5, 5)}


def implausible_zscores(facts: DataFrame) -> DataFrame:
    """Per village and month, readings whose z-scores fall outside the plausibility limits."""
    flags = {c: F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False)) for c, (lo, hi) in PLAUSIBLE.items()}
    any_flag = flags["zs_tb_u"] | flags["zs_bb_u"] | flags["zs_bb_tb"]
    return (facts.where(F.col("date_id").isNotNull())
            .groupBy("desa_kel", month_start("date_id").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count_if(flags["zs_tb_u"]).alias("n_flag_tb_u"),
                 F.count_if(flags["zs_bb_u"]).alias("n_flag_bb_u"),
                 F.count_if(flags["zs_bb_tb"]).alias("n_flag_bb_tb"),
                 F.count_if(any_flag).alias("n_flagged")))


def time_to_recovery(facts: DataFrame) -> DataFrame:
    """How long stunting lasts: the share of episodes still going on after so many days.

    An episode runs from a child's first stunted day to its next scored day that isn't. Episodes
    without one count as at risk up to the child's last scored day (a product-limit estimate), so children not
    seen again neither count as recovered nor drop out.
    """
    days = (facts.where(F.col("date_id").isNotNull() & F.col("zs_tb_u").isNotNull()).groupBy("balita_id", "date_id")
            .agg((F.max_by("zs_tb_u", "pengukuran_id") < STUNT.cutoff).alias("stunted")))
    child = Window.partitionBy("balita_id").orderBy("date_id")
    begins = F.col("stunted") & ~F.lag("stunted", 1, False).over(child)
    episodes = (days.withColumn("begins", begins).withColumn("episode", F.sum(F.col("begins").cast("int")).over(child))
                .where("episode > 0").groupBy("balita_id", "episode")
                .agg(F.min("date_id").alias("start"), F.max("date_id").alias("last"),
                     F.min(F.when(~F.col("stunted"), F.col("date_id"))).alias("recovered")))
    lengths = (episodes.groupBy(F.datediff(F.coalesce("recovered", "last"), "start").alias("days"))
               .agg(F.count("recovered").alias("n_recovered"), F.count_if(F.col("recovered").isNull()).alias("n_unfinished")))
    # one row per length in days, so the order fits into one task
    longer, shorter = Window.orderBy(F.desc("days")), Window.orderBy("days")
    at_risk = lengths.withColumn("n_at_risk", F.sum(F.col("n_recovered") + F.col("n_unfinished")).over(longer))
    return at_risk.select("days", "n_at_risk", "n_recovered", "n_unfinished",
                          F.product(1 - F.col("n_recovered") / F.col("n_at_risk")).over(shorter).alias("still_stunted"))


def smoothed_village_rates(facts: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Stunting rates per village, drawn towards the district's rate where few readings back them.

    The spread between a district's villages beyond what chance gives tells how far a village's own
    rate can be trusted; without any, all villages get the district's rate.
    """
    district = ["prov", "kab_kota", "kec"]
    villages = (period(facts, year, month).where(F.col("zs_tb_u").isNotNull()).groupBy(*district, "desa_kel")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(STUNT.past()).alias("k")))
    # one row per village
    around = Window.partitionBy(*district)
    p, m, chance = F.col("k") / F.col("n"), F.col("m"), F.col("m") * (1 - F.col("m"))
    found = (villages.withColumn("all", F.sum("n").over(around)).withColumn("m", F.sum("k").over(around) / F.col("all"))
             .withColumn("spread", F.sum(F.col("n") * (p - m) * (p - m)).over(around) / F.col("all")
                         - chance * F.count(F.lit(1)).over(around) / F.col("all")))
    trust = F.when(F.col("spread") > 0, F.col("spread") / (F.col("spread") + chance / F.col("n"))).otherwise(0.0)
    return found.select(*district, "desa_kel", F.col("n").alias("n_scored"), (100 * p).alias("rate"),
                        (100 * m).alias("district_rate"), (100 * (m + (p - m) * trust)).alias("smoothed"))
