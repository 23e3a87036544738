"""Prevalence measures, percent labels and target messages.

A rate over a set of readings is ``(k / n) * 100`` in double precision, where n
counts non-NULL scores and k those past the cut-off; it is NULL when n = 0.
Rates count readings, not children, and each indicator has its own denominator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Indicator:
    key: str          # measure name in long-form output
    score: str        # z-score column
    op: str           # '<' or '>'
    cutoff: float
    target: float     # the safe limit, in percent
    title: str        # how messages name the indicator

    def past(self, score: Column | None = None) -> Column:
        z = F.col(self.score) if score is None else score
        return z < self.cutoff if self.op == "<" else z > self.cutoff

    def with_target(self, target: float) -> "Indicator":
        return Indicator(self.key, self.score, self.op, self.cutoff, target, self.title)


# The four indicators with their cut-offs and targets. Overweight uses weight-for-age.
# The underweight target is 13 in the published captions and messages (the workbook
# formulas use 16); pass another target with ``Indicator.with_target``.
STUNTING = Indicator("stunting", "zs_tb_u", "<", -2, 16, "stunting")
WASTING = Indicator("wasting", "zs_bb_tb", "<", -2, 7.3, "Wasting")
UNDERWEIGHT = Indicator("underweight", "zs_bb_u", "<", -2, 13, "Underweight")
OVERWEIGHT = Indicator("overweight", "zs_bb_u", ">", 2, 3, "Overweight")
INDICATORS = (STUNTING, WASTING, UNDERWEIGHT, OVERWEIGHT)
BY_KEY = {i.key: i for i in INDICATORS}

MET_TEMPLATE = ("Target Terpenuhi: Angka {name} ", " di bawah batas aman {target}%. Lanjutkan upaya baik ini!")
MISSED_TEMPLATE = ("Di Luar Target: Angka {name} ", " melebihi batas aman {target}%. Perlu aksi pencegahan lebih kuat.")


def counts(ind: Indicator, prefix: str | None = None) -> list[Column]:
    """Partial-aggregatable counts behind a rate: ``<key>_k`` and ``<key>_n``."""
    p = prefix or ind.key
    return [F.count_if(ind.past()).alias(f"{p}_k"), F.count(ind.score).alias(f"{p}_n")]


def rate_from(k: Column | str, n: Column | str) -> Column:
    """(k / n) * 100 as a double; NULL when n = 0."""
    k = F.col(k) if isinstance(k, str) else k
    n = F.col(n) if isinstance(n, str) else n
    return F.try_divide(k.cast("double"), F.when(n != 0, n.cast("double"))) * F.lit(100.0)


def rate(ind: Indicator) -> Column:
    """The indicator's rate as one aggregate expression."""
    return rate_from(F.count_if(ind.past()), F.count(ind.score))


def hundredths(k: str, n: str) -> Column:
    """The rate in hundredths of a percent, rounded half up: (20000k + n) div 2n in exact integer arithmetic."""
    kk, nn = f"CAST(`{k}` AS BIGINT)", f"CAST(`{n}` AS BIGINT)"
    return F.expr(f"CASE WHEN {nn} > 0 THEN ({kk} * 20000 + {nn}) div ({nn} * 2) END")


def short_label(h: Column) -> Column:
    """'0.56%', '16%', '7.3%': hundredths written without trailing zeros."""
    whole = (h / 100).cast("long").cast("string")
    frac = h % 100
    text = (F.when(frac == 0, whole)
            .when(frac % 10 == 0, F.concat(whole, F.lit("."), (frac / 10).cast("long").cast("string")))
            .otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 2, "0"))))
    return F.when(h.isNotNull(), F.concat(text, F.lit("%")))


def fixed_label(h: Column) -> Column:
    """'16.00%', '7.30%': exactly two decimals with thousands separators."""
    exact = (h.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    return F.when(h.isNotNull(), F.concat(F.format_number(exact, 2), F.lit("%")))


def target_text(target: float) -> str:
    """A target as the messages print it: 16, 7.3, 13, 3."""
    return f"{target:g}"


def below_target(r: Column, ind: Indicator) -> Column:
    return F.when(r < ind.target, r)


def above_target(r: Column, ind: Indicator) -> Column:
    return F.when(r > ind.target, r)


def met_message(r: Column, label: Column, ind: Indicator) -> Column:
    """Shown unless the rate is above target (so both messages show when it equals the target)."""
    head, tail = (t.format(name=ind.title, target=target_text(ind.target)) for t in MET_TEMPLATE)
    return F.when(r.isNotNull() & ~(r > ind.target), F.concat(F.lit(head), label, F.lit(tail)))


def missed_message(r: Column, label: Column, ind: Indicator) -> Column:
    """Shown unless the rate is below target."""
    head, tail = (t.format(name=ind.title, target=target_text(ind.target)) for t in MISSED_TEMPLATE)
    return F.when(r.isNotNull() & ~(r < ind.target), F.concat(F.lit(head), label, F.lit(tail)))
