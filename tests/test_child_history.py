"""Versions of made-up children's records, against applying one delivery row after another."""

import datetime as dt
import random

from growthwatch.plans.child_history import ATTRIBUTES, ChildHistory
from growthwatch.schemas import BALITA, LOKASI

NAN = float("nan")
ROWS = "baris_id long, tanggal_terima date, nik string, nama string, jk string, tgl_lahir date, bb_lahir double, tb_lahir double, nama_ortu string, desa_kel string"


def given(value):
    return None if value is None or value != value or value in ("-", "") else value


def expected(children, rows):
    places, state, found = {1: "W", 2: "-"}, {}, []
    for c in sorted(children, key=lambda c: c[0]):
        if c[1] is not None and c[1] not in state:
            state[c[1]] = {k: given(v) for k, v in zip(ATTRIBUTES, (*c[2:8], places.get(c[8])))}
            found.append([c[1], 1, *state[c[1]].values(), None, None])
    for day in sorted({r[1] for r in rows if r[1]}):
        before = {n: dict(s) for n, s in state.items()}
        for r in sorted((r for r in rows if r[1] == day and r[2] is not None), key=lambda r: r[0]):
            now = state.setdefault(r[2], dict.fromkeys(ATTRIBUTES))
            now.update({k: v for k, v in zip(ATTRIBUTES, map(given, r[3:])) if v is not None})
        for nik, now in state.items():
            if now != before.get(nik):
                earlier = [f for f in found if f[0] == nik]
                if earlier:
                    earlier[-1][-1] = day
                found.append([nik, len(earlier) + 1, *now.values(), day, None])
    return sorted(map(tuple, found), key=str)


def test_history_equals_replaying_all_deliveries(spark, scratch):
    draw = random.Random(2)
    days = [dt.date(2023, m, 5) for m in range(1, 6)]

    def attributes():
        return (draw.choice(["A", "a", "A ", None, "-"]), draw.choice(["L", "P", None]), draw.choice([None, dt.date(2021, 1, 1)]),
                draw.choice([3.0, 3.5, NAN, None]), draw.choice([50.0, None]), draw.choice(["X/Y", "", None]))

    children = [(i, draw.choice([None, "0", *(str(n) for n in range(12))]), *attributes(), draw.choice([1, 2, 9, None])) for i in range(15)]
    rows = [(i, draw.choice([None, *days]), draw.choice([None, *(str(n) for n in range(20))]), *attributes(), draw.choice(["V", "W", None]))
            for i in range(150)]
    rows += [rows[5], (1000, days[-1], "new", *[None] * 7)]
    places = spark.createDataFrame([(1, *"PKCM", "W", "A"), (2, *"PKCM", "-", "A")], LOKASI)
    stored, told = spark.createDataFrame(children, BALITA), spark.createDataFrame(rows, ROWS)
    want = expected(children, rows)

    at_once, by_day = ChildHistory(spark, f"{scratch}/a"), ChildHistory(spark, f"{scratch}/b")
    at_once.start(stored, places)
    at_once.add(told)
    assert sorted(map(tuple, at_once.table().collect()), key=str) == want
    by_day.start(stored, places)
    for upto in (days[1], days[3], days[4], days[0]):  # the last one has been applied before
        by_day.add(told.where(told.tanggal_terima <= upto))
    by_day.start(stored, places)
    assert sorted(map(tuple, ChildHistory(spark, f"{scratch}/b").table().collect()), key=str) == want
