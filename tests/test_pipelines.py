"""Pipelines over the smallest test tables: restarts, reruns and incremental refresh."""

import os

import pytest
from growthwatch.plans.warehouse import STAR_ORDER, Warehouse, refresh_warehouse
from growthwatch.sources.tables import Sources


@pytest.fixture()
def small(spark, data_root):
    return Sources(spark, os.path.join(data_root, "sf0.001"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_twice_gives_identical_tables(spark, small, scratch):
    refresh_warehouse(spark, small, f"{scratch}/a", "day1")
    refresh_warehouse(spark, small, f"{scratch}/b", "day1")
    a, b = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    for t in STAR_ORDER:
        assert same_rows(a.table(t), b.table(t)), t


def test_merging_folders_keeps_the_rows(spark, small, scratch):
    from growthwatch.sources.tables import TableLog

    log = TableLog(spark, f"{scratch}/t", None)
    log.append(small.lokasi, "a")
    log.append(small.lokasi.limit(5), "b")
    before = log.read()
    n = before.count()
    assert log.replace(before.repartition(2), "c")["n_rows"] == n
    assert len(log.live()) == 1
    assert same_rows(log.read(), before)
    assert TableLog(spark, f"{scratch}/t", None).read().count() == n


def test_one_writer_at_a_time(spark, scratch):
    from growthwatch.session import writer_lock

    with writer_lock(spark, scratch, "run-a"):
        with pytest.raises(RuntimeError):
            with writer_lock(spark, scratch, "run-b"):
                pass
    # a run that failed keeps its lock: only the same run can resume
    with pytest.raises(ValueError):
        with writer_lock(spark, scratch, "run-c"):
            raise ValueError("stopped part way")
    with pytest.raises(RuntimeError):
        with writer_lock(spark, scratch, "run-d"):
            pass
    with writer_lock(spark, scratch, "run-c"):
        pass
    with writer_lock(spark, scratch, "run-d"):
        pass
