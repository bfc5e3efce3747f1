"""The month-partitioned store: one-step replacement, stops at every point, and compaction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import rows
from pedalcast.sources.history_store import HistoryStore, is_scattered
from pedalcast.sources.tables import read_table


def fail(*args, **kwargs):
    raise OSError("the disk is full")


def fill_one_month(store, keyed, fill=HistoryStore._fill):
    """Stops after it wrote the first of several months."""
    first = keyed.agg(F.min("year_month")).first()[0]
    fill(store, keyed.where(F.col("year_month") == first))
    fail()


@pytest.fixture
def demand(spark, sf0001):
    return read_table(spark, sf0001, "demand_history").persist()


@pytest.mark.parametrize("stop", ["_fill", "_publish"])
def test_a_stopped_replacement_changes_nothing(spark, tmp_path, monkeypatch, demand, stop):
    store = HistoryStore(spark, str(tmp_path / "s"))
    store.write_months(demand, progress={"job": 1})
    with monkeypatch.context() as patch:
        patch.setattr(HistoryStore, stop, fill_one_month if stop == "_fill" else fail)
        with pytest.raises(OSError):
            store.write_months(demand.withColumn("trip_count", F.lit(0).cast("long")), expired=[202401], progress={"job": 2})
    assert rows(store.read().toPandas()) == rows(demand.toPandas()) and store.progress("job") == 1


def test_queries_that_began_earlier_can_finish(spark, tmp_path, demand):
    store = HistoryStore(spark, str(tmp_path / "s"))
    store.write_months(demand)
    earlier = store.read()
    store.write_months(store.read([202405]).withColumn("trip_count", F.lit(7).cast("long")), [202405], expired=[202312])
    assert rows(earlier.toPandas()) == rows(demand.toPandas())
    assert {r.trip_count for r in store.read([202405]).collect()} == {7} and 202312 not in store.months()
    files = len(list((tmp_path / "s").rglob("part-*.parquet")))
    store.clear_retired()
    now = rows(store.read().toPandas())
    assert spark.read.parquet(str(tmp_path / "s/year_month=202312/slot=0")).count() == 0
    store.clear_retired()
    assert rows(store.read().toPandas()) == now and len(list((tmp_path / "s").rglob("part-*.parquet"))) == files


def test_scattered_files():
    assert is_scattered([1, 1], 10) and is_scattered([5] * 9, 20)
    assert not is_scattered([], 10) and not is_scattered([500], 10) and not is_scattered([9, 9, 9, 9, 1], 10)


def test_compaction(spark, tmp_path, demand):
    store = HistoryStore(spark, str(tmp_path / "s"))
    doubled = demand.unionByName(demand.where("hour_of_day < 12"))  # repeats must stay
    store.write_months(doubled.repartition(12), even_files=False)
    before, size = store.file_sizes(), 9000
    assert all(len(f) > 2 for f in before.values())
    assert store.compact(size) == list(before)
    after = store.file_sizes()
    for month, files in after.items():
        assert len(files) == 1 if sum(files) <= size else len(files) <= 2 * -(-sum(files) // size), (month, files)
    assert rows(store.read().toPandas()) == rows(doubled.toPandas())
    files = sorted(store.read().inputFiles())
    assert store.compact(size) == [] and sorted(store.read().inputFiles()) == files


@pytest.mark.parametrize("stop", ["_fill", "_publish"])
def test_a_stopped_compaction_leaves_each_row_once(spark, tmp_path, monkeypatch, demand, stop):
    store = HistoryStore(spark, str(tmp_path / "s"))
    store.write_months(demand.repartition(8), even_files=False)
    with monkeypatch.context() as patch:
        patch.setattr(HistoryStore, stop, fill_one_month if stop == "_fill" else fail)
        with pytest.raises(OSError):
            store.compact()
    assert rows(store.read().toPandas()) == rows(demand.toPandas())
    assert len(store.compact()) == len(store.months()) and rows(store.read().toPandas()) == rows(demand.toPandas())
