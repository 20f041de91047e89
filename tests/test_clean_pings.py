"""Loads of the clean ping table, in any order and repeated."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.reference import multiset
from tripframe.functions.timestamps import epoch_seconds, utc_day
from tripframe.operators.pings import dedup_pings, flatten_pings, ping_quarantine, valid_raw_pings
from tripframe.plans import clean_pings
from tripframe.plans.clean_pings import CLEAN_PING_SCHEMA, load_clean_pings, read_clean_pings, read_unusable_pings
from tripframe.sources.intermediate import saved
from tripframe.sources.pings import RAW_PING_SCHEMA, read_pings


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.startswith("part")}


@pytest.fixture
def tables(tmp_path):
    return str(tmp_path / f"clean-{uuid.uuid4().hex}"), str(tmp_path / f"unusable-{uuid.uuid4().hex}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loads_in_any_order_equal_one_load(spark, data_dir, tables, scale):
    pings, e = read_pings(spark, f"{data_dir}/{scale}/gps_pings.parquet"), epoch_seconds(F.col("captured_timestamp"))
    want = flatten_pings(dedup_pings(valid_raw_pings(pings))).withColumns({"epoch_s": e, "capture_day": utc_day(e)})
    for part in (F.col("day") >= "2026-03-06", F.col("day") < "2026-03-04", F.lit(True)):
        load_clean_pings(spark, pings.where(part), *tables)
    assert multiset(read_clean_pings(spark, tables[0]).collect()) == multiset(want.select(*CLEAN_PING_SCHEMA.names).collect())
    bad = ping_quarantine(pings)
    assert multiset(read_unusable_pings(spark, tables[1]).select(*bad.columns).collect()) == multiset(bad.collect())
    before = [_files(t) for t in tables]
    assert load_clean_pings(spark, pings.where("day >= '2026-03-05'"), *tables) == []
    assert [_files(t) for t in tables] == before


def test_only_days_with_news_are_written_again(spark, tables):
    def rows(*some):
        return spark.createDataFrame([(i, "j", f"2026-03-0{day}T10:00:00.000+0000", (1.0, 2.0), None, f"2026-03-0{landed}", 10)
                                      for i, day, landed in some], RAW_PING_SCHEMA)
    assert load_clean_pings(spark, rows(("a", 2, 2), ("b", 3, 3), ("c", 4, 6)), *tables) == ["2026-03-02", "2026-03-03", "2026-03-04"]
    before = _files(tables[0])
    # A copy of c that landed earlier was captured on another day, which leaves its old day empty.
    assert load_clean_pings(spark, rows(("d", 3, 5), ("a", 9, 5), ("c", 5, 5)), *tables) == ["2026-03-03", "2026-03-04", "2026-03-05"]
    kept = {r.data_point_id: r.capture_day for r in read_clean_pings(spark, tables[0]).collect()}
    assert kept == {"a": "2026-03-02", "b": "2026-03-03", "c": "2026-03-05", "d": "2026-03-03"}
    after = _files(tables[0])
    assert {f for f in before if "03-02" in f} <= set(after) and all(after[f] == before[f] for f in before if f in after)


def test_empty_load(spark, tables):
    assert load_clean_pings(spark, spark.createDataFrame([], RAW_PING_SCHEMA), *tables) == []
    assert read_clean_pings(spark, tables[0]).count() == 0 and read_unusable_pings(spark, tables[1]).count() == 0


def test_new_rows_are_stored_once_before_the_table(spark, tables, monkeypatch):
    stored = []

    def counted(rows, name):
        rows = saved(rows, name)
        stored.append(rows.count())
        return rows
    monkeypatch.setattr(clean_pings, "saved", counted)

    def rows(*some):
        return spark.createDataFrame([(i, "j", f"2026-03-02T10:00:0{s}.000+0000", (1.0, 2.0), None, f"2026-03-0{landed}", 10)
                                      for i, s, landed in some], RAW_PING_SCHEMA)
    load_clean_pings(spark, rows(("a", 5, 2), ("b", 5, 2), ("c", 5, 2), ("d", 5, 4)), *tables)
    assert sum(stored) == 4
    # Copies that landed in the same folder are ordered by their capture time.
    load_clean_pings(spark, rows(("a", 4, 2), ("b", 6, 2), ("c", 4, 3), ("d", 6, 3)), *tables)
    kept = {r.data_point_id: r.captured_timestamp[18] for r in read_clean_pings(spark, tables[0]).collect()}
    assert kept == {"a": "4", "b": "5", "c": "5", "d": "6"}
