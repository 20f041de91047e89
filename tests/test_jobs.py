"""The five jobs end to end on files: pings -> trips CSV -> extracts."""

import collections
import glob
import os

import pytest
from tripframe.plans.jobs import  run_target


def _csv_parts(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def test_unknown_target_and_bad_length(spark, tmp_path):
    with pytest.raises(ValueError):
        run_target(spark, "nope", "x", str(tmp_path / "o"))
    with pytest.raises(ValueError):
        run_target(spark, "filter_distance", "x", str(tmp_path / "o"), "12.5")


def _rows(df):
    return collections.Counter(map(str, df.collect()))
