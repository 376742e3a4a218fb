"""Totals are the same to the last bit, whatever the order and partitions of the rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from statmart.operators.aggregate import exact_totals
from statmart.plans import jobs
from statmart.sources.lake import read_observations


def test_totals_are_exact_for_all_sizes_of_numbers(spark):
    random.seed(4)
    groups = {
        "cents": [random.randrange(10**9) / 100 for _ in range(3000)],
        "mixed": [random.choice([-1, 1]) * random.random() * 10.0 ** random.randrange(-30, 30) for _ in range(3000)],
        "cancel": [1e16, 1.0, -1e16, 3.5, 2.0**-40], "wide": [1.7e308, 5e-324, -1.6e308, 2.5e-300], "zero": [0.0, -0.0],
        "large": [float(2**70 + 2**18)] * 7, "infinite": [1.0, math.inf, 5.0], "none": [math.inf, -math.inf, 1.0],
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    found = []
    for parts in (1, 9):
        random.shuffle(rows)
        df = spark.createDataFrame(rows, "name string, x double").repartition(parts)
        found.append({r.name: r.total for r in exact_totals(df, ["name"], "x", "total").collect()})
    assert repr(sorted(found[0].items())) == repr(sorted(found[1].items()))
    assert math.isnan(found[0].pop("none")) and found[0].pop("infinite") == math.inf
    assert found[0] == {name: pytest.approx(math.fsum(groups[name]), rel=1e-15, abs=0) for name in found[0]}


def test_marts_are_the_same_for_any_order_of_rows(spark, mid_dir):
    obs = read_observations(spark, mid_dir)
    mixed = obs.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(4))
    for (name, one), other in zip(jobs.compute_marts(obs)[0].items(), jobs.compute_marts(mixed)[0].values()):
        assert sorted(map(repr, one.collect())) == sorted(map(repr, other.collect())), name
