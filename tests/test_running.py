"""Running sums dealt over many ranges equal those of a single range."""

from __future__ import annotations

import random

from churnwatch.operators.running import cumulative, exact_quantiles, sorted_ranges


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ranges_give_the_sums_of_one_range(spark):
    rng = random.Random(7)
    rows = []
    for g, size in (("hot", 3000), ("a", 40), ("b", 1)):  # one group holds most rows
        values = rng.sample(range(100000), size)
        rows += [(g, float(v), rng.randint(0, 5), float(rng.random())) for v in values]
    df = spark.createDataFrame(rows, "g string, v double, c bigint, m double")
    cols = ["g", "v", "cum_c", "run_m", "next_value"]
    one = cumulative(df, ["g"], "v", ["c"], 1, with_next=True, max_cols=["m"])
    many = cumulative(df, ["g"], "v", ["c"], 16, with_next=True, max_cols=["m"])
    assert _rows(one, cols) == _rows(many, cols)
    pieces = sorted_ranges(df, ["g"], ["v"], 16).where("g = 'hot'").select("_bucket").distinct()
    assert pieces.count() > 10  # the dominant group is spread over tasks


def test_ranges_with_ties(spark):
    rng = random.Random(11)
    drawn = [("g", float(rng.randint(0, 300)), rng.randint(0, 1), 1, float(i)) for i in range(2000)]
    # one row per (value, side): the ordering key must be distinct within a group
    rows = list({(r[1], r[2]): r for r in drawn}.values())
    df = spark.createDataFrame(rows, "g string, v double, side int, c bigint, m double")
    cols = ["g", "v", "side", "cum_c", "run_m"]
    one = cumulative(df, ["g"], "v", ["c"], 1, max_cols=["m"], tie_col="side")
    many = cumulative(df, ["g"], "v", ["c"], 8, max_cols=["m"], tie_col="side")
    assert _rows(one, cols) == _rows(many, cols)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = random.Random(3)
    values = [float(rng.randint(0, 50)) for _ in range(999)]
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    df = spark.createDataFrame([("g", v, c) for v, c in counts.items()], "g string, value double, cnt bigint")
    probs = [0.1, 0.25, 0.5, 0.9]
    for ranges in (1, 8):
        got = exact_quantiles(df, ["g"], "value", probs, ranges=ranges).first()["quantiles"]
        assert np.allclose(got, np.quantile(values, probs))
