import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from velora.operators.ordered import mid_ranks, running_totals, split_position, temporal_split


def test_running_totals_exact_for_any_number_of_ranges(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(1, 5)) for g in ("a", "b") for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    expected = pd.DataFrame(rows, columns=["g", "v", "w"]).sort_values(["g", "v"])
    expected["cum"] = expected.groupby("g")["w"].cumsum()
    for n_ranges in (1, 7, 40):
        got = running_totals(df, "v", ["w"], by=["g"], n_ranges=n_ranges).toPandas().sort_values(["g", "v"])
        assert got["cum_w"].tolist() == expected["cum"].tolist()


def test_mid_ranks_match_average_ranks(spark):
    values = [3.0, 1.0, 3.0, 2.0, 5.0, 3.0, 1.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: r.rk for r in mid_ranks(df, "x", "rk").collect()}
    s = pd.Series([v for v in values if v is not None])
    assert got == dict(zip(s, s.rank(method="average")))


def test_split_position_exact():
    assert [split_position(n, 0.2) for n in (0, 1, 5, 10, 11, 1001)] == [0, 0, 4, 8, 8, 800]


def test_temporal_split_matches_a_full_sort_with_ties(spark):
    base = dt.datetime(2026, 7, 1)
    rows = []
    for i in range(57):
        t = base + dt.timedelta(minutes=i // 3)
        rows.append((f"R{(i * 7) % 57:03d}", t, t + dt.timedelta(minutes=5 + i % 4), "f1"))
    rows.append(rows[30])
    df = spark.createDataFrame(rows, "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, source_file string")
    out = temporal_split(df, 0.2).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0], r[2], r[3]))
    k = split_position(len(rows), 0.2)
    train = sorted(r for r in ordered[:k])
    assert sorted((r.ride_id, r.started_at, r.ended_at, r.source_file) for r in out if r.side == "train") == train
    assert {r.cut_time for r in out} == {ordered[k][1]}
    assert max(r.started_at for r in out if r.side == "train") <= min(r.started_at for r in out if r.side == "test")


def test_exact_quantiles_match_numpy_with_ties_groups_and_nulls(spark):
    import numpy as np
    from velora.operators.ordered import exact_quantiles
    rnd = random.Random(9)
    rows = [(g, float(rnd.randint(0, 40))) for g in ("a", "b") for _ in range(301 if g == "a" else 50)]
    rows += [("a", None), ("b", float("nan")), ("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = (0.0, 0.05, 0.5, 0.95, 0.999, 1.0)
    got = {r.g: [r[f"q{i}"] for i in range(len(qs))] for r in exact_quantiles(df, "x", qs, by=["g"]).collect()}
    for g in ("a", "b", "c"):
        xs = [x for k, x in rows if k == g and x is not None and x == x]
        assert np.allclose(got[g], np.quantile(xs, qs))
    whole = exact_quantiles(df, "x", qs).first()
    xs = [x for _, x in rows if x is not None and x == x]
    assert np.allclose([whole[f"q{i}"] for i in range(len(qs))], np.quantile(xs, qs))


def test_exact_quantiles_need_no_cartesian_product(spark):
    from velora.operators.ordered import exact_quantiles
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        out = exact_quantiles(spark.range(100).select(F.col("id").cast("double").alias("x")), "x", [0.5])
        assert "Cartesian" not in out._jdf.queryExecution().executedPlan().toString()
        assert out.first()[0] == 49.5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_range_holds_fewer_values_the_more_weights_they_have(spark):
    from velora.operators.ordered import VALUES_PER_RANGE, values_per_range, with_range
    assert values_per_range(1) == VALUES_PER_RANGE
    assert values_per_range(31) * (2 * 31 + 6) <= VALUES_PER_RANGE * 8
    edges = [float(e) for e in range(0, 2000, 2)]
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.5,), (2.0,), (1998.0,), (5000.0,)], "v double")
    assert [int(r._range) for r in with_range(df, "v", edges).orderBy("v").collect()] == [0, 1, 1, 2, 1000, 1000]


def test_exact_quantiles_order_only_the_ranges_that_hold_them(spark, monkeypatch):
    import numpy as np
    from velora.operators import ordered
    sorted_rows, totals = [], ordered.running_totals
    monkeypatch.setattr(ordered, "SORTED_AT_ONCE", 100)
    monkeypatch.setattr(ordered, "running_totals", lambda df, value, *args, **kw: sorted_rows.append(df.count()) or totals(df, value, *args, **kw))
    monkeypatch.setattr(ordered, "QUANTILE_RANGES", 20)
    rnd = random.Random(5)
    rows = [(g, rnd.choice([3.0, rnd.random() * 10]), rnd.randint(1, 3)) for g in ("a", None) for _ in range(2000)] + [("b", 4.0, 1)]
    df = spark.createDataFrame(rows, "g string, x double, w long")
    qs = (0.0, 0.1, 0.5, 0.999, 1.0)
    for r in ordered.exact_quantiles(df, "x", qs, by=["g"], weight="w").collect():
        values = [x for g, x, w in rows if g == r.g for _ in range(w)]
        assert np.allclose([r[f"q{i}"] for i in range(len(qs))], np.quantile(values, qs))
    assert max(sorted_rows) <= 3 * 20
