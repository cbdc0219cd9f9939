"""Operators on small hand-made rows: worked cases, edge rules and planted signals."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from gridflux.functions.numeric import fixed_decimals
from gridflux.functions.parse import parse_hour, parse_month, parse_number
from gridflux.operators import align, decompose, forecast, gaps, models, reshape
from gridflux.operators import weather as wx
from gridflux.plans import gas, outlooks

T0 = datetime(2025, 1, 1)


def hours(n: int, start: datetime = T0) -> list[datetime]:
    return [start + timedelta(hours=i) for i in range(n)]


def series(spark, values, key="a", start=T0, name="mw"):
    rows = [(key, t, v) for t, v in zip(hours(len(values), start), values)]
    return spark.createDataFrame(rows, f"k string, ts timestamp_ntz, {name} double")


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def close(xs, ys, tol=1e-6):
    return len(xs) == len(ys) and all(
        (x is None and y is None) or (x is not None and y is not None and abs(x - y) <= tol)
        for x, y in zip(xs, ys))


def test_parse_text_fields(spark):
    # Made-up feed text: valid and malformed hours, numbers and months.
    rows = [("2025-04-05T11", " 1250 ", "2019-01"), ("2025-02-30T05", "1,250", "2023-13"),
            ("2024-07-01 05:00", "12e2", "2021-00"), ("T12", "NaN", "2024-02"),
            ("", "-", None), (None, "-3.5", "2024-2"), ("2024-07-01 05:30", ".5", "")]
    df = spark.createDataFrame(rows, "p string, v string, m string")
    out = df.select(parse_hour("p").alias("h"), parse_number("v").alias("x"),
                    parse_month("m").alias("mo")).collect()
    assert [r.h for r in out] == [datetime(2025, 4, 5, 11), None, datetime(2024, 7, 1, 5),
                                  None, None, None, None]
    assert [r.x for r in out] == [1250.0, None, 1200.0, None, None, -3.5, 0.5]
    assert [r.mo for r in out] == [date(2019, 1, 1), None, None, date(2024, 2, 1), None, None,
                                   None]


def test_fixed_decimals_round_the_stored_double(spark):
    # 0.1235 is stored just below the tie and 2.0005 just above, 0.0625 and 1.0625 are exact ties,
    # and random values of many digits check against Python's exact formatting.
    import random
    rng = random.Random(7)
    values = [0.1235, -0.1235, 2.0005, 0.0625, 1.0625, -0.0001, 1250.0, 0.0015, 1e-9, None]
    values += [123456789012345.672, 1e17, -3e18, 2.0 ** 62, 0.9996, 7.9999]
    values += [rng.uniform(-5000, 5000) for _ in range(2000)]
    values += [round(rng.uniform(-5000, 5000), rng.randint(3, 5)) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(fixed_decimals("x", 3)).collect()]
    assert got[:10] == ["0.123", "-0.123", "2.001", "0.062", "1.062", "-0.000", "1250.000",
                        "0.002", "0.000", None]
    assert got[10:] == ["%.3f" % v for v in values[10:]]


def test_fold_categories_sums_sources_and_drops_them(spark):
    rules = spark.createDataFrame([("R", "OIL", "OTH"), ("R", "GEO", "OTH"), ("R", "SNB", "BAT"),
                                   ("R", "SNB", "OTH")],
                                  "region string, source_name string, target_name string")
    rows = [("x", "R", 1, "OTH", 1.0), ("x", "R", 1, "OIL", None), ("x", "R", 2, "OTH", None),
            ("x", "R", 2, "OIL", None), ("x", "R", 3, "GEO", 2.0), ("x", "R", 3, "SNB", 5.0),
            ("x", "R", 3, "NG", 9.0)]
    df = spark.createDataFrame(rows, "r string, region string, t int, fuel string, mw double")
    out = {(row.t, row.fuel): row.mw for row in
           reshape.fold_categories(df, rules, ["r", "region", "t"], "fuel", "mw").collect()}
    assert out == {(1, "OTH"): 1.0, (2, "OTH"): None, (3, "OTH"): 7.0, (3, "BAT"): 5.0,
                   (3, "NG"): 9.0}


def test_backfill_gated(spark):
    gated = series(spark, [None, 1.0, None, 3.0])
    out = gaps.backfill_gated(gated, ["k"], "mw", str(T0 + timedelta(hours=2)))
    assert column(out, "mw") == [1.0, 1.0, 3.0, 3.0]
    clean = series(spark, [0.0, 1.0, None, 3.0])
    out = gaps.backfill_gated(clean, ["k"], "mw", str(T0 + timedelta(hours=2)))
    assert column(out, "mw") == [0.0, 1.0, None, 3.0]


def test_extend_to_peer(spark):
    rows = [("a", t, c, p) for t, c, p in zip(hours(5), [1.0, None, 2.0, None, None],
                                              [1.0, 1.0, 1.0, 1.0, None])]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, bat double, ng double")
    assert column(gaps.extend_to_peer(df, ["k"], "bat", "ng"), "bat") == [1.0, None, 2.0, 2.0,
                                                                          None]


def test_interpolate_by_position(spark):
    df = series(spark, [None, 1.0, None, None, 4.0, None])
    assert close(column(gaps.interpolate_by_position(df, ["k"], "mw"), "mw"),
                 [1.0, 1.0, 2.0, 3.0, 4.0, 4.0])


def test_fill_edges_and_forward_fill(spark):
    df = series(spark, [None, 2.0, None, 5.0, None])
    assert column(gaps.fill_edges(df, ["k"], ["mw"]), "mw") == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert column(gaps.forward_fill(df, ["k"], ["mw"]), "mw") == [None, 2.0, 2.0, 5.0, 5.0]
    empty = series(spark, [None, None])
    assert column(gaps.fill_edges(empty, ["k"], ["mw"]), "mw") == [0.0, 0.0]


def test_seasonal_month_fill(spark):
    rows = [("R", "residential", date(2019 + i, 1, 1), v) for i, v in enumerate([10.0, None, 30.0])]
    df = spark.createDataFrame(rows, "region string, sector string, month date, mmcf double")
    out = gaps.seasonal_month_fill(df, "region", "sector", ["residential"], "mmcf")
    jan = out.filter(F.month("month") == 1).orderBy("month").collect()
    assert [r.mmcf for r in jan] == [10.0, 30.0, 30.0]
    assert [r.filled for r in jan] == [False, True, False]
    assert out.count() == 25  # every month from January 2019 to January 2021


def test_split_at_first_null(spark):
    out = gaps.split_at_first_null(series(spark, [1.0, 2.0, None, 4.0]), ["k"], "mw")
    assert column(out, "split") == ["train", "train", "predict", "predict"]
    assert gaps.split_at_first_null(series(spark, [1.0, 2.0]), ["k"], "mw").count() == 0


def test_centered_mean_even_frame(spark):
    df = series(spark, [float(i) for i in range(30)])
    out = column(gaps.centered_mean(df, ["k"], "mw", 24, 12), "smooth")
    # Row 0 sees rows 0..11 (12 values); row 12 sees rows 0..23.
    assert out[0] == pytest.approx(5.5) and out[12] == pytest.approx(11.5)


def test_hour_spine_fills_zero(spark):
    rows = [("a", T0, 1.0), ("a", T0 + timedelta(hours=3), None)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, mw double")
    out = align.fill_hour_gaps(df, ["k"], "mw").orderBy("ts").collect()
    assert [(r.mw, r.filled) for r in out] == [(1.0, False), (0.0, True), (0.0, True),
                                              (None, False)]


def test_attach_asof(spark):
    facts = spark.createDataFrame([("a", T0 + timedelta(hours=h), float(h)) for h in range(4)],
                                  "k string, ts timestamp_ntz, mw double")
    points = spark.createDataFrame([("a", T0 + timedelta(hours=1), 10.0),
                                    ("a", T0 + timedelta(hours=2), None),
                                    ("a", T0 + timedelta(minutes=150), 20.0)],
                                   "k string, ts timestamp_ntz, cap double")
    out = align.attach_asof(facts, points, ["k"], "cap").orderBy("ts").collect()
    assert [(r.mw, r.cap) for r in out] == [(0.0, None), (1.0, 10.0), (2.0, 10.0),
                                           (None, 20.0), (3.0, 20.0)]


def test_disaggregate_worked_cases(spark):
    totals = spark.createDataFrame([("R", s, date(2025, 1, 1), 120.0)
                                    for s in ("residential", "industrial")],
                                   "region string, sector string, month date, mmcf double")

    def run(temps):
        t = spark.createDataFrame([("R", h, v) for h, v in zip(hours(3), temps)],
                                  "region string, ts timestamp_ntz, mean_t double")
        out = gas.disaggregate(totals, t)
        return [column(out.filter(F.col("sector") == s), "mmcf")
                for s in ("residential", "industrial")]

    assert close(run([55.0, 70.0, 80.0])[0], [80.0, 0.0, 40.0])
    assert close(run([66.0, 70.0, 75.0])[0], [40.0, 40.0, 40.0])
    res, ind = run([55.0, None, 80.0])
    assert close(res, [80.0, None, 40.0]) and close(ind, [40.0, 40.0, 40.0])


def test_weighted_index(spark):
    stations = spark.createDataFrame([("s1", "R", 0.6, 0.6), ("s2", "R", 0.4, None)],
                                     "station_code string, region string, hdd_weight double, "
                                     "cdd_weight double")
    days = spark.createDataFrame([("s1", date(2025, 1, 1), 10.0, 1.0),
                                  ("s2", date(2025, 1, 1), 20.0, 5.0),
                                  ("s1", date(2025, 1, 2), 10.0, 1.0),
                                  ("s2", date(2025, 1, 2), None, None)],
                                 "station_code string, day date, hdd double, cdd double")
    out = wx.weighted_index(days, stations).orderBy("day").collect()
    assert [(r.hdd_index, r.cdd_index, r.complete) for r in out] == [(14.0, 0.6, True),
                                                                    (0.0, 0.6, False)]


def test_analog_extend_drops_impossible_days(spark):
    rows = [("s", t, 1.234) for t in hours(29 * 24, datetime(2024, 2, 1))]
    weather = spark.createDataFrame(rows, "station_code string, ts timestamp_ntz, "
                                          "temperature_2m double")
    months = spark.createDataFrame([("2027-02", "2024-02")], "target_month string, "
                                                             "source_month string")
    out = wx.analog_extend(weather, months)
    assert out.count() == 672
    assert out.agg(F.max("temperature_2m")).first()[0] == 1.23


def test_seasonal_naive_worked_case(spark):
    df = series(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    out = forecast.seasonal_naive(df.withColumnRenamed("k", "r"), ["r"], "mw", 2, 7)
    got = column(out, "forecast", "h")
    assert close([got[0], got[2], got[6]], [3.6, 4.25, 1.0])


def test_smooth_boundary_worked_case(spark):
    pred = spark.createDataFrame([("a", h, 0.9) for h in range(30)], "k string, h int, p double")
    stats = spark.createDataFrame([("a", 0.5, 0.05, 0.0)],
                                  "k string, last double, std double, trend double")
    got = column(forecast.smooth_boundary(pred, stats, ["k"]), "p", "h")
    assert close(got[:3], [0.5, 0.604167, 0.608333], 1e-6)
    assert got[24] == pytest.approx(0.9)


def test_tail_stats_trend(spark):
    df = series(spark, [float(i) for i in range(30)])
    row = forecast.tail_stats(df, ["k"], "mw").first()
    assert row.last == 29.0 and row.trend == pytest.approx(1.0)
    short = forecast.tail_stats(series(spark, [1.0, 2.0]), ["k"], "mw").first()
    assert short.trend == 0.0


def test_classical_decomposition_recovers_season(spark):
    n = 24 * 30
    values = [10 + 0.01 * i + 3 * math.sin(2 * math.pi * (i % 24) / 24) for i in range(n)]
    out = decompose.decompose_classical(series(spark, values), ["k"], "mw").orderBy("ts")
    rows = out.collect()
    assert len(rows) == n
    assert max(abs(r.residual) for r in rows) < 1e-6
    assert rows[6].seasonal == pytest.approx(3.0, abs=1e-6)
    assert rows[0].trend == pytest.approx(10.0, abs=1e-6)


def test_multiscale_decomposition_is_additive(spark):
    values = [float(i % 24) + 0.1 * i for i in range(200)]
    rows = decompose.decompose_multiscale(series(spark, values), ["k"], "mw").collect()
    assert len(rows) == 200
    assert all(r.trend is not None for r in rows)


def test_damped_trend_recovers_line(spark):
    trend = series(spark, [5.0 + 2.0 * i for i in range(100)], name="trend")
    out = models.damped_trend(trend, ["k"], steps=3, damping=1.0)
    assert close(column(out, "forecast", "h"), [205.0, 207.0, 209.0], 1e-6)


def test_decomposed_forecast_keeps_the_yearly_season(spark):
    values = [100 + 50 * math.cos(2 * math.pi * i / 8760) for i in range(2 * 8760)]
    df = series(spark, values, name="mmcf").select(
        F.col("k").alias("region"), F.lit("commercial").alias("sector"), "ts", "mmcf")
    out = column(outlooks.decomposed_forecast(df, steps=4380), "forecast", "h")
    assert out[0] > 140 and out[-1] < 60  # from the peak to the trough, half a year later


def test_huber_line_resists_outliers(spark):
    rows = [("a", float(i), 1.0 + 0.5 * i + (500.0 if i % 10 == 0 else 0.0)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    coef = models.huber_line(df, ["k"], "x", "y").first()
    assert coef.slope == pytest.approx(0.5, abs=0.05)


def test_quadratic_fit(spark):
    rows = [("R", float(x), 2.0 + 0.5 * x + 0.1 * x * x) for x in range(20)]
    rows += [("C", 3.0, 10.0), ("C", 3.0, 10.0), ("C", 3.0, 10.0), ("S", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "region string, hdd double, y double")
    out = {r.region: r for r in models.quadratic_fit(df, ["region"], "hdd", "y").collect()}
    r = out["R"]
    assert (r.intercept, r.b_hdd, r.b_hdd_sq) == pytest.approx((2.0, 0.5, 0.1), abs=1e-6)
    c = out["C"]  # constant x: minimum-norm solution along (1, 3, 9)
    assert (c.intercept, c.b_hdd, c.b_hdd_sq) == pytest.approx((10 / 91, 30 / 91, 90 / 91))
    assert "S" not in out
    # Two distinct x: of all parabolas through (1, 3) and (2, 7), the one of smallest norm.
    two = spark.createDataFrame([("T", x, y) for x, y in [(1.0, 3.0), (1.0, 3.0), (2.0, 7.0), (2.0, 7.0)]],
                                "region string, hdd double, y double")
    t = models.quadratic_fit(two, ["region"], "hdd", "y").first()
    assert (t.intercept, t.b_hdd, t.b_hdd_sq) == pytest.approx((1.0, 1.0, 1.0))


def test_extended_temperature_reaches_the_end_of_the_outlook(spark):
    rows = [("R", datetime(2025, 6, 1) + timedelta(hours=i), 60.0 + i % 24) for i in range(24 * 20)]
    df = spark.createDataFrame(rows, "region string, ts timestamp_ntz, mean_t double")
    until = F.lit("2025-07-30 23:00:00").cast("timestamp_ntz")
    out = outlooks.extend_temperature(df, until).toPandas()
    assert len(out) == 60 * 24 and not out.duplicated(["region", "ts"]).any()
    assert (out.mean_t == 60 + out.ts.dt.hour).all()


def test_residential_forecast_learns_planted_signal(spark):
    # Made-up hourly gas use: quadratic in HDD plus an hour-of-day pattern.
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(24 * 60):
        t = base + timedelta(hours=i)
        hdd = 20 + 10 * math.sin(2 * math.pi * i / (24 * 15))
        rows.append(("R", t, 5 + 0.3 * hdd + 0.01 * hdd * hdd + (2.0 if 8 <= t.hour <= 18 else 0.0),
                     hdd))
    df = spark.createDataFrame(rows, "region string, ts timestamp_ntz, mmcf double, hdd double")
    train = df.filter(F.col("ts") < datetime(2024, 2, 20))
    future = df.filter(F.col("ts") >= datetime(2024, 2, 20)).select("region", "ts", "hdd")
    out = outlooks.residential_forecast(train, future, trees=20, depth=6)
    scored = out.join(df.select("region", "ts", "mmcf"), ["region", "ts"])
    err = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("mmcf")))).first()[0]
    base_err = scored.agg(F.avg(F.abs(F.col("baseline") - F.col("mmcf")))).first()[0]
    assert err < base_err and err < 0.5
