"""Sketches, sampling, clustering, graph ranking, anomalies and models, checked by their laws.

Where no SQL states the result, the test compares against a brute-force
computation on the collected test table or checks held-out quality.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators.clustering import kmeans
from tidewater.plans.anomalies import route_anomaly_scores
from tidewater.plans.validation import valid_trips
from tidewater.plans import installation_jobs as ij
from tidewater.plans import trip_jobs as tj


@pytest.fixture(scope="module")
def trips_pd(spark, sf_dir):
    return tj.trips(spark, sf_dir).toPandas()


def test_approx_distinct_error_bounds(spark, sf_dir):
    est = {r.CIUDAD: r.approx_customers for r in ij.approx_distinct_customers_by_city(spark, sf_dir).collect()}
    clean = ij.clean_installations(spark, sf_dir).filter(F.col("CIUDAD").isNotNull())
    exact = {r.CIUDAD: r.n for r in clean.groupBy("CIUDAD").agg(F.count_distinct("ID_CLIENTE").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for city, n in exact.items():
        if n < 10:
            assert est[city] == n
        else:
            assert abs(est[city] - n) <= 0.05 * n


def test_approx_distinct_ignores_repeats(spark, sf_dir):
    from tidewater.operators.sketches import approx_distinct

    rows = ij.clean_installations(spark, sf_dir).filter(F.col("CIUDAD").isNotNull())
    once = sorted(approx_distinct(rows, "CIUDAD", "ID_CLIENTE", "n").collect())
    twice = sorted(approx_distinct(rows.unionByName(rows), "CIUDAD", "ID_CLIENTE", "n").collect())
    assert once == twice


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    idx = np.nonzero(values == v)[0]
    return len(idx) > 0 and np.min(np.abs(idx + 1 - q * n)) <= 0.01 * n + 1


def test_quantiles_rank_error(spark, sf_dir, trips_pd):
    minutes = (trips_pd.dropoff_at - trips_pd.pickup_at).dt.total_seconds() / 60.0
    frame = trips_pd.assign(minutes=minutes)
    got = tj.approx_trip_quantiles(spark, sf_dir).toPandas().set_index("pickup_zone")
    for zone, g in frame.groupby("pickup_zone"):
        sane = g.minutes[(g.minutes >= 0) & (g.minutes <= 1440)].to_numpy()
        for q, n in ((0.5, 50), (0.9, 90), (0.99, 99)):
            assert _rank_ok(g.total_amount.to_numpy(), got.loc[zone, f"amount_p{n}"], q)
            if len(sane):
                assert _rank_ok(sane, got.loc[zone, f"minutes_p{n}"], q)
            else:
                assert pd.isna(got.loc[zone, f"minutes_p{n}"])


def test_heavy_hitters_exact(spark, sf_dir, trips_pd):
    got = {r.pickup_zone: r.est_trips for r in tj.heavy_hitter_pickup_zones(spark, sf_dir).collect()}
    counts = trips_pd.pickup_zone.value_counts()
    n = len(trips_pd)
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[z] >= 0.005 * n and abs(counts[z] - c) <= 0.001 * n for z, c in got.items())


def _binom_interval(m: int, p: float, alpha: float = 0.001) -> tuple[int, int]:
    logp = [math.lgamma(m + 1) - math.lgamma(k + 1) - math.lgamma(m - k + 1) + k * math.log(p) + (m - k) * math.log1p(-p) for k in range(m + 1)]
    pmf = np.exp(logp)
    cdf = np.cumsum(pmf)
    lo = int(np.searchsorted(cdf, alpha / 2))
    hi = int(np.searchsorted(cdf, 1 - alpha / 2))
    return lo, hi


def test_sample_is_repeatable_sub_bag_within_binomial(spark, sf_dir, trips_pd):
    a = tj.stratified_trip_sample(spark, sf_dir, 0.01, 7)
    b = tj.stratified_trip_sample(spark, sf_dir, 0.01, 7)
    ra, rb = sorted(a.collect(), key=str), sorted(b.collect(), key=str)
    assert ra == rb
    assert a.exceptAll(tj.trips(spark, sf_dir)).count() == 0
    kept = a.groupBy("pickup_zone").count().toPandas().set_index("pickup_zone")["count"]
    for zone, m in trips_pd.pickup_zone.value_counts().items():
        lo, hi = _binom_interval(int(m), 0.01)
        assert lo <= int(kept.get(zone, 0)) <= hi
    lo, hi = _binom_interval(len(trips_pd), 0.01)
    assert lo <= len(ra) <= hi


def test_kmeans_laws(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(c, 0.05, size=(40, 2)) for c in ((0, 0), (1, 1), (0, 1))])
    rows = [(float(x), float(y)) for x, y in pts] + [(0.0, 0.0)] * 5 + [(None, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = kmeans(df, "x", "y", 3).toPandas()
    assert sorted(out.cluster_id) == [0, 1, 2]
    assert out.points.sum() == 125
    centres = out[["center_x", "center_y"]].to_numpy()
    full = np.array([r for r in rows if r[0] is not None])
    labels = np.argmin(((full[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    for cid, row in out.iterrows():
        members = full[labels == cid]
        assert len(members) == row.points > 0
        assert np.allclose(members.mean(axis=0), [row.center_x, row.center_y], atol=1e-9)


def test_kmeans_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 3 + [(2.0, 2.0)], "x double, y double")
    out = kmeans(df, "x", "y", 8).collect()
    assert len(out) == 2 and sum(r.points for r in out) == 4


def test_service_areas_cover_all_points(spark, sf_dir):
    out = ij.service_area_clusters(spark, sf_dir).collect()
    located = ij.enriched_rows(spark, sf_dir).filter("LATITUD IS NOT NULL AND LONGITUD IS NOT NULL").count()
    assert len(out) == 8 and sum(r.points for r in out) == located


def test_zone_flow_rank_matches_dense_power_iteration(spark, sf_dir, trips_pd):
    got = tj.zone_flow_rank(spark, sf_dir).toPandas().set_index("zone_id")
    zones = sorted(set(got.index))
    pos = {z: i for i, z in enumerate(zones)}
    n = len(zones)
    counts = np.zeros((n, n))
    for (s, d), c in trips_pd.groupby(["pickup_zone", "dropoff_zone"]).size().items():
        counts[pos[s], pos[d]] += c
    out = counts.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = p[out == 0].sum()
        flow = (p[out > 0, None] * (counts[out > 0] / out[out > 0, None])).sum(axis=0)
        p = (0.15 + 0.85 * dangling) / n + 0.85 * flow
    assert np.allclose(got.loc[zones, "rank"].to_numpy(), p, atol=1e-8)
    assert abs(got["rank"].sum() - 1.0) < 1e-9


def test_anomaly_scores_flag_absurd_trips(spark, sf_dir):
    scored = tj.trip_anomaly_scores(spark, sf_dir)
    assert scored.count() == tj.trips(spark, sf_dir).count()
    typical = scored.approxQuantile("anomaly_score", [0.5], 0.001)[0]
    absurd = scored.filter(F.col("trip_distance") > 10_000).agg(F.min("anomaly_score")).first()[0]
    assert absurd is None or absurd > 10 * typical


def test_a_rare_route_is_more_unusual_than_a_common_one(spark, small_dir):
    zones = tj.zones(spark, small_dir)
    like = tj.trips(spark, small_dir).filter("pickup_zone < 264 AND dropoff_zone < 264 AND total_amount > 0").limit(1)
    trip = like.withColumns({"pickup_at": F.expr("timestamp_ntz'2024-03-01 08:00:00'"), "dropoff_at": F.expr("timestamp_ntz'2024-03-01 08:10:00'")})
    trip = trip.withColumns({"trip_distance": F.lit(2.0), "pickup_zone": F.lit(1)})
    amounts = ["extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]
    trip = trip.withColumns({c: F.lit(0.0) for c in amounts} | {"fare_amount": F.lit(9.0), "total_amount": F.lit(9.0)})
    common = trip.withColumn("dropoff_zone", F.explode(F.array_repeat(F.lit(2), 60)))
    rare = trip.withColumn("dropoff_zone", F.lit(3))
    scored = route_anomaly_scores(common.unionByName(rare), zones).groupBy("dropoff_zone").agg(F.max("anomaly_score")).collect()
    assert dict(map(tuple, scored))[3] > dict(map(tuple, scored))[2]


@pytest.mark.slow
def test_models_meet_quality_bars(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    fare = tj.fare_estimate_model(spark, sf_dir).collect()[0]
    assert fare.test_rows > 0 and fare.median_abs_error <= 1.0
    tip = tj.tip_propensity_model(spark, sf_dir).collect()[0]
    assert tip.test_rows > 0 and tip.auc >= 0.55
    risk = ij.termination_risk_model(spark, sf_dir)
    labels = ij.current(spark, sf_dir).select(
        "ID_INSTALACION", F.col("FECHA_TERMINACION").isNotNull().cast("double").alias("label")
    )
    joined = risk.join(labels, "ID_INSTALACION")
    assert joined.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
    assert auc >= 0.55


def test_defect_report_agrees_with_failing_ids(spark, sf_dir):
    report = {r.rule: r for r in ij.installation_defect_report(spark, sf_dir).collect()}
    fails = ij.validate_installations(spark, sf_dir).groupBy("rule").agg(F.count_distinct("id_instalacion")).collect()
    assert len(report) == 7
    assert {rule: r.failing_ids for rule, r in report.items() if r.failing_ids} == {r[0]: r[1] for r in fails}
    assert {r.total_rows for r in report.values()} == {ij.installations(spark, sf_dir).count()}


def test_demand_forecast_beats_the_plain_mean(spark, sf_dir):
    forecast = tj.zone_demand_forecast(spark, sf_dir)
    valid = valid_trips(tj.trips(spark, sf_dir), tj.zones(spark, sf_dir))
    day = F.to_date("pickup_at")
    actual = valid.filter(day >= F.lit("2024-12-01")).groupBy(F.col("pickup_zone").alias("zone_id"), day.alias("day")).agg(F.count("*").alias("n"))
    means = valid.filter(day < F.lit("2024-12-01")).groupBy(F.col("pickup_zone").alias("zone_id")).agg((F.count("*") / 335).alias("mean"))
    both = forecast.join(actual, ["zone_id", "day"], "left").join(means, "zone_id", "left").fillna(0)
    r = both.agg(F.count("*"), F.avg(F.pow(F.col("forecast") - F.col("n"), 2)), F.avg(F.pow(F.col("mean") - F.col("n"), 2))).first()
    assert r[0] == 265 * 31 and r[1] <= 1.05 * r[2]


def test_training_rows_are_spread_over_partitions_of_bounded_size(spark, monkeypatch):
    from tidewater.plans import models

    monkeypatch.setattr(models, "PARTITION_ROWS", 100)
    sizes = models._spread(spark.range(2000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2000 and max(r["count"] for r in sizes) <= 110
