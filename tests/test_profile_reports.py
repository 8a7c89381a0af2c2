"""Reports over saved user profiles: reference SQL where it states the result, model checks elsewhere."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import reports as RP
from shopflow.operators import segments as S
from shopflow.operators import vectors as V
from shopflow.plans import profile_reports as P
from shopflow.schema import MODEL_FEATURES
from shopflow.sources.tables import read_profiles
from tests.compare import assert_same_rows

CASES = [
    (P.impute_median, P.IMPUTE_MEDIAN_SQL),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL),
    (P.feature_vectors, P.FEATURE_VECTORS_SQL),
    (P.l2_normalize, P.L2_NORMALIZE_SQL),
    (P.sample_users, P.SAMPLE_USERS_SQL),
    (P.describe_features, P.DESCRIBE_FEATURES_SQL),
    (P.similarity_block, P.SIMILARITY_BLOCK_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_sf001.execute(sql), rel=1e-9, abs_tol=1e-9)


def _pandas_profiles(spark, path):
    return read_profiles(spark, path).toPandas()


def test_cosine_similarity_brute_force(spark, sf0001):
    got = P.cosine_similarity(spark, sf0001).toPandas()
    prof = _pandas_profiles(spark, sf0001)
    x = prof[list(MODEL_FEATURES)].astype(float)
    x = x.fillna(x.median())
    z = (x - x.mean()) / x.std(ddof=0).replace(0, np.nan)
    z = z.fillna(0.0).to_numpy()
    norms = np.linalg.norm(z, axis=1)
    unit = np.where(norms[:, None] < 1e-10, 0.0, z / np.where(norms == 0, 1, norms)[:, None])
    sim = np.clip(unit @ unit.T, -1, 1)
    np.fill_diagonal(sim, np.where(norms < 1e-10, 0.0, 1.0))
    ids = prof["user_id"].to_numpy()
    pos = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    assert len(got) == n * n
    a = got["user_a"].map(pos).to_numpy()
    b = got["user_b"].map(pos).to_numpy()
    assert np.allclose(got["cosine"].to_numpy(), sim[a, b], atol=1e-9)


def test_similarity_block_is_leading_block(spark, sf0001):
    block = P.similarity_block(spark, sf0001).toPandas()
    full = P.cosine_similarity(spark, sf0001).toPandas()
    ranks = P.sample_users(spark, sf0001).toPandas()
    lead = set(ranks.loc[ranks["rank"] <= 100, "user_id"])
    assert set(block["user_a"]) == lead and len(block) == len(lead) ** 2
    merged = block.merge(full, on=["user_a", "user_b"], suffixes=("", "_full"))
    assert len(merged) == len(block)
    assert np.allclose(merged["cosine"], merged["cosine_full"], atol=1e-12)


def test_kmeans_segments_converged(spark, sf001):
    vecs = P.feature_vectors(spark, sf001).toPandas()
    seg = P.kmeans_segments(spark, sf001).toPandas()
    df = vecs.merge(seg, on="user_id")
    assert len(df) == len(vecs) and df["segment"].between(0, 4).all()
    x = np.stack(df["features"].to_numpy())
    labels = df["segment"].to_numpy()
    cents = {s: x[labels == s].mean(axis=0) for s in np.unique(labels)}
    for i in range(len(x)):
        own = np.linalg.norm(x[i] - cents[labels[i]])
        other = min(np.linalg.norm(x[i] - c) for c in cents.values())
        assert own <= other * (1 + 1e-9) + 1e-12


def test_kmeans_goes_on_until_it_has_converged(spark, monkeypatch):
    # Evenly spread users and centres that all start at one end: over a hundred steps are needed.
    df = spark.range(0, 400, 1, 1).selectExpr("id AS user_id", "array(double(id)) AS features")
    monkeypatch.setattr(S, "starting_centres", lambda sample, k, seed: [[float(i)] for i in range(k)])
    seg = S.kmeans_segments(df, k=10).toPandas().sort_values("user_id")
    place, segment = seg["user_id"].to_numpy(float), seg["segment"].to_numpy()
    centres = np.array([place[segment == i].mean() for i in range(10)])
    gaps = np.abs(place[:, None] - centres)
    assert (gaps[np.arange(400), segment] <= gaps.min(axis=1) * (1 + 1e-9)).all()


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g in range(5):
        centre = np.zeros(8)
        centre[g] = 100.0
        for j in range(40):
            rows.append((g * 1000 + j, [float(v) for v in centre + rng.normal(0, 0.1, 8)]))
    df = spark.createDataFrame(rows, "user_id bigint, features array<double>")
    seg = S.kmeans_segments(df).toPandas()
    seg["group"] = seg["user_id"] // 1000
    assert seg.groupby("group")["segment"].nunique().max() == 1
    assert seg["segment"].nunique() == 5


def test_pca_matches_eigh(spark, sf001):
    prof = _pandas_profiles(spark, sf001)
    x = prof[list(MODEL_FEATURES)].astype(float).fillna(0.0).to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    comps = []
    for j in order[:2]:
        v = vecs[:, j]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    proj = P.pca_projection(spark, sf001).toPandas().set_index("user_id").loc[prof["user_id"]]
    scale = np.abs(xc @ comps[0]).max()
    assert np.allclose(proj["pc1"].to_numpy(), xc @ comps[0], atol=1e-6 * scale)
    assert np.allclose(proj["pc2"].to_numpy(), xc @ comps[1], atol=1e-6 * scale)
    ratios = P.pca_explained_variance(spark, sf001).orderBy("component").toPandas()["ratio"].to_numpy()
    assert np.allclose(ratios, vals[order[:2]] / vals.sum(), atol=1e-9)


def test_approx_quantiles_rank_error(spark, sf001):
    got = P.approx_feature_quantiles(spark, sf001).toPandas().set_index("feature")
    prof = _pandas_profiles(spark, sf001)
    for f in MODEL_FEATURES:
        v = np.sort(prof[f].astype(float).dropna().to_numpy())
        n = len(v)
        assert got.loc[f, "n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            val = got.loc[f, col]
            lo = np.searchsorted(v, val, "left") + 1
            hi = np.searchsorted(v, val, "right")
            assert lo <= hi, "quantile must be one of the values"
            assert min(abs(r - q * n) for r in (lo, hi)) <= 0.01 * n or lo <= q * n <= hi


def _toy(spark):
    # Small made-up profiles: four users, one with a missing total_spend and one NaN.
    rows = [
        (1, 1, 1.0, 1.0, 0.0, 0.0, 1.0, 0.0, 3),
        (2, 3, 2.0, 2.0, 0.0, 0.0, 1.0, 0.0, 5),
        (3, 5, 3.0, 3.0, 1.0, 0.5, 0.5, 1.0, 7),
        (4, 7, None, float("nan"), 1.0, 1.0, 0.5, 1.0, 9),
    ]
    cols = "user_id bigint, frequency bigint, total_spend double, avg_price double, std_price double, entropy_cat double, brand_loyalty double, weekend_ratio double, peak_hour int"
    return spark.createDataFrame(rows, cols)


def test_impute_median_interpolates(spark):
    got = {r["user_id"]: r for r in V.impute_median(_toy(spark)).collect()}
    assert got[4]["total_spend"] == 2.0 and got[4]["avg_price"] == 2.0
    assert got[1]["frequency"] == 1.0


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (2, 3.0, 10.0)], "user_id bigint, a double, b double")
    got = {r["user_id"]: r for r in V.standardize(df, ["a", "b"]).collect()}
    assert got[1]["a"] == -1.0 and got[2]["a"] == 1.0 and got[1]["b"] == 0.0


def test_l2_normalize_zero_vector(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0])], "user_id bigint, features array<double>")
    got = {r["user_id"]: r["unit"] for r in V.l2_normalize(df).collect()}
    assert got[1] == pytest.approx([0.6, 0.8]) and got[2] == [0.0, 0.0]


def test_pairwise_cosine_cases(spark):
    pts = {1: [1.0, 0.0], 2: [0.0, 2.0], 3: [-3.0, 0.0], 4: [3.0, 4.0], 5: [0.0, 0.0]}
    df = spark.createDataFrame(list(pts.items()), "user_id bigint, features array<double>")
    got = {(r["user_a"], r["user_b"]): r["cosine"] for r in V.pairwise_cosine(df).collect()}
    assert len(got) == 25
    assert got[(1, 2)] == 0 and got[(1, 3)] == -1 and got[(1, 4)] == pytest.approx(0.6)
    assert got[(2, 4)] == pytest.approx(0.8) and got[(3, 4)] == pytest.approx(-0.6)
    assert all(got[(5, u)] == 0 and got[(u, 5)] == 0 for u in pts)
    assert got[(4, 4)] == 1.0


def test_pairwise_cosine_refuses_unbounded(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(10)], "user_id bigint, features array<double>")
    with pytest.raises(ValueError):
        V.pairwise_cosine(df, max_users=5)


def _labels(spark, mapping):
    return spark.createDataFrame(list(mapping.items()), "user_id bigint, segment int")


def test_segment_stats_and_sizes(spark):
    z = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 5.0)], "user_id bigint, a double")
    labels = _labels(spark, {1: 0, 2: 0, 3: 7})
    stats = {(r["segment"], r["feature"]): r for r in S.segment_stats(z, labels, k=2, features=["a"]).collect()}
    assert stats[(0, "a")]["n"] == 2 and stats[(0, "a")]["mean"] == 2.0 and stats[(0, "a")]["std"] == 1.0
    assert stats[(0, "a")]["min"] == 1.0 and stats[(0, "a")]["max"] == 3.0
    assert tuple(stats[(1, "a")][c] for c in ("n", "mean", "std", "min", "max")) == (0, 0.0, 0.0, 0.0, 0.0)
    sizes = {r["segment"]: r["n"] for r in S.segment_sizes(labels, k=2).collect()}
    assert sizes == {0: 2, 1: 0}


def test_segment_box_and_histogram(spark):
    prof = spark.createDataFrame(
        [(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None), (6, float("nan"))], "user_id bigint, total_spend double"
    )
    labels = _labels(spark, {i: 0 for i in range(1, 7)})
    box = RP.segment_box_stats(prof, labels).collect()[0]
    assert (box["n"], box["min"], box["q1"], box["median"], box["q3"], box["max"]) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    p3 = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 10.0)], "user_id bigint, total_spend double")
    hist = {r["bin"]: r["n"] for r in RP.segment_histogram(p3, _labels(spark, {1: 0, 2: 0, 3: 0})).collect()}
    assert hist == {1: 1, 21: 1, 40: 1}
    flat = spark.createDataFrame([(1, 4.0), (2, 4.0)], "user_id bigint, total_spend double")
    hist = {r["bin"]: r["n"] for r in RP.segment_histogram(flat, _labels(spark, {1: 0, 2: 1})).collect()}
    assert hist == {1: 1}


def test_segment_summary_sample_std(spark):
    prof = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 5.0)], "user_id bigint, total_spend double")
    got = {r["segment"]: r for r in RP.segment_summary(prof, _labels(spark, {1: 0, 2: 0, 3: 1}), features=["total_spend"]).collect()}
    assert got[0]["std"] == pytest.approx(1.414) and got[1]["std"] is None and got[1]["n"] == 1
    assert set(got) == {0, 1}


def test_segment_profile_fills_empty(spark):
    z = spark.createDataFrame([(1, 1.0), (2, 3.0)], "user_id bigint, a double")
    stats = S.segment_stats(z, _labels(spark, {1: 0, 2: 0}), k=3, features=["a"])
    prof = {r["segment"]: r for r in RP.segment_profile(stats, k=3, features=["a"]).collect()}
    assert prof[0]["a"] == 2.0 and prof[2]["a"] == 0.0 and prof[1]["label"] == "Seg 1"


def test_attach_and_filter_segments(spark):
    prof = _toy(spark)
    labels = _labels(spark, {2: 1, 4: 3, 99: 0})
    att = S.attach_segments(prof, labels)
    assert sorted(r["user_id"] for r in att.collect()) == [2, 4]
    assert [r["user_id"] for r in S.filter_segment(att, 3).collect()] == [4]
    assert S.filter_segment(att, None).count() == 2


def test_exact_quantiles_match_percentile(spark):
    import random

    from shopflow.operators.quantiles import exact_quantiles

    rng = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(5000 + 1000 * g):
            # Heavy ties at small values, a long continuous tail, and some nulls.
            v = rng.choice([1.0, 1.0, 2.0, None]) if rng.random() < 0.4 else round(rng.expovariate(0.01), 3)
            rows.append((g, v))
    rows.append((3, 42.0))
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=200).collect()}
    want = {
        r["g"]: r
        for r in df.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("p")).collect()
    }
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g]["n"] == w["n"]
        for j in range(len(probs)):
            assert got[g][f"q{j}"] == pytest.approx(w["p"][j], rel=1e-12, abs=1e-12), (g, probs[j])


def test_segment_all_users_converged(spark, sf001):
    import tempfile

    root = tempfile.mkdtemp(prefix="seg-all-") + "/out"
    seg = P.segment_all_users(spark, sf001, out_root=root).toPandas()
    vecs = P.feature_vectors(spark, sf001).toPandas()
    df = vecs.merge(seg, on="user_id")
    assert len(seg) == len(vecs) == len(df)
    x = np.stack(df["features"].to_numpy())
    labels = df["segment"].to_numpy()
    cents = {s: x[labels == s].mean(axis=0) for s in np.unique(labels)}
    for i in range(len(x)):
        own = np.linalg.norm(x[i] - cents[labels[i]])
        assert own <= min(np.linalg.norm(x[i] - c) for c in cents.values()) * (1 + 1e-9) + 1e-12
    doc = spark.read.json(f"{root}/metrics").collect()[0]
    assert doc["users_segmented"] == len(seg)


def test_exact_quantiles_without_broadcast(spark, monkeypatch):
    from shopflow.operators import quantiles

    monkeypatch.setattr(quantiles, "MAX_BROADCAST_GROUPS", 0)
    df = spark.createDataFrame([(g, float(v)) for g in range(3) for v in (1, 2, 3, 10)], "g int, v double")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in quantiles.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {g: (1.75, 2.5, 4.75) for g in range(3)}
