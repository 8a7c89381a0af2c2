"""Segmentation of users: k-means segments, segment sizes and statistics, PCA map.

Labels are always a ``(user_id, segment)`` table joined on ``user_id``, never
matched by row position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schema import MODEL_FEATURES, N_SEGMENTS, SEED
from shopflow.operators.vectors import model_features
from shopflow.session import materialize


# Vectors no farther apart than this differ by rounding only.
SAME_PLACE = 1e-9
# A user changes segment only for a centroid nearer by more than this share.
SETTLED = 1e-10

# Users that the first centroids are found from, and the most steps spent on them.
START_ROWS = 8192
START_STEPS = 100


def squared_distances(centres: Sequence[Sequence[float]]) -> Column:
    """The squared distance from ``features`` to every centre, written as one SQL expression."""

    def to(centre: Sequence[float]) -> str:
        gaps = [f"(features[{i}] - ({float(c)!r}D))" for i, c in enumerate(centre)]
        return " + ".join(f"{gap} * {gap}" for gap in gaps)

    return F.expr(f"array({', '.join(map(to, centres))})")


def nearest_segment(centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre, the first of equally near ones."""
    distances = squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def nearest_distance(centres: Sequence[Sequence[float]]) -> Column:
    """Euclidean distance from ``features`` to the nearest centre."""
    return F.sqrt(F.array_min(squared_distances(centres)))


def _with_distances(data: DataFrame, **centres: Sequence[Sequence[float]]) -> DataFrame:
    """``features`` with the squared distances to each named set of centres.

    The centres come as a broadcast row, not as constants, so that the code
    Spark generates for one step serves all others too.
    """
    row = data.sparkSession.createDataFrame([tuple(centres.values())], ", ".join(f"`{n}_centres` array<array<double>>" for n in centres))

    def to(name: str, centre: int, size: int) -> str:
        gaps = [f"(features[{i}] - {name}_centres[{centre}][{i}])" for i in range(size)]
        return " + ".join(f"{gap} * {gap}" for gap in gaps)

    sums = [f"array({', '.join(to(n, i, len(c)) for i, c in enumerate(cs))}) AS {n}" for n, cs in centres.items()]
    return data.crossJoin(F.broadcast(row)).selectExpr("features", *sums)


def _nearest_of(distances: str) -> Column:
    """Place, from 1, of the smallest of some distances."""
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _farthest(vectors: DataFrame, centres: Sequence[Sequence[float]]) -> list[float] | None:
    """The vector farthest from all centres; None when every vector lies on one."""
    distance = nearest_distance(centres)
    row = vectors.agg(F.max(distance).alias("far"), F.max_by("features", distance).alias("features")).first()
    return row["features"] if row["far"] and row["far"] > SAME_PLACE else None


def starting_centres(sample: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """Centres of a k-means of a small ``sample``: spread out at first, then moved until its rows stay put."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.integers(len(sample), size=1)]
    while len(centres) < k:
        gaps = ((sample[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        if not gaps.sum() > 0:
            break
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=gaps / gaps.sum())]])
    labels = None
    for _ in range(START_STEPS):
        nearest = ((sample[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if labels is not None and (nearest == labels).all():
            break
        labels = nearest
        centres = np.array([sample[labels == i].mean(axis=0) if (labels == i).any() else c for i, c in enumerate(centres)])
    return centres.tolist()


def kmeans_segments(vectors: DataFrame, k: int = N_SEGMENTS, seed: int = SEED, start_rows: int = START_ROWS) -> DataFrame:
    """Euclidean k-means of ``(user_id, features)`` into ``(user_id, segment)``.

    The centroids are first found for a sample of about ``start_rows`` users on
    the driver, so that few steps over all users are left. Those go on for as
    long as any user is nearer another segment's mean than its own. Each is one
    aggregation, of which only the centroids reach the driver. While fewer than
    ``k`` segments have users, the user farthest from its centroid starts
    another, so all are filled if there are ``k`` different vectors. Segments
    are renumbered by their sorted centroids. No users give no rows.
    """
    data = materialize(vectors.select("user_id", "features"))
    chance = F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    chosen = data.where(chance < start_rows / F.lit(max(1, data.count()))).orderBy("user_id").limit(2 * start_rows)
    sample = [r["features"] for r in chosen.select("features").collect() or data.select("features").head(k)]
    if not sample:
        return data.select("user_id", F.lit(0).alias("segment"))
    centres = starting_centres(np.array(sample, float), k, seed)
    means = [F.avg(F.col("features").getItem(i)).alias(f"c{i}") for i in range(len(centres[0]))]
    before = None
    while True:
        # ``before`` are the centres that gave every user the segment whose mean is now a centre.
        near = _with_distances(data, now=centres, then=before or centres)
        kept = F.sqrt(F.element_at("now", _nearest_of("then"))) <= F.sqrt(F.array_min("now")) * (1 + SETTLED)
        rows = near.groupBy(_nearest_of("now").alias("place")).agg(F.count_if(~kept).alias("moved"), *means).collect()
        settled = before is not None and not any(r["moved"] for r in rows)
        far = _farthest(data, centres) if settled and len(rows) < k else None
        if settled and far is None:
            break
        if far is not None:
            used = {r["place"] - 1 for r in rows}
            centres, before = [c for i, c in enumerate(centres) if i in used] + [far], None
            continue
        before, centres = centres, list(centres)
        for r in rows:
            centres[r["place"] - 1] = [r[f"c{i}"] for i in range(len(means))]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    number = F.element_at(F.array(*[F.lit(order.index(i)) for i in range(len(centres))]), nearest_segment(before) + 1)
    return materialize(data.select("user_id", number.alias("segment")))


def segment_sizes(labels: DataFrame, k: int = N_SEGMENTS) -> DataFrame:
    """Users per segment 0..k-1, empty segments included; labels out of range are ignored."""
    spark = labels.sparkSession
    counts = labels.where(F.col("segment").between(0, k - 1)).groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    domain = spark.range(k).select(F.col("id").cast("int").alias("segment"))
    # The domain holds k rows by definition.
    return (
        F.broadcast(domain)
        .join(counts, "segment", "left")
        .select("segment", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("segment")
    )


def _long_features(df: DataFrame, features: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    return df.unpivot(list(id_cols), list(features), "feature", "value")


def segment_stats(
    z: DataFrame, labels: DataFrame, k: int = N_SEGMENTS, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Per segment and feature on z-scores: members, mean, population std, min and max.

    Always k * len(features) rows; an empty segment has n 0 and zeros.
    """
    spark = z.sparkSession
    joined = z.join(labels.where(F.col("segment").between(0, k - 1)), "user_id")
    long = _long_features(joined.select("user_id", "segment", *features), features, ["user_id", "segment"])
    agg = long.groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    domain = spark.createDataFrame(
        [(s, f, i) for s in range(k) for i, f in enumerate(features)], "segment int, feature string, ord int"
    )
    # The domain holds k * len(features) rows by definition.
    return (
        F.broadcast(domain)
        .join(agg, ["segment", "feature"], "left")
        .select(
            "segment",
            "feature",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("mean", "std", "min", "max")],
            "ord",
        )
        .orderBy("segment", "ord")
        .drop("ord")
    )


def attach_segments(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Each profile with its segment beside it, matched by ``user_id``; unlabelled users drop out."""
    return profiles.join(labels.select("user_id", F.col("segment").cast("int")), "user_id", "inner")


def filter_segment(with_segments: DataFrame, segment: int | None = None) -> DataFrame:
    """Profiles of one segment, or all when ``segment`` is None."""
    if segment is None:
        return with_segments
    return with_segments.where(F.col("segment") == F.lit(segment))


def pca_inputs(profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Raw model features, null and NaN as 0."""
    vals = model_features(profiles, features)
    return vals.select("user_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features])


def fit_pca(profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES, k: int = 2):
    """Fit a k-component PCA on the centred, zero-filled raw features.

    Returns ``(means, loadings, ratios)``: the column means, the k unit
    components (each signed so that its entry of largest magnitude is
    positive) and each component's share of the total variance (0 when there
    is no variance).  One aggregation gives the small covariance matrix, whose
    components are found on the driver.
    """
    raw = pca_inputs(profiles, features)
    n = len(features)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    row = raw.agg(
        *[F.avg(c) for c in features], *[F.covar_pop(features[i], features[j]) for i, j in pairs]
    ).first()
    means = [float(m or 0.0) for m in row[:n]]
    covariance = np.zeros((n, n))
    for (i, j), value in zip(pairs, row[n:], strict=True):
        covariance[i, j] = covariance[j, i] = value or 0.0
    variances, components = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    loadings, ratios = [], []
    for j in range(n - 1, n - 1 - k, -1):
        component = components[:, j]
        sign = -1.0 if component[np.argmax(np.abs(component))] < 0 else 1.0
        loadings.append([float(sign * x) for x in component])
        ratios.append(max(0.0, float(variances[j]) / total) if total > 0 else 0.0)
    return means, loadings, ratios


def pca_projection(profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES, fitted: tuple | None = None) -> DataFrame:
    """Each user's centred raw features projected on the first two principal components.

    ``fitted`` is the result of ``fit_pca``, if the caller has it.
    """
    means, loadings, _ = fitted or fit_pca(profiles, features)
    raw = pca_inputs(profiles, features)

    def proj(w: list[float]) -> Column:
        out = F.lit(0.0)
        for c, m, x in zip(features, means, w):
            out = out + (F.col(c) - F.lit(m)) * F.lit(x)
        return out

    return raw.select(
        "user_id",
        proj(loadings[0]).alias("pc1"),
        proj(loadings[1]).alias("pc2"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("total_spend").cast("double").alias("total_spend"),
    )


def pca_explained_variance(
    profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES, fitted: tuple | None = None
) -> DataFrame:
    """Share of the total variance on each of the two components of the segment map."""
    _, _, ratios = fitted or fit_pca(profiles, features)
    spark = profiles.sparkSession
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)], "component int, ratio double")

