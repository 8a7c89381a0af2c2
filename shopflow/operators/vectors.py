"""Model vectors of users: imputation, z-scores, packing, sampling and cosine similarity.

Only fitted values (eight medians, means and standard deviations) are brought
to the driver, as literals for the next expression; users stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.quantiles import exact_quantiles
from shopflow.schema import MODEL_FEATURES, SAMPLE_SIZE, SEED
from shopflow.session import materialize

ZERO_NORM = 1e-10


def _missing_to_null(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def model_features(profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``user_id`` and the model features as doubles, NaN turned into null."""
    return profiles.select("user_id", *[_missing_to_null(c).alias(c) for c in features])


def feature_medians(profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> dict[str, float | None]:
    """Exact (interpolated) median of each feature over the users that have it.

    Computed per feature with ``exact_quantiles`` (bounded memory per task);
    only the eight medians reach the driver.
    """
    long = model_features(profiles, features).unpivot(["user_id"], list(features), "feature", "value")
    rows = exact_quantiles(long, ["feature"], "value", [0.5]).collect()
    found = {r["feature"]: r["q0"] for r in rows}
    return {c: found.get(c) for c in features}


def impute_median(
    profiles: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    medians: dict[str, float | None] | None = None,
) -> DataFrame:
    """Fill each missing (null or NaN) feature with that feature's exact median over all users."""
    medians = feature_medians(profiles, features) if medians is None else medians
    vals = model_features(profiles, features)
    return vals.select(
        "user_id",
        *[
            (F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) if medians[c] is not None else F.col(c)).alias(c)
            for c in features
        ],
    )


def feature_moments(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature; exactly 0 for a constant one."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__m"), F.when(F.min(c) == F.max(c), 0.0).otherwise(F.stddev_pop(c)).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in features}


def standardize(
    imputed: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    moments: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Z-scores with the population standard deviation; a constant feature becomes 0."""
    moments = feature_moments(imputed, features) if moments is None else moments

    def z(c: str) -> Column:
        m, s = moments[c]
        if m is None or s is None or s == 0.0:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(m)) / F.lit(s)

    return imputed.select("user_id", *[z(c).alias(c) for c in features])


def feature_vectors(z: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Pack the z-scored features of each user into one ``array<double>`` beside the user id."""
    return z.select("user_id", F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vectors: DataFrame, col: str = "features", out: str = "unit") -> DataFrame:
    """Scale each vector to unit length; a vector with norm below 1e-10 becomes all zeros."""
    v = F.col(col)
    n = _norm(v)
    unit = F.when(n < F.lit(ZERO_NORM), F.transform(v, lambda x: F.lit(0.0))).otherwise(
        F.transform(v, lambda x: x / n)
    )
    return vectors.select("user_id", unit.alias(out))


def sample_hash(user_id: Column, seed: int = SEED) -> Column:
    """Repeatable per-user sort key: md5 of ``'<seed>:<user_id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), user_id.cast("string")))


def sample_users(profiles: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """A fixed-size repeatable sample without replacement: the ``n`` users first by hash, then id.

    Planned as a take-ordered (top-n per partition, then a merge), so the
    sample size bounds the rows that meet in one task.
    """
    keyed = profiles.select("user_id").withColumn("h", sample_hash(F.col("user_id"), seed))
    top = keyed.orderBy("h", "user_id").limit(n)
    return top.select("user_id", F.row_number().over(Window.orderBy("h", "user_id")).cast("int").alias("rank"))


def sampled_vectors(
    profiles: DataFrame,
    n: int = SAMPLE_SIZE,
    seed: int = SEED,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """``user_id, rank, features``: medians over all users, z-scores over the sampled users only."""
    medians = feature_medians(profiles, features)
    sample = sample_users(profiles, n, seed)
    imputed = impute_median(profiles.join(sample.select("user_id"), "user_id", "left_semi"), features, medians)
    z = standardize(imputed, features)
    return feature_vectors(z, features).join(sample, "user_id")


def pairwise_cosine(vectors: DataFrame, max_users: int = SAMPLE_SIZE, extra: Sequence[str] = ()) -> DataFrame:
    """Cosine of every ordered pair of the given users (diagonal included), clamped to [-1, 1].

    The output has n * n rows, so the number of users is checked against
    ``max_users`` first; the right side (at most ``max_users`` vectors) is
    broadcast and each task pairs its slice of the left side with it.  Unit
    vectors are unpacked into one column per dimension, so the dot product is
    plain arithmetic inside generated code.  Raise ``max_users`` only
    deliberately.
    """
    n = vectors.count()
    if n > max_users:
        raise ValueError(f"all-pairs similarity over {n} users exceeds max_users={max_users}")
    first = vectors.select(F.size("features").alias("d")).head(1)
    dim = int(first[0]["d"]) if first else len(MODEL_FEATURES)
    units = l2_normalize(vectors.select("user_id", "features"), "features", "unit")
    if extra:
        units = units.join(vectors.select("user_id", *extra), "user_id")

    def side(tag: str) -> DataFrame:
        return units.select(
            F.col("user_id").alias(f"user_{tag}"),
            *[F.col("unit").getItem(i).alias(f"{tag}{i}") for i in range(dim)],
            *[F.col(e).alias(f"{e}_{tag}") for e in extra],
        )

    # The left side (at most max_users rows) is spread over the cluster so the n * n pairs are built in parallel.
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    pairs = side("a").repartition(max(1, min(parallelism, n))).crossJoin(F.broadcast(side("b")))
    dot = F.lit(0.0)
    for i in range(dim):
        dot = dot + F.col(f"a{i}") * F.col(f"b{i}")
    nonzero = F.lit(False)
    for i in range(dim):
        nonzero = nonzero | (F.col(f"a{i}") != F.lit(0.0))
    cos = F.when(
        F.col("user_a") == F.col("user_b"), F.when(nonzero, F.lit(1.0)).otherwise(F.lit(0.0))
    ).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot)))
    cols = ["user_a", "user_b"] + [f"{e}_a" for e in extra] + [f"{e}_b" for e in extra]
    return pairs.select(*cols, cos.alias("cosine"))


def cosine_similarity(profiles: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Cosine similarity of every ordered pair of sampled users' z-scored vectors."""
    # Both sides of the pairs read the sample, which is therefore computed once.
    vecs = materialize(sampled_vectors(profiles, n, seed).select("user_id", "features"))
    return pairwise_cosine(vecs, max_users=n)


def similarity_block(profiles: DataFrame, size: int = 100, n: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The leading ``size`` x ``size`` block of the similarity matrix, in sample order.

    Z-scores are fitted on the whole sample; only the first ``size`` users by
    sample rank are paired.
    """
    vecs = materialize(sampled_vectors(profiles, n, seed).where(F.col("rank") <= size))
    out = pairwise_cosine(vecs.select("user_id", "features", "rank"), max_users=size, extra=("rank",))
    return out.select("user_a", "user_b", "rank_a", "rank_b", "cosine")
