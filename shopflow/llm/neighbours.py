"""Nearest neighbours of a set of query vectors by multi-index hashing.

Vectors become binary codes by the signs of a rotation learned on a bounded
sample. Codes are cut into substrings, each with an index of its own: two codes
within ``r`` bits agree to within ``r / m`` bits in one of ``m`` substrings, so
probing every index to that distance retrieves all codes within the radius.
Those vectors are then ranked by their true distance. Queries meet the rows in
blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.vectors import common_dimension, usable_vectors
from shopflow.session import materialize

#: Rows the rotation and the search radius are learned from.
SAMPLE_ROWS = 8192
CODE_BITS = 64
SUBSTRINGS = 4
SUBSTRING_BITS = CODE_BITS // SUBSTRINGS
ROTATION_STEPS = 40

#: Share of the pairs at a query's expected distance that its radius covers.
COVERED = 0.98

BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024

BLOCK = "ids binary, vectors binary, codes binary, radii binary"


@dataclass(frozen=True)
class BinaryCodes:
    """A learned rotation with the sample it was learned from, and the radius needed for each distance."""

    mean: np.ndarray
    rotation: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray
    distances: np.ndarray
    radii: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64).reshape(-1)

    def radius(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
        """How many bits to search around each query for its ``k`` nearest rows.

        The ``k``-th distance within the sample bounds the one among all rows.
        With fewer than ``k`` other rows in the sample, everything is searched.
        """
        radii = np.full(len(ids), CODE_BITS)
        codes, sample_codes = self.encode(vectors), self.encode(self.sample)
        for i, (own, vector, code) in enumerate(zip(ids, vectors, codes, strict=True)):
            other = self.sample_ids != own
            if other.sum() <= k:
                continue
            distances = np.partition(np.linalg.norm(self.sample[other] - vector, axis=1), k - 1)[k - 1]
            learned = self.radii[min(np.searchsorted(self.distances, distances), len(self.radii) - 1)]
            bits = np.partition(np.bitwise_count(sample_codes[other] ^ code), k - 1)[k - 1]
            radii[i] = max(learned, bits)
        return radii


def learn_codes(ids: np.ndarray, sample: np.ndarray, seed: int = 0) -> BinaryCodes:
    """A rotation that brings the sample's principal components close to the corners of a cube."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    leading = axes[:, ::-1][:, :CODE_BITS]
    projected = centred @ leading
    # With fewer dimensions than bits, the rotation has more columns than rows.
    turn = np.linalg.qr(rng.normal(size=(CODE_BITS, CODE_BITS)))[0][: projected.shape[1]]
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ turn), full_matrices=False)
        turn = left @ right
    codes = BinaryCodes(mean, leading @ turn, ids, sample, np.zeros(1), np.full(1, CODE_BITS))
    return _with_radii(codes, rng)


def _with_radii(codes: BinaryCodes, rng: np.random.Generator) -> BinaryCodes:
    """``codes`` with the radius that covers most pairs of the sample at each distance."""
    chosen = rng.permutation(len(codes.sample))[:256]
    bits = codes.encode(codes.sample)
    gaps = np.concatenate([np.linalg.norm(codes.sample - codes.sample[i], axis=1) for i in chosen])
    apart = np.concatenate([np.bitwise_count(bits ^ bits[i]) for i in chosen])
    order = np.argsort(gaps)
    gaps, apart = gaps[order], apart[order]
    ends = np.unique(np.geomspace(min(32, len(gaps)), len(gaps), 64).astype(int))
    starts = ends // 2
    radii = [np.ceil(np.quantile(apart[s:e], COVERED)) for s, e in zip(starts, ends, strict=True)]
    return BinaryCodes(
        codes.mean, codes.rotation, codes.sample_ids, codes.sample, gaps[ends - 1], np.maximum.accumulate(radii).astype(int)
    )


class SubstringIndex:
    """Rows of a block by each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = codes.view(np.uint16).reshape(-1, SUBSTRINGS)
        self.tables = []
        for part in parts.T:
            order = np.argsort(part, kind="stable")
            keys, starts, bucket = np.unique(part[order], return_index=True, return_inverse=True)
            bucket_of = np.empty(len(part), np.int64)
            bucket_of[order] = bucket
            self.tables.append((keys, np.append(starts, len(part)), order, bucket_of))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits from ``code``."""
        near = np.zeros(len(self.codes), bool)
        own, reach = np.array([code]).view(np.uint16), radius // SUBSTRINGS
        for part, (keys, starts, order, bucket_of) in zip(own, self.tables, strict=True):
            if reach > 1:
                # So many buckets are near that marking rows by bucket beats visiting each.
                near |= (np.bitwise_count(keys ^ part) <= reach)[bucket_of]
                continue
            for bucket in self._lookup(part, keys, reach):
                near[order[starts[bucket] : starts[bucket + 1]]] = True
        found = np.flatnonzero(near)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]

    @staticmethod
    def _lookup(part: np.uint16, keys: np.ndarray, radius: int) -> np.ndarray:
        """Buckets whose key is the same but for at most ``radius`` bits, 0 or 1."""
        flips = [0, *(1 << b for b in range(SUBSTRING_BITS) if radius)]
        wanted = part ^ np.array(flips, np.uint16)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at[keys[at] == wanted]


def _blocks(df: DataFrame, id_column: str, vector: str, shared, k: int | None, rows: int) -> DataFrame:
    """Encoded vectors in blocks of at most ``rows``; with ``k``, also each row's search radius."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch in batches:
            at, vectors = usable_vectors(batch.column(1), len(codes.mean))
            ids = batch.column(0).to_numpy(zero_copy_only=False)[at].astype(np.int64)
            for s in range(0, len(ids), rows):
                i, v = ids[s : s + rows], vectors[s : s + rows]
                radii = codes.radius(i, v, k) if k else np.zeros(0, np.int64)
                parts = [i, v, codes.encode(v), radii.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["ids", "vectors", "codes", "radii"])

    return df.select(F.col(id_column).cast("long"), vector).where(f"`{id_column}` is not null").mapInArrow(run, BLOCK)


def nearest(
    rows: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding", k: int = 10
) -> DataFrame:
    """The ``k`` nearest of ``rows`` found for each of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance; ties go to smaller ids. Rows with the query's own id are left out,
    and of rows that share an id the nearest counts. Each copy of a repeated
    query gets its own list. Rows without an id, and vectors that are null,
    zero, of an unusual length or hold a null or non-finite component, take no
    part. Other columns are ignored.
    """
    spark = rows.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = common_dimension(rows, vector)
    if not dimension:
        return empty
    components = F.col(vector)
    finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where((F.size(components) == dimension) & finite & F.exists(components, lambda x: x != 0))
    count = usable.where(f"`{id_column}` is not null").count()
    chance = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.where((chance < 1.2 * SAMPLE_ROWS / F.lit(max(count, 1))) & F.col(id_column).isNotNull()).select(id_column, vector).limit(SAMPLE_ROWS).toArrow()
    at, values = usable_vectors(sample.column(1).combine_chunks(), dimension)
    if not len(at):
        return empty
    codes = learn_codes(sample.column(0).to_numpy()[at].astype(np.int64), values)
    shared = spark.sparkContext.broadcast(codes)
    asked = queries.select(id_column, vector).repartition(max(1, queries.count() // QUERY_BLOCK_ROWS))
    row_blocks = materialize(_blocks(rows, id_column, vector, shared, None, BLOCK_ROWS))
    query_blocks = _blocks(asked, id_column, vector, shared, k, QUERY_BLOCK_ROWS)
    query_blocks = materialize(query_blocks.withColumn("block", F.monotonically_increasing_id()))
    pairs = row_blocks.drop("radii").crossJoin(
        query_blocks.select(*[F.col(c).alias(f"query_{c}") for c in query_blocks.columns])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids = np.frombuffer(pair["ids"], np.int64)
                vectors = np.frombuffer(pair["vectors"]).reshape(len(ids), -1)
                index = SubstringIndex(np.frombuffer(pair["codes"], np.uint64))
                query_ids = np.frombuffer(pair["query_ids"], np.int64)
                found = [
                    _ranked(pair["query_block"], place, own, query, index.within(code, radius), ids, vectors, k)
                    for place, (own, query, code, radius) in enumerate(zip(
                        query_ids,
                        np.frombuffer(pair["query_vectors"]).reshape(len(query_ids), -1),
                        np.frombuffer(pair["query_codes"], np.uint64),
                        np.frombuffer(pair["query_radii"], np.int64),
                        strict=True,
                    ))
                ]
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["block", "place", "query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "block long, place long, query_id long, vec_id long, score double")
    nearest_rows = found.groupBy("block", "place", "query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = nearest_rows.withColumn("rank", F.row_number().over(Window.partitionBy("block", "place").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ranked(block: int, place: int, own: int, query: np.ndarray, found: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """The query's place and id, and ids and distances of its ``k`` nearest among the rows ``found``, each id once."""
    found = found[ids[found] != own]
    distances = np.sqrt(((vectors[found] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[found], distances))
    best = order[np.sort(np.unique(ids[found][order], return_index=True)[1])[:k]]
    same = [np.full(len(best), x) for x in (block, place, own)]
    return *same, ids[found][best], distances[best]
