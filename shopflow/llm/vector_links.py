"""Near-duplicate vectors: all pairs of one label above a cosine similarity, found by their parts.

Unit vectors are rotated and cut into blocks of few dimensions. Vectors closer
than a distance are, in at least one block, closer than that block's share of
its square. So each block is joined on its own: a grid on its leading
coordinates brings near parts together, their distance within the block is
checked against the share, and what remains is compared in full. A pair counts
in the first block that admits it. Equal vectors are compared once, as a class,
and a crowded grid cell is split into pieces that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.vectors import common_dimension, usable_vectors
from shopflow.session import materialize

BLOCK_DIMENSIONS = 16
#: Leading coordinates of a block that span its grid.
GRID_DIMENSIONS = 2

#: Vectors of a cell, and of a side of a comparison, that are handled together.
PIECE_ROWS = 4096
TILE_ROWS = 1024

#: More than single precision can be wrong about a squared distance of unit vectors.
QUICK_ERROR = 1e-5

#: Sides of a comparison: vectors at home in the cell, and vectors near it.
HOME, OTHER = 0, 1


def rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """A fixed random rotation, which spreads differences evenly over all coordinates."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))[0]


def block_slices(dimension: int) -> list[slice]:
    return [slice(s, min(s + BLOCK_DIMENSIONS, dimension)) for s in range(0, dimension, BLOCK_DIMENSIONS)]


def block_budgets(dimension: int, min_cosine: float) -> list[float]:
    """Each block's share of the largest squared distance, with room for rounding."""
    squared = 2 * (1 - min_cosine) + 1e-9
    return [squared * (s.stop - s.start) / dimension for s in block_slices(dimension)]


def near_in_block(left: np.ndarray, right: np.ndarray, budget: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have a squared distance within ``budget``.

    One product in single precision rules out nearly all pairs. The distances of
    the rest are added up in the same order wherever a pair is compared, so that
    every comparison decides alike.
    """
    a = np.column_stack([left, (left**2).sum(axis=1), np.ones(len(left))]).astype(np.float32)
    b = np.column_stack([-2 * right, np.ones(len(right)), (right**2).sum(axis=1)]).astype(np.float32)
    near = a @ b.T <= np.float32(budget + QUICK_ERROR)
    rows, columns = np.nonzero(near)
    distances = np.zeros(len(rows))
    for x, y in zip(left.T, right.T, strict=True):
        distances += (x[rows] - y[columns]) ** 2
    near[rows, columns] = distances <= budget
    return near


def tile_links(left: np.ndarray, right: np.ndarray, block: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that have links first admitted by ``block``, and the links between them."""
    slices, budgets = block_slices(left.shape[1]), block_budgets(left.shape[1], min_cosine)
    near = near_in_block(left[:, slices[block]], right[:, slices[block]], budgets[block])
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    a, b = left[rows], right[columns]
    linked = near[np.ix_(rows, columns)] & (a @ b.T >= min_cosine)
    for earlier in range(block):
        if not linked.any():
            break
        linked &= ~near_in_block(a[:, slices[earlier]], b[:, slices[earlier]], budgets[earlier])
    return rows, columns, linked


def smallest_reached(ids: np.ndarray, other_ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each side reaches over ``linked``; rows without links keep their own."""
    left, right = ids.copy(), other_ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], top).min(axis=0, initial=top))
        new_left = np.minimum(left, np.where(linked, new_right, top).min(axis=1, initial=top))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _unit_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """``df`` (``row``, ``id``, ``label``, ``vector``) with the rotated unit vector as bytes, null if there is none."""
    turn = rotation(dimension)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = usable_vectors(batch.column(3), dimension)
            scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            units = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
            turned = dict(zip(at.tolist(), np.einsum("ij,jk->ik", units, turn), strict=True))
            unit = pa.array([turned[k].tobytes() if k in turned else None for k in range(batch.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], unit], names=["row", "id", "label", "unit"])

    label = df.schema["label"].dataType.simpleString()
    return df.select("row", "id", "label", "vector").mapInArrow(run, f"row long, id long, label {label}, unit binary")


def _entries(classes: DataFrame, dimension: int, min_cosine: float) -> DataFrame:
    """Each vector in its own grid cell of every block, and in the later cells within reach."""
    slices, budgets = block_slices(dimension), block_budgets(dimension, min_cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = np.frombuffer(b"".join(batch.column("unit").to_pylist())).reshape(-1, dimension)
            for block, (part, budget) in enumerate(zip(slices, budgets, strict=True)):
                reach = np.sqrt(budget)
                leading = units[:, part][:, :GRID_DIMENSIONS]
                home = np.floor(leading / (2 * reach)).astype(np.int64)
                first = np.floor((leading - reach) / (2 * reach)).astype(np.int64)
                last = np.floor((leading + reach) / (2 * reach)).astype(np.int64)
                steps = np.stack(np.meshgrid(*[[-1, 0, 1]] * leading.shape[1], indexing="ij"), -1).reshape(-1, leading.shape[1])
                for step in steps:
                    if tuple(step) < (0,) * len(step):
                        continue
                    cell = home + step
                    at = np.flatnonzero(((cell >= first) & (cell <= last)).all(axis=1))
                    names = ["_".join(map(str, c)) for c in cell[at].tolist()]
                    chosen = batch.select(["rep", "label", "copies", "unit"]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*chosen.columns, pa.array(np.full(len(at), block, np.int32)), pa.array(names, pa.string()), pa.array(np.full(len(at), HOME if not step.any() else OTHER, np.int32))],
                        names=[*chosen.schema.names, "block", "cell", "side"],
                    )

    label = classes.schema["label"].dataType.simpleString()
    columns = f"rep long, label {label}, copies long, unit binary, block int, cell string, side int"
    return classes.select("rep", "label", "copies", "unit").mapInArrow(run, columns)


def _in_pieces(entries: DataFrame) -> DataFrame:
    """``entries`` with ``left`` and ``right``, the pieces of the cell that a comparison brings together.

    Vectors at home in piece ``s`` stand on the left of every comparison
    ``(s, j)`` and on the right of those ``(i, s)`` with ``i < s``; visitors
    only on the right.
    """
    key = ["label", "block", "cell"]
    crowded = entries.drop("unit").groupBy(*key).count().where(F.col("count") > PIECE_ROWS)
    pieces = crowded.select(*key, F.ceil(F.col("count") / PIECE_ROWS).cast("int").alias("pieces"))
    split = entries.join(pieces, key, "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    own = F.pmod(F.xxhash64("rep", F.lit("piece")), F.col("pieces")).cast("int")
    every = F.sequence(F.lit(0), F.col("pieces") - 1)

    def comparison(left: Column, right: Column, side: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"), side.alias("side"))

    at_home = F.concat(
        F.transform(every, lambda j: comparison(own, j, F.lit(HOME))),
        F.transform(F.filter(every, lambda i: i < own), lambda i: comparison(i, own, F.lit(OTHER))),
    )
    visiting = F.transform(every, lambda i: comparison(i, own, F.lit(OTHER)))
    placed = split.withColumn("at", F.explode(F.when(F.col("side") == HOME, at_home).otherwise(visiting)))
    return placed.select(*key, "rep", "copies", "unit", "at.*")


def tiles(at: np.ndarray) -> list[np.ndarray]:
    return [at[k : k + TILE_ROWS] for k in range(0, len(at), TILE_ROWS)]


def _compared(min_cosine: float):
    """Links within one group of vectors, as one row per vector that has any."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        block, within = key[1].as_py(), key[3] == key[4]
        side = table["side"].to_numpy()
        ids, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        units = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(ids), -1)
        homes, others = np.flatnonzero(side == HOME), np.flatnonzero(side == OTHER)
        work = [(a, b, False) for a in tiles(homes) for b in tiles(others)]
        if within:
            own = tiles(homes)
            work += [(a, b, i == j) for i, a in enumerate(own) for j, b in enumerate(own) if i <= j]
        out = []
        for a, b, triangle in work:
            rows, columns, linked = tile_links(units[a], units[b], block, min_cosine)
            if triangle:
                linked &= rows[:, None] < columns
            if linked.any():
                a, b = a[rows], b[columns]
                low_a, low_b = smallest_reached(ids[a], ids[b], linked)
                out += [(ids[a], linked @ copies[b], low_a), (ids[b], copies[a] @ linked, low_b)]
        columns = [np.concatenate([o[k] for o in out]) if out else np.zeros(0, np.int64) for k in range(3)]
        return pa.table(dict(zip(("rep", "links", "reached"), columns, strict=True)))

    return run


def linked_vectors(
    df: DataFrame, min_cosine: float, id_column: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """How many vectors of the same label are similar to each, and the group they form.

    Returns ``id_column``, ``n_links``, ``component_id`` (smallest id reachable
    over links), ``kept`` (whether that is the row's own id) and ``first`` for
    every row. ``first`` marks one row of each group, also where several have
    the smallest id or none has any. A vector that is null, zero, of an unusual
    length or holds a null or non-finite component has no links, nor has one
    without a label. Rows that repeat an id, or have none, are linked by their
    own vector like any other; other columns are ignored.
    """
    source = df.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    dimension = common_dimension(source, "vector")
    source = source.withColumn("row", F.monotonically_increasing_id())
    smallest = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    if dimension:
        points = materialize(_unit_vectors(source, dimension).withColumn("same", F.sha2("unit", 256)))
        usable = F.col("unit").isNotNull() & F.col("label").isNotNull()
        alone = points.where(~usable).select("id", "row", F.lit(0).cast("long").alias("n_links"), smallest.alias("smallest"))
        found = alone.unionByName(_links(points.where(usable), smallest, dimension, min_cosine))
    else:
        found = source.select("id", "row", F.lit(0).cast("long").alias("n_links"), smallest.alias("smallest"))
    return found.select(
        F.col("id").alias(id_column),
        "n_links",
        F.col("smallest.id").alias("component_id"),
        F.col("smallest.id").eqNullSafe(F.col("id")).alias("kept"),
        (F.col("smallest.row") == F.col("row")).alias("first"),
    )


def _links(points: DataFrame, smallest: Column, dimension: int, min_cosine: float) -> DataFrame:
    """``id``, ``row`` and ``n_links`` of the usable vectors, and what is ``smallest`` in their group."""
    grouped = points.groupBy("label", "same").agg(
        F.min("row").alias("rep"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.min(smallest).alias("first")
    )
    classes = materialize(grouped)
    key = ["label", "block", "cell", "left", "right"]
    compared = _in_pieces(_entries(classes, dimension, min_cosine)).groupBy(*key)
    found = materialize(compared.applyInArrow(_compared(min_cosine), "rep long, links long, reached long"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("reached").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = classes.select("label", "same", "rep", "copies", "first").join(counts, "rep", "left")
    named = named.join(components, named["rep"] == components["node"], "left")
    named = materialize(named.withColumn("component", F.coalesce("component", "rep")))
    # Stored first, so that the join does not share the aggregation's partitions and can split a large group.
    groups = materialize(named.groupBy("component").agg(F.min("first").alias("smallest")))
    named = named.join(groups, "component")
    total = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    members = points.select("id", "row", "label", "same").join(named, ["label", "same"])
    return members.select("id", "row", total.alias("n_links"), "smallest")
