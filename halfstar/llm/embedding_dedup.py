"""Grouping near-duplicate embeddings: spherical k-means cells, and cosine products within them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.components import connected_components, with_component
from halfstar.llm.frames import attach, digest, batched_udf
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import drop_materialized, materialize

_CELL_KEYS = ("label", "dimensions", "cell")
_VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_MATMUL_BATCH_ROWS = 256


@dataclass(frozen=True)
class IvfConfig:
    """How vectors are dealt into cells. Every vector is dealt, and no cell is cut short.

    `count` defaults to the square root of the largest label's size. The centroids are fitted in
    `steps` passes over a fixed draw of `sample_per_cell` vectors each, and never more than
    `max_sample_values` numbers. That also bounds the centroids, which are broadcast.

    A vector also visits nearby cells: those whose border lies within `margin` standard deviations
    of a random step as long as the threshold allows. With `math.inf` no link can be missed. A cell
    of any size is compared in tiles of about `block` by `block` vectors, each in its own group.
    """

    count: int | None = None
    steps: int = 10
    sample_per_cell: int = 64
    max_sample_values: int = 2**24
    margin: float = 4.0
    block: int = 512


def find_near_duplicate_vectors(
    rows: DataFrame, threshold: float = 0.98, cells: IvfConfig = IvfConfig()
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) of equal label at a cosine of `threshold` or more.

    Adds `n_links`, the other rows linked directly, `component_id`, the smallest `vec_id` reachable,
    and `kept`, whether that is the row's own. Cosines are in double precision.

    A row links with nothing if its label is null or its vector is null, empty, zero or has a null
    or non-finite component. Vectors of different lengths never link. Repeated rows link with each
    other and get the same result. A null `vec_id` links like any other, and is kept only if its
    group has no other id. An empty table gives no rows.
    """
    key = digest(F.struct("label", "embedding").cast("string"))
    keyed = rows.filter(_VALID_VECTOR_FILTER).select(
        "vec_id", "label", "embedding", key.alias("digest")
    )
    distinct = keyed.groupBy("digest", "label", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    added = {"node": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
    vectors = materialize(distinct.withColumns(added))

    placed = materialize(_assign_cells(vectors, threshold, cells))
    tiles = _tiles(placed, cells.block).groupBy(*_CELL_KEYS, "low", "high")

    def compare(tile: pa.Table) -> pa.Table:
        return _compare(tile, threshold)

    found = materialize(
        tiles.applyInArrow(compare, "node long, root long, n_links long")
    )
    groups = _merge_tile_groups(vectors, found)
    drop_materialized(vectors, placed, found)

    component_id = F.coalesce("component_id", "row.vec_id")
    return attach(
        rows,
        key,
        groups,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("row.vec_id")),
    )


def spherical_kmeans(
    sample: np.ndarray, count: int, steps: int, threshold: float
) -> np.ndarray:
    """Up to `count` unit centroids of unit rows, starting from the first rows.

    Centroids that are near duplicates themselves would only split a group, and are merged.
    """
    centroids = sample[:count]
    for _ in range(steps):
        homes = np.concatenate(
            [
                scores.argmax(axis=1)
                for scores in _batched_dot_products(sample, centroids)
            ]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, homes, sample)
        centroids = _normalize_rows(sums[np.unique(homes)])
        twins = [
            (scores >= threshold).argmax(axis=1)
            for scores in _batched_dot_products(centroids, centroids)
        ]
        centroids = centroids[np.concatenate(twins) == np.arange(len(centroids))]
    return centroids


def _assign_cells(vectors: DataFrame, threshold: float, cells: IvfConfig) -> DataFrame:
    """Add the `cells` of each vector in ascending order. The last one is its home."""
    largest = (
        vectors.groupBy("label", "dimensions")
        .count()
        .orderBy(F.desc("count"), "dimensions")
    )
    _, dimensions, n = largest.first() or (None, 1, 0)
    if not n:
        return vectors.withColumn("cells", F.array(F.lit(0)))
    count = cells.count or math.isqrt(n)
    size = max(
        1, min(count * cells.sample_per_cell, cells.max_sample_values // dimensions)
    )
    drawn = (
        vectors.filter(F.col("dimensions") == dimensions).orderBy("digest").limit(size)
    )
    sample = _to_normalized_matrix(drawn.select("embedding").toArrow()["embedding"])
    centroids = spherical_kmeans(sample, count, cells.steps, threshold)
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    reach = math.sqrt(2 - 2 * threshold) * min(1, cells.margin / math.sqrt(dimensions))
    visits = batched_udf(
        lambda batch: _cells_to_probe(batch, shared.value, reach), "array<int>"
    )
    return vectors.withColumn("cells", visits("embedding"))


def _cells_to_probe(
    vectors: list[list[float]], centroids: np.ndarray, reach: float
) -> list[list]:
    """A vector visits only cells below its home, so that a pair meets in one cell at most."""
    width = centroids.shape[1]
    points = _normalize_rows(
        np.array([(vector + [0.0] * width)[:width] for vector in vectors])
    )
    visited = []
    for scores in _batched_dot_products(points, centroids):
        homes = scores.argmax(axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * centroids[homes] @ centroids.T))
        near = scores.max(axis=1, keepdims=True) - scores <= reach * apart + 1e-9
        visited += [
            np.flatnonzero(row[: home + 1]).tolist() for row, home in zip(near, homes)
        ]
    return visited


def _tiles(placed: DataFrame, block: int) -> DataFrame:
    """Cut each cell into blocks, residents first. A tile is two blocks, not both visitors."""
    members = placed.withColumn("cell", F.explode("cells")).selectExpr(
        *_CELL_KEYS,
        "node",
        "copies",
        "embedding",
        "cell = element_at(cells, -1) AS resident",
    )
    sizes = members.groupBy(*_CELL_KEYS).agg(
        F.expr(f"ceil(count_if(resident) / {block}) AS n_home"),
        F.expr(f"ceil(count_if(NOT resident) / {block}) AS n_away"),
    )
    own = "if(resident, pmod(xxhash64(node), n_home), n_home + pmod(xxhash64(node), n_away))"
    others = "explode(sequence(0, n_home - 1 + if(resident, n_away, 0))) AS other"
    sized = lookup(
        members, materialize(sizes.filter("n_home > 0")), _CELL_KEYS, "inner"
    )
    paired = sized.selectExpr("*", f"{own} AS own", others)
    tile = "least(own, other) AS low", "greatest(own, other) AS high"
    return paired.selectExpr(*_CELL_KEYS, *tile, "own", "node", "copies", "embedding")


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    """One row per linked vector of a tile: its links there, and the root of its group there."""
    tile = tile.sort_by("node")
    nodes, copies, own = (tile[name].to_numpy() for name in ("node", "copies", "own"))
    low, high = (
        np.flatnonzero(own == tile[name][0].as_py()) for name in ("low", "high")
    )
    points = _to_normalized_matrix(tile["embedding"])
    close = points[low] @ points[high].T >= threshold
    left, right = np.nonzero(np.triu(close, 1) if np.array_equal(low, high) else close)
    ends = np.append(low[left], high[right])
    others = np.append(high[right], low[left])
    n_links = np.bincount(ends, copies[others], len(nodes)).astype(np.int64)
    roots = np.arange(len(nodes))
    while (roots[ends] != roots[others]).any():
        np.minimum.at(roots, roots[ends], roots[others])
        roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _merge_tile_groups(vectors: DataFrame, found: DataFrame) -> DataFrame:
    """Sum the tiles' counts and connect their groups: one row per distinct vector."""
    components = connected_components(found.select("node", "root"))
    members = with_component(vectors.drop("embedding"), components, "node")
    firsts = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    joined = lookup(members, firsts, "component").join(
        counts.hint("merge"), "node", "left"
    )
    n_links = "copies - 1 + coalesce(others, 0) AS n_links"
    groups = materialize(joined.selectExpr("digest", "component_id", n_links))
    drop_materialized(firsts)
    return groups


def _batched_dot_products(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(points), _MATMUL_BATCH_ROWS):
        yield points[start : start + _MATMUL_BATCH_ROWS] @ centroids.T


def _to_normalized_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return _normalize_rows(values.reshape(len(vectors), -1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and keeps the squares from overflowing or vanishing.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    lengths = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(lengths > 0, lengths, 1)
