"""Near-duplicate embeddings: an exact range join in a metric space.

On unit vectors, cosine similarity is Euclidean distance, so a least similarity
is a greatest distance r. A few pivot vectors split the space: each vector is at
home with its nearest pivot. By the triangle inequality, a vector can only be
within r of one at home with another pivot if its distances to the two pivots
differ by 2r at most, so it visits just those cells. Then every cell can be
joined alone: its own vectors against all that are there.

Equal vectors are compared once, with their number as a weight. Cells are cut
into pairs of chunks of bounded size, so a cell that holds a large part of all
vectors becomes many tasks. How few cells a vector visits depends on the data:
in clustered embeddings few, in vectors without any structure nearly all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.texts import saved, table
from fanforge.operators.identity import connected_components

LEAST_COSINE = 0.95
CELL_VECTORS = 4_096
CHUNK_VECTORS = 8_192
MAX_PIVOTS = 4_096
BLOCK_ROWS = 1_024
# Single precision decides all pairs but those this close to the threshold.
DOUBTFUL = 1e-4


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long vectors."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of huge or tiny components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vector: F.Column) -> F.Column:
    """Not null, not zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def choose_pivots(vectors: DataFrame, count: int, apart: float) -> np.ndarray:
    """At most ``count`` unit vectors, each more than ``apart`` from the others,
    so that a group of near copies does not get several pivots."""
    rows = vectors.orderBy(F.xxhash64("vector")).limit(4 * count).select("vector").collect()
    chosen: list[np.ndarray] = []
    for x in unit(np.array([r.vector for r in rows], np.float64)) if rows else ():
        if len(chosen) < count and (not chosen or np.linalg.norm(np.array(chosen) - x, axis=1).min() > apart):
            chosen.append(x)
    return np.array(chosen)


def visited_cells(pivots: dict[int, np.ndarray], radius: float):
    """The cells a vector belongs to, its home first. Vectors of one length share cells only among themselves."""

    @F.arrow_udf("array<int>")
    def visit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            cells: list = [None] * len(batch)
            lengths = np.array(batch.value_lengths())
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                x = unit(matrix(batch.take(pa.array(rows))))
                away = np.sqrt(np.maximum(0, 2 - 2 * x @ pivots[int(length)].T))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * radius + 1e-6
                near[np.arange(len(x)), home] = False
                for row, h, others in zip(rows, home, near):
                    cells[row] = [int(h), *np.flatnonzero(others).tolist()]
            yield pa.array(cells, pa.list_(pa.int32()))

    return visit


def merge_row(label: np.ndarray, linked: np.ndarray) -> None:
    """Give all nodes that ``linked`` joins the least of their labels."""
    found = label[linked]
    least = found.min()
    if (found != least).any():
        label[np.isin(label, found)] = least


def join_chunks(least_cosine: float):
    """Per class: the weight of the classes it links to here, and the least class it is connected with."""

    def join(rows: pa.Table) -> pa.Table:
        ids, weights = rows["id"].to_numpy(), rows["weight"].to_numpy()
        x = unit(matrix(rows["vector"]))
        left = np.flatnonzero(rows["left"].to_numpy(zero_copy_only=False))
        right = np.flatnonzero(~rows["left"].to_numpy(zero_copy_only=False))
        nodes, place = np.unique(ids, return_inverse=True)
        label, links = np.arange(nodes.size), np.zeros(nodes.size, np.int64)
        single = x[right].astype(np.float32).T
        for at in range(0, left.size, BLOCK_ROWS):
            block = left[at:at + BLOCK_ROWS]
            cosine = x[block].astype(np.float32) @ single
            linked = cosine >= least_cosine
            a, b = np.nonzero(np.abs(cosine - least_cosine) < DOUBTFUL)
            linked[a, b] = np.einsum("ij,ij->i", x[block[a]], x[right[b]]) >= least_cosine
            linked &= ids[block][:, None] != ids[right][None, :]
            for i in np.flatnonzero(linked.any(axis=1)):
                others = right[linked[i]]
                links[place[block[i]]] = weights[others].sum()
                merge_row(label, np.append(place[others], place[block[i]]))
        told = (links > 0) | (label != np.arange(nodes.size))
        return pa.table({"id": nodes[told], "links": links[told], "least": nodes[label[told]]})

    return join


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 least_cosine: float = LEAST_COSINE, cell_vectors: int = CELL_VECTORS,
                 chunk_vectors: int = CHUNK_VECTORS) -> DataFrame:
    """One row per row of ``vectors``: its key, n_links, component_id and kept.

    Two rows link when the cosine of their vectors, in double precision, is at
    least ``least_cosine``. n_links counts the rows a row links to, component_id
    is the smallest key reachable by links, and kept marks the row that has it.
    A vector that is null, empty or zero, or has a null or non-finite component,
    links with nothing; neither do vectors of different lengths.
    """
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("vector"))
    classes = saved(rows.where(usable(F.col("vector"))).groupBy("vector")
                    .agg(F.min("_key").alias("id"), F.count(F.lit(1)).alias("weight")), "vector-classes")
    radius = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    pivots = {}
    for length, n in classes.groupBy(F.size("vector")).count().collect():
        count = min(MAX_PIVOTS, -(-n // cell_vectors))
        pivots[length] = choose_pivots(classes.where(F.size("vector") == length), count, 2 * radius)

    placed = saved(classes.withColumn("cells", visited_cells(pivots, radius)(F.col("vector")))
                   .withColumn("length", F.size("vector")), "vector-cells")
    inside = placed.select("length", F.explode("cells").alias("cell"), (F.col("cells")[0]).alias("home"))
    sizes = inside.groupBy("length", "cell").agg(
        F.ceil(F.sum((F.col("cell") == F.col("home")).cast("int")) / cell_vectors).cast("int").alias("lefts"),
        F.ceil(F.count(F.lit(1)) / chunk_vectors).cast("int").alias("rights"))
    members = (placed.withColumn("cell", F.explode("cells")).join(F.broadcast(sizes), ["length", "cell"])
               .where("lefts > 0").withColumn("at_home", F.col("cell") == F.col("cells")[0]))
    chunk = F.xxhash64("id")

    def side(members: DataFrame, left: bool) -> DataFrame:
        own, others = ("lefts", "rights") if left else ("rights", "lefts")
        mine, theirs = F.pmod(chunk, own).cast("int"), F.explode(F.sequence(F.lit(0), F.col(others) - 1))
        names = ("l", "r") if left else ("r", "l")
        return (members.withColumn(names[0], mine).withColumn(names[1], theirs)
                .select("length", "cell", "l", "r", F.lit(left).alias("left"), "id", "weight", "vector"))

    found = saved(side(members.where("at_home"), True).unionByName(side(members, False))
                  .groupBy("length", "cell", "l", "r")
                  .applyInArrow(join_chunks(least_cosine), "id long, links long, least long"), "vector-links")
    components = connected_components(found.where("id != least")
                                      .select(F.col("id").alias("src"), F.col("least").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = saved(classes.join(linked, "id", "left").join(components, F.col("id") == F.col("node"), "left")
                  .select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                          F.coalesce("label", "id").alias("component_id")), "vector-components")
    # A row without a usable vector keeps a null here and finds no class.
    safe = rows.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector")))
    return (safe.join(known, "vector", "left")
            .select(F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "_key").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_vectors(table(spark, data_dir, "embeddings"))
