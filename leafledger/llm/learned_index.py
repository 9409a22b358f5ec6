"""Approximate nearest neighbours by Euclidean distance, over a tree of learned partitions.

A router cuts a part into smaller ones, and every row goes to the one that is most probable for it.
Parts that are still large get routers of their own, so the tree grows with the table and its leaves
stay small. Routers are fit side by side on the executors, and are stored as a table.

A query visits every leaf in which the routers along the way give its neighbours enough of a chance,
and what it meets there is ranked by exact distance. How small a chance is still worth a visit
depends on the data, so it is set by measuring recall against brute force.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_get,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from leafledger.defaults import SEED
from leafledger.llm.batches import positions_in_runs, mark_run_starts
from leafledger.llm.routing import Router
from leafledger.llm.vectors import (
    TILE_ROWS,
    as_matrix,
    top_k_per_query,
    limit_duplicates,
    kth_smallest,
    query_slices,
    search_in_tiles,
    filter_valid_vectors,
)
from leafledger.operators.joins import broadcast_if_small, union_all
from leafledger.operators.lineage import materialize

# A part's number is that of its parent, followed by so many bits for its place among the children.
_ROOT_ID = 1
_CHILD_BITS = 6
_MAX_CHILDREN = 1 << _CHILD_BITS
_MAX_DEPTH = 62 // _CHILD_BITS

# A part is cut again if it has this many times the rows that are aimed at.
_TOLERANCE = 3
# So many times a sample's rows are drawn, of which those with the lowest lots are taken.
_OVERSAMPLING_FACTOR = 1.1

# Squared distances by matrix product are trusted to this share of the squared lengths.
_RELATIVE_MARGIN = 1e-12
# The same log of a chance differs by less than this between batches.
_PROBABILITY_MARGIN = 1e-9

_ASSIGNMENT_SCHEMA = "vec_id long, embedding array<double>, part long"

# Which rows of a block move on, and their changed columns.
_Routes = Iterator[tuple[np.ndarray, dict]]
_RoutingStep = Callable[[pa.Table, np.ndarray, dict], _Routes]


class TuningResult(NamedTuple):
    """The least chance at which a query should visit a leaf, and the recall measured with that."""

    least_chance: float
    recall: float


@dataclass(frozen=True)
class LearnedIndex:
    """All ``rows``, each with the ``part`` that is its leaf, and the ``levels`` above them.

    A level has each ``part`` that was cut, its ``router``, and the sizes of its ``children``.
    """

    rows: DataFrame
    levels: list[DataFrame]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 8192,
        part_rows: int = 64,
        seed: int = SEED,
    ) -> "LearnedIndex":
        """Index all rows (``vec_id``, ``embedding``) in leaves of about ``part_rows`` vectors.

        Each router is fit on at most ``sample_size`` distinct vectors of its part. Equal vectors
        share a leaf and count once towards its size. Rows without an id take no part, nor do
        vectors that are null, empty, zero, or hold a null or non-finite component. Rows that share
        an id count once, and short vectors count as filled with zeros. Other columns are ignored.
        """
        rows = _assign_to_root(_filter_searchable_vectors(vectors))
        large = _sizes(rows).filter(col("vectors") > _TOLERANCE * part_rows)
        leaves, levels = [], []
        while not (large := broadcast_if_small(large)).isEmpty():
            leaves.append(rows.join(large, "part", "left_anti"))
            routers = materialize(
                _fit_routers(rows, large, sample_size, part_rows, seed)
            )
            rows = materialize(
                _apply_routers(routers, rows, _route_to_best_child, _ASSIGNMENT_SCHEMA)
            )
            children = materialize(
                _summarize_children(rows, _TOLERANCE * part_rows, len(levels) + 1)
            )
            about = struct(col("part") % _MAX_CHILDREN, "rows", "is_cut")
            families = children.groupBy(_parent_id().alias("part")).agg(
                collect_list(about)
            )
            levels.append(
                materialize(routers.join(families.toDF("part", "children"), "part"))
            )
            large = children.filter("is_cut")
        return cls(union_all([*leaves, rows]), levels)

    def tune(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.96,
        sample_size: int = 256,
    ) -> TuningResult:
        """The highest bar with which a sample of the queries finds this share of its true best.

        The truth comes from comparing the sampled queries with every indexed row. The sample
        reaches the share by construction, so the recall returned is that of as many other queries.
        If there are too few for that, it is the exact recall of all queries.
        """
        sample = materialize(
            _sample_vectors(_filter_searchable_vectors(queries), 2 * sample_size)
        )
        drawn = (
            sample.select("vec_id")
            .orderBy(_sampling_hash())
            .toArrow()["vec_id"]
            .to_numpy()
        )
        truth = (
            _find_nearest_neighbours(
                _assign_to_root(self.rows),
                _assign_to_root(sample),
                _rerank,
                k,
                TILE_ROWS,
            )
            .join(self.rows.select("vec_id", col("part").alias("leaf")), "vec_id")
            .select(
                col("query_id").alias("vec_id"), "leaf", lit(0.0).alias("log_chance")
            )
        )
        steps = [materialize(_assign_to_root(truth.join(sample, "vec_id")))]
        for level in self.levels:
            schema = f"{_ASSIGNMENT_SCHEMA}, leaf long, log_chance double"
            under_way = steps[-1].filter("part != leaf")
            steps.append(
                materialize(
                    _apply_routers(level, under_way, _route_toward_leaf, schema)
                )
            )
        found = (
            union_all(steps)
            .filter("part = leaf")
            .select("vec_id", "log_chance")
            .toArrow()
        )
        if len(found) == 0:
            return TuningResult(1.0, 1.0)
        chances = found["log_chance"].to_numpy()
        tunes = np.isin(found["vec_id"].to_numpy(), drawn[:sample_size])
        bar = (
            np.sort(chances[tunes])[-math.ceil(recall * tunes.sum())]
            - _PROBABILITY_MARGIN
        )
        measured = chances[~tunes] if len(drawn) == 2 * sample_size else chances
        return TuningResult(math.exp(bar), float((measured >= bar).mean()))

    def visits(self, queries: DataFrame, least_chance: float, k: int = 10) -> DataFrame:
        """Each query with each ``parent`` of which it visits ``leaves``, as one bit per child.

        The chances of all leaves sum to 1, so at most 1 / ``least_chance`` are probable enough.
        """
        start = {"log_chance": 0.0, "owed": k + 1, "leaves": 0}
        queries = _assign_to_root(_filter_searchable_vectors(queries))
        steps = [
            queries.withColumns({name: lit(value) for name, value in start.items()})
        ]
        descend = partial(
            _route_queries, bar=math.log(least_chance) if least_chance else -math.inf
        )
        for level in self.levels:
            schema = f"{_ASSIGNMENT_SCHEMA}, log_chance double, owed long, leaves long"
            under_way = steps[-1].filter("leaves = 0")
            steps.append(materialize(_apply_routers(level, under_way, descend, schema)))
        if not self.levels:
            steps.append(
                queries.withColumns(
                    {"part": _parent_id(), "leaves": lit(1 << _ROOT_ID)}
                )
            )
        arrived = union_all(steps).filter("leaves != 0")
        return arrived.select(
            "vec_id", "embedding", col("part").alias("parent"), "leaves"
        )

    def comparisons(self, queries: DataFrame, least_chance: float, k: int = 10) -> int:
        """How many rows lie in the leaves that the queries visit, which is what a search costs."""
        leaves = _sizes(self.rows).withColumn("parent", _parent_id())
        met = self.visits(queries, least_chance, k).join(leaves, "parent")
        is_visited = bit_get("leaves", (col("part") % _MAX_CHILDREN).cast("int")) == 1
        return met.filter(is_visited).agg(F.sum("rows")).first()[0] or 0

    def search(
        self,
        queries: DataFrame,
        least_chance: float,
        k: int = 10,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Each query's ``k`` nearest rows found: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance, and ties go to the lower id. Queries are rows like the
        indexed ones, and never find the row with their own id. A query visits further parts until
        it has met k candidates; with fewer in the index it gets them all, and with none, nothing.
        """
        rows = materialize(limit_duplicates(self.rows, xxhash64("embedding"), k + 1))
        # Leaves are small, so many share a tile, from which a query takes only its k best.
        tile = pmod(xxhash64("parent"), 2 * rows.count() // tile_rows + 1)
        rows = rows.withColumns({"leaf": col("part"), "parent": _parent_id()})
        sides = rows, self.visits(queries, least_chance, k)
        rows, visits = (side.withColumn("part", tile) for side in sides)
        return _find_nearest_neighbours(rows, visits, _rerank_leaves, k, tile_rows)


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        vectors.filter(exists("embedding", lambda x: x != 0)), "double"
    )


def _assign_to_root(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("part", lit(_ROOT_ID).cast("long"))


def _parent_id() -> Column:
    return shiftright("part", _CHILD_BITS)


def _sizes(rows: DataFrame) -> DataFrame:
    vectors = count_distinct(xxhash64("embedding")).alias("vectors")
    return rows.groupBy("part").agg(count("*").alias("rows"), vectors)


def _summarize_children(rows: DataFrame, most_vectors: int, depth: int) -> DataFrame:
    """The sizes of the parts that the rows were just sent to, and whether each ``is_cut`` again."""
    # A router that sends all rows one way cannot tell them apart, and no other would.
    has_siblings = count("*").over(Window.partitionBy(_parent_id())) > 1
    is_cut = (col("vectors") > most_vectors) & has_siblings & lit(depth < _MAX_DEPTH)
    return _sizes(rows).withColumn("is_cut", is_cut)


def _sampling_hash() -> Column:
    return xxhash64("vec_id", lit(SEED))


def _sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """A sample that does not depend on the partitioning. Only ids take part in the sort."""
    chosen = vectors.select("vec_id").orderBy(_sampling_hash()).limit(size)
    return vectors.join(broadcast(chosen), "vec_id", "left_semi")


def _fit_routers(
    rows: DataFrame, parts: DataFrame, sample_size: int, part_rows: int, seed: int
) -> DataFrame:
    """A ``router`` for each of the parts, from a sample that is the same in any partitioning."""

    def fit(drawn: pa.Table) -> pa.Table:
        sample = drawn.sort_by("lot")[:sample_size]
        children = math.ceil(sample["vectors"][0].as_py() / part_rows)
        points = as_matrix(sample["embedding"], _max_dimension(sample))
        router = Router.fit(points, min(children, _MAX_CHILDREN, len(points)), seed)
        return pa.table({"part": sample["part"][:1], "router": [router.to_bytes()]})

    lot = xxhash64("embedding", "part", lit(seed)) / 2.0**64 + 0.5
    return (
        rows.join(parts, "part")
        .withColumn("lot", lot)
        .filter(col("lot") * col("vectors") <= _OVERSAMPLING_FACTOR * sample_size)
        .select("part", "vectors", "lot", "embedding")
        .distinct()
        .groupBy("part")
        .applyInArrow(fit, "part long, router binary")
    )


def _apply_routers(
    level: DataFrame, vectors: DataFrame, step: _RoutingStep, schema: str
) -> DataFrame:
    """Bring blocks of vectors together with the router of their part, if it has one."""

    def route(some: pa.Table, own: pa.Table) -> Iterator[dict]:
        (node,) = own.to_pylist()
        router = Router.from_bytes(node["router"])
        chances = router.log_chances(as_matrix(some["embedding"], len(router.centre)))
        for rows, changes in step(some, chances, node):
            moved = some.take(rows)
            yield {name: moved[name] for name in moved.column_names} | changes

    return search_in_tiles(
        vectors, level.withColumn("vec_id", col("part")), route, schema
    )


def _child_ids(node: dict, places: np.ndarray) -> np.ndarray:
    return node["part"] << _CHILD_BITS | places


def _route_to_best_child(rows: pa.Table, chances: np.ndarray, node: dict) -> _Routes:
    yield np.arange(len(rows)), {"part": _child_ids(node, chances.argmax(axis=1))}


def _route_toward_leaf(ways: pa.Table, chances: np.ndarray, node: dict) -> _Routes:
    """Take each query one step towards its ``leaf``."""
    below = node["part"].bit_length() + _CHILD_BITS
    rows = np.arange(len(ways))
    parts = np.array(
        [leaf >> leaf.bit_length() - below for leaf in ways["leaf"].to_pylist()]
    )
    chances = ways["log_chance"].to_numpy() + chances[rows, parts % _MAX_CHILDREN]
    yield rows, {"part": parts, "log_chance": chances}


def _route_queries(
    queries: pa.Table, chances: np.ndarray, node: dict, bar: float
) -> _Routes:
    """Take each query to its probable children, and to as many as hold the rows it is ``owed``.

    It moves on to those that are cut again, and stays behind once with all that are ``leaves``.
    """
    sizes = np.zeros(chances.shape[1], np.int64)
    is_cut = np.zeros(chances.shape[1], bool)
    for child, *about in map(dict.values, node["children"]):
        sizes[child], is_cut[child] = about
    ranked = np.argsort(-chances, axis=1, kind="stable")
    chances = queries["log_chance"].to_numpy()[:, None] + np.take_along_axis(
        chances, ranked, 1
    )
    passed = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
    owed = (queries["owed"].to_numpy()[:, None] - passed).clip(0)
    is_visited = ((chances >= bar) | (owed > 0)) & (sizes[ranked] > 0)

    on = np.nonzero(is_visited & is_cut[ranked])
    yield on[0], {
        "part": _child_ids(node, ranked[on]),
        "log_chance": chances[on],
        "owed": owed[on],
    }
    leaves = np.bitwise_or.reduce((is_visited & ~is_cut[ranked]) << ranked, axis=1)
    yield np.flatnonzero(leaves), {"leaves": leaves[leaves != 0]}


def _max_dimension(*tables: pa.Table) -> int:
    return max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables
    )


def _find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, rerank: Callable, k: int, tile_rows: int
) -> DataFrame:
    schema = "query_id long, vec_id long, score double"
    found = search_in_tiles(rows, queries, partial(rerank, k=k), schema, tile_rows)
    return top_k_per_query(found, asc("score"), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _rerank_leaves(rows: pa.Table, visits: pa.Table, k: int) -> Iterator[dict]:
    """Each query's best among the leaves of a tile that it visits."""
    rows = rows.sort_by("leaf")
    parents = visits["parent"].to_numpy()
    masks = visits["leaves"].to_numpy()
    leaves, found = rows["leaf"].to_numpy(), []
    for start, end in pairwise([*np.flatnonzero(mark_run_starts(leaves)), len(leaves)]):
        parent, child = divmod(leaves[start], _MAX_CHILDREN)
        if len(visitors := np.flatnonzero((parents == parent) & (masks >> child & 1))):
            found += _rerank(rows[start:end], visits.take(visitors), k)
    columns = {
        name: [some[name] for some in found] for name in ("query_id", "vec_id", "score")
    }
    query, row, score = (
        np.concatenate(own or [leaves[:0]]) for own in columns.values()
    )
    order = np.lexsort((row, score, query))
    best = order[positions_in_runs(query[order]) < k]
    yield {"query_id": query[best], "vec_id": row[best], "score": score[best]}


def _rerank(rows: pa.Table, queries: pa.Table, k: int) -> Iterator[dict]:
    """Shortlist by a matrix product, then measure the shortlist from the differences."""
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    width = _max_dimension(rows, queries)
    points = as_matrix(rows["embedding"], width)
    targets = as_matrix(queries["embedding"], width)
    squares = (points**2).sum(axis=1)
    for some in query_slices(len(targets), len(points)):
        summed = (targets[some] ** 2).sum(axis=1, keepdims=True) + squares
        rough = summed - 2 * targets[some] @ points.T
        margin = summed * _RELATIVE_MARGIN
        is_other = query_ids[some, None] != ids
        reach = kth_smallest(np.where(is_other, rough + margin, np.inf), k)
        query, row = np.nonzero(is_other & (rough - margin <= reach))
        score = np.empty(len(row))
        for pairs in query_slices(len(row), width):
            score[pairs] = np.linalg.norm(
                targets[some][query[pairs]] - points[row[pairs]], axis=1
            )
        order = np.lexsort((row, score, query))
        best = order[positions_in_runs(query[order]) < k]
        query = query[best]
        row = row[best]
        score = score[best]
        yield {"query_id": query_ids[some][query], "vec_id": ids[row], "score": score}
