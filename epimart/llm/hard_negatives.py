"""Hard negatives: rows of another label that are nearly, but not quite, as similar to an anchor as its own kind.

Rows are found through a tree. Every node holds some split points; each row belongs to the split point nearest to it, and
every split point knows the smallest and largest distance to the rows of each of its siblings. A search looks for scores
within a window, which is a ring of distances around the anchor. By the triangle inequality, a sibling's rows lie in
another ring around the anchor, and where the two rings don't meet, that whole subtree is left out. Leaves are compared
exactly, in whole numbers.

Inner products turn into distances by one more component, which gives all rows the same length. The top of the tree
deals the rows out over the cluster: its split points come from a sample of ``SAMPLE_ROWS`` rows, its distances from all
rows. Each task holds the rows of one cell, splits them further, and lets the anchors whose rings meet the cell stream
past. The best scores of the sample narrow every ring beforehand.

Defined cases: rows without a label or vector, or with a null or non-finite component, take no part. Vectors of unequal
length count as filled up with zeros. A repeated id stands for several rows; as an anchor, it is the one with the smallest
vector. Equal scores go by id. An anchor without positives, or without rows in its windows, gives no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.textkit import mix
from epimart.llm.vectors import LIMIT, STEPS, quantized, usable
from epimart.session import cut_lineage

#: Rows that the split points of the top node and the first bounds of every search are taken from.
SAMPLE_ROWS = 4096
#: Split points of the top node at most, and of every node below it.
TOP_POINTS, POINTS = 256, 16
#: Rows compared one by one.
LEAF_ROWS = 512
#: Rows of a cell: at least and at most. In between they grow with the root of the table, as anchors visit many cells.
CELL_ROWS = (4096, 1 << 18)
#: Anchors compared at once.
ANCHORS_AT_ONCE = 1024

CELLS = "cell int, anchor boolean, id long, label long, vector binary, lows array<long>, highs array<long>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Below every score, and still a number when negated.
NOTHING = -(1 << 63) + 1


@dataclass(frozen=True)
class Space:
    """Vectors of ``width`` components, none longer than ``longest``."""

    width: int
    longest: float

    @property
    def slack(self) -> float:
        return 1e-6 * self.longest

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as numbers whose products are exact; decimals are much faster, while they are exact."""
        return vectors.astype(np.float64 if self.longest**2 < 1 << 51 else np.int64)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """The component that gives every vector the length ``longest``."""
        return np.sqrt(np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(1), 0))

    def distances(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        products = (rows @ points.T).astype(np.float64) + self.lift(rows)[:, None] * self.lift(points)
        return np.sqrt(np.maximum(2 * (self.longest**2 - products), 0))


def spread_points(rows: np.ndarray, count: int) -> np.ndarray:
    """Split points far from each other: each is the row farthest from those before it."""
    chosen = [0]
    squares = (rows.astype(np.float64) ** 2).sum(1)
    gap = np.full(len(rows), np.inf)
    while len(chosen) < count:
        last = rows[chosen[-1]]
        gap = np.minimum(gap, squares + squares[chosen[-1]] - 2.0 * (rows @ last))
        farthest = int(gap.argmax())
        if gap[farthest] < 0.5:  # only copies are left
            break
        chosen.append(farthest)
    return rows[chosen]


def nearest_point(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The split point on whose side of all dividing planes each row lies; exact, so that every task agrees."""
    return (2 * (rows @ points.T) - (points**2).sum(1)).argmax(1)


def meets(to_points: np.ndarray, low: np.ndarray, high: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """For every anchor and subtree: whether no split point rules out that the ring ``near`` to ``far`` holds its rows.

    ``low[i, j]`` and ``high[i, j]`` are the distances from split point ``i`` to the rows of subtree ``j``.
    """
    out = np.ones((len(to_points), low.shape[1]), dtype=bool)
    for i, distance in enumerate(to_points.T):
        d = distance[:, None]
        out &= (d + high[i] >= near[:, None]) & (np.maximum(low[i] - d, d - high[i]) <= far[:, None])
    return out


class Node:
    """Some rows of a cell: a leaf, or split points with a subtree and the ranges of distances for each."""

    def __init__(self, space: Space, rows: np.ndarray, members: np.ndarray) -> None:
        self.members, self.children = members, []
        if len(members) <= LEAF_ROWS:
            return
        here = rows[members]
        self.points = spread_points(here[:: max(1, len(here) // (8 * POINTS))], POINTS)
        side = nearest_point(here, self.points)
        if (side == side[0]).all():
            return
        distance = space.distances(here, self.points)
        used = np.unique(side)
        self.low = np.stack([distance[side == j].min(0) for j in used], axis=1)
        self.high = np.stack([distance[side == j].max(0) for j in used], axis=1)
        self.children = [Node(space, rows, members[side == j]) for j in used]


class Search:
    """The ``wanted`` best rows in every window of a block of anchors."""

    def __init__(self, space: Space, same_label: bool, wanted: int, anchors: pa.RecordBatch) -> None:
        self.space, self.same_label, self.wanted = space, same_label, wanted
        self.ids, self.labels, self.vectors = cell_rows(space, anchors)
        windows = max(anchors.column("lows").value_lengths().to_pylist(), default=0)
        self.low = padded(anchors.column("lows"), windows, 1)
        self.high = padded(anchors.column("highs"), windows, 0)
        self.scores = np.full((len(self.ids), windows, wanted), NOTHING)
        self.found = np.zeros_like(self.scores)
        self.length = (self.vectors.astype(np.float64) ** 2).sum(1)

    def ring(self, who: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest distance at which a row can still be wanted by the anchors ``who``."""
        open_window = self.low[who] <= self.high[who]
        top = np.where(open_window, self.high[who], NOTHING).max(1).astype(np.float64)
        bottom = np.where(open_window, self.low[who], -NOTHING).min(1).astype(np.float64)
        base = self.length[who] + self.space.longest**2
        near, far = (np.sqrt(np.maximum(base - 2 * score, 0)) for score in (top, bottom))
        return near - self.space.slack, np.where(open_window.any(1), far + self.space.slack, -1)

    def visit(self, node: Node, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, who: np.ndarray) -> None:
        """Search a subtree for the anchors ``who``."""
        if not len(who):
            return
        if not node.children:
            for begin in range(0, len(node.members), LEAF_ROWS):
                part = node.members[begin : begin + LEAF_ROWS]
                self.compare(ids[part], labels[part], rows[part], who)
            return
        products = (self.vectors[who] @ node.points.T).astype(np.float64)
        to_points = np.sqrt(np.maximum(self.length[who][:, None] + self.space.longest**2 - 2 * products, 0))
        for j, child in enumerate(node.children):
            near, far = self.ring(who)  # rings shrink as rows are found
            open_here = meets(to_points, node.low[:, j : j + 1], node.high[:, j : j + 1], near, far)[:, 0]
            self.visit(child, ids, labels, rows, who[open_here])

    def compare(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, who: np.ndarray) -> None:
        """Score rows against the anchors ``who`` and keep the best of every window."""
        scores = self.vectors[who] @ rows.T
        fits = self.labels[who][:, None] == labels
        fits = fits & (self.ids[who][:, None] != ids) if self.same_label else ~fits
        for w in range(self.low.shape[1]):
            row, column = np.nonzero(fits & (scores >= self.low[who, w, None]) & (scores <= self.high[who, w, None]))
            if not len(row):
                continue
            touched = np.unique(row)
            anchor = np.concatenate([row, np.repeat(touched, self.wanted)])
            score = np.concatenate([scores[row, column].astype(np.int64), self.scores[who[touched], w].ravel()])
            found = np.concatenate([ids[column], self.found[who[touched], w].ravel()])
            order = np.lexsort((found, -score, anchor))
            anchor, score, found = anchor[order], score[order], found[order]
            rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            best = rank < self.wanted
            self.scores[who[anchor[best]], w, rank[best]] = score[best]
            self.found[who[anchor[best]], w, rank[best]] = found[best]
            self.low[who[touched], w] = np.maximum(self.low[who[touched], w], self.scores[who[touched], w, -1])

    def results(self) -> pa.RecordBatch:
        anchor, window, rank = np.nonzero(self.scores > NOTHING)
        at = anchor, window, rank
        columns = [self.ids[anchor], window, self.scores[at], self.found[at]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "slot", "score", "found"])


def padded(lists: pa.Array, width: int, filler: int) -> np.ndarray:
    """A list column as a matrix; shorter lists end in ``filler``."""
    out = np.full((len(lists), width), filler, dtype=np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy()
    return out


def cell_rows(space: Space, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of rows as they are sent to cells."""
    vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32).reshape(batch.num_rows, space.width)
    return batch.column("id").to_numpy(), batch.column("label").to_numpy(), space.numbers(vectors)


class Forest:
    """The top of the tree: its split points, the ranges of distances, and the cells of every subtree."""

    def __init__(self, rows: DataFrame) -> None:
        length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, width, square = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
        width = width or 1  # vectors may have no components at all
        longest = min(STEPS * (square or 0.0) ** 0.5 + width**0.5, LIMIT * width**0.5)  # rounded down, a component grows by 1 at most
        self.space = Space(width, longest)
        self.cell_rows = int(min(max(CELL_ROWS[0], 20 * count**0.5), CELL_ROWS[1]))
        self.sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
        if not len(self.sample):
            self.cells = self.first_cell = np.zeros(0, np.int64)
            return
        known = self.space.numbers(quantized(self.sample.column("vector").combine_chunks(), width))
        self.points = spread_points(known, min(TOP_POINTS, -(-count // self.cell_rows)))
        self._measure(rows)

    def _measure(self, rows: DataFrame) -> None:
        """Find the distances from every split point to the rows of every subtree, and the subtrees' sizes."""
        space, points = self.space, self.points

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = len(points)
            low, high, size = np.full((n, n), np.inf), np.full((n, n), -np.inf), np.zeros(n, np.int64)
            for batch in batches:
                if batch.num_rows:
                    vectors = space.numbers(quantized(batch.column("vector"), space.width))
                    side = nearest_point(vectors, points)
                    distance = space.distances(vectors, points)
                    for j in np.unique(side):
                        low[:, j] = np.minimum(low[:, j], distance[side == j].min(0))
                        high[:, j] = np.maximum(high[:, j], distance[side == j].max(0))
                    size += np.bincount(side, minlength=n)
            point, subtree = np.nonzero(high >= 0)
            columns = [point, subtree, low[point, subtree], high[point, subtree], size[subtree]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["point", "subtree", "low", "high", "rows"])

        found = rows.select("vector").mapInArrow(ranges, "point long, subtree long, low double, high double, rows long")
        self.low, self.high = np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)
        size = np.zeros(len(points), np.int64)
        # one row for each pair of split points
        for i, j, low, high, n in found.groupBy("point", "subtree").agg(F.min("low"), F.max("high"), F.sum("rows")).collect():
            self.low[i, j], self.high[i, j], size[j] = low, high, n
        self.cells = -(-size // self.cell_rows)  # a subtree with too many rows for one task has several
        self.first_cell = np.cumsum(self.cells) - self.cells

    def deal(self, rows: DataFrame) -> DataFrame:
        """Send every row to a cell of its subtree."""
        space, points, cells, first_cell = self.space, self.points, self.cells, self.first_cell

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = quantized(batch.column("vector"), space.width)
                side = nearest_point(space.numbers(whole), points)
                turn = mix(batch.column("id").to_numpy().view(np.uint64)) % cells[side].astype(np.uint64)
                yield _sent(batch, whole, np.arange(batch.num_rows), first_cell[side] + turn.astype(np.int64), None)

        return rows.select("id", "label", "vector").mapInArrow(send, CELLS)

    def deal_anchors(self, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """Send every anchor, with its windows, to all cells that may hold one of the ``wanted`` best rows of a window."""
        forest = self

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sample = forest.sample
            known = forest.space.numbers(quantized(sample.column("vector").combine_chunks(), forest.space.width))
            ids, labels = (sample.column(c).to_numpy() for c in ("id", "label"))
            of_cell = np.repeat(np.arange(len(forest.cells)), forest.cells)
            for batch in batches:
                for begin in range(0, batch.num_rows, ANCHORS_AT_ONCE):
                    part = batch.slice(begin, ANCHORS_AT_ONCE)
                    whole = quantized(part.column("vector"), forest.space.width)
                    nobody = np.zeros(part.num_rows, np.int64)
                    search = Search(forest.space, same_label, wanted, _sent(part, whole, np.arange(part.num_rows), nobody, part))
                    who = np.arange(part.num_rows)
                    for start in range(0, len(ids), LEAF_ROWS):
                        end = start + LEAF_ROWS
                        search.compare(ids[start:end], labels[start:end], known[start:end], who)
                    products = (search.vectors @ forest.points.T).astype(np.float64)
                    to_points = np.sqrt(np.maximum(search.length[:, None] + forest.space.longest**2 - 2 * products, 0))
                    open_subtree = meets(to_points, forest.low, forest.high, *search.ring(who))
                    row, cell = np.nonzero(open_subtree[:, of_cell])
                    yield _sent(part, whole, row, cell, part, search.low)

        return anchors.select("id", "label", "vector", "lows", "highs").mapInArrow(send, CELLS)

    def search(self, rows: DataFrame, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """The ``wanted`` best rows in every window of the anchors: ``id``, ``slot`` (window), ``score``, ``found``, ``rank``."""
        space = self.space

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, cell, tree = [], None, None
            for batch in batches:
                kind = batch.column("cell").to_numpy() * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
                edges = [0, *(np.flatnonzero(np.diff(kind)) + 1), batch.num_rows]
                for begin, end in zip(edges, edges[1:]):
                    if begin == end:
                        continue
                    part = batch.slice(begin, end - begin)
                    if kind[begin] // 2 != cell:
                        held, cell, tree = [], kind[begin] // 2, None
                    if not kind[begin] % 2:
                        held.append(cell_rows(space, part))
                        continue
                    if held and tree is None:
                        ids, labels, vectors = map(np.concatenate, zip(*held))
                        held, tree = [], Node(space, vectors, np.arange(len(ids)))
                    for start in range(0, part.num_rows if tree else 0, ANCHORS_AT_ONCE):
                        search = Search(space, same_label, wanted, part.slice(start, ANCHORS_AT_ONCE))
                        search.visit(tree, ids, labels, vectors, np.arange(len(search.ids)))
                        yield search.results()

        both = self.deal(rows).unionByName(self.deal_anchors(anchors, same_label, wanted))
        cells = both.repartition(max(1, int(self.cells.sum())), "cell").sortWithinPartitions("cell", "anchor")
        found = cells.mapInArrow(look, "id long, slot long, score long, found long")
        rank = F.row_number().over(Window.partitionBy("id", "slot").orderBy(F.desc("score"), "found"))
        return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def _sent(
    batch: pa.RecordBatch, whole: np.ndarray, row: np.ndarray, cell: np.ndarray, windows: pa.RecordBatch | None, low: np.ndarray | None = None
) -> pa.RecordBatch:
    """Rows (or anchors, with their ``windows``) addressed to cells; ``low`` replaces the lower ends of the windows."""
    size = whole.shape[1] * 4
    vectors = pa.Array.from_buffers(
        pa.binary(), len(row), [None, pa.py_buffer(np.arange(len(row) + 1, dtype=np.int32) * np.int32(size)), pa.py_buffer(whole[row].astype(np.int32))]
    )
    at = pa.array(row)
    kind = pa.list_(pa.int64())
    if windows is None:
        lows = highs = pa.nulls(len(row), kind)
    else:
        highs = windows.column("highs").take(at)
        lows = windows.column("lows").take(at)
        if low is not None:
            ends = np.arange(len(row) + 1, dtype=np.int32) * np.int32(low.shape[1])
            lows = pa.ListArray.from_arrays(pa.array(ends), pa.array(low[row].ravel()))
    columns = [
        pa.array(cell, pa.int32()), pa.array(np.full(len(row), windows is not None)), batch.column("id").take(at),
        batch.column("label").take(at), vectors, lows, highs,
    ]
    return pa.RecordBatch.from_arrays(columns, ["cell", "anchor", "id", "label", "vector", "lows", "highs"])


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """For each anchor and its most similar rows of the same label, the most similar rows of other labels.

    ``rows`` have ``id``, ``label`` and ``vector``. The score of a negative lies between ``lowest`` and ``highest`` percent
    of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    rows = rows.where(F.col("label").isNotNull() & usable(F.col("vector")))
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector")
    forest = Forest(rows)
    if not forest.cells.sum():
        return rows.sparkSession.createDataFrame([], RESULT)
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")
    everything = anchors.withColumns({"lows": F.array(F.lit(NOTHING)), "highs": F.array(F.lit(-NOTHING))})
    near = cut_lineage(forest.search(rows, everything, True, positives))
    low, high = F.ceil(F.col("score") * lowest / F.lit(100)), F.floor(F.col("score") * highest / F.lit(100))
    windows = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("w"))
    windowed = anchors.join(windows, "id").withColumns({"lows": F.col("w.low"), "highs": F.col("w.high")})
    found = forest.search(rows, windowed, False, negatives).withColumnsRenamed({"score": "negative_score", "found": "negative_id"})
    positive = near.select("id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("score").alias("positive_score"), F.col("found").alias("positive_id"))
    return found.join(positive, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
