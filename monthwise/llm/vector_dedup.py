"""Near-duplicate vectors of one label, compared in cells of neighbours.

Some of the vectors serve as centres, and the cell of a vector is that of its
nearest centre. Two near vectors can lie on both sides of a border, so a vector
also visits the cells whose border is close. In a cell, all that live there are
compared with each other and with all visitors, by products of matrices.

Vectors travel as one byte per dimension, and each knows how far that is from
the truth. Where this leaves open on which side of the limit a cosine lies, the pair is
looked up and decided in double precision. Tasks return how many links a vector has and
one link per vector that holds its group together, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.llm.common import group_ids, row_key, stored

# One vector in so many is a centre, so a cell is home to about as many.
CELL_ROWS = 2048
# How far from a border vectors still visit, in standard deviations of the distance
# between near vectors across it. A pair is missed only if both lie further off.
REACH = 1.4
CHUNK = 1024
# More than products of unit vectors lose in single precision.
ROUNDING = 1e-5


class Rows(NamedTuple):
    """Vectors of a cell: keys, number of copies, direction and its error, and the cell they live in."""

    hi: np.ndarray
    lo: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    error: np.ndarray
    home: np.ndarray


def in_bytes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``vectors`` in whole numbers up to 127, and how far that moves each direction."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    codes = np.rint(vectors * 127)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return codes, np.linalg.norm(unit - codes / np.linalg.norm(codes, axis=1, keepdims=True), axis=1)


def cells_of(codes: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The home of each row, and pairs of a row and a cell it visits.

    All sums are of whole numbers, so equal vectors get equal cells in every task.
    """
    long = np.sqrt((centres * centres).sum(axis=1))
    near = codes @ centres.T / long / np.sqrt((codes * codes).sum(axis=1))[:, None]
    home = near.argmax(axis=1)
    behind = near[np.arange(len(near)), home][:, None] - near
    row, cell = np.nonzero(behind <= 2 * reach)
    own = home[row]
    apart = 2 - 2 * (centres[own] * centres[cell]).sum(axis=1) / (long[own] * long[cell])
    visits = (own != cell) & (behind[row, cell] <= reach * np.sqrt(np.maximum(apart, 0)))
    return home, row[visits], cell[visits]


def place(batches: Iterator[pa.RecordBatch], centres: dict[str, np.ndarray],
          distance: float) -> Iterator[pa.RecordBatch]:
    """One row per vector and cell it lives in or visits. Copies within a batch become one."""
    for batch in batches:
        spaces = batch.column("space").dictionary_encode()
        for number, space in enumerate(spaces.dictionary.to_pylist()):
            own = batch.filter(pa.array(spaces.indices.to_numpy() == number))
            keys = np.stack([own.column(c).to_numpy() for c in ("hi", "lo")], axis=1)
            keys, first, copies = np.unique(keys, axis=0, return_index=True, return_counts=True)
            vectors = own.column("vector").take(pa.array(first)).flatten().to_numpy()
            vectors = vectors.reshape(len(first), -1).astype(float)
            dims = vectors.shape[1]
            for at in range(0, len(first), CHUNK):
                part = slice(at, at + CHUNK)
                codes, error = in_bytes(vectors[part])
                home, row, cell = cells_of(codes, centres.get(space, codes[:1]),
                                           distance * min(0.5, REACH / np.sqrt(dims)))
                # Those at home come first and know which cells they visit.
                ends = np.searchsorted(row, np.arange(len(home) + 1)).astype(np.int32)
                visited = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
                row, cell = (np.concatenate(both) for both in ((np.arange(len(home)), row), (home, cell)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([space] * len(row)), pa.array(cell.astype(np.int32)),
                    pa.array(home[row].astype(np.int32)), *[pa.array(keys[part][row, i]) for i in (0, 1)],
                    pa.array(copies[part][row]), pa.array(error[row].astype(np.float32)),
                    pa.array([c.tobytes() for c in codes.astype(np.int8)], pa.binary()).take(pa.array(row)),
                    pa.concat_arrays([visited, pa.nulls(len(row) - len(home), visited.type)])],
                    ["space", "cell", "home", "hi", "lo", "copies", "error", "code", "visited"])


def _read(batch: pa.RecordBatch) -> Rows:
    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.int8).reshape(batch.num_rows, -1)
    codes = codes.astype(np.float32)
    return Rows(*[batch.column(c).to_numpy() for c in ("hi", "lo", "copies")],
                codes / np.linalg.norm(codes, axis=1, keepdims=True),
                batch.column("error").to_numpy(), batch.column("home").to_numpy())


def united(group: np.ndarray, row: np.ndarray, home: np.ndarray) -> np.ndarray:
    """``group`` (the least member of each one's group) after all ``home`` of one ``row`` have joined."""
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    sizes = np.diff(starts, append=len(row))
    while len(row):
        of = group[home]
        least = np.repeat(np.minimum.reduceat(of, starts), sizes)
        moved = of > least
        if not moved.any():
            break
        into = np.arange(len(group))
        np.minimum.at(into, of[moved], least[moved])
        while (into[into] != into).any():
            into = into[into]
        group = into[group]
    return group


class Cell:
    """The vectors at home in one cell, and what is known of their links."""

    def __init__(self, number: int, parts: list[pa.RecordBatch], min_cosine: float):
        table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        keys = np.stack([table.column(c).to_numpy() for c in ("hi", "lo")], axis=1)
        _, first, member = np.unique(keys, axis=0, return_index=True, return_inverse=True)
        copies = np.bincount(member.ravel(), table.column("copies").to_numpy()).astype(np.int64)
        table = table.take(pa.array(first))
        self.number, self.min_cosine = number, min_cosine
        self.rows = _read(table)._replace(copies=copies)
        visited = table.column("visited")
        cells = visited.flatten().to_numpy()
        earlier = cells < number
        # Pairs that also meet in an earlier cell count there.
        self.meets = np.zeros((len(first), number), bool)
        self.meets[np.repeat(np.arange(len(first)), visited.value_lengths().to_numpy())[earlier], cells[earlier]] = True
        self.links = np.zeros(len(first), np.int64)
        self.group = np.arange(len(first))

    def compare(self, rows: Rows, start: int | None = None) -> Iterator[pa.RecordBatch]:
        """Links of visitors, or of those at home from ``start`` on, and pairs to look up."""
        own = self.rows
        cosine = rows.unit @ own.unit.T
        if start is not None:
            cosine[np.arange(len(rows.hi)), start + np.arange(len(rows.hi))] = np.inf
        row, home = np.nonzero(cosine >= self.min_cosine - rows.error.max() - own.error.max() - ROUNDING)
        if start is None:
            there = rows.home[row]
            once = there > self.number
            once[~once] = ~self.meets[home[~once], there[~once]]
            row, home = row[once], home[once]
        over = cosine[row, home] - self.min_cosine
        error = rows.error[row] + own.error[home] + ROUNDING
        open_ = np.abs(over) < error
        if start is not None:
            open_ &= row + start < home
        yield self._found(rows, row[open_], home[open_], None)
        row, home = row[over >= error], home[over >= error]
        self.group = united(self.group, row, home)
        links = np.bincount(row, own.copies[home], len(rows.hi)).astype(np.int64)
        if start is not None:
            self.links[start:start + len(links)] += links - 1
            return
        self.links += np.bincount(home, rows.copies[row], len(own.hi)).astype(np.int64)
        linked, first = np.unique(row, return_index=True)
        yield self._found(rows, linked, home[first], links[linked])

    def at_home(self) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.rows.hi), CHUNK):
            yield from self.compare(Rows(*[c[at:at + CHUNK] for c in self.rows]), at)

    def results(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self.links)
        return self._found(self.rows, linked, self.group[linked], self.links[linked])

    def _found(self, rows: Rows, row: np.ndarray, home: np.ndarray, links: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.StructArray.from_arrays([pa.array(rows.hi[row]), pa.array(rows.lo[row])], ["hi", "lo"]),
            pa.StructArray.from_arrays([pa.array(self.rows.hi[home]), pa.array(self.rows.lo[home])], ["hi", "lo"]),
            pa.array(np.full(len(row), self.number, np.int32)),
            pa.nulls(len(row), pa.int64()) if links is None else pa.array(links)], ["a", "b", "cell", "links"])


def compare_cells(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links found in each cell. Rows come sorted by cell, those at home first; only these are held."""
    current, homes, cell = None, [], None
    for batch in batches:
        space = batch.column("space").dictionary_encode().indices.to_numpy()
        number, home = (batch.column(c).to_numpy() for c in ("cell", "home"))
        kinds = np.stack([space, number, home == number])
        cuts = np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if start == end:
                continue
            key = batch.column("space")[start].as_py(), int(number[start])
            if key != current:
                if homes:
                    cell = Cell(current[1], homes, min_cosine)
                    yield from cell.at_home()
                if cell:
                    yield cell.results()
                current, homes, cell = key, [], None
            if home[start] == number[start]:
                homes.append(batch.slice(start, end - start))
                continue
            if homes:
                cell, homes = Cell(current[1], homes, min_cosine), []
                yield from cell.at_home()
            for at in range(start, end if cell else start, CHUNK):
                yield from cell.compare(_read(batch.slice(at, min(CHUNK, end - at))))
    if homes:
        cell = Cell(current[1], homes, min_cosine)
        yield from cell.at_home()
    if cell:
        yield cell.results()


def _norm(vector: Column) -> Column:
    return F.sqrt(_dot(vector, vector))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda had, x: had + x)


def find_links(vectors: DataFrame, min_cosine: float, cell_rows: int = CELL_ROWS) -> DataFrame:
    """What the cells tell of ``vectors`` (node, space, vector): rows ``a, b, cell, links``.

    ``links`` counts the vectors near ``a`` that were met in this cell, and ``b`` is in the
    group of ``a``. Where ``links`` is NULL, the cosine of the two is too close to the limit to tell.
    """
    rows = vectors.select("space", "node.hi", "node.lo", "vector")
    sample = (rows.where(F.pmod("hi", F.lit(cell_rows)) == 0).dropDuplicates(["hi", "lo"])
              .orderBy("space", "hi", "lo").select("space", "vector").toArrow())
    centres: dict[str, list] = {}
    for space, vector in zip(sample.column("space").to_pylist(), sample.column("vector"), strict=True):
        centres.setdefault(space, []).append(vector.values.to_numpy().astype(float))
    codes = {space: in_bytes(np.stack(own))[0].astype(np.int8) for space, own in centres.items()}
    distance = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return place(batches, {space: own.astype(float) for space, own in codes.items()}, distance)

    cells = rows.mapInArrow(placed, "space string, cell int, home int, hi long, lo long, copies long, "
                                    "error float, code binary, visited array<int>")
    order = ["space", "cell"]
    return (cells.repartition(*order).sortWithinPartitions(*order, F.col("home") != F.col("cell"))
            .mapInArrow(lambda batches: compare_cells(batches, min_cosine),
                        "a struct<hi:long,lo:long>, b struct<hi:long,lo:long>, cell int, links long"))


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label",
                    cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per row of ``vectors``: ``id_col, n_links, component_id, kept``.

    Two vectors of one label, and of as many dimensions, are linked if their
    cosine is at least ``min_cosine``. Rows without an id or label,
    and vectors that are null, empty, zero or hold a null or non-finite number,
    link with nothing; their ``component_id`` is their own id. Cells are home to
    about ``cell_rows`` vectors. The search can miss a link between two cells;
    see the tests for its recall.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite & (_norm(vector) > 0)
    # With one dimension, all vectors of one sign point the same way and count as copies.
    same = F.when(F.size(vector_col) == 1, F.transform(vector, F.signum)).otherwise(vector)
    node = F.when(usable, row_key(F.col(label_col), same)).alias("node")
    rows = stored(vectors.select(F.col(id_col).alias("id"), node), "vectors")
    known = vectors.where(usable).select(
        node, F.concat_ws(":", F.size(vector_col), F.col(label_col).cast("string")).alias("space"),
        F.col(vector_col).alias("vector"))
    found = stored(find_links(known, min_cosine, cell_rows), "vector_links")

    # Few pairs are too close to the limit, and only their vectors are fetched.
    unsure = found.where("links is null").select("a", "b").distinct()
    wanted = stored(unsure.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "vectors_wanted")
    data = (known.select("node", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
            .join(wanted, "node").groupBy("node")
            .agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies")))
    pairs = unsure
    for side in "ab":
        pairs = pairs.join(data.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}")
                                                                    for c in ("vector", "copies")]), side)
    cosine = _dot(F.col("a_vector"), F.col("b_vector")) / (_norm(F.col("a_vector")) * _norm(F.col("b_vector")))
    near = stored(pairs.where(cosine >= min_cosine).select("a", "b", "a_copies", "b_copies"), "links")

    # A visitor whose copies came in several batches reports the same links for each.
    sure = found.where("links is not null")
    counts = (sure.groupBy("a", "cell").agg(F.max("links").alias("n")).select(F.col("a").alias("node"), "n")
              .union(near.select("a", "b_copies")).union(near.select("b", "a_copies"))
              .groupBy("node").agg(F.sum("n").alias("n_links")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    linked = stored(nodes.join(counts, "node"), "vector_nodes")
    groups = (group_ids(linked.select("node", "id"), sure.select("a", "b").union(near.select("a", "b")))
              .join(linked.select("node", "n_links"), "node"))
    component = F.coalesce("component_id", "id")
    return rows.join(groups, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
