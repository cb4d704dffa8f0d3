"""Per-task vector and sketch operations for nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lapledger.llm.batches import changes, flatten_utf8
from lapledger.llm.tiles import TileBatch

CODE_BITS = 32
CANDIDATES_SCHEMA = (
    "node bigint, neighbour bigint, cosine float, is_tie boolean, is_dense boolean"
)


class UnitVectors:
    """A batch of finite, non-zero vectors of any dimensions, each L2-normalized."""

    def __init__(self, vectors: pa.Array):
        self.dimensions = vectors.value_lengths().to_numpy()
        self._bounds = np.r_[0, np.cumsum(self.dimensions)]
        values = vectors.flatten().to_numpy().astype(float)
        # Divide by the largest component first so the squares do not overflow or underflow.
        values /= self._per_vector(np.maximum, np.abs(values))
        self._values = values / np.sqrt(self._per_vector(np.add, values**2))

    def by_dimension(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and the matrix of vectors for each distinct dimension."""
        return self.grouped(self.dimensions)

    def grouped(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and matrix per key. A key's vectors must have equal dimensions."""
        order = np.argsort(keys, kind="stable")
        for rows in np.split(order, np.flatnonzero(changes(keys[order])))[1:]:
            yield rows, self._values[
                self._bounds[rows, None] + np.arange(self.dimensions[rows[0]])
            ]

    def matrix(self, rows: slice) -> np.ndarray:
        values = self._values[self._bounds[rows.start] : self._bounds[rows.stop]]
        return values.reshape(rows.stop - rows.start, -1)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._bounds, self._values)

    def dots(self, other: "UnitVectors") -> pa.Array:
        """Return the row-wise cosine similarity with `other`."""
        return pa.array(
            np.add.reduceat(self._values * other._values, self._bounds[:-1])
        )

    def rounded(self) -> pa.Array:
        """Quantize each vector to an int8 `sketch` and return it with its angular `error`."""
        max_abs = self._per_vector(np.maximum, np.abs(self._values))
        quantized = np.round(np.iinfo(np.int8).max * self._values / max_abs)
        residuals = (
            quantized / np.sqrt(self._per_vector(np.add, quantized**2)) - self._values
        )
        distances = np.sqrt(np.add.reduceat(residuals**2, self._bounds[:-1]))
        buffers = map(
            pa.py_buffer, (self._bounds.astype(np.int32), quantized.astype(np.int8))
        )
        sketches = pa.Array.from_buffers(pa.binary(), len(distances), [None, *buffers])
        errors = pa.array(2 * np.arcsin(distances / 2))
        return pa.StructArray.from_arrays([sketches, errors], ["sketch", "error"])

    def _per_vector(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reduction.reduceat(values, self._bounds[:-1]), self.dimensions)


def projection_codes(
    vectors: pa.Array, trees: range, centroids: dict[int, np.ndarray]
) -> pa.Array:
    """Return a sign-bit code per vector and tree, using random hyperplanes through the centroid."""
    codes = np.zeros((len(vectors), len(trees)), np.int64)
    for rows, matrix in UnitVectors(vectors).by_dimension():
        dimension = matrix.shape[1]
        centred = matrix - centroids.get(dimension, 0)
        for column, tree in enumerate(trees):
            hyperplanes = np.random.default_rng(tree).normal(
                size=(dimension, CODE_BITS)
            )
            codes[rows, column] = (centred @ hyperplanes > 0) @ 2 ** np.arange(
                CODE_BITS
            )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(trees)
    return pa.ListArray.from_arrays(offsets, codes.ravel())


def local_join(
    tiles: TileBatch, threshold: float, list_size: int, longest_list: int
) -> pa.RecordBatch:
    """Compare the sketches in each tile, skipping old-old pairs, which were already compared.

    Emit each `neighbour` of a `node` that meets `threshold`, plus its top `list_size` that meet its
    `floor`. A node that is dense, or has `longest_list` edges here, gets no candidates. Its edges
    are reduced to `is_tie` rows with a null cosine: one per node, to the root of a spanning tree.
    """
    sketch_bytes, offsets = flatten_utf8(tiles.rows["sketch"])
    values = sketch_bytes.view(np.int8).astype(np.float32)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, offsets[:-1])), np.diff(offsets)
    )
    node_ids = tiles.rows["node"].to_numpy()
    min_cosine = tiles.rows["floor"].to_numpy().clip(max=threshold)
    is_new, is_dense = (np.array(tiles.rows[name]) for name in ("is_new", "is_dense"))
    roots = np.arange(len(node_ids))

    def get_matrix(rows: slice) -> np.ndarray:
        return values[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    candidates = [(roots[:0], roots[:0], values[:0])]
    for left, right in meetings(tiles):
        cosines = get_matrix(left) @ get_matrix(right).T
        cosines[np.ix_(~is_new[left], ~is_new[right])] = -np.inf
        views = [(left, right, cosines), (right, left, cosines.T)]
        if left == right:
            np.fill_diagonal(views.pop()[2], -np.inf)
        for rows, columns, view in views:
            eligible = (
                np.flatnonzero((view.max(axis=1) >= min_cosine[rows]) & ~is_dense[rows])
                + rows.start
            )
            is_dense[eligible] = (view[eligible - rows.start] >= threshold).sum(
                axis=1
            ) >= longest_list
            eligible = eligible[~is_dense[eligible]]
            scores = view[eligible - rows.start]
            cutoffs = np.sort(scores)[:, -list_size:][:, 0].clip(
                min_cosine[eligible], threshold
            )
            matches = np.nonzero(scores >= cutoffs[:, None])
            candidates.append(
                (eligible[matches[0]], matches[1] + columns.start, scores[matches])
            )
        if is_dense[left].any() or is_dense[right].any():
            has_dense_endpoint = is_dense[left, None] | is_dense[right]
            union_linked_rows(
                roots, left, right, (cosines >= threshold) & has_dense_endpoint
            )

    tree_rows = np.flatnonzero(is_dense | (roots != np.arange(len(node_ids))))
    candidates.append(
        (tree_rows, roots[tree_rows], np.full(len(tree_rows), np.nan, np.float32))
    )
    rows, neighbours, cosines = map(np.concatenate, zip(*candidates))
    return pa.record_batch(
        {
            "node": node_ids[rows],
            "neighbour": node_ids[neighbours],
            "cosine": pa.array(cosines, mask=np.isnan(cosines)),
            "is_tie": np.isnan(cosines),
            "is_dense": is_dense[rows],
        }
    )


def meetings(tiles: TileBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the two row slices to compare per tile. A single-part tile is paired with itself."""
    for start, middle, end in zip(tiles.starts, tiles.middles, tiles.ends):
        if middle > start:
            yield slice(start, middle), slice(middle if middle < end else start, end)


def union_linked_rows(
    roots: np.ndarray, left: slice, right: slice, adjacency: np.ndarray
) -> None:
    """Union the rows connected by `adjacency`, setting `roots` to each component's lowest row."""
    tile = slice(left.start, right.stop)
    while True:
        previous_roots = roots[tile].copy()
        for rows, columns, view in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            order = np.argsort(roots[columns])
            min_neighbour = order[view[:, order].argmax(axis=1)]
            connected = np.flatnonzero(view[np.arange(len(view)), min_neighbour])
            np.minimum.at(
                roots, roots[rows][connected], roots[columns][min_neighbour[connected]]
            )
            while not np.array_equal(grandparents := roots[roots[tile]], roots[tile]):
                roots[tile] = grandparents
        if np.array_equal(previous_roots, roots[tile]):
            return
