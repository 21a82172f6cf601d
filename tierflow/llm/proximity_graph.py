"""Array kernels for one shard of unit vectors: clustering, robust pruning and range search."""

import numpy as np

# Exceeds the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4
_QUERY_BATCH_SIZE = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def fit_centres(
    sample: np.ndarray, num_centres: int, min_gap: float, num_iterations: int = 6
) -> np.ndarray:
    """Fit spherical k-means, keeping centres ``min_gap`` apart to avoid splitting tight clusters."""
    centres = sample[:num_centres]
    for _ in range(num_iterations):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(axis=1), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
        too_close = chord_distance(centres @ centres.T) < min_gap
        selected = []
        for centre in range(len(centres)):
            if not too_close[centre, selected].any():
                selected.append(centre)
        centres = centres[selected]
    return centres


def nearest_cells(
    points: np.ndarray, centres: np.ndarray, overlap: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each point to its nearest cell and to nearby cells with a boundary within ``radius``.

    Returns parallel arrays of point and centre indices, with at most ``overlap`` cells per point.
    """
    cosines = points @ centres.T
    nearest = np.argsort(-cosines, axis=1)[:, :overlap]
    cosines = np.take_along_axis(cosines, nearest, axis=1)
    centre_distances = chord_distance(centres @ centres.T)[nearest[:, :1], nearest]
    rows, ranks = np.nonzero(
        cosines[:, :1] - cosines <= radius * centre_distances + _ROUNDING_TOLERANCE
    )
    return rows, nearest[rows, ranks]


def robust_prune(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbours per point, padded with -1, vectorized over all points.

    Each point selects its nearest candidate that no selected neighbour is closer to, which gives
    edges in all directions and between clusters. When none remain, it falls back to candidates
    that no selected neighbour is ``alpha`` times closer to.
    """
    distance = chord_distance(points @ points.T)
    point_ids = np.arange(len(points))
    distance[point_ids, point_ids] = 0
    distance_to_selected = np.full_like(distance, np.inf)
    distance_to_selected[point_ids, point_ids] = 0
    neighbours = np.full((len(points), degree), -1)
    # Distances are at most 2, so this penalty ranks candidates by occlusion level before distance.
    penalty = np.float32(4)
    for column in range(degree):
        occlusion_level = (distance_to_selected <= distance).view(np.int8) + (
            alpha * distance_to_selected <= distance
        )
        best = (distance + penalty * occlusion_level).argmin(axis=1)
        if not (has_candidate := occlusion_level[point_ids, best] < 2).any():
            break
        neighbours[has_candidate, column] = best[has_candidate]
        np.minimum(distance_to_selected, distance[best], out=distance_to_selected)
    return neighbours


class ShardGraph:
    """A directed proximity graph built from a shard's points and a boolean adjacency matrix."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self._points = points
        self._medoid = int((points @ points.sum(axis=0)).argmax())
        # Pad adjacency lists with the medoid: every search starts there, so it is already visited.
        degrees = edges.sum(axis=1)
        self._lists = np.full((len(points), max(1, degrees.max())), self._medoid)
        self._lists[np.arange(self._lists.shape[1]) < degrees[:, None]] = np.nonzero(
            edges
        )[1]
        undirected_edges = np.pad(edges | edges.T, [(0, 0), (0, -len(points) % 64)])
        self._bit_rows = np.packbits(undirected_edges, axis=1).view(np.uint64)

    def in_range(
        self, queries: np.ndarray, threshold: float, beam_width: int, are_points: bool
    ) -> np.ndarray:
        """Run an approximate range search and return a boolean query-by-point matrix of matches.

        A match has a cosine similarity of at least ``threshold``, within rounding tolerance. Set
        ``are_points`` if the queries are this graph's points, so each also expands from its own node.
        """
        matches = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            cosines = self._descend(batch, beam_width)
            if are_points:
                cosines[np.arange(len(batch)), start + np.arange(len(batch))] = 1
            self._expand(batch, cosines, threshold)
            matches.append(cosines >= threshold - _ROUNDING_TOLERANCE)
        return np.concatenate(matches)

    def _descend(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run a greedy beam search from the medoid. Return cosines, with -inf for unvisited nodes."""
        visited_scores = np.full((len(queries), len(self._points)), -np.inf, np.float32)
        visited_scores[:, self._medoid] = queries @ self._points[self._medoid]
        rows = np.arange(len(queries))
        nodes = np.full((len(queries), 1), self._medoid)
        scores, is_open = visited_scores[:, [self._medoid]], np.ones(nodes.shape, bool)
        while len(rows):
            best = np.arange(len(rows)), is_open.argmax(axis=1)
            is_open[best] = False
            neighbours = self._lists[nodes[best]]
            is_new = np.isinf(visited_scores[rows[:, None], neighbours])
            cosines = (self._points[neighbours] @ queries[rows, :, None])[..., 0]
            visited_scores[rows[:, None], neighbours] = cosines
            scores = np.hstack([scores, np.where(is_new, cosines, -np.inf)])
            order = np.argsort(-scores, axis=1)[:, :beam_width]
            candidates = (
                np.hstack([nodes, neighbours]),
                scores,
                np.hstack([is_open, is_new]),
            )
            nodes, scores, is_open = (
                np.take_along_axis(x, order, axis=1) for x in candidates
            )
            active = is_open.any(axis=1)
            rows, nodes, scores, is_open = (
                x[active] for x in (rows, nodes, scores, is_open)
            )
        return visited_scores

    def _expand(
        self, queries: np.ndarray, visited_scores: np.ndarray, threshold: float
    ) -> None:
        """Expand breadth-first within 1.5 times the search radius, updating the scores in place."""
        min_cosine = (
            1 - (1.5 * chord_distance(threshold)) ** 2 / 2 - _ROUNDING_TOLERANCE
        )
        frontier = visited_scores >= min_cosine
        while frontier.any():
            query_ids, nodes = np.nonzero(frontier)
            rows, starts = np.unique(query_ids, return_index=True)
            neighbour_bits = np.bitwise_or.reduceat(self._bit_rows[nodes], starts).view(
                np.uint8
            )
            is_new = np.unpackbits(
                neighbour_bits, axis=1, count=visited_scores.shape[1]
            ) & np.isinf(visited_scores[rows])
            columns = np.flatnonzero(is_new.any(axis=0))
            block = np.ix_(rows, columns)
            is_new = is_new[:, columns].astype(bool)
            cosines = queries[rows] @ self._points[columns].T
            visited_scores[block] = np.where(is_new, cosines, visited_scores[block])
            frontier[:] = False
            frontier[block] = is_new & (cosines >= min_cosine)
