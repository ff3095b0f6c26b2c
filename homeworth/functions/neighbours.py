"""Exact nearest neighbours among the points of one task."""

import numpy as np

from homeworth.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 2048


def find_nearest_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    scales: np.ndarray,
    reach: np.ndarray,
    count: int,
    slack: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query, point and distance of the pairs within reach, sorted by query, and each query's reach.

    That is the given ``reach`` or, if less, ``slack`` more than the distance of the query's ``count``-th nearest point.
    The points are halved along their widest side, and a query enters only the halves that it can reach.
    """
    reach, found = reach.copy(), [(np.empty(0, int), np.empty(0, int), np.empty(0))]

    def compare(asking: np.ndarray, own: np.ndarray, collect: bool) -> None:
        gaps = (
            (queries[asking, axis, None] - points[own, axis]) / scale
            for axis, scale in enumerate(scales)
        )
        distances = np.sqrt(sum(gap * gap for gap in gaps))
        if len(own) >= count:
            reach[asking] = np.minimum(
                reach[asking], np.partition(distances, count - 1)[:, count - 1] + slack
            )
        if collect:
            rows, columns = np.nonzero(distances <= reach[asking, None])
            found.append((asking[rows], own[columns], distances[rows, columns]))

    def descend(asking: np.ndarray, own: np.ndarray, collect: bool) -> None:
        inside = np.asfortranarray(points[own])
        asked = queries[asking]
        low, high = inside.min(axis=0), inside.max(axis=0)
        asking = asking[
            np.linalg.norm((asked - asked.clip(low, high)) / scales, axis=1)
            <= reach[asking]
        ]
        if len(own) <= max(_LEAF_SIZE, 2 * count):
            for first in range(0, len(asking), _QUERY_BATCH_SIZE):
                compare(asking[first : first + _QUERY_BATCH_SIZE], own, collect)
        elif len(asking):
            axis = np.argmax((high - low) / scales)
            middle = len(own) // 2
            own = own[np.argpartition(inside[:, axis], middle)]
            is_below = queries[asking, axis] < points[own[middle], axis]
            descend(asking[is_below | collect], own[:middle], collect)
            descend(asking[~is_below | collect], own[middle:], collect)

    # The first descent follows each query's own side only, which shortens its reach for the second.
    for collect in (False, True):
        descend(np.arange(len(queries)), np.arange(len(points)), collect)
    query, point, distance = map(np.concatenate, zip(*found))
    kept = np.flatnonzero(distance <= reach[query])
    kept = kept[np.lexsort((distance[kept], query[kept]))]
    last = kept[
        np.arange(len(kept)) - np.searchsorted(query[kept], query[kept]) == count - 1
    ]
    reach[query[last]] = np.minimum(reach[query[last]], distance[last] + slack)
    kept = kept[distance[kept] <= reach[query[kept]]]
    return query[kept], point[kept], distance[kept], reach
