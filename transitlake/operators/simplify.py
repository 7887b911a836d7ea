"""Fewer vertices for route shapes, none of the dropped ones far from the line (Douglas and Peucker)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import EARTH_RADIUS_KM
from transitlake.operators.gtfs import VERTEX_ORDER, shape_vertices


def flat_metres(lat: np.ndarray, lon: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """East and north of one vertex, in metres, on a flat map around it."""
    metres = np.radians(1) * EARTH_RADIUS_KM * 1000
    return (lon - lon[at]) * np.cos(np.radians(lat[at])) * metres, (lat - lat[at]) * metres


def kept_vertices(lat: np.ndarray, lon: np.ndarray, most_metres: float) -> np.ndarray:
    """Places of the vertices to keep: the ends, and wherever the line between two kept ones is too far from a vertex, the farthest."""
    keep = np.zeros(len(lat), bool)
    keep[[0, -1]] = True
    stretches = [(0, len(lat) - 1)]
    while stretches:
        a, b = stretches.pop()
        if b - a < 2:
            continue
        x, y = flat_metres(lat[a:b + 1], lon[a:b + 1], 0)
        length = x[-1] ** 2 + y[-1] ** 2
        along = np.clip((x * x[-1] + y * y[-1]) / length, 0, 1) if length else np.zeros_like(x)
        away = np.hypot(x - along * x[-1], y - along * y[-1])[1:-1]
        far = a + 1 + int(away.argmax())
        if away.max() > most_metres:
            keep[far] = True
            stretches += [(a, far), (far, b)]
    return np.flatnonzero(keep)


def simplify_shapes(shapes: DataFrame, most_metres: float = 20.0) -> DataFrame:
    """(shape_id, point, sequence and coordinates) of the vertices that each shape keeps, numbered from 1.

    No vertex left out is farther than `most_metres` from the line drawn between
    its kept neighbours. A shape is one group, as long as its route."""
    def simplify(shape: pa.Table) -> pa.Table:
        shape = shape.sort_by([(c, "ascending") for c in VERTEX_ORDER])
        kept = kept_vertices(*(shape.column(c).to_numpy() for c in VERTEX_ORDER[1:]), most_metres)
        return shape.take(kept).add_column(1, "point", pa.array(np.arange(1, len(kept) + 1)))

    return (shape_vertices(shapes).groupBy("shape_id")
            .applyInArrow(simplify, "shape_id string, point bigint, shape_pt_sequence bigint, shape_pt_lat double, shape_pt_lon double"))
