"""Planar centroids of polygons stored as nested arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    flatten,
    get,
    lit,
    signum,
    struct,
    transform,
    when,
)


def _zero_struct(*field_names: str) -> Column:
    return struct(*(lit(0.0).alias(name) for name in field_names))


def _ring_area_and_moments(ring: Column, position: Column) -> Column:
    """Compute twice a ring's area and first moments with the shoelace formula, negated for holes.

    Coordinates are taken relative to the first vertex to preserve precision, since a commune's extent is tiny
    compared with its coordinate values.
    """
    origin = get(ring, 0)

    def add_edge(acc: Column, vertex: Column) -> Column:
        x = vertex.lon - origin.lon
        y = vertex.lat - origin.lat
        cross = acc.x * y - x * acc.y
        return struct(
            x.alias("x"),
            y.alias("y"),
            (acc.area + cross).alias("area"),
            (acc.lon + (acc.x + x) * cross).alias("lon"),
            (acc.lat + (acc.y + y) * cross).alias("lat"),
        )

    def normalize_orientation(sums: Column) -> Column:
        sign = signum(sums.area) * when(position == 0, 1).otherwise(-1)
        moments = (
            coalesce(
                sign * (sums[axis] / 3 + sums.area * origin[axis]), lit(0.0)
            ).alias(axis)
            for axis in ("lon", "lat")
        )
        return struct((sign * sums.area).alias("area"), *moments)

    return aggregate(
        ring,
        _zero_struct("x", "y", "area", "lon", "lat"),
        add_edge,
        normalize_orientation,
    )


def centroid(polygons: Column) -> Column:
    """Compute the area-weighted centroid of an array of polygons as ``struct<lon, lat>``.

    Each polygon is an exterior ring followed by its holes, in either winding order. Returns null if the total area
    is zero.
    """
    fields = ("area", "lon", "lat")
    return aggregate(
        flatten(
            transform(polygons, lambda rings: transform(rings, _ring_area_and_moments))
        ),
        _zero_struct(*fields),
        lambda acc, ring: struct(
            *((acc[name] + ring[name]).alias(name) for name in fields)
        ),
        lambda total: when(
            total.area != 0,
            struct(
                (total.lon / total.area).alias("lon"),
                (total.lat / total.area).alias("lat"),
            ),
        ),
    )
