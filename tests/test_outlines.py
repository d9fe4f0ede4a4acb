"""Points in outlines against ray casting over whole rings; outlines and points are made up for the test."""

import math
import random

import pytest

from lares.operators import geo

SIZE = 0.25


def star(rng, corners, x=0.0, y=0.0):
    """A ring around (x, y) with corners at random distances."""
    turns = sorted(rng.random() * 2 * math.pi for _ in range(corners))
    ring = [(x + math.cos(t) * (0.3 + rng.random()), y + math.sin(t) * (0.3 + rng.random())) for t in turns]
    return [*ring, ring[0]]


def contains(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


@pytest.fixture(scope="module")
def rings():
    rng = random.Random(8)
    on_grid = [(-0.5, -0.5), (1, -0.5), (1, 0.25), (0.25, 0.25), (0.25, 1), (-0.5, 1), (-0.5, -0.5)]
    tiny = [(0.3, 0.3), (0.31, 0.3), (0.31, 0.31), (0.3, 0.3)]
    wide = [(-3.0, -2.0), (3.0, -2.1), (3.0, 2.0), (-3.0, 2.1), (-3.0, -2.0)]
    return {0: on_grid, 1: tiny, 2: wide, 3: star(rng, 40), 4: star(rng, 7, -1, 1), 5: star(rng, 300, 1, -1)}


def test_each_point_is_found_in_the_outlines_that_hold_it(spark, rings):
    rng = random.Random(9)
    points = [(rng.uniform(-3.2, 3.2), rng.uniform(-2.4, 2.4)) for _ in range(1500)]
    points += [(rng.uniform(0.29, 0.32), rng.uniform(0.29, 0.32)) for _ in range(50)]
    points += [(k * SIZE, m * SIZE) for k in range(-6, 7) for m in range(-6, 7)]  # on the borders of cells and of an outline
    vertices = [(k, f"ring {k}", seq, *map(float, p)) for k, ring in rings.items() for seq, p in enumerate(ring)]
    outlines = spark.createDataFrame(vertices + vertices[:3], "outline_id int, name string, seq int, lon double, lat double")
    frame = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(points)], "k int, lon double, lat double")
    found = geo.locate(frame, outlines, SIZE).select("k", "outline_id").collect()
    wanted = [(k, ring) for k, p in enumerate(points) for ring in rings if contains(rings[ring], *p)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert geo.locate(frame, outlines.limit(0), SIZE).count() == geo.locate(frame.limit(0), outlines, SIZE).count() == 0


def test_a_cell_holds_only_the_edges_that_touch_it(spark, rings):
    vertices = [(5, "ring", seq, *p) for seq, p in enumerate(rings[5])]
    outlines = spark.createDataFrame(vertices, "outline_id int, name string, seq int, lon double, lat double")
    for cell in geo.outline_cells(outlines, SIZE).collect():
        left, bottom = cell.cx * SIZE, cell.cy * SIZE
        for e in cell.edges or []:
            assert min(e.lon, e.lon2) <= left + SIZE and max(e.lon, e.lon2) >= left
            assert min(e.lat, e.lat2) <= bottom + SIZE and max(e.lat, e.lat2) >= bottom
        assert len(cell.edges or []) < 150
