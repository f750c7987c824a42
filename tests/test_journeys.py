"""Fastest journeys against Dijkstra's algorithm."""

from __future__ import annotations

import heapq
import math
import random
from collections import defaultdict

import pytest

from tessera.operators import journeys
from tessera.plans import queries
from tessera.sources.tables import read_source
from tests.conftest import data_dir


def expected(edges):
    """Hours per entity from the best-connected one, and the fastest leg per direction."""
    legs = {}
    for origin, destination, hours in edges:
        origin = (origin or "").strip(" ").upper()
        if origin and origin != destination and hours is not None and 0 < hours < math.inf:
            legs[origin, destination] = min(hours, legs.get((origin, destination), math.inf))
    out = defaultdict(dict)
    for (origin, destination), hours in legs.items():
        out[origin][destination] = hours
    if not out:
        return {}, legs
    start = min(out, key=lambda code: (-len(out[code]), code))
    times, queue = {}, [(0.0, start)]
    while queue:
        hours, entity = heapq.heappop(queue)
        if entity not in times:
            times[entity] = hours
            for destination, leg in out[entity].items():
                heapq.heappush(queue, (hours + leg, destination))
    return times, legs


def check(found, edges):
    times, legs = expected(edges)
    assert {r.entity: r.hours for r in found} == pytest.approx(times) and len(found) == len(times)
    for row in found:
        if row.previous is None:
            assert row.hours == 0
        else:
            assert row.hours == pytest.approx(times[row.previous] + legs[row.previous, row.entity])


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs(spark, seed):
    """Cycles, equal times, repeated legs, long chains and durations that make no leg."""
    rng = random.Random(seed)
    codes = [f"E{i:02}" for i in range(40)]
    odd = [None, math.nan, math.inf, 0.0, -1.0]
    edges = [(rng.choice([code.lower(), f" {code} ", code]), rng.choice(codes), rng.choice([1.0, 2.0, 2.5, rng.random() * 9]))
             for code in rng.choices(codes[:30], k=60 + 20 * seed)]
    edges += [(rng.choice(codes), rng.choice(codes), hours) for hours in odd * 4] + [(None, "E01", 1.0), (" ", "E02", 1.0)]
    edges += [(f"E{i:02}", f"E{i + 1:02}", 0.5) for i in range(12)]
    table = spark.createDataFrame(edges, "from_entity string, destination string, duration_hrs double")
    legs = journeys.usable_legs(table)
    check(journeys.fastest_journeys(legs, journeys.best_connected(legs)).collect(), edges)


def test_no_legs_no_journeys(spark):
    legs = journeys.usable_legs(spark.createDataFrame([], "from_entity string, destination string, duration_hrs double"))
    assert journeys.fastest_journeys(legs, journeys.best_connected(legs)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_routes(spark, folder):
    root = data_dir(folder)
    edges = [(route.from_iso3, row.code.strip(" ").upper(), route.duration_hrs)
             for row in read_source(spark, root, "profiles").select("code", "fastest_routes").collect()
             for route in row.fastest_routes or [] if route is not None]
    check(queries.fastest_journeys(spark, root).collect(), edges)
