"""Clusters of places and connected parts of graphs, compared with plain searches."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from casetrends.operators.graph import connected
from casetrends.operators.hotspots import linked_places
from casetrends.plans import monitoring
from tests.conftest import data_dir


def roots(nodes, linked):
    """The smallest member of each node's part."""
    out = {}
    for start in sorted(nodes):
        queue = [] if start in out else [start]
        while queue:
            node = queue.pop()
            if node not in out:
                out[node] = start
                queue += linked(node)
    return out


def distance(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


def test_connected_parts(spark):
    pick = random.Random(2)
    edges = [(k + 1, k) for k in range(100, 160)] + [(pick.randint(200, 400), pick.randint(200, 400)) for _ in range(90)] + [(7, 7), (9, 900)]
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    got = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == roots(near, near.get)


def test_places_link_across_the_date_line_and_poles(spark):
    pick = random.Random(4)
    centres = [(0, 179.9), (89.8, 10), (-45, 20), (50, -0.1)]
    places = {k: (min(90.0, a + pick.gauss(0, 0.9)), (b + pick.gauss(0, 0.9) + 180) % 360 - 180) for k in range(400) for a, b in [pick.choice(centres)]}
    places |= {1000 + k: (10.0, 10 + 0.4 * k) for k in range(30)} | {2000: (10.0, 10.0)}
    got = {r.id: r.cluster_id for r in linked_places(
        spark.createDataFrame([(k, *p) for k, p in places.items()], "id long, lat double, lon double"), 50).collect()}
    assert got == roots(places, lambda a: [b for b in places if distance(places[a], places[b]) <= 50])
    assert len(set(got.values())) > 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hotspots_equal_a_plain_search(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/county_daily.parquet").select("uid", "date", "loaded_at", "lat", "lon", "confirmed").collect()
    latest = {}
    for r in sorted(rows, key=lambda r: (r.loaded_at, *((v is not None, v or 0) for v in (r.lat, r.lon, r.confirmed)))):
        latest[r.uid, r.date] = r
    end = max(r.date for r in rows)
    hot = {}
    for uid in {r.uid for r in rows}:
        last = [latest.get((uid, end - dt.timedelta(days=14 * k))) for k in range(3)]
        c = [r and r.confirmed for r in last]
        if None not in c and c[0] - c[1] > c[1] - c[2] and last[0].lat is not None and last[0].lon is not None and (last[0].lat or last[0].lon):
            hot[uid] = (c[0], c[0] - c[1], (last[0].lat, last[0].lon))
    of = roots(hot, lambda a: [b for b in hot if distance(hot[a][2], hot[b][2]) <= 50])
    want = {root: [sum(hot[u][0] for u in of if of[u] == root), sum(hot[u][1] for u in of if of[u] == root), list(of.values()).count(root)]
            for root in set(of.values())}
    got = {r.cluster_id: [r.confirmed, r.cases_14d, r.locations] for r in monitoring.hotspot_clusters(spark, data_dir(folder)).collect()}
    assert got == want and got
