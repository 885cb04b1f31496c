"""Brute-force reference graph algorithms over in-memory ``spots`` and ``spot_trips`` rows."""

import math
from collections import Counter, defaultdict
from itertools import combinations


class ReferenceGraph:
    def __init__(self, spots, trips):
        self.area = {
            spot: (borough, service_zone) for spot, borough, _, service_zone in spots
        }
        self.trips = [
            trip[:3] for trip in trips if {trip[0], trip[1]} <= self.area.keys()
        ]
        self.edges = [trip[:2] for trip in self.trips]
        self.leaving = Counter(src for src, _ in self.edges)
        self.hub = min(self.area, key=lambda spot: (-self.leaving[spot], spot))

    def pagerank(self, reset=0.17, threshold=0.01):
        ranks = Counter(dict.fromkeys(self.area, reset))
        deltas = ranks.copy()
        while deltas:
            prev_deltas, deltas = deltas, Counter()
            for src, dst in self.edges:
                if prev_deltas[src] > threshold:
                    deltas[dst] += (1 - reset) * prev_deltas[src] / self.leaving[src]
            ranks.update(deltas)
        scale = len(ranks) / ranks.total()
        return [(spot, rank * scale) for spot, rank in ranks.items()]

    def personalized_pagerank(self, source=None, steps=20):
        source = self.hub if source is None else source
        scores = {source: 1.0}
        for _ in range(steps):
            next_scores = dict.fromkeys(self.area, 0.0)
            for spot, score in scores.items():
                next_scores[source] += 0.17 * score if self.leaving[spot] else score
            for src, dst in self.edges:
                next_scores[dst] += 0.83 * scores.get(src, 0.0) / self.leaving[src]
            scores = next_scores
        return list(scores.items())

    def shortest_paths(self):
        valid_trips = [
            trip
            for trip in self.trips
            if trip[2] is not None and 0 < trip[2] < math.inf
        ]
        miles = _shortest_distances(self.hub, valid_trips, 0.0)
        hops = _shortest_distances(
            self.hub, [(src, dst, 1) for src, dst, _ in valid_trips], 0
        )
        return [(spot, miles.get(spot), hops.get(spot)) for spot in self.area]

    def strong_components(self, edges=None):
        edges = self.edges if edges is None else edges
        forward = _build_adjacency(edges)
        backward = _build_adjacency((dst, src) for src, dst in edges)
        components = {}
        for spot in sorted(self.area):
            if spot not in components:
                members = _reachable_vertices(spot, forward) & _reachable_vertices(
                    spot, backward
                )
                components |= dict.fromkeys(members, (spot, len(members)))
        return [(spot, *component) for spot, component in components.items()]

    def same_area_components(self):
        area = self.area
        area_edges = [
            (a, b) for a, b in self.edges if area[a] == area[b] and None not in area[a]
        ]
        return self.strong_components(area_edges + [(b, a) for a, b in area_edges])

    def triangle_counts(self):
        adjacency = {
            spot: set(neighbours) for spot, neighbours in self._partners().items()
        }
        rows = []
        for spot, neighbours in adjacency.items():
            closed = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
            rows.append(
                (spot, len(neighbours), sum(closed), sum(closed) / max(len(closed), 1))
            )
        return rows

    def label_propagation(self):
        adjacency = self._partners()
        labels = {spot: spot for spot in self.area}
        for _ in range(5):
            votes = {
                spot: Counter(map(labels.get, adjacency[spot] or [spot]))
                for spot in labels
            }
            labels = {
                spot: max(sorted(counts), key=counts.get)
                for spot, counts in votes.items()
            }
        sizes = Counter(labels.values())
        return [(spot, label, sizes[label]) for spot, label in labels.items()]

    def _partners(self):
        edges = [(src, dst) for src, dst in self.edges if src != dst]
        adjacency = _build_adjacency(edges + [(dst, src) for src, dst in edges])
        return {spot: adjacency[spot] for spot in self.area}


def _build_adjacency(edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def _reachable_vertices(source, adjacency):
    visited = frontier = {source}
    while frontier:
        frontier = {dst for src in frontier for dst in adjacency[src]} - visited
        visited = visited | frontier
    return visited


def _shortest_distances(source, trips, initial_distance):
    distances = {source: initial_distance}
    prev_distances = None
    while distances != prev_distances:
        prev_distances = dict(distances)
        for src, dst, length in trips:
            if src in distances:
                distances[dst] = min(
                    distances.get(dst, math.inf), distances[src] + length
                )
    return distances
