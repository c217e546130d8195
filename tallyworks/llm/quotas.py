"""Compute per-source word quotas and allocate them across overlapping groups of documents."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]
Routes = dict[Source, dict[Pattern, int]]

STEPS_PER_EPOCH = 16


def capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], budget: int
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, redistributing any excess over a source's cap to the others by weight."""
    shares = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        targets[source] = min(
            Fraction(caps[source]), remaining_budget * shares[source] / remaining_weight
        )
        remaining_budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


def min_cost_routes(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> Routes:
    """Solve a min-cost max-flow for the number of words each source draws from each pattern that contains it.

    Each pattern is supplied by parallel arcs, each with 1/16 of its capacity and a higher cost per word than the
    last, which makes the cost of repetition convex. All other arcs have zero cost, so the successive shortest path
    algorithm reduces to opening the arcs in cost order and augmenting from each as far as possible.
    """
    network = _FlowNetwork(quotas)
    allocated = dict.fromkeys(capacities, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern in list(allocated):
            limit = capacities[pattern] * step // STEPS_PER_EPOCH
            while allocated[pattern] < limit and (
                flow := network.augment(pattern, limit - allocated[pattern])
            ):
                allocated[pattern] += flow
            if allocated[pattern] < limit:
                del allocated[pattern]
    return {
        source: dict(+pattern_flows) for source, pattern_flows in network.routes.items()
    }


class _FlowNetwork:
    """Tracks the current flow of words. Path searches visit only sources, so the pattern count does not slow them.

    ``bridges[a][b]`` lists the patterns that ``a`` has drawn from and ``b`` could draw from. ``saturated`` sources
    have no path to a source with unmet quota, and never will, because no later augmenting path passes through them.
    """

    def __init__(self, quotas: Mapping[Source, int]):
        self.lacking = dict(quotas)
        self.routes = {source: Counter() for source in quotas}
        self.bridges = {source: defaultdict(list) for source in quotas}
        self.saturated: set[Source] = set()

    def augment(self, pattern: Pattern, max_words: int) -> int:
        """Push up to ``max_words`` from ``pattern`` to a source with unmet quota, and return the amount pushed.

        A source already at its quota can still accept flow by rerouting another pattern's flow to a different source.
        """
        path = self._shortest_path(pattern)
        if not path:
            return 0
        _, last_source = path[-1]
        reverse_arcs = [(via, source) for (_, source), (via, _) in zip(path, path[1:])]
        flow = min(
            max_words,
            self.lacking[last_source],
            *(self.routes[source][via] for via, source in reverse_arcs),
        )
        for via, source in reverse_arcs:
            self.routes[source][via] -= flow
        for via, receiver in path:
            for neighbor in () if self.routes[receiver][via] else via:
                self.bridges[receiver][neighbor].append(via)
            self.routes[receiver][via] += flow
        self.lacking[last_source] -= flow
        return flow

    def _shortest_path(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by BFS. Return its (pattern, receiving source) steps, or ``[]`` if none exists."""
        paths = {
            source: [(pattern, source)]
            for source in pattern
            if source not in self.saturated
        }
        queue = deque(paths)
        for source in paths:
            if self.lacking[source]:
                return paths[source]
        while queue:
            source = queue.popleft()
            for neighbor, shared_patterns in self.bridges[source].items():
                if neighbor in paths or neighbor in self.saturated:
                    continue
                while shared_patterns and not self.routes[source][shared_patterns[-1]]:
                    shared_patterns.pop()
                if shared_patterns:
                    paths[neighbor] = [*paths[source], (shared_patterns[-1], neighbor)]
                    if self.lacking[neighbor]:
                        return paths[neighbor]
                    queue.append(neighbor)
        self.saturated.update(paths)
        return []
