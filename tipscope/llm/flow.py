"""Budget allocation across sources with overlapping documents, solved as a minimum-cost flow.

The network has one node per membership pattern and per source, never per document. Words flow from a pattern to
any of its sources, and from a source to the sink up to its quota. Using a pattern ``x`` times costs its size times
``x`` squared, approximated piecewise linearly, so unused text is allocated first and repeats are spread evenly.
"""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Each pass over a pattern is split into this many arcs of increasing cost.
STEPS_PER_PASS = 8


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the other sources by weight."""
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = float(
            min(
                caps[source],
                total * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words each pattern supplies to each of its sources in a minimum-cost maximum flow.

    Uses successive shortest paths. Only the arcs into patterns have a cost, so the shortest paths start with
    the cheapest step still available, and the steps can be processed in order.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(max_repeats * STEPS_PER_PASS):
        for pattern, size in sizes.items():
            network.send(
                pattern,
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS,
            )
    return network.flows


class _FlowNetwork:
    """Tracks the current flow and each source's remaining quota."""

    def __init__(self, sizes: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flows = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
        self._room = defaultdict(int, quotas)
        self._suppliers = defaultdict(list)
        for pattern in sizes:
            for source in pattern:
                self._suppliers[source].append(pattern)
        # A source with no residual path to the sink never regains one, so later searches skip it.
        self._blocked: set[Source] = set()

    def send(self, pattern: Pattern, num_words: int) -> None:
        """Push up to ``num_words`` more from ``pattern``, rerouting other patterns' flow to free up capacity."""
        while num_words and (path := self._path_from(pattern)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            bottleneck = min(
                num_words,
                self._room[last_source],
                *(self.flows[supplier][source] for supplier, source in reverse_arcs),
            )
            for supplier, source in path:
                self.flows[supplier][source] += bottleneck
            for rerouted, source in reverse_arcs:
                self.flows[rerouted][source] -= bottleneck
            self._room[last_source] -= bottleneck
            num_words -= bottleneck

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the (pattern, source) arcs of a shortest augmenting path, or an empty list if none exists."""
        paths: dict[Source, list[tuple[Pattern, Source]]] = {}
        queue = deque([(start, [])])
        while queue:
            pattern, path = queue.popleft()
            for source in sorted(pattern, key=self._room.__getitem__, reverse=True):
                if source in paths or source in self._blocked:
                    continue
                paths[source] = [*path, (pattern, source)]
                if self._room[source]:
                    return paths[source]
                queue.extend(
                    (supplier, paths[source])
                    for supplier in self._suppliers[source]
                    if self.flows[supplier][source]
                )
        self._blocked.update(paths)
        return []
