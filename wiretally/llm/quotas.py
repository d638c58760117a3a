"""Compute each source's quota in a mix and allocate it across the source's documents.

Documents that belong to the same set of sources (a *pattern*) are interchangeable here, so the flow
network has one node per source and one per pattern, regardless of corpus size.
"""

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of increments in the per-word cost during each pass over a pattern.
COST_STEPS = 16


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Split `total` by weight, redistributing any excess over `max_repeats` times a source's size."""
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, dict[SourcePattern, int]]:
    """Return the words allocated to each source from each pattern, as a min-cost max-flow.

    A pattern's marginal cost rises as more of it is used, so repetition is as low and as even as
    the quotas allow. Only edges into patterns have a cost, so the successive shortest path
    algorithm reduces to exhausting the augmenting paths at each cost step, cheapest first.
    """
    network = _ResidualNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for step in range(1, max_repeats * COST_STEPS + 1):
        for pattern, previous_supply in list(supplied.items()):
            supplied[pattern] = sizes[pattern] * step // COST_STEPS
            if not network.absorb(pattern, supplied[pattern] - previous_supply):
                del supplied[pattern]
    return network.flows


class _ResidualNetwork:
    """The residual network between patterns and the quotas of their sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: dict[Source, dict[SourcePattern, int]] = {
            source: {} for source in quotas
        }
        self._unmet = dict(quotas)
        # Sources that can never again reach an unmet quota, so searches skip them.
        self._closed: set[Source] = set()

    def absorb(self, pattern: SourcePattern, words: int) -> bool:
        """Push `words` of flow from `pattern` to unmet quotas, and return whether all of it fit."""
        while words and (path := self._augmenting_path(pattern)):
            sink = path[0][1]
            reverse_edges = [
                (supplier, source) for (supplier, _), (_, source) in zip(path, path[1:])
            ]
            bottleneck = min(
                words, self._unmet[sink], *(self.flows[s][p] for p, s in reverse_edges)
            )
            for edges, delta in ((path, bottleneck), (reverse_edges, -bottleneck)):
                for supplier, source in edges:
                    if flow := self.flows[source].pop(supplier, 0) + delta:
                        self.flows[source][supplier] = flow
            self._unmet[sink] -= bottleneck
            words -= bottleneck
        return not words

    def _augmenting_path(
        self, start: SourcePattern
    ) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path from `start` to an unmet quota by breadth-first search.

        Returns the forward edges, ordered from the quota back to `start`, or [] if there is no path.
        """
        queue = deque([(start, [])])
        seen_sources = set()
        seen_patterns = {start}
        while queue:
            pattern, path = queue.popleft()
            next_sources = [
                s for s in pattern if s not in seen_sources and s not in self._closed
            ]
            seen_sources.update(next_sources)
            for source in next_sources:
                if self._unmet[source]:
                    return [(pattern, source), *path]
            for source in next_sources:
                next_patterns = [
                    p for p in self.flows[source] if p not in seen_patterns
                ]
                seen_patterns.update(next_patterns)
                queue.extend((p, [(pattern, source), *path]) for p in next_patterns)
        self._closed |= seen_sources
        return []
