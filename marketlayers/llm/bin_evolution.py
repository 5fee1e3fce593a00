"""Per-island operators of a grouping genetic algorithm for bin packing.

The genes are whole bins (Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996).
A packing is an array of each item's bin id. Bin ids are contiguous and start at 0.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 12
_DISSOLVED_BINS = 3
_SWAPS_PER_ITEM = 8


@dataclass
class Island:
    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Score by bin count, then prefer uneven loads, as a near-empty bin is easier to remove."""
        loads = self.loads(bins)
        return len(loads), -int(loads @ loads)

    def is_optimal(self, bins: np.ndarray) -> bool:
        """Check whether the bin count meets a lower bound.

        The bounds come from the total item size and the number of items over half the capacity.
        """
        volume_bound = -(-self.sizes.sum() // self.capacity)
        return bins.max() < max(
            volume_bound, np.count_nonzero(2 * self.sizes > self.capacity)
        )

    def best_fit(self, bins: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place each unassigned item, largest first, in the fullest bin that fits it."""
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        noisy_sizes = self.sizes[unassigned] * (
            1 + noise * self.random.random(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        residuals = self.capacity - self.loads(bins)
        open_ids = np.flatnonzero((residuals > 0) & (residuals < self.capacity))
        open_bins = sorted(zip(residuals[open_ids].tolist(), open_ids.tolist()))
        num_bins = len(residuals)
        assignments = []
        for size in self.sizes[unassigned].tolist():
            index = bisect.bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                residual, bin_id = open_bins.pop(index)
            else:
                residual = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if residual > size:
                bisect.insort(open_bins, (residual - size, bin_id))
        bins[unassigned] = assignments
        return (np.cumsum(np.bincount(bins) > 0, dtype=np.int32) - 1)[bins]

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomised variants.

        Including the unperturbed packing ensures the result is never worse than that baseline.
        """
        noise_levels = [0.0, *self.random.uniform(0.0, 0.1, population_size - 1)]
        return [
            self.best_fit(np.full(len(self.sizes), _UNASSIGNED), noise)
            for noise in noise_levels
        ]

    def repair(self, bins: np.ndarray) -> np.ndarray:
        """Swap unassigned items with smaller ones in non-full bins, then best-fit the rest."""
        residuals = np.append(self.capacity - self.loads(bins), 0)
        candidates = np.flatnonzero(residuals[bins] > 0)
        candidate_bins = bins[candidates]
        candidate_sizes = self.sizes[candidates]
        for item in np.flatnonzero(bins == _UNASSIGNED) if len(candidates) else ():
            for _ in range(_SWAPS_PER_ITEM):
                gains = self.sizes[item] - candidate_sizes
                new_residuals = residuals[candidate_bins] - gains
                best = np.argmin(
                    np.where(
                        (gains > 0) & (new_residuals >= 0), new_residuals, self.capacity
                    )
                )
                if gains[best] <= 0 or new_residuals[best] < 0:
                    break
                residuals[candidate_bins[best]], candidate_sizes[best] = (
                    new_residuals[best],
                    self.sizes[item],
                )
                bins[item], bins[candidates[best]] = candidate_bins[best], _UNASSIGNED
                item, candidates[best] = candidates[best], item
        return self.best_fit(bins)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject bins from `donor` into a copy of `receiver`, removing bins that overlap them.

        The injected bins are well filled and contain items that `receiver` places in emptier bins.
        The remaining items of the removed bins are left unassigned.
        """
        loads = self.loads(donor)
        candidate_bins = np.unique(donor[loads[donor] > self.loads(receiver)[receiver]])
        sampled_bins = self.random.permutation(candidate_bins)[: 2 * _INJECTED_BINS]
        ranked_bins = sampled_bins[np.argsort(-loads[sampled_bins], kind="stable")]
        is_injected = np.isin(
            donor, ranked_bins[: self.random.integers(1, _INJECTED_BINS + 1)]
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return child

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, biased toward emptier bins."""
        loads = self.loads(bins)
        scores = np.where(
            loads > 0, (self.capacity - loads) * self.random.random(len(loads)), 0
        )
        return np.where(
            np.isin(bins, np.argsort(scores)[-_DISSOLVED_BINS:]), _UNASSIGNED, bins
        )

    def evolve(
        self, population: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the top `population_size`, best first."""
        by_cost = {self.cost(bins): bins for bins in population}
        for _ in range(generations):
            by_cost = {
                cost: by_cost[cost] for cost in sorted(by_cost)[:population_size]
            }
            population = list(by_cost.values())
            if self.is_optimal(population[0]):
                break
            receiver, donor = sorted(self.random.integers(len(population), size=2))
            child = self.repair(
                self.mutate(self.crossover(population[receiver], population[donor]))
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
