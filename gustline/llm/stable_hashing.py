"""p-stable LSH tables (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

The hashes are locality-sensitive for Euclidean distance. To search by inner product, rows are
scaled into the unit ball and augmented with one component that gives them unit norm, and queries
are normalised. Maximum inner product then corresponds to minimum distance (Neyshabur and Srebro,
2015).
"""

from dataclasses import dataclass, replace

import numpy as np

# In standard deviations of a projection. Narrower slots need more probes for the same recall.
SLOT_WIDTH = 3.0


@dataclass(frozen=True)
class HashTables:
    """LSH parameters, indexed by table and projection. A bucket's key is linear in its slots."""

    directions: np.ndarray
    shifts: np.ndarray
    key_factors: np.ndarray
    max_norm: float

    @classmethod
    def random(
        cls,
        n_tables: int,
        n_projections: int,
        dimensions: int,
        max_norm: float,
        seed: int,
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        directions = rng.standard_normal((*shape, dimensions + 1))
        return cls(
            directions,
            rng.random(shape),
            rng.integers(-(2**63), 2**63, shape),
            max_norm,
        )

    def coarser(self, n_projections: int) -> "HashTables":
        """Return a copy truncated to `n_projections`. Zero gives one table with a single bucket."""
        selection = np.s_[: None if n_projections else 1, :n_projections]
        return replace(
            self,
            directions=self.directions[selection],
            shifts=self.shifts[selection],
            key_factors=self.key_factors[selection],
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        scaled = vectors / self.max_norm
        extra_component = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return self._keys(
            np.floor(self._positions(np.column_stack([scaled, extra_component])))
        )

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return up to `n_probes` buckets per query and table, in order of increasing cost.

        The cost of an adjacent slot is its squared distance from the query: the higher the cost,
        the less likely it holds a neighbour. Costs are additive over projections, so the
        lowest-cost perturbation sets can be built incrementally, one projection at a time.
        """
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        normalised = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        slots, slot_offsets = np.divmod(
            self._positions(np.pad(normalised, ((0, 0), (0, 1)))), 1
        )
        keys = self._keys(slots)[..., None]
        costs = np.zeros(keys.shape)
        for projection, factors in enumerate(self.key_factors.T[..., None]):
            lower_distance = slot_offsets[..., projection, None]
            keys = np.concatenate([keys, keys - factors, keys + factors], axis=2)
            costs = np.concatenate(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2],
                axis=2,
            )
            top_indices = np.argsort(costs, axis=2, kind="stable")[..., :n_probes]
            keys = np.take_along_axis(keys, top_indices, 2)
            costs = np.take_along_axis(costs, top_indices, 2)
        return keys

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) / SLOT_WIDTH + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.key_factors).sum(axis=2) + np.arange(
            len(self.shifts)
        )
