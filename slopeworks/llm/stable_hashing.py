"""P-stable LSH (Datar et al., 2004) with multi-probe querying (Lv et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from slopeworks.llm.calibration import sigmoid

NUM_TABLES = 32
HASHES_PER_TABLE = 10
MAX_PROBES_PER_TABLE = 48
# Initial slot width for tuning, in standard deviations of a neighbour's projection.
INITIAL_WIDTH = 2.0
WIDTH_GROWTH_FACTOR = 1.25


@dataclass(frozen=True)
class PStableHashes:
    """LSH tables that quantize Gaussian projections into slots of size ``width``.

    A bucket combines one slot from each of a table's projections. Vectors are divided by the
    maximum norm, ``longest``, and mapped onto the unit sphere with one extra coordinate. This
    reduces maximum inner product search to nearest neighbour search. ``cosine`` is the similarity
    of a query and a typical neighbour in that space. Each query checks ``probes`` buckets.
    """

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    longest: float
    cosine: float
    width: float
    probes: int = NUM_TABLES * MAX_PROBES_PER_TABLE

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys are distinct across tables."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self._keys_of(
            np.floor(self._places(np.column_stack([scaled, extra_coord])))
        )

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most probable first.

        A neighbour's projection is approximately normal, centred on the query's projection times
        their cosine. This gives the probability of the central slot and its two adjacent slots. A
        bucket's probability is the product over its slots, so pruning to the top candidates after
        each slot never discards one of the best buckets.
        """
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        projections = self._places(np.pad(self.cosine * unit_queries, ((0, 0), (0, 1))))
        perturbations = np.arange(-1, 2)
        boundaries = np.arange(-1, 3) - (projections % 1)[..., None]
        # sigmoid(1.702 * x) approximates the standard normal CDF to within 0.01.
        cdf = sigmoid(1.702 * boundaries * self.width / _projection_stddev(self.cosine))
        slot_probs = np.diff(cdf).astype(np.float32)
        keys = self._keys_of(np.floor(projections))[..., None]
        probs = np.ones(keys.shape, np.float32)
        for i in range(HASHES_PER_TABLE):
            key_deltas = self.factors[:, i, None, None] * perturbations[:, None]
            keys = (keys[:, :, None] + key_deltas).reshape(len(queries), NUM_TABLES, -1)
            probs = (probs[:, :, None] * slot_probs[:, :, i, :, None]).reshape(
                keys.shape
            )
            if keys.shape[2] > MAX_PROBES_PER_TABLE:
                top_k = np.argpartition(-probs, MAX_PROBES_PER_TABLE)[
                    ..., :MAX_PROBES_PER_TABLE
                ]
                keys, probs = (
                    np.take_along_axis(x, top_k, axis=2) for x in (keys, probs)
                )
        order = np.argsort(-probs.reshape(len(queries), -1))[:, : self.probes]
        return np.take_along_axis(keys.reshape(len(queries), -1), order, axis=1)

    def _places(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) / self.width + self.shifts

    def _keys_of(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.factors[:, :-1]).sum(
            axis=2
        ) + self.factors[:, -1]


def tune_hashes(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    max_norm: float,
    recall: float,
    seed: int,
) -> tuple[PStableHashes, float]:
    """Find the smallest slot width and probe count that reach ``recall`` on the given queries.

    Returns the tuned hashes and the recall they achieve against the true ``neighbours``.
    """
    unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    cosine = (
        np.median([(vecs @ q).min() for q, vecs in zip(unit_queries, neighbours)])
        / max_norm
    )
    rng = np.random.default_rng(seed)
    hashes = PStableHashes(
        directions=rng.normal(
            size=(queries.shape[1] + 1, NUM_TABLES, HASHES_PER_TABLE)
        ),
        shifts=rng.random((NUM_TABLES, HASHES_PER_TABLE)),
        factors=rng.integers(1 << 62, size=(NUM_TABLES, HASHES_PER_TABLE + 1)),
        longest=max_norm,
        cosine=cosine,
        width=INITIAL_WIDTH * _projection_stddev(cosine),
    )
    while True:
        probes_needed = []
        for probes, vecs in zip(hashes.probe_keys(queries), neighbours):
            ranks = dict(zip(probes.tolist(), range(1, len(probes) + 1)))
            probes_needed += [
                min(ranks.get(k, np.inf) for k in keys)
                for keys in hashes.keys(vecs).tolist()
            ]
        probes = np.quantile(probes_needed, recall, method="higher")
        if np.isfinite(probes):
            return replace(hashes, probes=int(probes)), float(
                np.mean(probes_needed <= probes)
            )
        hashes = replace(hashes, width=hashes.width * WIDTH_GROWTH_FACTOR)


def _projection_stddev(cosine: float) -> float:
    """Return the standard deviation of a neighbour's projection, conditional on the query's."""
    return max(1 - cosine**2, 1e-4) ** 0.5
