"""SetSketch (Ertl): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates points with exponentially distributed spacings and assigns them to random registers. A register
stores its minimum point, quantized to a power of ``BASE``. The fraction of matching registers approximates the Jaccard
similarity of two sets, and the sketch of a union is the register-wise maximum.
"""

from __future__ import annotations

import numpy as np

from sensorloom.llm.arrays import GOLDEN_GAMMA, mix64

# With this base and rate, 16-bit registers cover cardinalities from 1 to 10^18.
BASE, RATE = 1.001, 20.0
_POINTS_PER_BATCH = 1 << 15
_BISECTION_STEPS = 10


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of 16-bit registers for each set of 64-bit hashes delimited by ``offsets``.

    An empty set produces all zeros.
    """
    min_points = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = np.repeat(np.arange(len(min_points)), np.diff(offsets))
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        count = min(max(1, _POINTS_PER_BATCH // len(elements)), 4 * num_registers)
        draws = mix64(
            np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + elements
        )
        points = -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
        points[0] += last_points
        if count > 1:
            np.cumsum(points, axis=0, out=points)
        register_ids = (
            (draws.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        ) + set_ids * num_registers
        np.minimum.at(min_points.ravel(), register_ids.ravel(), points.ravel())
        # Drop an element once its points are too large to update any register of its set.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_drawn = num_drawn + count
    return np.clip(
        np.floor(1 - np.log(min_points / (RATE * num_registers)) / np.log(BASE)),
        0,
        0xFFFF,
    ).astype("<u2")


def estimate_similarity(
    num_higher: np.ndarray,
    num_lower: np.ndarray,
    num_registers: int,
    share_a: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood estimate of the Jaccard similarity of two sketched sets, A and B.

    ``num_higher`` and ``num_lower`` count the registers where A's sketch is above and below B's, and ``share_a`` is
    ``|A| / (|A| + |B|)``. The log-likelihood is concave, so it is maximized by bisection on its derivative.
    """
    scale, share_b = 1 - 1 / BASE, 1 - share_a
    num_equal = num_registers - num_higher - num_lower
    step = np.minimum(share_a / share_b, share_b / share_a) / 2
    similarity = step
    for _ in range(_BISECTION_STEPS):
        term_a = 1 - scale * (share_a - share_b * similarity)
        term_b = 1 - scale * (share_b - share_a * similarity)
        # Probabilities of a higher and a lower register, scaled by ln(BASE), and their rates of decrease.
        p_higher = -np.log(term_a)
        p_lower = -np.log(term_b)
        rate_higher = share_b / term_a
        rate_lower = share_a / term_b
        equal_term = (
            num_equal * (rate_higher + rate_lower) / (np.log(BASE) - p_higher - p_lower)
        )
        step = step / 2
        similarity = similarity + np.copysign(
            step,
            equal_term
            - num_higher * rate_higher / p_higher
            - num_lower * rate_lower / p_lower,
        )
    return similarity
