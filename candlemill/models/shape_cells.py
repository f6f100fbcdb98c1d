"""Quantise price shapes into cells, so that similar shapes share a join key without any training.

Prices are close to random walks, whose principal components are cosines of known variance. Each bit
of a shape's code bisects the component with the largest remaining spread, as in iSAX (Shieh and
Keogh, 2008). A cell is a prefix of the code, so shorter prefixes give coarser cells.
"""

import numpy as np

from candlemill.operators.kernels import register_pickle_by_value, smallest_k_indices

register_pickle_by_value(__name__)

CODE_BITS = 40


def encode_shapes(shapes: np.ndarray) -> np.ndarray:
    """Return the full-length code of each shape."""
    return find_nearest_cells(shapes, CODE_BITS, 1)[:, 0]


def find_nearest_cells(shapes: np.ndarray, bits: int, max_cells: int) -> np.ndarray:
    """Return the code prefixes of up to ``max_cells`` nearest cells per shape, by beam search."""
    length = shapes.shape[1]
    rows = np.arange(len(shapes))[:, None]
    frequencies = np.arange(1, length)
    dct_basis = np.cos(np.pi * np.outer(np.arange(length) + 0.5, frequencies) / length)
    components = shapes @ dct_basis * np.sqrt(2 / length)
    steps = 0.55 * np.sqrt(length) / frequencies**0.8

    cells = np.zeros((len(shapes), 1), np.int64)
    costs = np.zeros((len(shapes), 1))
    thresholds = {}
    for _ in range(bits):
        split_dim = int(steps.argmax())
        margin = components[:, split_dim, None] - thresholds.setdefault(
            split_dim, np.zeros(cells.shape)
        )
        # The branch that doesn't contain the shape is penalised by the squared distance to it.
        costs = np.hstack(
            [costs + np.maximum(margin, 0) ** 2, costs + np.minimum(margin, 0) ** 2]
        )
        best_idx = (
            smallest_k_indices(costs, max_cells)
            if max_cells > 1
            else (margin > 0).astype(np.int64)
        )
        bit, parent = np.divmod(best_idx, cells.shape[1])
        cells = 2 * cells[rows, parent] + bit
        costs = costs[rows, best_idx]
        if max_cells > 1:
            thresholds = {
                dim: threshold[rows, parent] for dim, threshold in thresholds.items()
            }
        thresholds[split_dim] += (2 * bit - 1) * steps[split_dim]
        steps[split_dim] /= 2
    return cells
