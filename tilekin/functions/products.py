"""The Gram matrix X'X of a feature matrix X, which provides the sufficient statistics for PCA.

X'X is symmetric, so only its upper triangle is stored, split into horizontal panels that can be computed
and summed independently. A column of ones is appended to X, so the last column of each panel holds its
feature sums and the last panel ends with the row count.
"""

from collections.abc import Iterable, Sequence

import numpy as np

NUM_PANELS = 32


def panels_for_partition(partition_id: int, num_partitions: int) -> list[int]:
    """Return the panels assigned to a partition, pairing long panels with short ones to balance the load."""
    return [
        i
        for i in range(NUM_PANELS)
        if min(i, NUM_PANELS - 1 - i) % num_partitions == partition_id
    ]


def compute_gram_panels(
    blocks: Iterable[np.ndarray], panel_ids: Sequence[int]
) -> dict[int, np.ndarray]:
    """Accumulate the given panels over all row blocks. Ternary int8 blocks (-1, 0, 1) give exact integers."""
    panels = {}
    for block in blocks:
        compute_dtype, output_dtype = (
            (np.float32, np.int32) if block.dtype == np.int8 else (float, float)
        )
        augmented = np.ones((len(block), block.shape[1] + 1), compute_dtype)
        augmented[:, :-1] = block
        offsets = np.arange(NUM_PANELS + 1) * augmented.shape[1] // NUM_PANELS
        for panel_id in panel_ids:
            start, end = offsets[panel_id : panel_id + 2]
            if start < end:
                if panel_id not in panels:
                    panels[panel_id] = np.zeros(
                        (end - start, augmented.shape[1] - start), output_dtype
                    )
                panels[panel_id] += (
                    augmented[:, start:end].T @ augmented[:, start:]
                ).astype(output_dtype)
        del augmented
    return panels


class Covariance:
    """Population covariance matrix built from a complete set of Gram matrix panels."""

    def __init__(self, panels: Sequence[np.ndarray]):
        totals = np.concatenate([panel[:, -1] for panel in panels], dtype=float)
        sums, count = totals[:-1], totals[-1]
        # Scale by count squared so that centring stays integer-valued and a constant feature is exactly 0.
        self._centred = {}
        for panel in panels:
            start = len(totals) - panel.shape[1]
            centred = count * panel[: len(sums) - start, :-1]
            centred -= np.outer(sums[start : start + len(centred)], sums[start:])
            self._centred[start] = centred
        diagonal = np.concatenate(
            [panel.diagonal() for panel in self._centred.values()]
        )
        self.row_count = int(count)
        self.means = sums / count
        self.stds = np.sqrt(diagonal.clip(0)) / count

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply each row of `vectors` by the covariance matrix."""
        result = np.zeros_like(vectors)
        for start, panel in self._centred.items():
            end = start + len(panel)
            result[:, start:] += vectors[:, start:end] @ panel
            result[:, start:end] += vectors[:, end:] @ panel[:, len(panel) :].T
        return result / float(self.row_count) ** 2
