"""Reducing many links within one block of rows to few that connect the same rows."""

from __future__ import annotations

import numpy as np


def spanning_labels(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For rows 0..size-1 linked by ``left[k] - right[k]``, the smallest row that each can reach."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
