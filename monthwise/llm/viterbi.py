"""Most likely label sequences of many sequences at once."""

from __future__ import annotations

import numpy as np


def best_labels(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                moves: np.ndarray) -> np.ndarray:
    """Viterbi decoding of sequences that lie one after another in ``scores``.

    ``scores`` holds a row per element and a column per label, ``moves[a, b]``
    the score of going from label a to b. All sequences advance together, the
    longest first, so that each step works on those that are not yet over. Of
    equal paths, the one with the lower labels wins.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")
    came, labels = np.zeros(scores.shape, dtype=np.int16), np.zeros(len(scores), dtype=np.int16)
    best = np.zeros((len(starts), scores.shape[1]))
    for step in range(steps):
        n = active[step]
        at = starts[:n] + step
        if step:
            paths = best[:n, :, None] + moves
            came[at] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1)
        best[:n] += scores[at]
    last = best.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = last[:n]
        last[:n] = came[at, last[:n]] if step else last[:n]
    return labels
