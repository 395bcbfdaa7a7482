"""Batched Viterbi decoding with a constant penalty for label transitions."""

import numpy as np


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a label (column) per row, maximising each sequence's total score minus ``penalty`` per label change.

    Sequence ``i`` is ``scores[offsets[i]:offsets[i + 1]]``. Every row must have at least one finite
    score. Ties are broken by keeping the current label, then by choosing the lowest label.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    starts = offsets[longest_first]
    lengths = lengths[longest_first]

    # Forward pass: score the best path ending in each label, relative to the best path overall.
    path_scores = np.empty_like(scores)
    state = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts.tolist()):
        rows = starts[:count] + step
        state = np.maximum(state[:count], -penalty)
        state += scores.take(rows, axis=0)
        state -= state.max(1, keepdims=True)
        path_scores[rows] = state

    # Backtrack one run at a time: a label's run starts after the last row where its score was below -penalty.
    run_starts = np.zeros(scores.shape, np.int32)
    run_starts[1:] = np.where(
        path_scores[:-1] < -penalty,
        np.arange(1, len(scores), dtype=np.int32)[:, None],
        0,
    )
    run_starts[starts] = starts[:, None]
    np.maximum.accumulate(run_starts, out=run_starts)
    run_labels = np.full(len(scores), -1)
    last = starts + lengths - 1
    while len(last):
        label = path_scores[last].argmax(1)
        first = run_starts[last, label]
        run_labels[first] = label
        last = first[first > starts] - 1
        starts = starts[first > starts]
    boundaries = np.flatnonzero(run_labels >= 0)
    return np.repeat(run_labels[boundaries], np.diff(boundaries, append=len(scores)))
