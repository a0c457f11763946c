"""Batched inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from billwright.llm.arrays import sizes_to_offsets, parent_row_indices, concat_ranges


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's label probabilities given the prefix so far and given the full sequence.

    ``scores`` has one row per item of the concatenated sequences and one column per label.
    ``transitions[a, b]`` is the score for label ``b`` following ``a``. Sequences are packed by
    time step, longest first, so that each step is a single matrix multiplication.
    """
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    pack_indices = sizes_to_offsets(lengths)[order][
        concat_ranges(0, batch_sizes)
    ] + parent_row_indices(batch_sizes)
    step_offsets = sizes_to_offsets(batch_sizes)

    def iter_step_slices(direction: int) -> Iterator[tuple[slice, slice]]:
        bounds = (
            step_offsets[:-2],
            step_offsets[:-2] + batch_sizes[1:],
            step_offsets[1:-1],
            step_offsets[2:],
        )
        for prev_start, prev_end, start, end in zip(
            *(bound[::direction] for bound in bounds)
        ):
            yield slice(prev_start, prev_end), slice(start, end)

    transition_weights = np.exp(transitions - transitions.max()).astype(scores.dtype)
    # Multiplying by a matrix of ones sums each row much faster than a NumPy reduction on short rows.
    ones = np.ones_like(transition_weights)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
        pack_indices, axis=0
    )
    forward = emissions / (emissions @ ones)
    backward = np.ones_like(emissions)
    for previous, current in iter_step_slices(1):
        alpha = emissions[current] * (forward[previous] @ transition_weights)
        forward[current] = alpha / (alpha @ ones)
    for previous, current in iter_step_slices(-1):
        beta = (emissions[current] * backward[current]) @ transition_weights.T
        backward[previous] = beta / (beta @ ones)

    backward *= forward
    backward /= backward @ ones
    unpack_indices = np.empty_like(pack_indices)
    unpack_indices[pack_indices] = np.arange(len(pack_indices))
    return forward.take(unpack_indices, axis=0), backward.take(unpack_indices, axis=0)


def likelihood_gradients(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients with respect to ``scores`` and ``transitions``."""
    forward, marginals = forward_backward(scores, lengths, transitions)
    one_hot = np.eye(len(transitions), dtype=scores.dtype)[labels]
    non_initial = np.flatnonzero(concat_ranges(0, lengths))
    transition_weights = np.exp(transitions - transitions.max())
    prev_forward = forward[non_initial - 1]
    expected_counts = transition_weights * (
        prev_forward.T @ (marginals[non_initial] / (prev_forward @ transition_weights))
    )
    return (
        one_hot - marginals,
        one_hot[non_initial - 1].T @ one_hot[non_initial] - expected_counts,
    )
