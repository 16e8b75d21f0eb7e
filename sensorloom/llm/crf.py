"""Batched forward-backward inference for linear-chain conditional random fields (CRFs).

Sequences are concatenated, and ``offsets`` marks their boundaries. ``scores[i, y]`` is the emission
score of label y at position i, and ``transitions[x, y]`` is the transition score from label x to y.
"""

from itertools import count

import numpy as np

_LANE_STEPS = 256
_TOLERANCE = 1e-6


class ChainPosterior:
    """Posterior distribution over the label sequences of each chain."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ):
        scores = scores.T.astype(np.float32, order="C")
        self._potentials = np.exp(scores - scores.max(axis=0))
        self._transfer = np.exp(transitions - transitions.max()).astype(np.float32)
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = True
        self._is_linked = ~is_boundary[1:-1]
        self._forward = _compute_forward_messages(
            self._potentials, self._transfer.T, is_boundary[1:]
        )
        backward = _compute_forward_messages(
            self._potentials[:, ::-1], self._transfer, is_boundary[:-1][::-1]
        )
        self._backward = backward[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._potentials * self._backward
        return (joint / joint.sum(axis=0)).T

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        outgoing = (self._forward * self._potentials)[:, :-1] * self._is_linked
        incoming = (self._potentials * self._backward)[:, 1:]
        normalizers = (outgoing * (self._transfer @ incoming)).sum(axis=0)
        return self._transfer * (
            outgoing / np.where(self._is_linked, normalizers, 1) @ incoming.T
        )


def _compute_forward_messages(
    potentials: np.ndarray, transfer: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position, normalized to sum to 1.

    Positions are split into fixed-length lanes that are processed in lockstep, so the steps per
    sweep do not depend on chain length. Each lane starts from a uniform message. Later sweeps seed
    it with the previous lane's final message, until convergence to the result of a sequential pass.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % _LANE_STEPS
    lane_potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    lane_potentials = (
        lane_potentials.reshape(n_labels, -1, _LANE_STEPS).transpose(2, 0, 1).copy()
    )
    is_chain_end = (
        np.pad(is_last, (0, padding), constant_values=True).reshape(-1, _LANE_STEPS).T
    )
    messages = np.full(
        (_LANE_STEPS + 1, *lane_potentials.shape[1:]), 1 / n_labels, np.float32
    )
    for sweep in count():
        for step in range(_LANE_STEPS):
            updated = transfer @ (messages[step] * lane_potentials[step])
            updated = np.where(
                is_chain_end[step], 1 / n_labels, updated / updated.sum(axis=0)
            )
            if (
                sweep
                and np.abs(updated - messages[step + 1]).max(initial=0) <= _TOLERANCE
            ):
                return (
                    messages[:-1]
                    .transpose(1, 2, 0)
                    .reshape(n_labels, -1)[:, :n_positions]
                )
            messages[step + 1] = updated
        messages[0, :, 1:] = messages[-1, :, :-1]
