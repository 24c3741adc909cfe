"""A binary linear-chain conditional random field (CRF) that can be trained on partially labelled sequences."""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission score ``features @ weights`` for label 1 and score ``transitions[a, b]`` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Viterbi-decode the best labels for sequences that begin where ``start_mask`` is true. Ties resolve to 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        margin, backpointers = 0.0, []
        # Only the score margin of label 1 over label 0 matters, and it stays bounded for any sequence length.
        for emission, is_start in zip(
            (features @ self.weights).tolist(), start_mask.tolist(), strict=True
        ):
            if is_start:
                backpointers.append((margin >= 0, margin >= 0))
                margin = emission
            else:
                backpointers.append(
                    (margin + trans_10 >= trans_00, margin + trans_11 >= trans_01)
                )
                margin = (
                    emission
                    + max(margin + trans_11, trans_01)
                    - max(margin + trans_10, trans_00)
                )
        label, labels = margin >= 0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return np.array(labels[::-1], bool)


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of label 1 at each position and the expected transition counts.

    ``potentials`` is indexed by position, sequence and label. ``mask`` is false for padding past a sequence's end.
    """
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for pos in range(1, len(potentials)):
        forward[pos] *= (
            forward[pos - 1] / forward[pos - 1].sum(axis=1, keepdims=True) @ transitions
        )
    transition_counts = np.zeros((2, 2))
    for pos in range(len(potentials) - 1, 0, -1):
        weighted_backward = potentials[pos] * backward[pos]
        prev_backward = weighted_backward @ transitions.T
        normalisers = (forward[pos - 1] * prev_backward).sum(axis=1)
        transition_counts += transitions * (
            (forward[pos - 1].T * (mask[pos] / normalisers)) @ weighted_backward
        )
        np.divide(
            prev_backward,
            prev_backward.sum(axis=1, keepdims=True),
            out=backward[pos - 1],
            where=mask[pos, :, None],
        )
    joint = forward * backward
    return joint[..., 1] / (joint[..., 0] + joint[..., 1]), transition_counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    start_mask: np.ndarray,
    l2_penalty: float = 1e-3,
    n_steps: int = 150,
) -> ChainModel:
    """Fit a CRF by maximising the mean log-likelihood of the known labels, with L2 regularisation.

    ``UNKNOWN`` labels are marginalised out. Sequences are padded into one batch, so they should be of similar length.
    If no label is known, all weights stay zero.
    """
    sequence_ids = np.cumsum(start_mask) - 1
    positions = np.arange(len(start_mask)) - np.flatnonzero(start_mask)[sequence_ids]
    mask = np.zeros((positions.max(initial=0) + 1, start_mask.sum()), bool)
    mask[positions, sequence_ids] = True
    allowed_labels = np.ones((*mask.shape, 2))
    is_labelled = labels != UNKNOWN
    allowed_labels[
        positions[is_labelled], sequence_ids[is_labelled], 1 - labels[is_labelled]
    ] = 0

    parameters, first_moment, second_moment = np.zeros((3, features.shape[1] + 4))
    for step in range(1, n_steps + 1):
        potentials = np.ones_like(allowed_labels)
        transitions = np.exp(parameters[-4:]).reshape(2, 2)
        potentials[positions, sequence_ids, 1] = np.exp(
            np.clip(features @ parameters[:-4], -50, 50)
        )
        free_marginals, free_counts = _forward_backward(potentials, transitions, mask)
        clamped_marginals, clamped_counts = _forward_backward(
            potentials * allowed_labels, transitions, mask
        )
        gradient = np.append(
            (clamped_marginals - free_marginals)[positions, sequence_ids] @ features,
            clamped_counts - free_counts,
        )
        gradient = gradient / max(is_labelled.sum(), 1) - 2 * l2_penalty * parameters
        # Adam update, with the learning rate decaying linearly to zero.
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters = parameters + 0.3 * (1 - step / n_steps) * direction
    return ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))
