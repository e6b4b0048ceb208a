"""A NumPy bidirectional LSTM for binary sequence labeling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

EMBEDDING_DIM = 32
HIDDEN_DIM = 16


class PackedSequences(NamedTuple):
    """Concatenated sequences. Each timestep has a ``dense`` feature vector and a non-empty bag of hashed ``tokens``."""

    lengths: np.ndarray
    dense: np.ndarray
    bag_sizes: np.ndarray
    tokens: np.ndarray


class BiLstm:
    """An input layer, forward and backward LSTMs, and a logistic output layer over the outputs of all three.

    ``vocabulary`` holds the tokens in the training data. Out-of-vocabulary tokens are ignored.
    """

    def __init__(
        self, vocabulary: np.ndarray, dense_size: int, rng: np.random.Generator
    ):
        self.vocabulary = np.unique(vocabulary)
        weights = {
            "tokens": rng.normal(0, 0.02, (len(self.vocabulary), EMBEDDING_DIM)),
            "dense": rng.normal(0, 0.2, (dense_size, EMBEDDING_DIM)),
            "input": rng.normal(
                0, EMBEDDING_DIM**-0.5, (2, EMBEDDING_DIM, 4 * HIDDEN_DIM)
            ),
            "recurrent": rng.normal(
                0, HIDDEN_DIM**-0.5, (2, HIDDEN_DIM, 4 * HIDDEN_DIM)
            ),
            "bias": np.tile(np.repeat([0, 1, 0, 0], HIDDEN_DIM), (2, 1, 1)),
            "output": rng.normal(0, 0.1, EMBEDDING_DIM + 2 * HIDDEN_DIM),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log odds of the positive class at each timestep."""
        return self._forward(sequences, None) @ self.weights["output"]

    def fit(
        self,
        batches: Sequence[tuple[PackedSequences, np.ndarray]],
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam on (sequences, labels) batches. Labels are 1, 0, or NaN for unlabeled timesteps."""
        moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in self.weights.items()
        }
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(epochs)]
        )
        for step, batch_index in enumerate(batch_order, start=1):
            learning_rate = (
                0.02
                * (1.02 - step / len(batch_order))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batches[batch_index]).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.weights[name] -= learning_rate * (
                    first_moment / (np.sqrt(second_moment) + 1e-4)
                    + 0.02 * self.weights[name]
                )

    def gradients(
        self, sequences: PackedSequences, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        weights, tape = self.weights, []
        features = self._forward(sequences, tape)
        d_logits = np.nan_to_num(_sigmoid(features @ weights["output"]) - labels) / len(
            labels
        )
        d_features = np.outer(d_logits, weights["output"])
        inputs = features[:, :EMBEDDING_DIM]
        d_inputs = d_features[:, :EMBEDDING_DIM]
        d_states = np.stack(np.split(d_features[:, EMBEDDING_DIM:], 2, axis=1))

        d_gates = np.zeros((2, len(labels), 4 * HIDDEN_DIM), features.dtype)
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_hidden, d_cell = np.zeros(
            (2, 2, len(sequences.lengths), HIDDEN_DIM), features.dtype
        )
        for (
            step_index,
            prev_hidden,
            prev_cell,
            (input_gate, forget_gate, output_gate, candidate),
            tanh_cell,
        ) in reversed(tape):
            n_active = tanh_cell.shape[1]
            d_step_hidden = d_hidden[:, :n_active] + d_states[step_index]
            d_step_cell = d_cell[:, :n_active] + d_step_hidden * output_gate * (
                1 - tanh_cell**2
            )
            gate_gradients = (
                d_step_cell * candidate * input_gate * (1 - input_gate),
                d_step_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_step_hidden * tanh_cell * output_gate * (1 - output_gate),
                d_step_cell * input_gate * (1 - candidate**2),
            )
            d_gates[step_index] = d_step_gates = np.concatenate(gate_gradients, axis=2)
            d_recurrent += prev_hidden.mT @ d_step_gates
            d_hidden[:, :n_active], d_cell[:, :n_active] = (
                d_step_gates @ weights["recurrent"].mT,
                d_step_cell * forget_gate,
            )

        d_input_preactivations = (
            d_inputs + (d_gates @ weights["input"].mT).sum(axis=0)
        ) * (1 - inputs**2)
        token_ids, in_vocabulary = self._rows(sequences.tokens)
        d_embeddings = (
            np.repeat(d_input_preactivations.T, sequences.bag_sizes, axis=1)
            * in_vocabulary
        )
        return {
            "tokens": np.stack(
                [
                    np.bincount(token_ids, column, len(self.vocabulary))
                    for column in d_embeddings
                ],
                axis=1,
            ),
            "dense": sequences.dense.T @ d_input_preactivations,
            "input": inputs.T @ d_gates,
            "recurrent": d_recurrent,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ features,
        }

    def _rows(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token_ids = np.minimum(
            self.vocabulary.searchsorted(tokens), len(self.vocabulary) - 1
        )
        return token_ids, self.vocabulary[token_ids] == tokens

    def _forward(self, sequences: PackedSequences, tape: list | None) -> np.ndarray:
        """Return the features fed to the output layer at each timestep.

        All sequences are processed as one batch in both directions, sorted by descending length.
        """
        weights = self.weights
        token_ids, in_vocabulary = self._rows(sequences.tokens)
        bag_embeddings = np.add.reduceat(
            weights["tokens"][token_ids] * in_vocabulary[:, None],
            sequences.bag_sizes.cumsum() - sequences.bag_sizes,
        )
        inputs = np.tanh(bag_embeddings + sequences.dense @ weights["dense"])
        input_projections = inputs @ weights["input"] + weights["bias"]

        order = np.argsort(-sequences.lengths, kind="stable")
        lengths = sequences.lengths[order]
        ends = sequences.lengths.cumsum()[order]
        starts = np.stack([ends - lengths, ends - 1])
        directions = np.array([[0], [1]])
        states = np.zeros((2, len(inputs), HIDDEN_DIM), inputs.dtype)
        hidden = cell = np.zeros((2, len(lengths), HIDDEN_DIM), inputs.dtype)
        for timestep, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            step_index = (
                directions,
                starts[:, :n_active] + (1 - 2 * directions) * timestep,
            )
            prev_hidden = hidden[:, :n_active]
            prev_cell = cell[:, :n_active]
            preactivations = (
                input_projections[step_index] + prev_hidden @ weights["recurrent"]
            )
            input_gate, forget_gate, output_gate = (
                _sigmoid(preactivations[..., k * HIDDEN_DIM : (k + 1) * HIDDEN_DIM])
                for k in range(3)
            )
            candidate = np.tanh(preactivations[..., 3 * HIDDEN_DIM :])
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[step_index] = hidden = output_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        step_index,
                        prev_hidden,
                        prev_cell,
                        (input_gate, forget_gate, output_gate, candidate),
                        tanh_cell,
                    )
                )
        return np.concatenate([inputs, *states], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
