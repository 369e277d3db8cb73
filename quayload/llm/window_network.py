"""A small neural network that predicts a masked word's class from the words on both sides."""

from __future__ import annotations

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

from quayload.llm.hashing import sizes_to_offsets

BATCH_SIZE = 1024
_LEARNING_RATE = 0.1
_INITIAL_SQUARES = 0.1


class Layers(NamedTuple):
    """Per-layer views into a flat array of weights or gradients."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Concatenated context embeddings, a tanh layer and a softmax, trained with AdaGrad.

    ``state`` has two rows, the weights and their accumulated squared gradients, so that replicas
    trained by different tasks can be averaged as plain arrays.
    """

    shapes: tuple[tuple[int, int], ...]
    state: np.ndarray

    @classmethod
    def untrained(
        cls, inputs: int, classes: int, neighbours: int, embedding: int, hidden: int
    ) -> WindowNetwork:
        shapes = (
            (inputs, embedding),
            (hidden, neighbours * embedding),
            (hidden, 1),
            (classes, hidden),
            (classes, 1),
        )
        state = np.full((2, sum(map(prod, shapes))), _INITIAL_SQUARES, np.float32)
        state[0] = np.random.default_rng(0).normal(0, 0.1, state.shape[1])
        return cls(shapes, state)

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its context window."""
        layers = self._layers(self.state[0])
        log_probs = np.empty(len(classes))
        for start in range(0, len(classes), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            _, _, logits = _forward(layers, contexts[batch])
            target_logits = logits[classes[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def learn(self, contexts: np.ndarray, classes: np.ndarray) -> None:
        """Train for one epoch, using strided mini-batches that each span all the examples."""
        weights, squared_grad_sums = self.state
        num_batches = -(-len(classes) // BATCH_SIZE)
        for batch in range(num_batches):
            gradient = self.gradient(
                contexts[batch::num_batches], classes[batch::num_batches]
            )
            squared_grad_sums += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the examples."""
        flat_grads = np.zeros_like(self.state[0])
        layers = self._layers(self.state[0])
        grads = self._layers(flat_grads)
        embedded, hidden, logits = _forward(layers, contexts)

        error = np.exp(logits, out=logits)
        error *= 1 / error.sum(axis=0)
        error[classes, np.arange(len(classes))] -= 1
        grads.output[:], grads.output_bias[:, 0] = error @ hidden.T, error.sum(axis=1)

        error = (layers.output.T @ error) * (1 - hidden * hidden)
        grads.hidden[:], grads.hidden_bias[:, 0] = error @ embedded, error.sum(axis=1)

        embedding_dim = layers.embedding.shape[1]
        flat_indices = (
            contexts.reshape(-1, 1) * embedding_dim + np.arange(embedding_dim)
        ).ravel()
        np.add.at(
            grads.embedding.reshape(-1), flat_indices, (error.T @ layers.hidden).ravel()
        )
        return flat_grads

    def _layers(self, flat: np.ndarray) -> Layers:
        offsets = sizes_to_offsets([prod(shape) for shape in self.shapes]).tolist()
        segments = zip(offsets, offsets[1:], self.shapes)
        return Layers(
            *(flat[start:end].reshape(shape) for start, end, shape in segments)
        )


def _forward(
    layers: Layers, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each layer's activations. After the embedding layer, each example is a column."""
    embedded = layers.embedding.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.tanh(layers.hidden @ embedded.T + layers.hidden_bias)
    logits = layers.output @ hidden
    logits += layers.output_bias
    logits -= logits.max(axis=0)
    return embedded, hidden, logits
