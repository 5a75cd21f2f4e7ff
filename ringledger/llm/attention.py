"""Gated-attention multiple-instance learning (Ilse et al., 2018), with manual backpropagation.

A *bag* is a document and its *instances* are passages. Only bags have labels::

    h = tanh(x E)                             instance encoding
    a = softmax((tanh(h V) * sigmoid(h U)) w) attention weight within the bag
    p = sigmoid((sum of a h) c + b)           bag probability
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ringledger.llm.batches import counts_to_offsets
from ringledger.llm.training import sigmoid


class Bags(NamedTuple):
    """An instance feature matrix and the number of consecutive rows in each bag (at least one)."""

    instances: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.sizes[indices]
        shifts = np.repeat(
            counts_to_offsets(self.sizes)[indices] - counts_to_offsets(sizes)[:-1],
            sizes,
        )
        return Bags(self.instances[shifts + np.arange(len(shifts))], sizes)

    def reduce(self, values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.reduceat(values, counts_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.sizes, axis=0)


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class Network(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    def forward(self, bags: Bags) -> Activations:
        encoded = np.tanh(bags.instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.relevance
        exp_logits = np.exp(logits - bags.spread(bags.reduce(logits, np.maximum)))
        attention = exp_logits / bags.spread(bags.reduce(exp_logits))
        pooled = bags.reduce(attention[:, None] * encoded)
        probability = sigmoid(pooled @ self.classifier + self.classifier_bias)
        return Activations(encoded, content, gate, attention, pooled, probability)

    def gradients(self, bags: Bags, labels: np.ndarray) -> "Network":
        """Compute the gradients of the mean log loss with respect to each parameter."""
        encoded, content, gate, attention, pooled, probability = self.forward(bags)
        error = (probability - labels) / len(labels)
        weighted_error = bags.spread(error) * attention
        grad_logits = weighted_error * (
            (encoded - bags.spread(pooled)) @ self.classifier
        )
        grad_product = np.outer(grad_logits, self.relevance)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_encoding = (
            np.outer(weighted_error, self.classifier) + grad_via_attention
        ) * (1 - encoded**2)
        return Network(
            encoder=bags.instances.T @ grad_encoding,
            encoder_bias=grad_encoding.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            relevance=grad_logits @ (content * gate),
            classifier=error @ pooled,
            classifier_bias=error.sum(keepdims=True),
        )


@dataclass(frozen=True)
class AttentionTrainer:
    """Adam trainer with weight decay and learning rate decay, using random mini-batches of bags."""

    encoding_size: int = 16
    attention_size: int = 8
    steps: int = 600
    batch_bags: int = 128
    rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0

    def fit(self, bags: Bags, labels: np.ndarray) -> Network:
        """Train a network. With no training data, it predicts a probability of 0.5 for every bag."""
        rng = np.random.default_rng(self.seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        network = Network(
            encoder=init_weights(bags.instances.shape[1], self.encoding_size),
            encoder_bias=np.zeros(self.encoding_size),
            content=init_weights(self.encoding_size, self.attention_size),
            gate=init_weights(self.encoding_size, self.attention_size),
            relevance=init_weights(self.attention_size),
            classifier=np.zeros(self.encoding_size),
            classifier_bias=np.zeros(1),
        )
        moments = [np.zeros((2, *weights.shape)) for weights in network]
        for step in range(1, self.steps + 1 if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=self.batch_bags)
            gradients = network.gradients(
                bags.take(batch_indices), labels[batch_indices]
            )
            step_size = (
                self.rate
                * (1 - step / self.steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                network, gradients, moments
            ):
                gradient += self.penalty * weights
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network
