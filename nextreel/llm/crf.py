"""A conditional random field over any pairwise graph, with loopy belief propagation.

Inference and training follow Sutton and McCallum, "Collective Segmentation and Labeling of Distant
Entities in Information Extraction" (2004): sum-product message passing computes the marginals,
which give the gradient of the likelihood. Documents are batched into one graph, so each step takes
only a few vectorised operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The iteration count is fixed so that a document's result does not depend on its batch.
INFERENCE_ITERATIONS = 8


class Graph(NamedTuple):
    """A graph with one row of feature ids per node and one array of node pairs per edge type."""

    features: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class RandomField:
    """Log-potentials: a row of ``weights`` per feature, a label-by-label matrix per edge type."""

    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        shape: tuple[int, int, int],
        epochs: int = 12,
        learning_rate: float = 0.8,
        weight_decay: float = 0.005,
    ) -> "RandomField":
        """Maximise the label likelihood with AdaGrad and parameter averaging.

        The average is weighted towards later steps. ``shape`` is
        ``(n_features, n_edge_types, n_labels)``.
        """
        n_features, n_edge_types, n_labels = shape
        model = cls(
            np.zeros((n_features, n_labels), np.float32),
            np.zeros((n_edge_types, n_labels, n_labels), np.float32),
        )
        params = model.weights, model.couplings
        accumulators = [np.full_like(param, 0.1) for param in params]
        means = [np.zeros_like(param) for param in params]
        for step, (graph, labels) in enumerate(list(batches) * epochs):
            for param, sum_sq, grad in zip(
                params, accumulators, model._gradient(graph, labels)
            ):
                grad -= weight_decay * param
                sum_sq += grad**2
                param += learning_rate * grad / np.sqrt(sum_sq)
            for param, mean in zip(params, means):
                mean += (param - mean) * 4 / (step + 4)
        return cls(*means)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return each node's marginal distribution over the labels."""
        return self._propagate(graph)[0].T

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run belief propagation; return node beliefs and cavity distributions per edge type.

        A cavity distribution is an endpoint's belief excluding the message from that edge. In
        belief and message arrays, axis 0 is the label and, for edges, axis 1 is the endpoint.
        """
        unary = np.ascontiguousarray(
            sum(self.weights[column] for column in graph.features.T).T
        )
        potentials = np.exp(self.couplings)
        endpoints = [np.ascontiguousarray(pairs.T) for pairs in graph.edges]
        messages = [
            np.zeros((len(unary), *nodes.shape), np.float32) for nodes in endpoints
        ]
        beliefs = unary.copy()
        for _ in range(INFERENCE_ITERATIONS):
            for nodes, msg, potential in zip(endpoints, messages, potentials):
                for target, matrix in ((1, potential.T), (0, potential)):
                    source = 1 - target
                    cavity = _softmax(
                        beliefs.take(nodes[source], axis=1) - msg[:, source]
                    )
                    new_msg = np.log(np.einsum("ij,jk->ik", matrix, cavity))
                    for belief, delta in zip(beliefs, new_msg - msg[:, target]):
                        np.add.at(belief, nodes[target], delta)
                    msg[:, target] = new_msg
        cavities = [
            _softmax(beliefs[:, nodes] - msg) for nodes, msg in zip(endpoints, messages)
        ]
        return _softmax(beliefs), cavities

    def _gradient(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients (observed minus expected counts) of the weights and couplings."""
        beliefs, cavities = self._propagate(graph)
        residuals = np.eye(len(beliefs), dtype=np.float32)[labels] - beliefs.T
        weight_grad = np.zeros_like(self.weights)
        coupling_grad = np.zeros_like(self.couplings)
        for column in graph.features.T:
            np.add.at(weight_grad, column, residuals)
        potentials = np.exp(self.couplings)
        for grad, pairs, cavity, potential in zip(
            coupling_grad, graph.edges, cavities, potentials
        ):
            first, second = cavity[:, 0], cavity[:, 1]
            normaliser = (first * (potential @ second)).sum(axis=0)
            np.add.at(grad, tuple(labels[pairs].T), 1)
            grad -= potential * ((first / normaliser) @ second.T)
        return weight_grad, coupling_grad


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -60))
    return exp_logits / exp_logits.sum(axis=0)
