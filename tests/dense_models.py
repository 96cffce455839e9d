"""Reference implementations on dense matrices, used to validate the distributed models."""

from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np


def count_matrix(documents: Sequence[Counter], vocabulary: Iterable[str]) -> np.ndarray:
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    counts = np.zeros((len(documents), len(word_to_index)))
    for row, document in zip(counts, documents):
        for word in filter(word_to_index.__contains__, document):
            row[word_to_index[word]] = document[word]
    return counts


def logistic_probabilities(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method with step halving, and predict probabilities for ``x_test``.

    The optimal weights lie in the span of the training rows, so wide matrices are first projected onto that subspace.
    """
    if x_train.shape[1] > len(x_train):
        basis, _ = np.linalg.qr(x_train.T)
        x_train, x_test = x_train @ basis, x_test @ basis
    design = np.column_stack([x_train, np.ones(len(x_train))])
    penalties = np.append(np.full(x_train.shape[1], penalty), 0)

    def sigmoid(margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -margins))

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ coefs)).sum()
            + penalties @ coefs**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(60):
        p = sigmoid(design @ weights)
        hessian = design.T * p * (1 - p) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, design.T @ (p - labels) + penalties * weights)
        while loss(weights - step) > loss(weights) + 1e-9:
            step /= 2
        weights -= step
    return sigmoid(x_test @ weights[:-1] + weights[-1])
