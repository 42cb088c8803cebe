"""A linear support vector machine for a few thousand sparse examples, small enough to be fitted inside one task."""

from collections.abc import Sequence

import numpy as np


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> tuple[np.ndarray, bool]:
    """Fit a linear SVM on sparse ``(indices, values)`` examples with -1/+1 labels, and return ``(weights, converged)``.

    Minimises the squared hinge loss by dual coordinate descent (Hsieh et al., "A Dual Coordinate Descent
    Method for Large-scale Linear SVM", 2008). Class weights are balanced, so both classes contribute equally.
    """
    weights = np.zeros(num_features)
    duals = [0.0] * len(examples)
    regularization = {
        label: list(labels).count(label) / (cost * len(labels)) for label in (-1, 1)
    }
    hessian_diag = [
        float(values @ values) + regularization[label]
        for (_, values), label in zip(examples, labels, strict=True)
    ]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), label = examples[i], labels[i]
            gradient = (
                label * float(weights[indices] @ values)
                - 1
                + regularization[label] * duals[i]
            )
            if step := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i] += step
                weights[indices] += step * label * values
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < tolerance:
            return weights, True
    return weights, False
