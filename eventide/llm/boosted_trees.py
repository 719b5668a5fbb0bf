"""Gradient-boosted trees over a small table of counted feature combinations, scored in Spark SQL."""

from __future__ import annotations

import numpy as np

# A leaf's value, or (feature number, threshold, tree if below or equal, tree if above).
Tree = float | tuple


def _fit_tree(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, smooth: float) -> Tree:
    def worth(g: float, h: float) -> float:
        return g * g / (h + smooth)

    total_g, total_h = slope.sum(), curve.sum()
    best, chosen = 1e-6, None
    if depth:
        for f in range(x.shape[1]):
            for threshold in np.unique(x[:, f])[:-1]:
                low = x[:, f] <= threshold
                g, h = slope[low].sum(), curve[low].sum()
                gain = worth(g, h) + worth(total_g - g, total_h - h) - worth(total_g, total_h)
                if gain > best:
                    best, chosen = gain, (f, float(threshold), low)
    if chosen is None:
        return float(total_g / (total_h + smooth))
    f, threshold, low = chosen
    return (f, threshold, _fit_tree(x[low], slope[low], curve[low], depth - 1, smooth),
            _fit_tree(x[~low], slope[~low], curve[~low], depth - 1, smooth))


def _value(tree: Tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, threshold, low, high = tree
    return np.where(x[:, f] <= threshold, _value(low, x), _value(high, x))


def fit_trees(x: np.ndarray, positive: np.ndarray, count: np.ndarray, trees: int = 30, depth: int = 3,
              rate: float = 0.3, smooth: float = 1.0) -> list[Tree]:
    """Logistic boosting; row ``i`` stands for ``count[i]`` cases, ``positive[i]`` of them positive."""
    found: list[Tree] = []
    score = np.zeros(len(x))
    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-score))
        tree = _fit_tree(x, positive - count * p, count * p * (1 - p), depth, smooth)
        found.append(tree)
        score += rate * _value(tree, x)
    return found


def predict(trees: list[Tree], x: np.ndarray, rate: float = 0.3) -> np.ndarray:
    return 1 / (1 + np.exp(-rate * sum((_value(t, x) for t in trees), np.zeros(len(x)))))


def as_sql(trees: list[Tree], features: list[str], rate: float = 0.3) -> str:
    """The probability as a SQL expression over the feature columns."""
    def case(tree: Tree) -> str:
        if isinstance(tree, float):
            return f"{tree!r}D"
        f, threshold, low, high = tree
        return f"CASE WHEN {features[f]} <= {threshold!r}D THEN {case(low)} ELSE {case(high)} END"

    return f"1 / (1 + exp(-{rate!r}D * ({' + '.join(map(case, trees)) or '0D'})))"
