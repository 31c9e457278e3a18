"""Brute-force Python reference implementations for verifying the Spark jobs."""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


def strip_tags(text: str) -> str:
    output_chars, position = [], 0
    while position < len(text):
        tag_end = text.find(">", position) if text[position] == "<" else -1
        if tag_end >= 0 and "\n" not in text[position:tag_end]:
            position = tag_end
        else:
            output_chars.append(text[position])
        position += 1
    return "".join(output_chars)


def is_emoji(character: str) -> bool:
    code_point = ord(character)
    return (
        0x24C2 <= code_point <= 0x1F251
        or 0x1F300 <= code_point <= 0x1F64F
        or 0x1F680 <= code_point <= 0x1F6FF
    )


def is_allowed_character(character: str) -> bool:
    allowlist = "\x08\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85_'.,;()"
    return unicodedata.category(character)[0] in "LNZ" or character in allowlist


def without_emoji(text: str) -> str:
    return "".join(character for character in text if not is_emoji(character))


def without_symbols(text: str, max_runs: float = float("inf")) -> str:
    output_chars, n_runs, in_run = [], 0, False
    for character in text:
        is_symbol = not is_allowed_character(character)
        n_runs += is_symbol and not in_run
        in_run = is_symbol
        if not is_symbol or n_runs > max_runs:
            output_chars.append(character)
    return "".join(output_chars)


def cleaned(text: str, max_runs: float = float("inf")) -> str:
    return without_symbols(without_emoji(strip_tags(text)), max_runs)


def mode(values: Iterable) -> object:
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float | None:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def logistic_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic model by Newton's method; return the intercept and weights."""
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = penalty * np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - labels) / len(labels) + ridge @ weights
        hessian = design.T * (p * (1 - p)) @ design / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def fill_until_stable(rows: Iterable[tuple]) -> list[tuple]:
    """Impute nulls with the group mode, alternating between two keys until convergence.

    For each (first key, second key, value) row, return its final value and the iteration that
    filled it: 0 if it was already present, or None if it is still null.
    """
    rows = [[*row, None if row[2] is None else 0] for row in rows]
    iteration, changed = 0, True
    while changed:
        iteration, changed = iteration + 1, False
        for key in (0, 1):
            groups = defaultdict(list)
            for row in rows:
                groups[row[key]].append(row[2])
            modes = {
                group: mode(values)
                for group, values in groups.items()
                if group is not None
            }
            for row in rows:
                if row[2] is None and modes.get(row[key]) is not None:
                    row[2:], changed = (modes[row[key]], iteration), True
    return [tuple(row[2:]) for row in rows]
