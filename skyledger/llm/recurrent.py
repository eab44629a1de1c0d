"""A bidirectional gated recurrent network with attention pooling, in numpy.

Inputs have the shape (steps, batch, features); ``mask`` is 1 where a step is filled.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(features: int, hidden: int, seed: int = 0, dtype: type = np.float32) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"pool": (2 * hidden, hidden), "pool_bias": (hidden,), "query": (hidden,), "out": (2 * hidden,), "bias": (1,)}
    for side in ("ahead", "back"):
        shapes |= {f"{side}_in": (features, 3 * hidden), f"{side}_state": (hidden, 3 * hidden), f"{side}_bias": (3 * hidden,)}
    return {k: (np.zeros(s) if "bias" in k else rng.normal(0, s[0] ** -0.5, s)).astype(dtype) for k, s in shapes.items()}


def _gru(x: np.ndarray, w: Weights, side: str, keep: bool) -> tuple[np.ndarray, list]:
    steps, batch, _ = x.shape
    state = w[f"{side}_state"]
    hidden = len(state)
    gates = x @ w[f"{side}_in"] + w[f"{side}_bias"]
    h, out, memory = np.zeros((batch, hidden), x.dtype), np.empty((steps, batch, hidden), x.dtype), []
    for t in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
        own = h @ state
        zr = sigmoid(gates[t, :, :2 * hidden] + own[:, :2 * hidden])
        z, r, inner = zr[:, :hidden], zr[:, hidden:], own[:, 2 * hidden:]
        n = np.tanh(gates[t, :, 2 * hidden:] + r * inner)
        if keep:
            memory.append((t, h, z, r, inner, n))
        h = n + z * (h - n)
        out[t] = h
    return out, memory


def forward(x: np.ndarray, mask: np.ndarray, w: Weights, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Logits of a batch, and what ``gradients`` needs when ``keep`` is set."""
    ahead, memory_ahead = _gru(x, w, "ahead", keep)
    back, memory_back = _gru(x, w, "back", keep)
    h = np.concatenate([ahead, back], axis=2)
    u = np.tanh(h @ w["pool"] + w["pool_bias"])
    weight = np.exp(np.clip(u @ w["query"], -30, 30)) * mask
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", weight, h)
    return pooled @ w["out"] + w["bias"][0], (h, u, weight, pooled, memory_ahead, memory_back)


def gradients(x: np.ndarray, error: np.ndarray, w: Weights, memory: tuple) -> Weights:
    """Gradients of a loss whose derivative by the logits is ``error``."""
    h, u, weight, pooled, *sides = memory
    hidden = len(w["ahead_state"])
    by_pooled = error[:, None] * w["out"]
    by_weight = np.einsum("bh,tbh->tb", by_pooled, h)
    by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
    by_u = by_score[:, :, None] * w["query"] * (1 - u * u)
    by_h = weight[:, :, None] * by_pooled + by_u @ w["pool"].T
    grad = {"out": error @ pooled, "bias": error.sum(keepdims=True), "query": np.einsum("tb,tbh->h", by_score, u),
            "pool": np.einsum("tbi,tbj->ij", h, by_u), "pool_bias": by_u.sum(axis=(0, 1))}
    for k, (side, steps) in enumerate(zip(("ahead", "back"), sides)):
        state, later = w[f"{side}_state"], np.zeros_like(h[0, :, :hidden])
        by_in, by_state, by_bias = (np.zeros_like(w[f"{side}_{n}"]) for n in ("in", "state", "bias"))
        for t, before, z, r, inner, n in reversed(steps):
            now = by_h[t, :, k * hidden:(k + 1) * hidden] + later
            by_n = now * (1 - z) * (1 - n * n)
            by_z, by_r = now * (before - n) * z * (1 - z), by_n * inner * r * (1 - r)
            gates, own = np.hstack([by_z, by_r, by_n]), np.hstack([by_z, by_r, by_n * r])
            by_in += x[t].T @ gates
            by_bias += gates.sum(axis=0)
            by_state += before.T @ own
            later = now * z + own @ state.T
        grad |= {f"{side}_in": by_in, f"{side}_state": by_state, f"{side}_bias": by_bias}
    return grad


def fit(x: np.ndarray, mask: np.ndarray, y: np.ndarray, hidden: int = 8, rounds: int = 300,
        batch: int = 256, rate: float = 0.01, seed: int = 0) -> Weights:
    """Weights that minimise the log loss of ``y`` (0 or 1), found by Adam."""
    rng, w = np.random.default_rng(seed), new_weights(x.shape[2], hidden, seed)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        pick = rng.integers(0, len(y), batch)
        part = np.ascontiguousarray(x[:, pick])
        logits, memory = forward(part, mask[:, pick], w, keep=True)
        grad = gradients(part, ((sigmoid(logits) - y[pick]) / batch).astype(x.dtype), w, memory)
        for k, g in grad.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            w[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(x.dtype)
    return w
