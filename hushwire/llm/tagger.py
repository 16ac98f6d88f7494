"""A character tagger: a bidirectional LSTM under a linear-chain conditional random field, in numpy.

Arrays run over time first: characters are (steps, texts), states (steps,
texts, units).  Characters are given as numbers below ``symbols``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def lstm(chars: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step, and what :func:`lstm_gradient` needs."""
    steps, texts = chars.shape
    units = recurrent.shape[0]
    state, cell = np.zeros((2, texts, units), np.float32)
    states, kept = np.empty((steps, texts, units), np.float32), []
    for t in range(steps):
        z = inputs[chars[t]] + state @ recurrent
        gates, new = _sigmoid(z[:, :3 * units]), np.tanh(z[:, 3 * units:])
        write, keep, show = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        before, cell = cell, keep * cell + write * new
        shown = np.tanh(cell)
        kept.append((state, before, gates, new, shown))
        state = states[t] = show * shown
    return states, kept


def lstm_gradient(chars: np.ndarray, kept: list, recurrent: np.ndarray, d_states: np.ndarray,
                  symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``recurrent`` from those of the states."""
    units = recurrent.shape[0]
    d_inputs, d_recurrent = np.zeros((symbols, 4 * units), np.float32), np.zeros_like(recurrent)
    d_state = d_cell = np.zeros_like(d_states[0])
    for t in range(len(chars) - 1, -1, -1):
        state, before, gates, new, shown = kept[t]
        write, keep, show = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        d_state = d_state + d_states[t]
        d_cell = d_cell + d_state * show * (1 - shown ** 2)
        d_gates = np.concatenate([d_cell * new, d_cell * before, d_state * shown], axis=1) * gates * (1 - gates)
        d_z = np.concatenate([d_gates, d_cell * write * (1 - new ** 2)], axis=1)
        np.add.at(d_inputs, chars[t], d_z)
        d_recurrent += state.T @ d_z
        d_state, d_cell = d_z @ recurrent.T, d_cell * keep
    return d_inputs, d_recurrent


def crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of ``tags`` and its gradients for the scores and the transitions."""
    steps, texts, kinds = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
    d_moves = pairs.sum(axis=(0, 1))
    at = np.arange(steps)[:, None], np.arange(texts)[None, :], tags
    gold = scores[at].sum() + moves[tags[:-1], tags[1:]].sum()
    d_scores[at] -= 1
    np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
    return float(total.sum() - gold) / texts, d_scores / texts, d_moves / texts


@dataclass
class Tagger:
    """``weights``: inputs and recurrent of both directions, output, its bias, and the transitions between tags."""

    weights: list[np.ndarray]

    @classmethod
    def untrained(cls, symbols: int, units: int, kinds: int, seed: int = 0) -> Tagger:
        rng = np.random.default_rng(seed)
        shapes = [(symbols, 4 * units), (units, 4 * units)] * 2 + [(2 * units, kinds), (kinds,), (kinds, kinds)]
        weights = [rng.normal(0, 0.3 if len(s) > 1 else 0, s).astype(np.float32) for s in shapes]
        for inputs in weights[0], weights[2]:
            inputs[:, units:2 * units] += 1  # cells keep their content at first
        return cls(weights)

    def gradient(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        x, u, x_back, u_back, out, bias, moves = self.weights
        ahead, kept = lstm(chars, x, u)
        behind, kept_back = lstm(chars[::-1], x_back, u_back)
        states = np.concatenate([ahead, behind[::-1]], axis=2)
        loss, d_scores, d_moves = crf_gradient(states @ out + bias, moves, tags)
        d_states, units = d_scores @ out.T, u.shape[0]
        return loss, [*lstm_gradient(chars, kept, u, d_states[:, :, :units], len(x)),
                      *lstm_gradient(chars[::-1], kept_back, u_back, d_states[::-1, :, units:], len(x)),
                      np.einsum("tnu,tnk->uk", states, d_scores), d_scores.sum(axis=(0, 1)), d_moves]

    def train(self, chars: np.ndarray, tags: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        """Adam with a rate that falls to nothing."""
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, chars.shape[1], batch)
            _, gradients = self.gradient(chars[:, chosen], tags[:, chosen])
            scale = min(1.0, 5 / (1e-9 + np.sqrt(sum(float((g ** 2).sum()) for g in gradients))))
            for w, g, m, v in zip(self.weights, gradients, mean, square, strict=True):
                m += 0.1 * (g * scale - m)
                v += 0.01 * ((g * scale) ** 2 - v)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest sequence of tags of each text."""
        x, u, x_back, u_back, out, bias, moves = self.weights
        units = u.shape[0]
        scores = lstm(chars, x, u)[0] @ out[:units] + lstm(chars[::-1], x_back, u_back)[0][::-1] @ out[units:] + bias
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(chars)):
            paths = best[:, :, None] + moves
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.empty(chars.shape, np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(chars) - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(chars.shape[1]), tags[t]]
        return tags
