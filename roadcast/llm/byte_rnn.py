"""A small bidirectional gated recurrent network that labels every byte of a text.

One hidden state runs forward, one backward; both together give label
probabilities at each byte, and a text's probabilities are their mean. Training is
backpropagation through time with numpy alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes that a state runs over before it starts anew, and segments computed together.
SPAN, TOGETHER = 64, 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Cell:
    """Gates of one direction: columns of ``seen`` for the byte read, ``kept`` for the state."""

    seen: np.ndarray  # 3 * hidden x 256: update, reset, candidate
    kept: np.ndarray  # 3 * hidden x hidden

    def run(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (time, hidden, batch) over ``data`` (time, batch)."""
        size = self.kept.shape[1]
        state = np.zeros((size, data.shape[1]), np.float32)
        states = np.empty((len(data), *state.shape), np.float32)
        rows = np.ascontiguousarray(self.seen.T)  # a byte's row is copied faster than its column
        for t, column in enumerate(data.astype(np.intp)):
            seen, kept = np.ascontiguousarray(rows.take(column, axis=0).T), self.kept @ state
            gates = _sigmoid(seen[: 2 * size] + kept[: 2 * size])
            update, reset = gates[:size], gates[size:]
            new = np.tanh(seen[2 * size :] + reset * kept[2 * size :])
            if trace is not None:
                trace.append((state, update, reset, new, kept[2 * size :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def gradients(self, data: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``seen`` and ``kept`` from those of the states."""
        carried = np.zeros_like(wanted[0])
        kept, seen = np.zeros_like(self.kept), []
        for t in range(len(data) - 1, -1, -1):
            state, update, reset, new, part = trace[t]
            grad = carried + wanted[t]
            d_update = grad * (state - new) * update * (1 - update)
            d_new = grad * (1 - update) * (1 - new * new)
            d_reset = d_new * part * reset * (1 - reset)
            seen.append(np.concatenate([d_update, d_reset, d_new]))
            back = np.concatenate([d_update, d_reset, d_new * reset])
            kept += back @ state.T
            carried = grad * update + self.kept.T @ back
        rows = np.stack(seen[::-1], axis=1).reshape(len(self.seen), -1)
        return np.stack([np.bincount(data.ravel(), row, 256) for row in rows]).astype(np.float32), kept


@dataclass
class ByteRnn:
    labels: list[str]
    cells: tuple[Cell, Cell]
    out: np.ndarray  # labels x (2 * hidden + 1)

    def _positions(self, data: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """States of both directions with a constant row, and label probabilities, at each position."""
        ahead = self.cells[0].run(data, traces[0])
        back = self.cells[1].run(data[::-1], traces[1])[::-1]
        states = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
        scores = np.exp(np.minimum(self.out @ states, 60))
        return states, scores / scores.sum(axis=1, keepdims=True)

    def label(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all bytes of each text (zeros for an empty one)."""
        counts = np.array([-(-len(t) // SPAN) for t in texts], np.int64)  # whole numbers for no text, too
        data = np.zeros((int(counts.sum()), SPAN), np.uint8)
        length = np.full(len(data), SPAN)
        ends = np.cumsum(counts)
        for text, end, n in zip(texts, ends.tolist(), counts.tolist()):
            if n:
                data[end - n : end].reshape(-1)[: len(text)] = np.frombuffer(text, np.uint8)
                length[end - 1] = len(text) - (n - 1) * SPAN
        sums = np.zeros((len(data) + 1, len(self.labels)))
        for at in range(0, len(data), TOGETHER):
            part = slice(at, at + TOGETHER)
            _, scores = self._positions(np.ascontiguousarray(data[part].T))
            scores *= (np.arange(SPAN)[:, None] < length[part])[:, None]
            sums[at + 1 : at + 1 + scores.shape[2]] = scores.sum(axis=0).T
        sums = np.cumsum(sums, axis=0)
        return (sums[ends] - sums[ends - counts]) / np.maximum([*map(len, texts)], 1)[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int = 8, steps: int = 200, batch: int = 192, seed: int = 7) -> ByteRnn:
    """Fit on random spans of labelled texts by Adam; each label is drawn equally often."""
    rng = np.random.default_rng(seed)
    names = sorted({*labels})
    by_label = [np.frombuffer(b"\n".join(t for t, n in zip(texts, labels) if n == name).ljust(SPAN + 1), np.uint8) for name in names]
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    cells = tuple(Cell(small(3 * hidden, 256), small(3 * hidden, hidden)) for _ in range(2))
    model = ByteRnn(names, cells, small(len(names), 2 * hidden + 1))
    weights = [cells[0].seen, cells[0].kept, cells[1].seen, cells[1].kept, model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(len(names), size=batch)
        starts = [rng.integers(len(by_label[k]) - SPAN) for k in truth]
        data = np.stack([by_label[k][s : s + SPAN] for k, s in zip(truth, starts)], axis=1)
        traces: tuple[list, list] = ([], [])
        states, scores = model._positions(data, traces)
        scores[:, truth, np.arange(batch)] -= 1
        scores /= batch * SPAN
        back = model.out.T @ scores
        grads = [
            *cells[0].gradients(data, traces[0], back[:, :hidden]),
            *cells[1].gradients(data[::-1], traces[1], back[::-1, hidden : 2 * hidden]),
            np.tensordot(scores, states, axes=([0, 2], [0, 2])),
        ]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model
