"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Labels are 0 for plain text and, for kind k, 2k + 1 at the first character of a
span and 2k + 2 inside it. Texts are read in windows of a fixed length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
CODES = 128  # ASCII; all other characters share the last code


def codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), CODES - 1).astype("i4")


def labels(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The label of each character, from (kind, start, end) spans."""
    out = np.zeros(length, "i4")
    for kind, start, end in spans:
        out[start:end] = 2 * kind + 2
        out[start] = 2 * kind + 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Tagger:
    """Weights: inputs and recurrences of both directions, output layer, transitions between labels."""

    inputs: np.ndarray
    recurrent: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, kinds: int, hidden: int, rng: np.random.Generator) -> Tagger:
        inputs = rng.normal(0, 0.3, (2, CODES, 4 * hidden))
        inputs[:, :, hidden:2 * hidden] += 1  # start out remembering
        return cls(*(a.astype("f4") for a in (
            inputs, rng.normal(0, hidden ** -0.5, (2, hidden, 4 * hidden)), rng.normal(0, 0.3, (2, hidden, 2 * kinds + 1)),
            np.zeros(2 * kinds + 1), np.zeros((2 * kinds + 1, 2 * kinds + 1)))))

    def _read(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes in reading order for both directions, and the gates, cells and outputs after each character."""
        both = np.stack([rows, rows[:, ::-1]])
        h = self.recurrent.shape[1]
        gates = np.stack([self.inputs[d][both[d]] for d in (0, 1)]).transpose(2, 0, 1, 3).copy()
        cells, outs = np.zeros((2, len(both[0, 0]) + 1, 2, len(rows), h), "f4")
        for t, gate in enumerate(gates):
            gate += outs[t] @ self.recurrent
            gate[..., :3 * h] = _sigmoid(gate[..., :3 * h])
            gate[..., 3 * h:] = np.tanh(gate[..., 3 * h:])
            cells[t + 1] = gate[..., h:2 * h] * cells[t] + gate[..., :h] * gate[..., 3 * h:]
            outs[t + 1] = gate[..., 2 * h:3 * h] * np.tanh(cells[t + 1])
        return both, gates, cells, outs

    def _emit(self, outs: np.ndarray) -> np.ndarray:
        """Score of each label at each character: (time, row, label)."""
        return outs[1:, 0] @ self.out[0] + outs[:0:-1, 1] @ self.out[1] + self.bias

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The best sequence of labels for each row of codes, by the Viterbi algorithm."""
        scores = self._emit(self._read(rows)[3])
        best, back = scores[0], np.zeros(scores.shape, "i1")
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.moves
            back[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        found = np.zeros(rows.shape, "i4")
        found[:, -1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            found[:, t - 1] = back[t, np.arange(len(rows)), found[:, t]]
        return found

    def slopes(self, rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the negative log-likelihood of the wanted labels, for each weight array."""
        both, gates, cells, outs = self._read(rows)
        scores, (n, size) = self._emit(outs), rows.shape
        # CRF: forward and backward sums, scaled at each character.
        fit, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(self.moves)
        ahead, after, scale = np.empty_like(fit), np.ones_like(fit), np.empty((size, n, 1), "f4")
        for t in range(size):
            ahead[t] = fit[t] * (ahead[t - 1] @ step if t else 1)
            scale[t] = ahead[t].sum(1, keepdims=True)
            ahead[t] /= scale[t]
        for t in range(size - 2, -1, -1):
            after[t] = (fit[t + 1] * after[t + 1] / scale[t + 1]) @ step.T
        d_scores = ahead * after
        d_moves = step * np.einsum("tbi,tbj->ij", ahead[:-1], fit[1:] * after[1:] / scale[1:])
        labels = wanted.T
        d_scores[np.arange(size)[:, None], np.arange(n), labels] -= 1
        np.subtract.at(d_moves, (labels[:-1], labels[1:]), 1)
        # Output layer, then back through time.
        mine = np.stack([outs[1:, 0], outs[:0:-1, 1]])
        d_out = np.einsum("dtbh,tbl->dhl", mine, d_scores)
        d_outs = np.stack([d_scores @ self.out[0].T, (d_scores @ self.out[1].T)[::-1]], axis=1)
        h, turned = self.recurrent.shape[1], self.recurrent.transpose(0, 2, 1)
        d_gates, d_cell, d_next = np.empty_like(gates), 0, 0
        for t in range(size - 1, -1, -1):
            i, f, o, g = (gates[t, ..., k * h:(k + 1) * h] for k in range(4))
            d_h, tanh = d_outs[t] + d_next, np.tanh(cells[t + 1])
            d_cell = d_cell + d_h * o * (1 - tanh * tanh)
            d_gates[t] = np.concatenate([d_cell * g * i * (1 - i), d_cell * cells[t] * f * (1 - f),
                                         d_h * tanh * o * (1 - o), d_cell * i * (1 - g * g)], axis=2)
            d_cell = d_cell * f
            d_next = d_gates[t] @ turned
        d_inputs = np.zeros_like(self.inputs)
        for d in (0, 1):
            np.add.at(d_inputs[d], both[d].T, d_gates[:, d])
        d_recurrent = np.einsum("tdbh,tdbg->dhg", outs[:-1], d_gates, optimize=True)
        return [d_inputs, d_recurrent, d_out, d_scores.sum((0, 1)), d_moves]

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.out, self.bias, self.moves]


def train(examples: list[tuple[str, list[tuple[int, int, int]]]], kinds: int, hidden: int = 16, epochs: int = 4,
          batch: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
    """A tagger fitted by Adam to texts of up to WINDOW characters with labelled (kind, start, end) spans."""
    rng = np.random.default_rng(seed)
    rows, wanted = np.zeros((2, len(examples), WINDOW), "i4")
    for k, (text, spans) in enumerate(examples):
        rows[k, :len(text)], wanted[k, :len(text)] = codes(text), labels(len(text), spans)
    tagger = Tagger.new(kinds, hidden, rng)
    means, squares = ([np.zeros_like(w) for w in tagger.weights()] for _ in range(2))
    steps = epochs * -(-len(rows) // batch)
    for step in range(steps):
        if step * batch % len(rows) < batch:
            order = rng.permutation(len(rows))
        at = order[(step * batch % len(rows)) + np.arange(batch) - len(rows)]
        for w, slope, mean, square in zip(tagger.weights(), tagger.slopes(rows[at], wanted[at]), means, squares):
            slope = np.clip(slope / batch, -1, 1)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            w -= rate * (1 - step / steps) * mean / (1 - 0.9 ** (step + 1)) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-6)
    return tagger
