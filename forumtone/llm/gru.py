"""A small gated recurrent language model in numpy.

The model reads symbols: frequent words by rank, and one symbol for all other
words.  Its output is factored: first the class of the next symbol, then the
symbol within the class.  Classes are ranges of neighbouring ranks with equal
sums of the square roots of their words' frequencies.  So frequent words sit in
small classes, and the average symbol needs the fewest output values.

Before any training the output equals the words' frequencies, so training
starts from the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Steps between truncations of backpropagation.
TRAIN_STEPS = 16
#: Symbols between output computations when scoring, and the fewest steps that they make up.
SCORE_SYMBOLS, SCORE_STEPS = 1 << 15, 16
#: Rows of output computed at once, so that they stay in the processor's cache.
ROWS = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """e to the power of each value, and the sums of the rows.

    If a sum would leave the range of numbers, ``x`` is first lowered by the greatest value of each row.
    """
    with np.errstate(over="ignore"):
        found = np.exp(x)
        total = found @ np.ones(x.shape[1], x.dtype)
    if not (np.isfinite(total) & (total > 1e-30)).all():
        x -= x.max(axis=1, keepdims=True)
        found = np.exp(x)
        total = found.sum(axis=1)
    return found, total


def _softmax(x: np.ndarray) -> np.ndarray:
    found, total = _exponentials(x)
    found /= total[:, None]
    return found


def _log_chosen(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-softmax of one value in each row."""
    total = _exponentials(x)[1]
    return x[np.arange(len(x)), chosen] - np.log(total)


def _with_one(states: np.ndarray) -> np.ndarray:
    """States with a last column of ones, which the output's biases are multiplied with."""
    return np.concatenate((states, np.ones((len(states), 1), np.float32)), axis=1)


def classes_of(counts: np.ndarray) -> np.ndarray:
    """The class of each symbol; the last symbol has a class of its own."""
    if len(counts) == 1:
        return np.zeros(1, np.uint16)
    share = np.sqrt((counts[:-1] + 0.5) / (counts[:-1] + 0.5).sum())
    found = np.unique(np.floor(np.cumsum(share) - share), return_inverse=True)[1]
    return np.append(found, found[-1] + 1).astype(np.uint16)


class GatedModel:
    """Weights by name: ``input`` has a row for each symbol, ``state`` the recurrent gates, the others the output."""

    def __init__(self, weights: dict[str, np.ndarray], classes: np.ndarray):
        self.w, self.classes = weights, classes
        self.hidden = weights["state"].shape[0]
        self.starts = np.searchsorted(classes, np.arange(int(classes[-1]) + 2))

    @classmethod
    def from_counts(cls, counts: np.ndarray, hidden: int = 16, seed: int = 7) -> GatedModel:
        """A model for symbols with these counts; the last symbol stands for all other words."""
        draw = np.random.default_rng(seed)
        classes, mass = classes_of(counts), counts + 0.5
        totals = np.bincount(classes, mass)
        normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        output = lambda biases: np.concatenate((np.zeros((len(biases), hidden)), np.log(biases)[:, None]), axis=1).astype(np.float32)
        return cls({"input": normal(len(counts), 3 * hidden), "state": normal(hidden, 3 * hidden),
                    "class": output(totals / totals.sum()), "word": output(mass / totals[classes])}, classes)

    def copy(self) -> GatedModel:
        return GatedModel({name: value.copy() for name, value in self.w.items()}, self.classes)

    def step(self, h: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one symbol in each row, and what backpropagation needs."""
        n = self.hidden
        x, g = self.w["input"][symbols], h @ self.w["state"]
        gates = _sigmoid(x[:, :2 * n] + g[:, :2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + reset * g[:, 2 * n:])
        return new + keep * (h - new), (h, keep, reset, new, g[:, 2 * n:])

    def step_back(self, dh: np.ndarray, kept: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradients of the state before, of the input rows and of the recurrent weights."""
        h, keep, reset, new, g = kept
        d_new = dh * (1 - keep) * (1 - new * new)
        d_keep = dh * (h - new) * keep * (1 - keep)
        d_reset = d_new * g * reset * (1 - reset)
        d_gates = np.concatenate((d_keep, d_reset, d_new * reset), axis=1)
        return dh * keep + d_gates @ self.w["state"].T, np.concatenate((d_keep, d_reset, d_new), axis=1), h.T @ d_gates

    def _by_class(self, classes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Ranges of equal values in sorted ``classes``, with their class's range of symbols; classes of one symbol are left out."""
        edges = [*np.flatnonzero(np.diff(classes, prepend=-1)).tolist(), len(classes)]
        for a, b in zip(edges, edges[1:]):
            first, end = self.starts[classes[a]:classes[a] + 2].tolist()
            for i in range(a, b, ROWS) if end - first > 1 else ():
                yield i, min(b, i + ROWS), first, end

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target's probability, given the state before it."""
        classes = self.classes[targets]
        order = np.argsort(classes, kind="stable")
        s, classes, targets = _with_one(states[order]), classes[order].astype(np.int64), targets[order]
        logs = np.concatenate([_log_chosen(s[i:i + ROWS] @ self.w["class"].T, classes[i:i + ROWS]) for i in range(0, len(s), ROWS)])
        for a, b, first, end in self._by_class(classes):
            logs[a:b] += _log_chosen(s[a:b] @ self.w["word"][first:end].T, targets[a:b] - first)
        found = np.empty_like(logs)
        found[order] = logs
        return found

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """The log-probability of each whole document; its state is carried from window to window."""
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        order = np.argsort(-lengths, kind="stable")
        ends = lengths[order]
        h, total = np.zeros((len(documents), self.hidden), np.float32), np.zeros(len(documents))
        first, longest = 0, int(lengths.max(initial=0))
        while first < longest:
            active = int(np.searchsorted(-ends, -first, "left"))
            steps = min(longest - first, max(SCORE_STEPS, SCORE_SYMBOLS // active))
            window = np.zeros((steps, active), np.int64)
            for i, number in enumerate(order[:active].tolist()):
                part = documents[number][first:first + steps]
                window[:len(part), i] = part
            h, states = h[:active], []
            left = [int(np.searchsorted(-ends[:active], -(first + t), "left")) for t in range(steps)]
            for t, n in enumerate(left):
                h = h[:n]
                states.append(h)
                if n:
                    h = self.step(h, window[t, :n])[0]
            rows = np.concatenate([np.arange(n) for n in left])
            found = self.log_probabilities(np.concatenate(states), np.concatenate([window[t, :n] for t, n in enumerate(left)]))
            total[:active] += np.bincount(rows, found, active)
            first += steps
        result = np.empty(len(documents))
        result[order] = total
        return result


class Trainer:
    """Truncated backpropagation with AdaGrad over streams of text that run side by side.

    The state is empty again behind each ``end`` symbol, as it is when a document is scored; -1 stands for none.
    """

    def __init__(self, model: GatedModel, end: int = -1, rate: float = 0.05):
        self.model, self.end, self.rate = model, end, rate
        self.seen = {k: np.full(v.shape, 1e-3, np.float32) for k, v in model.w.items()}

    def _update(self, name: str, gradient: np.ndarray, rows=...) -> None:
        self.seen[name][rows] += gradient * gradient
        self.model.w[name][rows] -= self.rate * gradient / np.sqrt(self.seen[name][rows])

    def _learn_output(self, states: np.ndarray, targets: np.ndarray, streams: int) -> np.ndarray:
        """Updates the output's weights; returns the gradients of the states."""
        m, n = self.model, self.model.hidden
        classes = m.classes[targets]
        order = np.argsort(classes, kind="stable")
        s, classes, targets = _with_one(states[order]), classes[order].astype(np.int64), targets[order]
        ds, d_class = np.empty((len(s), n), np.float32), np.zeros_like(m.w["class"])
        for i in range(0, len(s), ROWS):
            d = _softmax(s[i:i + ROWS] @ m.w["class"].T)
            d[np.arange(len(d)), classes[i:i + ROWS]] -= 1
            ds[i:i + ROWS] = d @ m.w["class"][:, :n]
            d_class += d.T @ s[i:i + ROWS]
        for a, b, first, end in m._by_class(classes):
            d = _softmax(s[a:b] @ m.w["word"][first:end].T)
            d[np.arange(b - a), targets[a:b] - first] -= 1
            ds[a:b] += d @ m.w["word"][first:end, :n]
            self._update("word", d.T @ s[a:b] / streams, slice(first, end))
        self._update("class", d_class / streams)
        found = np.empty_like(ds)
        found[order] = ds / streams
        return found

    def learn(self, h: np.ndarray, window: np.ndarray) -> np.ndarray:
        """One update from a window of (steps, streams) symbols; returns the state to carry on from."""
        m, kept, states = self.model, [], []
        goes_on = (window != self.end).astype(np.float32)[:, :, None]
        for symbols, on in zip(window, goes_on):
            states.append(h)
            h, saved = m.step(h, symbols)
            h = h * on
            kept.append(saved)
        ds = self._learn_output(np.concatenate(states), window.ravel(), window.shape[1]).reshape(*window.shape, -1)
        dh, d_state, d_input = np.zeros_like(h), np.zeros_like(m.w["state"]), []
        for t in range(len(window) - 1, -1, -1):
            dh, d_rows, d = m.step_back(dh * goes_on[t], kept[t])
            dh = dh + ds[t]
            d_state += d
            d_input.append(d_rows)
        symbols = window[::-1].ravel()
        order = np.argsort(symbols.astype(np.uint16), kind="stable")
        starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
        self._update("input", np.add.reduceat(np.concatenate(d_input)[order], starts), symbols[order][starts])
        self._update("state", d_state)
        return h

    def learn_stream(self, symbols: np.ndarray, streams: int) -> None:
        """Cuts a text into ``streams`` parts and learns them side by side, window by window.

        Some parts are one symbol longer than others; those symbols are learned last.
        """
        steps, longer = divmod(len(symbols), streams)
        starts = np.arange(streams) * steps + np.minimum(np.arange(streams), longer)
        h = np.zeros((streams, self.model.hidden), np.float32)
        for first in range(0, steps, TRAIN_STEPS):
            h = self.learn(h, symbols[starts + np.arange(first, min(steps, first + TRAIN_STEPS))[:, None]])
        if longer:
            self.learn(h[:longer], symbols[starts[:longer] + steps][None])
