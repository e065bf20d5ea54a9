"""A gated recurrent network over words, in numpy, with a class-factored output.

Texts run side by side in lanes, one after another in each, and the state is
carried from window to window, so a text's probability is that of the whole
text. Training goes back through one window at a time (truncated backpropagation).

The next symbol is predicted in two steps: first its class, then the word within
its class. Each class of frequent words has the same number of them. The other
classes hold rare words by their last letter, and the end of a text; what the
network knows about these ends with the class.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

STATE = 16
CLASSES = 32
CLASS_WORDS = 64
FREQUENT = CLASSES * CLASS_WORDS
ENDINGS = 32
END = FREQUENT + ENDINGS
SYMBOLS = END + 1
OUTPUTS = CLASSES + ENDINGS + 1

LANES = 512
WINDOW = 32
#: Symbols whose outputs are worked out together, few enough for a processor's cache.
BLOCK = 1 << 11
RATE = 0.05
#: Steps that a chunk of texts is good for, at least.
LEAST_STEPS = 100
#: Weights stay within this size, so that no exponential overflows.
LARGEST = 3.0

SHAPES = {
    "inputs": (SYMBOLS, 3 * STATE), "recurrent": (STATE, 3 * STATE),
    "classes": (STATE, OUTPUTS), "class_bias": (OUTPUTS,), "words": (CLASSES, STATE, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS),
}
SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < FREQUENT, symbols // CLASS_WORDS, symbols - FREQUENT + CLASSES)


def steep(x: np.ndarray) -> np.ndarray:
    """Powers of e, with straight lines between the powers of two: any such curve makes scores into
    probabilities, and this one takes a sixth of the time. ``x`` is overwritten."""
    x *= np.float32(2**23 / np.log(2))
    x += np.float32(127 * 2**23)
    return x.astype(np.int32).view(np.float32)


def lanes(lengths: np.ndarray, count: int) -> list[list[int]]:
    """Deal texts to lanes of about equal length: the longest first, each to the lane with the least so far."""
    free = [(0, lane) for lane in range(min(count, len(lengths)))]
    dealt: list[list[int]] = [[] for _ in free]
    for text in np.argsort(-lengths, kind="stable").tolist():
        filled, lane = free[0]
        dealt[lane].append(text)
        heapq.heapreplace(free, (filled + int(lengths[text]), lane))
    return dealt


def starting_weights(counts: np.ndarray) -> np.ndarray:
    """Weights of a model that knows only how often each symbol occurs."""
    weights = np.random.default_rng(7).normal(0, 0.1, SIZE).astype(np.float32)
    part = views(weights)
    counts = counts + 0.5
    totals = np.bincount(class_of(np.arange(SYMBOLS)), counts, OUTPUTS)
    part["class_bias"][:] = np.log(totals / totals.mean())
    part["word_bias"][:] = np.log(counts[:FREQUENT].reshape(CLASSES, CLASS_WORDS) / (totals[:CLASSES, None] / CLASS_WORDS))
    return weights


def views(weights: np.ndarray) -> dict[str, np.ndarray]:
    """The named parts of a vector of all weights."""
    parts, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        parts[name] = weights[at : at + size].reshape(shape)
        at += size
    return parts


class Window:
    """One window of the lanes: states forward, and gradients back through it.

    Gates and states have the lanes side by side, so each step works on a few long rows.
    """

    def __init__(self, weights: dict[str, np.ndarray], before: np.ndarray, symbols: np.ndarray, state: np.ndarray):
        """``before`` and ``symbols`` are what each lane has read and what comes next, by step; -1 follows a lane's end."""
        self.w, self.symbols = weights, symbols
        steps, width = before.shape
        self.keep = (before != END).astype(np.float32)
        self.gates = np.empty((steps, 3 * STATE, width), np.float32)
        self.pull = np.empty((steps, STATE, width), np.float32)
        self.previous = np.empty((steps, STATE, width), np.float32)
        self.states = np.empty((steps, STATE, width), np.float32)
        recurrent = np.ascontiguousarray(weights["recurrent"].T)
        back = np.empty((3 * STATE, width), np.float32)
        for t in range(steps):
            h = np.multiply(state, self.keep[t], out=self.previous[t])
            np.matmul(recurrent, h, out=back)
            gate = self.gates[t]
            rz, new = gate[: 2 * STATE], gate[2 * STATE :]
            gate[:] = weights["inputs"][before[t]].T
            rz += back[: 2 * STATE]
            rz *= 0.5
            np.tanh(rz, out=rz)
            rz += 1
            rz *= 0.5
            self.pull[t] = back[2 * STATE :]
            back[2 * STATE :] *= rz[:STATE]
            new += back[2 * STATE :]
            np.tanh(new, out=new)
            state = np.subtract(h, new, out=self.states[t])
            state *= rz[STATE:]
            state += new

    def outputs(self, learn: bool) -> tuple[np.ndarray, np.ndarray | None, dict[str, np.ndarray]]:
        """Natural logarithms of what the network gives each next symbol (0 after a lane's end); when
        learning, also the gradients of the states and of the output weights."""
        w = self.w
        flat = self.symbols.reshape(-1)
        states = self.states.transpose(0, 2, 1).reshape(-1, STATE)
        classes = class_of(np.maximum(flat, 0)).astype(np.int16)
        real = flat >= 0
        log, pushed = np.empty(len(flat), np.float32), np.empty((len(flat) if learn else 0, STATE), np.float32)
        gradients = {name: np.zeros_like(w[name]) for name in ("classes", "class_bias", "words", "word_bias")} if learn else {}
        for start in range(0, len(flat), BLOCK):
            part = slice(start, start + BLOCK)
            here, at = states[part], (np.arange(len(flat[part])), classes[part])
            chance, total = self._scores(here, w["classes"], w["class_bias"])
            log[part] = np.log(chance[at] / total)
            if learn:
                chance *= (real[part] / total)[:, None]
                chance[at] -= real[part]
                gradients["classes"] += here.T @ chance
                gradients["class_bias"] += chance.sum(axis=0)
                np.matmul(chance, w["classes"].T, out=pushed[part])
        classes[~real] = OUTPUTS
        order = np.argsort(classes, kind="stable")
        begins = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            mine = order[begins[k] : begins[k + 1]]
            if not len(mine):
                continue
            here, at = states[mine], (np.arange(len(mine)), flat[mine] - k * CLASS_WORDS)
            chance, total = self._scores(here, w["words"][k], w["word_bias"][k])
            log[mine] += np.log(chance[at] / total)
            if learn:
                chance *= (1 / total)[:, None]
                chance[at] -= 1
                gradients["words"][k], gradients["word_bias"][k] = here.T @ chance, chance.sum(axis=0)
                pushed[mine] += chance @ w["words"][k].T
        log *= real
        return log.reshape(self.symbols.shape), pushed, gradients

    @staticmethod
    def _scores(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the choices score after each state, and the sum that makes these scores probabilities."""
        scores = states @ weights
        scores += bias
        scores = steep(scores)
        return scores, scores @ np.ones(len(bias), np.float32)

    def back(self, pushed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of what drives the gates (a row for each lane and step) and of the recurrent
        weights, from those of the states."""
        steps, width = self.symbols.shape
        pushed = pushed.reshape(steps, width, STATE)
        driven = np.empty((steps, width, 3 * STATE), np.float32)
        turned = np.empty((3 * STATE, width), np.float32)
        later = np.zeros((STATE, width), np.float32)
        recurrent, gradient = self.w["recurrent"], np.zeros((3 * STATE, STATE), np.float32)
        for t in range(steps - 1, -1, -1):
            r, z, new = self.gates[t].reshape(3, STATE, width)
            h = self.previous[t]
            later += pushed[t].T
            for_r, for_z, for_new = turned.reshape(3, STATE, width)
            closed = 1 - z
            np.multiply(new, new, out=for_new)
            np.subtract(1, for_new, out=for_new)
            for_new *= later
            for_new *= closed
            np.subtract(h, new, out=for_z)
            for_z *= later
            closed *= z
            for_z *= closed
            np.subtract(1, r, out=for_r)
            for_r *= r
            for_r *= self.pull[t]
            for_r *= for_new
            driven[t] = turned.T
            for_new *= r
            gradient += turned @ h.T
            later *= z
            later += recurrent @ turned
            later *= self.keep[t]
        return driven.reshape(-1, 3 * STATE), gradient.T


def _windows(symbols: np.ndarray, ends: np.ndarray, most_lanes: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over texts laid out in lanes: places of the next symbols in ``symbols`` (-1 after a lane's
    end), what was read before them, and the next symbols. Lanes are sorted by length, so ended ones drop out."""
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    dealt = lanes(lengths, most_lanes or LANES)
    dealt.sort(key=lambda texts: -int(lengths[texts].sum()))
    streams = [np.concatenate([np.arange(starts[t], ends[t], dtype=np.int32) for t in texts]) for texts in dealt]
    sizes = np.array([len(s) for s in streams])
    for begin in range(0, int(sizes[0]), WINDOW):
        width = int(np.searchsorted(-sizes, -begin, side="left"))
        steps = min(WINDOW, int(sizes[0]) - begin)
        places = np.full((steps, width), -1, dtype=np.int32)
        for lane in range(width):
            part = streams[lane][begin : begin + steps]
            places[: len(part), lane] = part
        # every text ends with END, and the same symbol stands before the first one
        before = np.where(places > 0, symbols[np.maximum(places - 1, 0)], END)
        yield places, before, np.where(places >= 0, symbols[places], -1)


def log_probabilities(weights: np.ndarray, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Natural logarithm of each symbol's probability after those before it in its text.

    The symbols of all texts follow each other; text i ends before ``ends[i]``
    with ``END``. For rare words it is the probability of their class.
    """
    found = np.zeros(len(symbols), np.float32)
    parts, state = views(weights), np.zeros((STATE, LANES), np.float32)
    for places, before, after in _windows(symbols, ends) if len(ends) else ():
        window = Window(parts, before, after, state[:, : before.shape[1]])
        log, _, _ = window.outputs(learn=False)
        found[places[places >= 0]] = log[places >= 0]
        state = window.states[-1]
    return found


class Learner:
    """Weights that learn from one chunk of texts after another, each with a step of its own size (AdaGrad)."""

    def __init__(self, weights: np.ndarray, squares: np.ndarray | None = None):
        self.weights = weights.copy()
        self.squares = np.full(SIZE, 1e-2, np.float32) if squares is None else squares.copy()
        self.seen = 0

    def _step(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        part, squares = views(self.weights)[name], views(self.squares)[name]
        # views for whole parts, copies for some rows, which are then put back
        weight, square = part[rows], squares[rows]
        square += gradient * gradient
        gradient *= RATE
        gradient /= np.sqrt(square)
        weight -= gradient
        if "bias" not in name:
            np.clip(weight, -LARGEST, LARGEST, out=weight)
        part[rows], squares[rows] = weight, square

    def learn(self, symbols: np.ndarray, ends: np.ndarray) -> None:
        state = np.zeros((STATE, LANES), np.float32)
        # few symbols go through fewer lanes, so that they still make many steps
        count = min(LANES, max(16, len(symbols) // (WINDOW * LEAST_STEPS)))
        for _, before, after in _windows(symbols, ends, count) if len(ends) else ():
            window = Window(views(self.weights), before, after, state[:, : before.shape[1]])
            _, pushed, gradients = window.outputs(learn=True)
            driven, gradients["recurrent"] = window.back(pushed)
            count = np.float32(np.count_nonzero(after >= 0)) ** np.float32(0.5)
            read = before.reshape(-1)
            order = np.argsort(read.astype(np.int16), kind="stable")
            used, first = np.unique(read[order], return_index=True)
            for name, gradient in gradients.items():
                self._step(name, gradient / count)
            self._step("inputs", np.add.reduceat(driven[order], first, axis=0) / count, used)
            state = window.states[-1]
        self.seen += len(symbols)
