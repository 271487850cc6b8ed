"""A character tagger: a bidirectional LSTM whose outputs a CRF decodes, in numpy."""

from __future__ import annotations

import numpy as np

WINDOW = 64
_HIDDEN = 16
_CHARACTERS = 130  # 0 pads, 1 to 128 are ASCII, 129 is any other character


def character_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, 128).astype(np.int64) + 1


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights of both LSTM directions, the output layer and the CRF's transitions."""

    def __init__(self, tags: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (0.15 * rng.standard_normal(shape)).astype(np.float32)
        self.tags = tags
        self.weights = {
            "in0": normal(_CHARACTERS, 4 * _HIDDEN), "in1": normal(_CHARACTERS, 4 * _HIDDEN),
            "back0": normal(_HIDDEN, 4 * _HIDDEN), "back1": normal(_HIDDEN, 4 * _HIDDEN),
            "out": normal(2 * _HIDDEN, tags), "bias": np.zeros(tags, np.float32),
            "moves": np.zeros((tags, tags), np.float32),
        }

    def _run(self, ids: np.ndarray, way: int):
        """Hidden states over time, and what the backward pass needs."""
        into, back = self.weights[f"in{way}"], self.weights[f"back{way}"]
        hidden = cell = np.zeros((len(ids), _HIDDEN), np.float32)
        states, kept = [], []
        for t in range(ids.shape[1]):
            z = into[ids[:, t]] + hidden @ back
            gates = 1 / (1 + np.exp(-z[:, : 3 * _HIDDEN]))
            take, keep, show = np.split(gates, 3, axis=1)
            new = np.tanh(z[:, 3 * _HIDDEN :])
            last, before = cell, hidden
            cell = keep * last + take * new
            shown = np.tanh(cell)
            hidden = show * shown
            states.append(hidden)
            kept.append((take, keep, show, new, last, shown, before))
        return np.stack(states, 1), kept

    def emissions(self, ids: np.ndarray):
        ahead, kept0 = self._run(ids, 0)
        behind, kept1 = self._run(ids[:, ::-1], 1)
        both = np.concatenate([ahead, behind[:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, (kept0, kept1)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores, moves = self.emissions(ids)[0], self.weights["moves"]
        best, came = scores[:, 0], []
        for t in range(1, ids.shape[1]):
            paths = best[:, :, None] + moves
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for source in reversed(came):
            path.append(source[np.arange(len(ids)), path[-1]])
        return np.stack(path[::-1], 1)

    def _back(self, ids, kept, way, to_states) -> dict[str, np.ndarray]:
        back = self.weights[f"back{way}"]
        of_in, of_back = np.zeros_like(self.weights[f"in{way}"]), np.zeros_like(back)
        to_hidden = to_cell = np.zeros((len(ids), _HIDDEN), np.float32)
        for t in reversed(range(ids.shape[1])):
            take, keep, show, new, last, shown, before = kept[t]
            to_hidden = to_hidden + to_states[:, t]
            to_cell = to_cell + to_hidden * show * (1 - shown**2)
            to_z = np.concatenate(
                [to_cell * new * take * (1 - take), to_cell * last * keep * (1 - keep),
                 to_hidden * shown * show * (1 - show), to_cell * take * (1 - new**2)], axis=1,
            )
            np.add.at(of_in, ids[:, t], to_z)
            of_back += before.T @ to_z
            to_hidden, to_cell = to_z @ back.T, to_cell * keep
        return {f"in{way}": of_in, f"back{way}": of_back}

    def gradients(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags."""
        scores, both, kept = self.emissions(ids)
        moves, length = self.weights["moves"], ids.shape[1]
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            following = behind[-1] + scores[:, length - t]
            behind.append(_log_sum(moves + following[:, None, :], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        error = np.exp(ahead + behind - total)
        pairs = np.exp(
            ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[..., None]
        )
        of_moves = pairs.sum(axis=(0, 1))
        np.add.at(of_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), -1)
        np.add.at(error, (*np.ogrid[: len(ids), :length], tags), -1)
        error = (error / len(ids)).astype(np.float32)
        to_both = error @ self.weights["out"].T
        return {
            "out": np.einsum("bth,btk->hk", both, error), "bias": error.sum(axis=(0, 1)),
            "moves": (of_moves / len(ids)).astype(np.float32),
            **self._back(ids, kept[0], 0, to_both[:, :, :_HIDDEN]),
            **self._back(ids[:, ::-1], kept[1], 1, to_both[:, ::-1, _HIDDEN:]),
        }

    def fit(self, ids: np.ndarray, tags: np.ndarray, rounds: int = 10, batch: int = 64, seed: int = 0):
        """Train by Adam on windows and their tags."""
        rng = np.random.default_rng(seed)
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(ids))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                gradients = self.gradients(ids[rows], tags[rows])
                norm = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
                step += 1
                for name, gradient in gradients.items():
                    gradient = gradient * min(1.0, 5 / (norm + 1e-9))
                    first, second = moments[name]
                    first += 0.1 * (gradient - first)
                    second += 0.01 * (gradient**2 - second)
                    rate = 0.015 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[name] -= rate * first / (np.sqrt(second) + 1e-8)
        return self
