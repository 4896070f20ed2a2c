"""A small bidirectional LSTM with CRF transitions over characters, in numpy.

Both directions run side by side: index 0 reads a window forwards, index 1
backwards. The input weights are a table with one row per character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LETTERS = 130  # ASCII, any other letter, anything else


def letter_ids(text: str) -> np.ndarray:
    """Row of the input table for each character."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.where(codes < 128, codes, np.where(codes < 0x2000, 128, 129)).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class CharTagger:
    """Weights by name: ``letters`` (2, LETTERS, 4h), ``state`` (2, h, 4h), ``out`` (2, h, tags), ``bias``, ``moves``."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int, tags: int, seed: int) -> CharTagger:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[-2] if len(shape) > 2 else 4), shape).astype(np.float32)
        weights = {"letters": draw(2, LETTERS, 4 * hidden) * 2, "state": draw(2, hidden, 4 * hidden), "out": draw(2, hidden, tags),
                   "bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
        weights["letters"][:, :, hidden:2 * hidden] += 1  # remember at first
        return cls(weights)

    def _read(self, ids: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states (2, steps, rows, h), in reading order, and what the gradient needs."""
        w, (rows, steps) = self.weights, ids.shape
        hidden = w["state"].shape[1]
        both = np.stack([ids.T, ids.T[::-1]])
        state = cell = np.zeros((2, rows, hidden), np.float32)
        states, tape = np.empty((2, steps, rows, hidden), np.float32), []
        for t in range(steps):
            z = np.stack([w["letters"][0][both[0, t]], w["letters"][1][both[1, t]]]) + state @ w["state"]
            gates, new = _sigmoid(z[..., :3 * hidden]), np.tanh(z[..., 3 * hidden:])
            take, hold, show = gates[..., :hidden], gates[..., hidden:2 * hidden], gates[..., 2 * hidden:]
            before, cell = cell, hold * cell + take * new
            shown = np.tanh(cell)
            if keep:
                tape.append((state, before, take, hold, show, new, shown))
            state = states[:, t] = show * shown
        return states, tape

    def _scores(self, states: np.ndarray) -> np.ndarray:
        w = self.weights
        return states[0] @ w["out"][0] + states[1, ::-1] @ w["out"][1] + w["bias"]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Best tag sequence (Viterbi) of each row of letter ids."""
        scores, moves = self._scores(self._read(ids, False)[0]), self.weights["moves"]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + moves
            back.append(ways.argmax(1).astype(np.uint8))
            best = ways.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences and its gradient."""
        w, (rows, steps) = self.weights, ids.shape
        states, tape = self._read(ids, True)
        scores, moves, every = self._scores(states), w["moves"], np.arange(rows)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None])
        d_moves = pairs.sum((0, 1))
        at = tags.T
        gold = scores[np.arange(steps)[:, None], every, at].sum() + moves[at[:-1], at[1:]].sum()
        d_scores[np.arange(steps)[:, None], every, at] -= 1
        np.subtract.at(d_moves, (at[:-1], at[1:]), 1)
        d_scores /= rows
        d = {"moves": d_moves / rows, "bias": d_scores.sum((0, 1)), "state": np.zeros_like(w["state"])}
        sides = np.stack([d_scores, d_scores[::-1]])
        d["out"] = np.einsum("dtrh,dtrk->dhk", states, sides, optimize=True)
        d_states = np.einsum("dtrk,dhk->dtrh", sides, w["out"], optimize=True)
        d_all, d_state, d_cell = np.empty((2, steps, rows, w["state"].shape[2]), np.float32), 0, 0
        for t in range(steps - 1, -1, -1):
            state, before, take, hold, show, new, shown = tape[t]
            d_state = d_state + d_states[:, t]
            d_cell = d_cell + d_state * show * (1 - shown**2)
            d_z = np.concatenate([d_cell * new * take * (1 - take), d_cell * before * hold * (1 - hold),
                                  d_state * shown * show * (1 - show), d_cell * take * (1 - new**2)], axis=-1)
            d["state"] += state.transpose(0, 2, 1) @ d_z
            d_all[:, t] = d_z
            d_state, d_cell = d_z @ w["state"].transpose(0, 2, 1), d_cell * hold
        chosen = np.eye(LETTERS, dtype=np.float32)[np.stack([ids.T, ids.T[::-1]]).reshape(2, -1)]
        d["letters"] = chosen.transpose(0, 2, 1) @ d_all.reshape(2, steps * rows, -1)
        return float((total.sum() - gold) / rows), d


def fit(ids: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 20, steps: int = 160, rows: int = 48,
        rate: float = 0.04, seed: int = 7) -> CharTagger:
    """Train on windows of letter ids and their tags with Adam; the same input gives the same tagger."""
    tagger, random = CharTagger.new(hidden, n_tags, seed), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(ids), rows)
        _, slopes = tagger.gradient(ids[chosen], tags[chosen])
        pace = rate * (1 - 0.9 * step / steps)
        for k, g in slopes.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g**2 - square[k])
            tagger.weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tagger
