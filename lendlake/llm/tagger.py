"""Character tagger: a bidirectional LSTM with conditional-random-field
transitions, trained and run with numpy on windows of characters."""

from __future__ import annotations

import numpy as np

SYMBOLS = 100
PAD = 0


def encode(text: str) -> np.ndarray:
    """Symbol of every character: printable ASCII, other letters, white space, rest."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes < 32, 96, np.where(codes > 191, 97, 98)))


def _sigmoid(z):
    return 1 / (1 + np.exp(-z))


def _lstm(x, w, r, b):
    steps, h = [], np.zeros((len(x), len(r)), np.float32)
    c, n, inputs = h, len(r), x @ w + b
    for t in range(x.shape[1]):
        z = inputs[:, t] + h @ r
        gates, g = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
        before = (h, c)
        c = gates[:, n:2 * n] * c + gates[:, :n] * g
        squashed = np.tanh(c)
        h = gates[:, 2 * n:] * squashed
        steps.append((gates, g, squashed, h, *before))
    return steps


def _lstm_gradient(x, w, r, steps, dh_all):
    n, dh, dc = len(r), 0, 0
    dz_all = np.empty((x.shape[0], x.shape[1], 4 * n), np.float32)
    dr = np.zeros_like(r)
    for t in reversed(range(x.shape[1])):
        gates, g, squashed, _, h0, c0 = steps[t]
        i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
        dh = dh + dh_all[:, t]
        dc = dc + dh * o * (1 - squashed ** 2)
        inner = np.concatenate([dc * g, dc * c0, dh * squashed], axis=1)
        dz = np.concatenate([inner * gates * (1 - gates), dc * i * (1 - g ** 2)], axis=1)
        dr += h0.T @ dz
        dz_all[:, t] = dz
        dh, dc = dz @ r.T, dc * f
    flat = dz_all.reshape(-1, 4 * n)
    return dz_all @ w.T, x.reshape(-1, x.shape[2]).T @ flat, dr, flat.sum(axis=0)


def _logsum(a, axis):
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Scores of ``tags`` labels for each character; label 0 means outside."""

    def __init__(self, tags: int, width: int = 12, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = {"emb": (SYMBOLS, width), "out": (2 * hidden, tags), "bias": (tags,), "trans": (tags, tags)}
        for d in "fb":
            shape |= {f"w{d}": (width, 4 * hidden), f"r{d}": (hidden, 4 * hidden), f"b{d}": (4 * hidden,)}
        self.p = {k: (rng.standard_normal(s) * 0.2).astype(np.float32) for k, s in shape.items()}

    def _states(self, x):
        e = self.p["emb"][x]
        forward = _lstm(e, self.p["wf"], self.p["rf"], self.p["bf"])
        backward = _lstm(e[:, ::-1], self.p["wb"], self.p["rb"], self.p["bb"])
        h = np.concatenate([np.stack([s[3] for s in forward], 1), np.stack([s[3] for s in backward], 1)[:, ::-1]], 2)
        return e, forward, backward, h

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Label scores (windows, characters, labels) for windows of symbols."""
        return self._states(x)[3] @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of label paths ``y`` and its gradients."""
        p, (rows, length) = self.p, x.shape
        e, forward, backward, h = self._states(x)
        s = h @ p["out"] + p["bias"]
        alpha, beta = [s[:, 0]], [np.zeros_like(s[:, 0])]
        for t in range(1, length):
            alpha.append(s[:, t] + _logsum(alpha[-1][:, :, None] + p["trans"], 1))
            beta.append(_logsum(p["trans"] + (s[:, length - t] + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha, 1), np.stack(beta[::-1], 1)
        total = _logsum(alpha[:, -1], 1)
        both = np.exp(alpha[:, :-1, :, None] + p["trans"] + (s + beta)[:, 1:, None, :] - total[:, None, None, None])
        at = np.arange(rows)[:, None], np.arange(length)[None]
        gold = s[at[0], at[1], y].sum(1) + p["trans"][y[:, :-1], y[:, 1:]].sum(1)
        ds = np.exp(alpha + beta - total[:, None, None])
        ds[at[0], at[1], y] -= 1
        ds /= rows
        g = {"trans": both.sum((0, 1)) / rows}
        np.subtract.at(g["trans"], (y[:, :-1], y[:, 1:]), 1 / rows)
        g["out"] = np.tensordot(h, ds, ((0, 1), (0, 1)))
        g["bias"] = ds.sum((0, 1))
        dh, n = ds @ p["out"].T, h.shape[2] // 2
        de, g["wf"], g["rf"], g["bf"] = _lstm_gradient(e, p["wf"], p["rf"], forward, dh[:, :, :n])
        de2, g["wb"], g["rb"], g["bb"] = _lstm_gradient(e[:, ::-1], p["wb"], p["rb"], backward, dh[:, ::-1, n:])
        g["emb"] = np.zeros_like(p["emb"])
        np.add.at(g["emb"], x, de + de2[:, ::-1])
        return float((total - gold).mean()), g

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02) -> float:
        """Adam over shuffled batches; returns the last epoch's mean loss."""
        rng, step, loss = np.random.default_rng(11), 0, 0.0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for epoch in range(epochs):
            losses = []
            for part in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
                loss, grads = self.gradients(x[part], y[part])
                losses.append(loss)
                step += 1
                size = max(1.0, np.sqrt(sum(float((g ** 2).sum()) for g in grads.values())) / 5)
                for k, g in grads.items():
                    g = g / size
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g ** 2
                    move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * (1 - epoch / epochs) * move).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Most likely labels for a stretch of characters (Viterbi)."""
        trans, best, back = self.p["trans"], scores[0], []
        for row in scores[1:]:
            step = best[:, None] + trans
            back.append(step.argmax(0))
            best = step.max(0) + row
        path = [int(best.argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return np.array(path[::-1])
