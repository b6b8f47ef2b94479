"""A character tagger: bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

import numpy as np

#: Characters of one window; neighbouring windows share OVERLAP of them.
WINDOW = 64
OVERLAP = 32
PAD = 0

_KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", *" \n@.+-()[]_%:;,/='\""]
CHAR_CODES = np.full(256, len(_KINDS), np.int64)  # everything else is one kind
for _k, _chars in enumerate(_KINDS):
    CHAR_CODES[[ord(c) for c in _chars]] = _k
N_CODES = len(_KINDS) + 1


def encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return CHAR_CODES[np.minimum(points, 255)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class CharTagger:
    """Tags 0 (nothing), then for each label its first and its further characters."""

    def __init__(self, n_labels: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden, self.n_tags = hidden, 2 * n_labels + 1
        self.p: dict[str, np.ndarray] = {"out": rng.normal(0, 0.2, (2 * hidden, self.n_tags)), "bias": np.zeros(self.n_tags),
                                         "step": np.zeros((self.n_tags, self.n_tags))}
        for side in "fb":
            self.p[f"x{side}"] = rng.normal(0, 0.3, (N_CODES, 4 * hidden))
            self.p[f"x{side}"][:, hidden : 2 * hidden] += 1  # remember by default
            self.p[f"h{side}"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        tag = np.arange(self.n_tags)
        # a further character only follows the first or a further one of the same label
        follows = (tag % 2 == 1) | (tag == 0)
        self.barred = np.where(follows[None, :] | (tag[None, :] == tag[:, None]) | (tag[None, :] == tag[:, None] + 1), 0, -1e4).astype(np.float32)
        self.barred[0, 2::2] = -1e4

    def _lstm(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        n, length = codes.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        out, kept, k = np.empty((length, n, self.hidden), np.float32), [], self.hidden
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            z = self.p[f"x{side}"][codes[:, t]] + h @ self.p[f"h{side}"]
            gates, new = _sigmoid(z[:, : 3 * k]), np.tanh(z[:, 3 * k :])
            last_h, last_c = h, c
            c = gates[:, k : 2 * k] * c + gates[:, :k] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * k :] * squashed
            out[t] = h
            kept.append((t, gates, new, last_h, last_c, squashed))
        return out, kept

    def _lstm_gradient(self, codes: np.ndarray, side: str, kept: list, d_out: np.ndarray, grad: dict) -> None:
        k = self.hidden
        dh = dc = np.zeros_like(d_out[0])
        gx, gh = np.zeros_like(self.p[f"x{side}"]), np.zeros_like(self.p[f"h{side}"])
        for t, gates, new, last_h, last_c, squashed in reversed(kept):
            dh = dh + d_out[t]
            i, f, o = gates[:, :k], gates[:, k : 2 * k], gates[:, 2 * k :]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * last_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
            np.add.at(gx, codes[:, t], dz)
            gh += last_h.T @ dz
            dh, dc = dz @ self.p[f"h{side}"].T, dc * f
        grad[f"x{side}"], grad[f"h{side}"] = gx, gh

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        forward, kept_f = self._lstm(codes, "f")
        backward, kept_b = self._lstm(codes, "b")
        both = np.concatenate([forward, backward], 2)
        return both @ self.p["out"] + self.p["bias"], both, kept_f, kept_b

    def _gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Negative log likelihood of the tags under the CRF, and its gradient."""
        score, both, kept_f, kept_b = self._scores(codes)
        length, n, _ = score.shape
        step = self.p["step"] + self.barred
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, length):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum(step + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_score = np.exp(ahead + back - total[None, :, None])
        d_step = np.zeros_like(step)
        for t in range(1, length):
            d_step += np.exp(ahead[t - 1][:, :, None] + step + (score[t] + back[t] - total[:, None])[:, None, :]).sum(0)
        rows, gold = np.arange(n), tags.T
        right = sum(score[t][rows, gold[t]].sum() for t in range(length)) + step[gold[:-1], gold[1:]].sum()
        np.subtract.at(d_step, (gold[:-1], gold[1:]), 1)
        np.subtract.at(d_score, (np.arange(length)[:, None], rows, gold), 1)
        grad = {"step": d_step, "bias": d_score.sum((0, 1)), "out": both.reshape(-1, both.shape[2]).T @ d_score.reshape(-1, self.n_tags)}
        d_both = d_score @ self.p["out"].T
        self._lstm_gradient(codes, "f", kept_f, d_both[:, :, : self.hidden], grad)
        self._lstm_gradient(codes, "b", kept_b, d_both[:, :, self.hidden :], grad)
        return float(total.sum() - right) / n, {k: g / n for k, g in grad.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 11) -> list[float]:
        """Train on windows with Adam; returns the loss of every step."""
        rng, losses = np.random.default_rng(seed), []
        mean, spread = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for n in range(1, steps + 1):
            pick = rng.integers(0, len(codes), batch)
            loss, grad = self._gradient(codes[pick], tags[pick])
            losses.append(loss)
            pace = rate * min(1, 2 * (1 - n / (steps + 1)))
            for k, g in grad.items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                self.p[k] -= (pace * mean[k] / (1 - 0.9**n) / (np.sqrt(spread[k] / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
        return losses

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        score = self._scores(codes)[0]
        step = self.p["step"] + self.barred
        best, came = score[0], []
        best = best + np.where((np.arange(self.n_tags) % 2 == 0) & (np.arange(self.n_tags) > 0), -2, 0)  # a span may have begun before the window
        for t in range(1, len(score)):
            options = best[:, :, None] + step
            came.append(options.argmax(1))
            best = options.max(1) + score[t]
        out = np.empty(codes.shape, np.int64)
        out[:, -1] = best.argmax(1)
        rows = np.arange(len(codes))
        for t in range(len(came) - 1, -1, -1):
            out[:, t] = came[t][rows, out[:, t + 1]]
        return out

    def tag_stretch(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """Tag stretches of any length in overlapping windows.

        Every character takes its tag from the window in which it stands
        furthest from an edge, so a span across a border is decoded whole.
        """
        hop = WINDOW - OVERLAP
        places = [(k, a) for k, s in enumerate(stretches) for a in range(0, max(1, len(s) - OVERLAP), hop)]
        windows = np.full((len(places), WINDOW), PAD, np.int64)
        for row, (k, a) in enumerate(places):
            piece = stretches[k][a : a + WINDOW]
            windows[row, : len(piece)] = piece
        tags, out = self.tag(windows) if places else windows, [np.zeros(len(s), np.int64) for s in stretches]
        for row, (k, a) in enumerate(places):
            skip = OVERLAP // 2 if a else 0
            piece = out[k][a + skip : a + WINDOW]
            piece[:] = tags[row, skip : skip + len(piece)]
        return out


def tag_spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Label, start and end of every run of tags."""
    label = (tags + 1) // 2
    new = np.flatnonzero((label != np.concatenate([[0], label[:-1]])) | (tags % 2 == 1))
    out = []
    for a, b in zip(new.tolist(), np.append(new, len(tags))[1:].tolist(), strict=True):
        if label[a]:
            out.append((int(label[a]), a, b))
    return out
