"""A small causal self-attention model over token ids, in NumPy.

Attention reads the tokens before a place, each by a vector of its own. A token's
probability has two parts. Tokens are put into a few classes, and the network
predicts the class of the next one: corpus counts say which class follows the
last token, and attention corrects that.
The token's share of its class, given the last token, comes from counts too. So
the output layer stays small while every token has a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

CONTEXT = 32  # tokens in a window
STRIDE = 16  # tokens that a window scores; it sees at least CONTEXT - STRIDE before them
COMMON = 2048  # tokens, by frequency, with pair counts of their own; the last place is for all others
PREVIOUS = 512  # the same for the token before


@dataclass
class Counts:
    """What the whole corpus says: how often each token occurs, and pairs of common ones."""

    tokens: np.ndarray
    rank: np.ndarray  # place of each token by frequency, COMMON - 1 at most
    pairs: np.ndarray  # (PREVIOUS, COMMON): how often a token of one rank follows another


@dataclass
class Model:
    """Trained weights by name, and tables that follow from counts."""

    weights: dict[str, np.ndarray]
    rank: np.ndarray
    class_of: np.ndarray  # by token
    chance: np.ndarray  # (PREVIOUS, classes): probability of each class after a token
    share: np.ndarray  # (PREVIOUS, COMMON): log10 share of a token in its class after a token
    rare_share: np.ndarray  # by token: log10 share among tokens of its rank

    def rows(self) -> np.ndarray:
        """All weights as rows as wide as a token's vector; those of tokens come first."""
        width = self.weights["query"].shape[0]
        return np.concatenate([w.reshape(-1, width) for w in self.weights.values()])

    def with_rows(self, rows: np.ndarray) -> Model:
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        parts = np.split(np.asarray(rows, np.float32).ravel(), ends)
        return replace(self, weights={k: p.reshape(w.shape) for (k, w), p in zip(self.weights.items(), parts)})


def frequency_ranks(token_counts: np.ndarray) -> np.ndarray:
    """Place of each token by frequency; all from COMMON - 1 on share that place."""
    rank = np.empty(len(token_counts), np.int64)
    rank[np.argsort(-token_counts, kind="stable")] = np.arange(len(token_counts))
    return np.minimum(rank, COMMON - 1)


def new_model(counts: Counts, classes: int = 64, width: int = 16, trust: float = 20.0) -> Model:
    """A model that starts as the smoothed pair counts; training adds the rest of the context.

    The most frequent tokens have classes of their own, and a quarter of the
    classes take the others in order of frequency.
    """
    tokens = counts.tokens + 0.1
    mass = np.bincount(counts.rank, tokens, COMMON) + 1e-9
    own = classes - classes // 4
    beyond = np.cumsum(mass[own:])
    class_by_rank = np.concatenate((np.arange(own), own + np.minimum(
        classes - own - 1, (beyond / beyond[-1] * (classes - own)).astype(np.int64))))
    belongs = np.zeros((COMMON, classes))
    belongs[np.arange(COMMON), class_by_rank] = 1
    usual = mass @ belongs / mass.sum()
    after = counts.pairs @ belongs
    chance = (after + trust * usual) / (after.sum(1, keepdims=True) + trust)
    share = (counts.pairs + trust * mass / (mass @ belongs)[class_by_rank]) / (after + trust)[:, class_by_rank]
    random = np.random.default_rng(5)
    weights = {
        "embed": random.normal(0, 0.3, (len(tokens), width)), "out": random.normal(0, 0.1, (width, classes)),
        "query": random.normal(0, 0.3 / width ** 0.5, (width, width)),
        "key": random.normal(0, 0.3 / width ** 0.5, (width, width)),
        "value": random.normal(0, 1 / width ** 0.5, (width, width)), "distance": np.zeros(CONTEXT),
    }
    return Model({k: v.astype(np.float32) for k, v in weights.items()}, counts.rank, class_by_rank[counts.rank],
                 chance.astype(np.float32), np.log10(share).astype(np.float32),
                 np.log10(tokens / mass[counts.rank]).astype(np.float32))


_OFFSET = np.arange(CONTEXT)[:, None] - np.arange(CONTEXT)
_SEEN = _OFFSET >= 0


def gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
              expected: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """Mean loss over windows `x` of tokens with next classes `y`, and its gradient by weight.

    `expected` holds the log chance of each class that counts alone give. The
    gradient of `embed` has a row for each distinct token, which are returned too.
    """
    root = float(w["query"].shape[0]) ** 0.5
    h = w["embed"].take(x, axis=0)
    q, k, v = h @ w["query"], h @ w["key"], h @ w["value"]
    a = (q / root) @ k.transpose(0, 2, 1)
    np.exp(np.clip(a, -30, 30, out=a), out=a)
    a *= np.where(_SEEN, np.exp(w["distance"][np.abs(_OFFSET)]), 0)
    a /= a @ np.ones((CONTEXT, 1), a.dtype)
    o = a @ v + h
    flat = lambda t: t.reshape(-1, t.shape[-1])
    p = flat(o) @ w["out"]
    p += np.reshape(expected, (-1, p.shape[1]))
    np.exp(np.clip(p, -60, 60, out=p), out=p)
    p /= p @ np.ones((p.shape[1], 1), p.dtype)
    at = np.arange(len(p)), y.ravel()
    loss = -np.log(p[at] + 1e-12).mean()
    p[at] -= 1
    p /= y.size
    do = (p @ w["out"].T).reshape(o.shape)
    ds = do @ v.transpose(0, 2, 1)
    ds -= (do * (o - h)).sum(2, keepdims=True)
    ds *= a
    dq, dk, dv = ds @ k / root, ds.transpose(0, 2, 1) @ q / root, a.transpose(0, 2, 1) @ do
    dh = do + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    order = np.argsort(x.astype(np.min_scalar_type(len(w["embed"]))), axis=None, kind="stable")  # small integers sort faster
    tokens, starts = np.unique(x.ravel()[order], return_index=True)
    return float(loss), {
        "embed": np.add.reduceat(flat(dh)[order], starts), "out": flat(o).T @ p, "query": flat(h).T @ flat(dq),
        "key": flat(h).T @ flat(dk), "value": flat(h).T @ flat(dv),
        "distance": np.bincount(_OFFSET[_SEEN], ds.sum(0)[_SEEN], CONTEXT).astype(np.float32),
    }, tokens


def train(model: Model, windows: np.ndarray, batch: int = 128, rate: float = 0.01) -> Model:
    """The model after one pass of Adam over `windows` (rows of CONTEXT + 1 tokens)."""
    w = {k: v.copy() for k, v in model.weights.items()}
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    log_chance = np.log(np.maximum(model.chance, 1e-12))
    for t, start in enumerate(range(0, len(windows), batch), 1):
        rows = windows[start:start + batch]
        seen = log_chance[np.minimum(model.rank[rows[:, :-1]], PREVIOUS - 1)]
        _, grad, tokens = gradients(w, rows[:, :-1], model.class_of[rows[:, 1:]], seen)
        for k, g in grad.items():
            at = tokens if k == "embed" else slice(None)  # only tokens of the batch move
            m, s = 0.9 * mean[k][at] + 0.1 * g, 0.98 * square[k][at] + 0.02 * g * g
            mean[k][at], square[k][at] = m, s
            w[k][at] -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.98 ** t)) + 1e-8)
    return replace(model, weights=w)


def log_probabilities(model: Model, tokens: np.ndarray, starts: np.ndarray, at_once: int = 128) -> np.ndarray:
    """log10 probability of each token given those before it in its text.

    `tokens` holds texts end to end, `starts` where each begins; a text's first
    token is its begin marker and gets 0. Windows of CONTEXT tokens overlap, and
    each token is scored once, by the window in which it is one of the last
    STRIDE.
    """
    w, classes = model.weights, model.class_of[tokens]
    previous = np.minimum(model.rank[tokens], PREVIOUS - 1)
    sizes = np.diff(np.concatenate((starts, [len(tokens)])))
    n_windows = -(-(sizes - 1) // STRIDE)
    before = np.cumsum(n_windows) - n_windows
    owner = np.repeat(np.arange(len(starts)), n_windows)
    first = starts[owner] + (np.arange(len(owner)) - before[owner]) * STRIDE  # of the places that predict
    text_start, text_end = starts[owner][:, None], (starts + sizes)[owner][:, None]

    # Keys, values and queries depend on the token only. A column of ones beside
    # the values adds up the attention weights.
    query = w["embed"] @ w["query"] / float(w["query"].shape[0]) ** 0.5
    key = w["embed"] @ w["key"]
    value = np.column_stack((w["embed"] @ w["value"], np.ones(len(key), np.float32)))
    back = CONTEXT - STRIDE
    offset = np.arange(STRIDE)[:, None] + back - np.arange(CONTEXT)
    position = np.where(offset >= 0, np.exp(w["distance"][np.abs(offset)]), 0).astype(np.float32)

    out = np.zeros(len(tokens), np.float32)
    ones = np.ones(w["out"].shape[1], np.float32)
    for i in range(0, len(first), at_once):
        own = slice(i, i + at_once)
        seen = first[own, None] + np.arange(-back, STRIDE)
        inside = (seen >= text_start[own]) & (seen < text_end[own])
        x = tokens.take(seen, mode="clip")
        a = query.take(x[:, back:], axis=0) @ key.take(x, axis=0).transpose(0, 2, 1)
        np.exp(np.clip(a, -30, 30, out=a), out=a)
        a *= position
        a *= inside[:, None, :]
        o = a @ value.take(x, axis=0)
        o = o[:, :, :-1] / (o[:, :, -1:] + 1e-30) + w["embed"].take(x[:, back:], axis=0)
        target = first[own, None] + np.arange(1, STRIDE + 1)
        real = target < text_end[own]
        target = target[real]
        p = np.exp(o[real] @ w["out"])
        p *= model.chance[previous[target - 1]]
        out[target] = np.log10(p[np.arange(len(p)), classes[target]] / (p @ ones))
    out[1:] += model.share[previous[:-1], model.rank[tokens[1:]]]
    out += model.rare_share[tokens]
    out[starts] = 0
    return out
