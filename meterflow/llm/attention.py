"""A small causal self-attention language model over subword ids, in numpy.

Each position attends to the ids before it and mixes a fixed number of
distributions over the vocabulary.  Two of these come from the whole training
corpus: how often an id occurs at all, which gives every id a probability, and
how often it follows the last id.  The others are learned with the weights.

Copies of a model learn from parts of the corpus at the same time; their means
make the next one.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from meterflow.llm import textbytes as tb

#: Positions scored by a window, and how many ids before them it looks at.
BLOCK, CONTEXT = 64, 256
#: Bound of each query and key weight, so that no exponential overflows.
_MOST = np.float32(2.6)
#: Pairs of positions weighed at once: few enough for a core's cache.
_AT_ONCE = 1 << 18
#: How many of these lots make one step along the gradient.
_LOTS = 4


class Pairs:
    """How often an id follows another: ``first``, ``then`` and their count ``n``.

    ``total`` counts all pairs of each first id, also those not given here.
    """

    def __init__(self, first: np.ndarray, then: np.ndarray, n: np.ndarray, total: np.ndarray):
        self.table = tb.HashTable(len(n))
        self.n = np.zeros(len(self.table.keys), "f4")
        self.n[self.table.add(self._key(first, then))] = n
        self.total = total

    @staticmethod
    def _key(first, then):
        pair = (first.astype(np.uint64) << np.uint64(32)) + then.astype(np.uint64)
        return (pair + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def share(self, first: np.ndarray, then: np.ndarray,
              left_out: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The share of ``then`` after ``first``, 0 if not given here, and which are given.

        ``left_out`` of its occurrences don't count.
        """
        slot, found = self.table.find(self._key(first, then))
        n = np.where(found, self.n[slot], 0) - left_out
        return (np.maximum(n, 0) / np.maximum(self.total[first] - left_out, 1)).astype("f4"), found


@dataclass
class Model:
    """Tables with a row for each known id, then one for unknown ids and one for padding.

    The last column of ``query``, ``key`` and ``value`` is fixed: it keeps padding
    from being seen and adds up the attention of each position.
    """

    row: np.ndarray  #: row of each id
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    near: np.ndarray  #: weight of each distance
    mix: np.ndarray  #: the distributions, a column for each; the second is left to pairs of ids
    held: np.ndarray  #: each id's share in the distributions so far, fading
    past: np.ndarray  #: squared slopes so far of ``query`` with ``own``, and ``key`` with ``value``
    near_past: np.ndarray

    def __post_init__(self):
        self.context = len(self.near) - BLOCK
        back = self.context + np.arange(BLOCK)[:, None] - np.arange(len(self.near))
        self.back, self.causal = np.maximum(back, 0), back >= 0
        self.pull_near()

    def pull_near(self) -> None:
        """Follow a change of ``near``."""
        self.bias = np.exp(self.near)[self.back] * self.causal

    def weigh(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention of the last BLOCK of ``rows`` in each window, not yet divided by its sum,
        the mean value it gives with that sum, and the mixture for each position."""
        here = rows[:, -BLOCK:]
        look = self.query.take(here, 0) @ self.key.take(rows, 0).transpose(0, 2, 1)
        np.exp(look, out=look)
        look *= self.bias[:, -rows.shape[1]:]
        mean = look @ self.value.take(rows, 0)
        mean[..., :-1] /= mean[..., -1:]
        share = mean[..., :-1] + self.own.take(here, 0)
        np.exp(np.clip(share, -60, 60, out=share), out=share)
        share /= share.sum(-1, keepdims=True)
        return look, mean, share

    def score(self, pairs: Pairs, ids: np.ndarray, bounds: np.ndarray,
              end_id: int) -> tuple[np.ndarray, ...]:
        """The log10 probability of each text, its end included, as far as ``pairs`` tells.

        Each id is scored once, with ``context`` ids or more before it unless the
        text begins there.  Also returns the steps between ids that ``pairs`` lacks:
        the n + 1 places where texts begin and end among them, both ids, and by what
        part of itself each occurrence of the pair raises the probability.
        """
        # A text is read as: end, its ids, end.  All but the first are scored.
        sizes = np.diff(bounds) + 1
        begins = np.cumsum(sizes + 1) - sizes - 1
        read = np.full(int((sizes + 1).sum()) + BLOCK, end_id, np.int64)
        read[tb.runs(begins + 1, sizes - 1)] = ids
        rows, (follows, found) = self.row[read], pairs.share(read[:-1], read[1:])
        chance, weight = np.ones(len(read), "f4"), np.zeros(len(read), "f4")

        blocks = -(-sizes // BLOCK)
        ahead = tb.runs(np.zeros(len(sizes), np.int64), blocks) * BLOCK
        first, stop = np.repeat(begins, blocks) + ahead, np.repeat(begins + sizes, blocks)
        seen = np.minimum(ahead, self.context)
        step = max(1, _AT_ONCE // (BLOCK * len(self.near)))
        for before in np.unique(seen).tolist():
            own = np.flatnonzero(seen == before)
            for i in range(0, len(own), step):
                at = first[own[i:i + step], None]
                _, _, share = self.weigh(rows[at + np.arange(-before, BLOCK)])
                here = at + np.arange(BLOCK)
                mix = self.mix.take(rows[here + 1], 0)
                mix[..., 1] = follows[here]
                inside = here < stop[own[i:i + step], None]
                chance[here[inside]] = np.einsum("btk,btk->bt", share, mix)[inside]
                weight[here[inside]] = share[..., 1][inside]
        chance = np.maximum(chance, 1e-30)
        logs = np.log10(chance, dtype=np.float64)
        lacking = np.flatnonzero(~found & (weight[:-1] > 0))
        first = read[lacking]
        return (np.add.reduceat(logs, begins) if len(begins) else np.zeros(0),
                np.searchsorted(lacking, np.append(begins, len(read))), first, read[lacking + 1],
                weight[lacking] / chance[lacking] / np.maximum(pairs.total[first], 1))

    def learn(self, windows: np.ndarray, follows: np.ndarray, rate: float = 0.5) -> np.ndarray:
        """Follow the gradient over ``windows``; how often each row was seen.

        Windows have ``context`` + BLOCK + 1 ids, -1 before a text's start or after
        its end; ``follows`` is the share of the last BLOCK ids after those before them.
        The rate falls for rows seen often; the distributions are re-estimated from
        each id's share in them.
        """
        n = len(self.key)
        coded = np.where(windows < 0, self.row.dtype.type(n - 1), self.row[windows])
        # A window that begins with its text has padding first, which needn't be looked at.
        padding = (windows[:, :self.context] < 0).sum(1) // BLOCK * BLOCK
        parts = []
        for skipped in np.unique(padding).tolist():
            own = np.flatnonzero(padding == skipped)
            size = max(1, _AT_ONCE // (BLOCK * (len(self.near) - skipped)))
            parts += [(skipped, own[i:i + size]) for i in range(0, len(own), size)]
        order = np.random.default_rng(len(parts)).permutation(len(parts))
        for i in range(0, len(parts), _LOTS):
            near, lots = np.zeros(self.bias.shape, "f4"), []
            for skipped, own in (parts[k] for k in order[i:i + _LOTS]):
                rows = coded[own, skipped:]
                pull, *lot = self._slopes(rows[:, :-1], rows[:, -BLOCK:], follows[own])
                near[:, skipped:] += pull
                lots.append(lot)
            seen, here, target, ahead, behind, owed = map(np.concatenate, zip(*lots))
            self._step(0, ("query", "own"), here, ahead, rate)
            self._step(1, ("key", "value"), seen, behind, rate)
            slope = np.bincount(self.back.ravel(), near.ravel(), len(self.near))
            self.near_past += slope ** 2
            self.near -= rate * slope / np.sqrt(self.near_past)
            np.clip(self.near, -20, 20, out=self.near)
            self.pull_near()
            self.held *= np.float32(0.99 ** (len(target) / 2048))
            rows, sums = _by_row(target, owed)
            self.held[rows] += sums
            self.estimate()
        return np.bincount(coded[:, :-1].ravel(), minlength=n)

    def _slopes(self, seen: np.ndarray, target: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, ...]:
        """The slope of each place in ``bias``; the ids seen, scored from and scored; the slopes
        of ``query`` with ``own`` and of ``key`` with ``value``; the ``target`` ids' shares in
        the distributions."""
        here = seen[:, -BLOCK:]
        look, mean, share = self.weigh(seen)
        mix = self.mix.take(target, 0)
        mix[..., 1] = follows
        real = (target < len(self.key) - 1)[..., None]
        joint = share * mix + np.float32(1e-30)
        owed = joint / joint.sum(-1, keepdims=True) * real
        off = share * real - owed
        level = (off * mean[..., :-1]).sum(-1, keepdims=True)
        part = np.concatenate([off, -level], -1) / mean[..., -1:]
        pull = part @ self.value.take(seen, 0).transpose(0, 2, 1)
        pull *= look
        queries, keys = self.query.take(here, 0)[..., :-1], self.key.take(seen, 0)[..., :-1]
        ahead = np.concatenate([pull @ keys, off], -1)
        behind = np.empty((*seen.shape, queries.shape[-1] + off.shape[-1]), "f4")
        np.matmul(pull.transpose(0, 2, 1), queries, out=behind[..., :queries.shape[-1]])
        np.matmul(look.transpose(0, 2, 1), part[..., :-1], out=behind[..., queries.shape[-1]:])
        return (pull.sum(0), seen.ravel(), here.ravel(), target.ravel(),
                *(x.reshape(-1, x.shape[-1]) for x in (ahead, behind, owed)))

    def _step(self, k: int, names: tuple[str, str], at: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Move two tables, whose slopes lie side by side."""
        rows, slopes = _by_row(at, slopes)
        width = getattr(self, names[0]).shape[1] - 1
        for j, (name, slope) in enumerate(zip(names, (slopes[:, :width], slopes[:, width:]))):
            self.past[rows, 2 * k + j] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            table = getattr(self, name)
            moved = table[rows, :slope.shape[1]] - slope * (
                rate / np.sqrt(self.past[rows, 2 * k + j]))[:, None]
            table[rows, :slope.shape[1]] = np.clip(moved, -_MOST, _MOST) if j == 0 else moved

    def estimate(self) -> None:
        """Take the distributions from the shares so far."""
        mass = self.held[:, 1:] + self.mix[:, :1] * 5
        mass[-1] = 0
        self.mix[:, 1:] = mass / mass.sum(0)

    def copy(self) -> "Model":
        return replace(self, **{k: getattr(self, k).copy() for k in (*_TABLES, *_WHOLE, "mix")})

    def sums(self, seen: np.ndarray, windows: int) -> np.ndarray:
        """What ``merge`` needs of a copy that learned from ``windows`` windows, in one row."""
        return np.concatenate([seen, [windows],
                               *((getattr(self, k) * seen[:, None]).ravel() for k in _TABLES),
                               *((getattr(self, k) * windows).ravel() for k in _WHOLE)]).astype("f4")

    def merge(self, sums: np.ndarray) -> None:
        """Take the means of copies whose ``sums`` were added up.

        A row of weights counts by how often each copy saw it, all else by windows.
        """
        seen, windows, at = sums[:len(self.key)], sums[len(self.key)], len(self.key) + 1
        for name in (*_TABLES, *_WHOLE):
            table = getattr(self, name)
            part = sums[at:at + table.size].reshape(table.shape)
            at += table.size
            if name in _WHOLE:
                table[:] = part / windows
            else:
                table[seen > 0] = part[seen > 0] / seen[seen > 0, None]
        self.estimate()
        self.pull_near()


_TABLES, _WHOLE = ("query", "key", "value", "own", "past"), ("held", "near", "near_past")


def _by_row(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in ``at`` and the sums of their ``values``."""
    order = np.argsort(at, kind="stable")
    rows = at[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[first], np.add.reduceat(values.take(order, 0), first, axis=0)


def start(counts: np.ndarray, context: int = CONTEXT, parts: int = 8, width: int = 8,
          seed: int = 1) -> Model:
    """A model that has learned nothing but ``counts``, each id's occurrences in the corpus."""
    random = np.random.default_rng(seed)
    known = np.flatnonzero(counts)
    row = np.full(len(counts), len(known), np.min_scalar_type(len(known) + 1))  # short ones sort faster
    row[known] = np.arange(len(known))
    n = len(known) + 2
    plain = np.append(counts[known], [0, 0]) + 0.5
    plain /= plain[:-2].sum() + 0.5 * (len(counts) - len(known))
    draw = lambda *shape: random.normal(0, 0.3, shape).astype("f4")
    fixed = lambda table, x: np.append(table, np.full((n, 1), x, "f4"), 1)
    mix = np.repeat(plain[:, None], parts, 1).astype("f4")
    mix[:-2, 1:] *= random.uniform(0.5, 1.5, (n - 2, parts - 1)).astype("f4")
    mix[:, 1:] /= mix[:, 1:].sum(0)
    key = fixed(draw(n, width), 0)
    key[-1, -1] = -1e4
    near = -np.log1p(np.arange(context + BLOCK, dtype="f4"))
    return Model(row, fixed(draw(n, width), 1), key, fixed(draw(n, parts), 1), draw(n, parts), near,
                 mix, mix * 1000, np.full((n, 4), 1e-3, "f4"), np.full(len(near), 1e-3, "f4"))
