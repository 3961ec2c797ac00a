"""A small causal self-attention language model in numpy.

The model reads subword ids and predicts the next one in three steps: a
group of classes and a class of that group, both by attention over the
previous ids, then the id within the class by frequency. Frequent ids have a
class of their own. Only the classes of one group are compared at a time, so
an id takes far less time than there are classes.

What frequencies and classes need is counted over the whole corpus and
passed in. The weights can be trained in several places at once: each starts
from the same model, and the changes are averaged.

Texts are cut into blocks. Each block attends to itself, under a causal
mask, and to the whole block before it. So every id is scored once, with at
least one block of context where the text has it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from pooltrack.llm.vector_dedup import fit_centres

BLOCK = 16
WIDTH = 16
#: Groups of classes, with as many classes in each; most classes hold one frequent id.
GROUPS = 16
CLASSES, OWN_CLASS = GROUPS ** 2, 192
#: Most frequent ids whose followers tell the other ids' classes.
BEFORE = 32
#: Blocks scored at once, few enough for the processor's cache.
BATCH = 256
#: Blocks of a run, which are trained on together, and runs per training step.
RUN, STEP_RUNS = 4, 96

#: Which of the keys (block before, own block) each place of a block may see, and how far away they are.
PLACE, KEY = np.arange(BLOCK)[:, None], np.arange(-BLOCK, BLOCK)[None, :]
ONES, SCALE, LOG2_E = np.ones(2 * BLOCK, np.float32), np.float32(WIDTH ** -0.5), np.float32(np.log2(np.e))
ALLOWED, DISTANCE = KEY <= PLACE, np.clip(PLACE - KEY, 0, 2 * BLOCK - 1)


def id_classes(counts: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id, and its log-probability within the class.

    ``counts`` says how often each id occurs, and a row of ``before`` how
    often an id follows each of a few frequent ones. The most frequent ids
    are alone in their class. The others are grouped by what precedes them.
    """
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), CLASSES - 1)
    classes[order[:OWN_CLASS]] = np.arange(min(OWN_CLASS, len(order)))
    rest = order[OWN_CLASS:][counts[order[OWN_CLASS:]] > 0]
    if len(rest):
        other = counts[rest, None] - before[rest].sum(1, keepdims=True)
        shape = np.sqrt(np.concatenate([before[rest], np.maximum(other, 0)], 1)) + 1e-3
        shape /= np.linalg.norm(shape, axis=1, keepdims=True)
        centres = fit_centres(shape, CLASSES - 1 - OWN_CLASS)
        classes[rest] = OWN_CLASS + (shape @ centres.T).argmax(1)
    weight = counts + 0.05
    total = np.bincount(classes, weight, CLASSES)
    return classes.astype(np.uint8), np.log(weight / total[classes])


@dataclass
class AttentionModel:
    embedding: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    nearness: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    classes: np.ndarray
    within: np.ndarray

    TRAINED = ("embedding", "query", "key", "value", "nearness", "output", "bias")

    @classmethod
    def start(cls, counts: np.ndarray, before: np.ndarray, seed: int = 5) -> AttentionModel:
        """An untrained model; the arguments are those of ``id_classes``."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, WIDTH ** -0.5, shape).astype(np.float32)
        classes, within = id_classes(counts, before)
        shares = np.bincount(classes, counts, CLASSES).reshape(GROUPS, GROUPS) + 1.0
        return cls(draw(len(counts), WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH),
                   np.zeros(2 * BLOCK, np.float32), draw(1 + GROUPS, 2 * WIDTH, GROUPS) * np.float32(0.1),
                   np.log(np.concatenate([shares.sum(1)[None], shares]) / shares.sum()).astype(np.float32), classes, within)

    def _folded(self) -> tuple[np.ndarray, np.ndarray]:
        """Matrices that make a query comparable with embeddings, and shares of what is read into outputs.

        Keys and values are products of embeddings too, so their matrices are
        multiplied once, with those that come after them, and not with every id.
        """
        output = self.output.copy()
        output[:, WIDTH:] = self.value @ output[:, WIDTH:]
        return self.query @ self.key.T * SCALE, output

    def _forward(self, seen: np.ndarray, first: np.ndarray, target: np.ndarray) -> tuple:
        """What attention reads and gives, and the shares of the groups and of the classes in the target's group.

        The arguments are those that ``blocks`` gives.
        """
        x = self.embedding.take(seen, 0).reshape(len(seen), -1, BLOCK, WIDTH)
        pairs, (compare, output) = _pairs(x), self._folded()
        z = np.empty((*first.shape, BLOCK, 2 * WIDTH), np.float32)
        z[..., :WIDTH] = x[:, 1:]
        q = (z.reshape(-1, 2 * WIDTH)[:, :WIDTH] @ (compare * LOG2_E)).reshape(*first.shape, BLOCK, WIDTH)
        weights = _power(q @ pairs.transpose(0, 1, 3, 2))
        weights *= np.where(ALLOWED, np.exp(self.nearness)[DISTANCE], np.float32(0))
        weights[(*np.nonzero(first), slice(None), slice(0, BLOCK))] = 0
        sums = weights @ ONES[:, None]
        np.divide(weights @ pairs, sums, out=z[..., WIDTH:])

        # All rows choose a group; then they are sorted by their target's group and choose a class of it.
        group, place = np.divmod(self.classes.take(target.ravel()), np.uint8(GROUPS))
        order = np.argsort(group, kind="stable")
        size = len(order)
        z = z.reshape(size, -1)
        z = np.concatenate([z, z.take(order, 0)])
        ends = np.cumsum([0, size, *np.bincount(group, minlength=GROUPS)]).tolist()
        parts = [(at, slice(*part)) for at, part in enumerate(zip(ends, ends[1:])) if part[0] < part[1]]
        shares, output, bias = np.empty((2 * size, GROUPS), np.float32), output * LOG2_E, self.bias * LOG2_E
        for at, part in parts:
            np.matmul(z[part], output[at], out=shares[part])
            shares[part] += bias[at]
        _power(shares)
        shares /= (shares @ ONES[:GROUPS])[:, None]
        return x, q, weights, sums, z, shares, order, parts, np.arange(0, shares.size, GROUPS) + np.concatenate([group, place.take(order)])

    def _gradients(self, seen: np.ndarray, first: np.ndarray, target: np.ndarray) -> dict[str, tuple]:
        """For each part of the model: which rows of it have a slope, and the slopes."""
        x, q, weights, sums, z, error, order, parts, goal = self._forward(seen, first, target)
        pairs, (compare, output) = _pairs(x), self._folded()
        size = len(order)
        known = target.ravel() >= 0
        error.reshape(-1)[goal] -= 1
        error *= (np.concatenate([known, known.take(order)]) * np.float32(1 / max(1, np.count_nonzero(known))))[:, None]
        dz, doutput, bias = np.empty_like(z), np.zeros_like(output), np.zeros_like(self.bias)
        for at, part in parts:
            np.matmul(error[part], output[at].T, out=dz[part])
            np.matmul(z[part].T, error[part], out=doutput[at])
            np.matmul(np.ones(part.stop - part.start, np.float32), error[part], out=bias[at])
        back = np.empty_like(order)
        back[order] = np.arange(size)
        dz = dz[:size] + dz[size:].take(back, 0)
        value = np.tensordot(doutput[:, WIDTH:], self.output[:, WIDTH:], ([0, 2], [0, 2]))
        doutput[:, WIDTH:] = self.value.T @ doutput[:, WIDTH:]

        # Slopes of the scores and the weights lie side by side, as both lead to the same embeddings.
        both = np.empty((*first.shape, 2 * BLOCK, 2 * BLOCK), np.float32)
        reads = np.empty((*first.shape, 2 * BLOCK, WIDTH), np.float32)
        dscores, dout = both[:, :, :BLOCK], reads[:, :, BLOCK:]
        both[:, :, BLOCK:] = weights
        np.multiply(q, 1 / LOG2_E, out=reads[:, :, :BLOCK])
        np.divide(dz[:, WIDTH:].reshape(q.shape), sums, out=dout)
        np.matmul(dout, pairs.transpose(0, 1, 3, 2), out=dscores)
        dscores -= ((dz[:, WIDTH:] * z[:size, WIDTH:]) @ ONES[:WIDTH]).reshape(sums.shape) / sums
        dscores *= weights
        nearness = np.bincount(DISTANCE.ravel(), dscores.sum((0, 1)).ravel(), 2 * BLOCK).astype(np.float32)
        dq = (dscores @ pairs).reshape(-1, WIDTH)
        dcompare = z[:size, :WIDTH].T @ dq * SCALE
        dpairs = both.transpose(0, 1, 3, 2) @ reads
        dx = np.zeros_like(x)
        dx[:, 1:] = (dz[:, :WIDTH] + dq @ compare.T).reshape(q.shape)
        dx[:, 1:] += dpairs[:, :, BLOCK:]
        dx[:, :-1] += dpairs[:, :, :BLOCK]
        order = np.sort(seen.ravel().astype(np.int64) << 32 | np.arange(seen.size))
        read = order >> 32
        starts = np.flatnonzero(np.diff(read, prepend=-1))
        slopes = {"query": dcompare @ self.key, "key": dcompare.T @ self.query, "value": value,
                  "nearness": nearness, "output": doutput, "bias": bias}
        return {"embedding": (read[starts], np.add.reduceat(dx.reshape(-1, WIDTH).take(order & 0xFFFFFFFF, 0), starts, 0)),
                **{name: (slice(None), slope) for name, slope in slopes.items()}}

    def train(self, texts: list[np.ndarray], steps: int, seed: int = 6) -> None:
        """Steps on random blocks of the texts."""
        read = blocks(texts, self.end)
        rng, pace = np.random.default_rng(seed), Pace(self)
        for step in range(steps):
            pick = rng.integers(0, len(read[0]), STEP_RUNS)
            pace.step(self, *(part[pick] for part in read), 0.01 * min(1.0, 2 * (1 - step / steps)))

    def copy(self) -> AttentionModel:
        return replace(self, **{name: getattr(self, name).copy() for name in self.TRAINED})

    def weights(self) -> np.ndarray:
        """All trained weights, in rows as wide as an embedding."""
        return np.concatenate([getattr(self, name).reshape(-1, WIDTH) for name in self.TRAINED])

    def change(self, rows: np.ndarray, by: np.ndarray) -> None:
        """Add ``by`` to the given rows of ``weights()``."""
        whole, at = self.weights(), 0
        whole[rows] += by
        for name in self.TRAINED:
            part = getattr(self, name)
            part[...] = whole[at:at + part.size // WIDTH].reshape(part.shape)
            at += part.size // WIDTH

    @property
    def end(self) -> int:
        """The id after the last one: starts and ends every text."""
        return len(self.classes) - 1

    def log10_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of each text's ids followed by the end, given the start."""
        owner = np.repeat(np.arange(len(texts)), [len(t) // BLOCK + 1 for t in texts])
        scores = []
        for seen, first, target in zip(*(part[:, None] for part in blocks(texts, self.end, BATCH))):
            *_, shares, order, _, goal = self._forward(seen, first, target)
            picked = np.log(shares.take(goal))
            picked[order] += picked[len(order):]
            scores.append(np.where(target.ravel() >= 0, picked[:len(order)] + self.within[target.ravel()], 0).reshape(-1, BLOCK).sum(-1))
        return np.bincount(owner, np.concatenate([*scores, np.empty(0)])[:len(owner)], len(texts)) / np.log(10)


class Pace:
    """Adam: steps along the mean slope, longer where slopes are small.

    Ids that a step did not read keep their embeddings, so its time doesn't
    depend on the size of the vocabulary.
    """

    def __init__(self, model: AttentionModel) -> None:
        self.steps = 0
        self.mean = {name: np.zeros_like(getattr(model, name)) for name in model.TRAINED}
        self.square = {name: np.zeros_like(getattr(model, name)) for name in model.TRAINED}

    def step(self, model: AttentionModel, seen: np.ndarray, first: np.ndarray, target: np.ndarray, rate: float) -> None:
        self.steps += 1
        rate *= np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        for name, (at, slope) in model._gradients(seen, first, target).items():
            self.mean[name][at] = mean = self.mean[name][at] * np.float32(0.9) + slope * np.float32(0.1)
            self.square[name][at] = square = self.square[name][at] * np.float32(0.99) + np.square(slope) * np.float32(0.01)
            getattr(model, name)[at] -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-8))


def _power(scores: np.ndarray) -> np.ndarray:
    """Two to the ``scores``, in their place; larger ones than 60 could not be added up, and smaller ones than -60 would vanish."""
    if scores.size and (scores.max() > 60 or scores.min() < -60):
        np.clip(scores, -60, 60, out=scores)
    return np.exp2(scores, out=scores)


def _pairs(rows: np.ndarray) -> np.ndarray:
    """Each block but the first of a run with the one before it, without copying them."""
    runs, count, _, width = rows.shape
    return np.lib.stride_tricks.as_strided(rows, (runs, count - 1, 2 * BLOCK, width), rows.strides, writeable=False)


def blocks(texts: list[np.ndarray], end: int, run: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of blocks: the ids read, with the block before the run; whether each block starts a text; the ids to predict (-1: none)."""
    sizes = np.array([len(t) // BLOCK + 1 for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    size = -(-starts[-1] // run) * run
    read = np.full((size + 1) * BLOCK, end, np.int32)
    target = np.full(size * BLOCK, -1, np.int32)
    for text, start in zip(texts, (starts * BLOCK).tolist()):
        read[start + BLOCK + 1:start + BLOCK + 1 + len(text)] = text
        target[start:start + len(text)] = text
        target[start + len(text)] = end
    first = np.zeros(size, bool)
    first[starts[:-1]] = True
    seen = np.lib.stride_tricks.as_strided(read, (size // run, (run + 1) * BLOCK), (run * BLOCK * read.itemsize, read.itemsize), writeable=False)
    return seen, first.reshape(-1, run), target.reshape(-1, run * BLOCK)
