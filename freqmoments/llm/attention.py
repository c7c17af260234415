"""A small causal self-attention model over the subword ids of a corpus.

Ids are dealt to `GROUPS` groups: the most frequent ones alone, the others by
frequency. Counts of neighbouring groups say what follows a token, and attention
over the tokens before it corrects that. Within its group an id has the share
that the corpus gives it after the group before. A text is read in overlapping
windows, each of which scores the tokens after its first `CONTEXT`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: Groups of ids, and how many of them hold one frequent id alone.
GROUPS, ALONE = 128, 96
#: Tokens in a window, and those at its start that are context only.
WINDOW, CONTEXT = 64, 16
SCORED = WINDOW - CONTEXT
#: Numbers that the model keeps of a token as query, as key and as value.
WIDTH = 16
#: Windows computed together.
BATCH = 64
#: Adam's step size and decay rates.
STEP, DECAY = 0.01, (0.9, 0.99)
#: How many tokens the share of an id in its group counts for beside those seen after one group.
PRIOR = 10
#: Stands for no token, before the beginning of a text and after its end.
NOTHING = GROUPS
#: 1 where a query (row) may look at a key: at itself and what lies before.
PAST = (np.arange(WINDOW) <= np.arange(CONTEXT, WINDOW)[:, None]).astype(np.float32)
#: How far each key lies before each query.
BEHIND = np.maximum(np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW), 0)

#: Shapes of the trained tables: a row per group, one number per distance, and from values to scores.
SHAPES = {"query": (GROUPS + 1, WIDTH), "key": (GROUPS + 1, WIDTH), "value": (GROUPS + 1, WIDTH), "distance": (WINDOW,), "out": (WIDTH, GROUPS)}
SIZES = {name: int(np.prod(shape)) for name, shape in SHAPES.items()}
ENDS = dict(zip(SIZES, np.cumsum(list(SIZES.values())).tolist()))
#: No number in a table gets further from 0, so that no exponential leaves the range of 32 bits.
LIMIT = 2.5


class Vocabulary(NamedTuple):
    """The group of each id, and the logarithm (base 10) of its share of the group: everywhere, and
    with a row for each group that can come before. The last id is the end."""

    group: np.ndarray
    share: np.ndarray
    share_after: np.ndarray | None = None


class Model(NamedTuple):
    """Logarithms of how often each group follows each other one, and the trained tables in a row."""

    follows: np.ndarray
    weights: np.ndarray


class Space:
    """Arrays that one batch after another is computed in, as fresh memory takes longer than the sums do."""

    def __init__(self):
        self.kept = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """The array of this name, with whatever it held before."""
        size = int(np.prod(shape))
        if name not in self.kept or self.kept[name].size < size:
            self.kept[name] = np.empty(size, np.float32)
        return self.kept[name][:size].reshape(shape)


def tables(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views of a row of numbers as the tables in `SHAPES`."""
    return {name: weights[ENDS[name] - SIZES[name] : ENDS[name]].reshape(shape) for name, shape in SHAPES.items()}


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Groups for ids with these counts in the corpus; each id counts once more than it was seen."""
    counts = counts + 1.0
    order = np.argsort(-counts[:-1], kind="stable")
    group = np.zeros(len(counts), np.uint8)
    alone, rest = order[: ALONE - 1], order[ALONE - 1 :]
    group[alone] = np.arange(1, 1 + len(alone))
    mass = np.cumsum(counts[rest])
    if len(rest):
        group[rest] = ALONE + np.minimum((mass - counts[rest]) / mass[-1] * (GROUPS - ALONE), GROUPS - ALONE - 1).astype(np.uint8)
    whole = np.bincount(group, counts, GROUPS)
    return Vocabulary(group, np.log10(counts / whole[group]))


def before(text: np.ndarray) -> np.ndarray:
    """The group before each one in a text; the end comes before the first."""
    return np.concatenate((np.zeros(1, np.uint8), text[:-1]))


def pairs(text: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each id in a text, the group before and itself in one number."""
    return before(group[text]).astype(np.int64) * len(group) + text


def with_neighbours(words: Vocabulary, counts: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """`words` with the shares that ids have after each group, by how often each of `pairs`
    occurs, and how often each pair of groups does."""
    after = counts.reshape(GROUPS, -1).astype(np.float32)
    groups = np.stack([np.bincount(words.group, row, GROUPS) for row in after])
    after += PRIOR * 10 ** words.share.astype(np.float32)
    for row, whole in zip(after, groups):
        row /= (whole + PRIOR)[words.group]
    return words._replace(share_after=np.log10(after, out=after)), groups


def start(counts: np.ndarray) -> Model:
    """A model that knows how often each group follows each, and whose attention has no effect yet."""
    counts = counts.reshape(GROUPS, GROUPS).astype(float)
    single = counts.sum(0) + 0.01
    follows = np.log((counts + single / single.sum()) / (counts.sum(1, keepdims=True) + 1))
    weights = np.random.default_rng(0).normal(0, 0.3, sum(SIZES.values())).astype(np.float32)
    tables(weights)["distance"][:] = tables(weights)["out"][:] = 0
    return Model(np.vstack((follows, np.zeros(GROUPS))).astype(np.float32), weights)


def windows(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows over one text's groups, its end included, and the groups that each has to predict."""
    rows = -(-len(text) // SCORED)
    line = np.full(CONTEXT + rows * SCORED + 1, NOTHING, np.uint8)
    line[CONTEXT] = 0  # the end of the text before
    line[CONTEXT + 1 : CONTEXT + 1 + len(text)] = text
    seen = np.lib.stride_tricks.sliding_window_view(line, WINDOW)[: rows * SCORED : SCORED]
    return seen, line[CONTEXT + 1 :].reshape(rows, SCORED)


class Pass(NamedTuple):
    """What `forward` found: how much each place looks at each key, what that sums up to, the state
    and, for each place scored, the exponentials of all groups' scores with their sums."""

    attention: np.ndarray
    whole: np.ndarray
    state: np.ndarray
    scores: np.ndarray
    sums: np.ndarray


def with_ones(value: np.ndarray) -> np.ndarray:
    """The table of values with a column of ones, which adds attention up. What stands for no token has zeros only."""
    out = np.ones((GROUPS + 1, WIDTH + 1), np.float32)
    out[:, :WIDTH] = value
    out[NOTHING] = 0
    return out


def turned(table: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The rows of `table` for each window's groups, as the columns of one small matrix a window."""
    return np.ascontiguousarray(np.take(table, seen, 0).transpose(0, 2, 1))


def forward(model: Model, seen: np.ndarray, space: Space | None = None) -> Pass:
    """The model over a batch of windows. What it finds lies in `space` until that is used again."""
    space = space or Space()
    t, last = tables(model.weights), seen[:, CONTEXT:]
    attention = np.matmul(np.take(t["query"], last, 0), turned(t["key"], seen), out=space("attention", *last.shape, WINDOW))
    np.exp(attention, out=attention)
    attention *= np.exp(t["distance"])[BEHIND] * PAST
    mixed = attention @ np.take(with_ones(t["value"]), seen, 0)
    whole = mixed[:, :, WIDTH:] + np.float32(1e-30)
    state = mixed[:, :, :WIDTH] / whole
    scores = np.matmul(state, t["out"], out=space("scores", *last.shape, GROUPS))
    scores += np.take(model.follows, last, 0, out=space("follows", *last.shape, GROUPS), mode="clip")
    np.exp(scores, out=scores)
    scores = scores.reshape(-1, GROUPS)
    return Pass(attention, whole, state, scores, scores @ np.ones(GROUPS, np.float32))


def gradient(model: Model, seen: np.ndarray, wanted: np.ndarray, found: Pass, space: Space | None = None) -> np.ndarray:
    """The slope of the mean loss over the places that have a group to predict."""
    space = space or Space()
    t, slope, last, wanted = tables(model.weights), np.empty_like(model.weights), seen[:, CONTEXT:], wanted.ravel()
    g, value = tables(slope), with_ones(t["value"])
    real = (wanted != NOTHING).astype(np.float32)
    real /= max(real.sum(), 1)
    # The error of each place is its row here times its `share`.
    found.scores[np.arange(len(wanted)), np.where(wanted == NOTHING, 0, wanted)] -= found.sums
    error, share = found.scores.reshape(*last.shape, GROUPS), (real / found.sums).reshape(*last.shape, 1)
    g["out"][:] = ((found.state * share).transpose(0, 2, 1) @ error).sum(0)
    mixed = np.empty((*last.shape, WIDTH + 1), np.float32)
    np.multiply(error @ np.ascontiguousarray(t["out"].T), share / found.whole, out=mixed[:, :, :WIDTH])
    mixed[:, :, WIDTH] = -np.einsum("bqw,bqw->bq", mixed[:, :, :WIDTH], found.state)
    pull = np.matmul(mixed, turned(value, seen), out=space("pull", *last.shape, WINDOW))
    pull *= found.attention
    g["distance"][:] = np.bincount(BEHIND.ravel(), pull.sum(0).ravel(), WINDOW)
    both = space("both", *seen.shape, 2 * WIDTH)
    np.matmul(pull.transpose(0, 2, 1), np.take(t["query"], last, 0), out=both[:, :, :WIDTH])
    np.matmul(found.attention.transpose(0, 2, 1), mixed[:, :, :WIDTH], out=both[:, :, WIDTH:])
    g["query"][:] = by_group(last, pull @ np.take(t["key"], seen, 0), space)
    g["key"][:], g["value"][:] = np.split(by_group(seen, both, space), 2, axis=1)
    g["value"][NOTHING] = 0
    return slope


def by_group(groups: np.ndarray, rows: np.ndarray, space: Space) -> np.ndarray:
    """The sums of `rows` that belong to each group."""
    groups, out = groups.ravel(), np.zeros((GROUPS + 1, rows.shape[-1]), np.float32)
    counts = np.bincount(groups, minlength=GROUPS + 1)
    found, order = np.flatnonzero(counts), np.argsort(groups, kind="stable")
    rows = np.take(rows.reshape(len(groups), -1), order, 0, out=space("sorted", len(groups), rows.shape[-1]), mode="clip")
    out[found] = np.add.reduceat(rows, (np.cumsum(counts) - counts)[found], 0)
    return out


def batches(texts: Iterable[np.ndarray], size: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of all texts in a row, and what they have to predict, `size` at a time."""
    seen, wanted, count = [], [], 0
    for text in texts:
        a, b = windows(text)
        for low in range(0, len(a), size):
            seen.append(a[low : low + size])
            wanted.append(b[low : low + size])
            count += len(seen[-1])
            if count >= size:
                whole, goals = np.concatenate(seen), np.concatenate(wanted)
                yield whole[:size], goals[:size]
                seen, wanted, count = [whole[size:]], [goals[size:]], count - size
    if count:
        yield np.concatenate(seen), np.concatenate(wanted)


def train(model: Model, texts: Iterable[np.ndarray], step: float = STEP) -> tuple[Model, int]:
    """The model after one pass over the texts, given as groups, and how many windows they had."""
    weights, mean, spread, total, space = model.weights.copy(), 0.0, 0.0, 0, Space()
    for turn, (seen, wanted) in enumerate(batches(texts), 1):
        now = Model(model.follows, weights)
        slope = gradient(now, seen, wanted, forward(now, seen, space), space)
        mean = DECAY[0] * mean + (1 - DECAY[0]) * slope
        spread = DECAY[1] * spread + (1 - DECAY[1]) * slope * slope
        weights -= step * mean / (1 - DECAY[0] ** turn) / (np.sqrt(spread / (1 - DECAY[1] ** turn)) + 1e-8)
        np.clip(weights, -LIMIT, LIMIT, out=weights)
        total += len(seen)
    return Model(model.follows, weights), total


def log_chances(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The logarithm (base 10) of each text's chance as a row of groups."""
    sums, space = [], Space()
    for seen, wanted in batches(texts):
        found, goals = forward(model, seen, space), wanted.ravel()
        real = goals != NOTHING
        chance = found.scores[np.arange(len(goals)), np.where(real, goals, 0)] / found.sums
        sums.append(np.where(real, np.log10(np.maximum(chance, 1e-30)), 0).reshape(wanted.shape).sum(1, dtype=float))
    rows = np.array([-(-len(text) // SCORED) for text in texts])
    return np.add.reduceat(np.concatenate(sums), np.cumsum(rows) - rows) if len(texts) else np.zeros(0)
