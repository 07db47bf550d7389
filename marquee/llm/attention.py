"""A small causal self-attention model over subwords, in numpy.

One layer with one head and a feed-forward step reads up to ``WINDOW`` subwords and predicts the class of the next one.
Which member of the class follows is told by how often it followed the last subword in the corpus.  Classes are
groups of subwords with like neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Subwords in a window, and those at its start that are only read.  Windows overlap by these, so each subword is predicted once.
WINDOW, CONTEXT = 32, 8
WIDTH, HIDDEN = 16, 32
#: Subwords that the model tells apart.  Slot 0 is the end of a text, the last one stands for all rarer subwords.
SLOTS, CLASSES = 2048, 64
#: How many occurrences the overall frequency of a subword counts for, beside those after the last subword.
PRIOR = 20
#: Windows of a training step.
BATCH = 64
#: Windows that are scored at once, few enough to stay in the processor's cache.
SCORED = 64
RATE = 3e-3
#: Hides later subwords from earlier ones.
LATER = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)[CONTEXT:]
#: How far back each subword lies from each that predicts.
BACK = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :], 0)[CONTEXT:]
#: Where the pairs of numbers of each subword's embedding lie.
PAIRS = np.arange(SLOTS * WIDTH // 2).reshape(SLOTS, WIDTH // 2)


def shapes() -> dict[str, tuple[int, ...]]:
    return {
        "embed": (SLOTS, WIDTH), "place": (WINDOW, WIDTH), "back": (WINDOW,), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "join": (WIDTH, WIDTH),
        "up": (WIDTH, HIDDEN), "up_bias": (HIDDEN,), "down": (HIDDEN, WIDTH),
        "class": (WIDTH, CLASSES), "class_bias": (CLASSES,),
    }


def unflatten(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Named views of one array of all weights."""
    named, at = {}, 0
    for name, shape in shapes().items():
        size = int(np.prod(shape))
        named[name] = weights[at : at + size].reshape(shape)
        at += size
    return named


def like_neighbours(pairs: np.ndarray) -> np.ndarray:
    """The class of each slot, from ``pairs[a, b]``, how often slot ``b`` follows ``a``: k-means over both neighbours."""
    sides = []
    for table in (pairs, pairs.T):
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / max(table.sum(), 1)
        ratio = np.log(np.maximum((table + 0.5) / (expected + 0.5), 1)).astype(np.float32)
        axes, values, _ = np.linalg.svd(ratio @ np.random.default_rng(0).normal(size=(SLOTS, 96)).astype(np.float32), full_matrices=False)
        sides.append(axes * values)
    points = np.concatenate(sides, 1)
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-9
    weight = np.sqrt(pairs.sum(0) + 1)
    centres = points[np.argsort(-weight, kind="stable")[:CLASSES]]
    for _ in range(20):
        label = np.argmax(points @ centres.T, 1)
        centres = np.stack([np.bincount(label, weight * column, CLASSES) for column in points.T], 1)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    return label


def member_chances(pairs: np.ndarray, label: np.ndarray) -> np.ndarray:
    """``[a, b]``: the logarithm of the probability of slot ``b`` after ``a``, among the slots of its class."""
    counts = pairs.sum(0) + 0.1
    overall = counts / np.bincount(label, counts, CLASSES)[label]
    of_class = pairs @ np.eye(CLASSES, dtype=np.float32)[label]
    return np.log((pairs + PRIOR * overall) / (of_class[:, label] + PRIOR)).astype(np.float32)


def first_weights(counts: np.ndarray) -> np.ndarray:
    """Weights before training, which predict every class as often as ``counts`` says."""
    weights = np.random.default_rng(0).normal(0, 0.1, sum(int(np.prod(s)) for s in shapes().values())).astype(np.float32)
    named = unflatten(weights)
    named["class_bias"][:] = np.log((counts + 0.1) / (counts.sum() + 0.1 * CLASSES))
    named["back"][:] = 0
    named["up_bias"][:] = 0
    return weights


def flat(a: np.ndarray) -> np.ndarray:
    """All rows under each other: one product of all is faster than one for each window."""
    return a.reshape(-1, a.shape[-1])


def turned(a: np.ndarray) -> np.ndarray:
    """The last two axes swapped, in memory too, which makes products faster."""
    return np.ascontiguousarray(a.swapaxes(-1, -2))


def summed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``flat(a).T @ flat(b)`` in eight parts, which stay in the processor's cache.  Windows have a multiple of eight rows."""
    a, b = a.reshape(8, -1, a.shape[-1]), b.reshape(8, -1, b.shape[-1])
    return (a.transpose(0, 2, 1) @ b).sum(0)


def powers(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of logits, in place, and the sums of the last axis.  Trained logits are far below float32's limit of 88."""
    np.exp(logits, out=logits)
    return logits, (flat(logits) @ np.ones(logits.shape[-1], np.float32)).reshape(*logits.shape[:-1], 1)


def windows_of(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the overlapping windows of each text start, and each one's text; ``bounds`` are those of ``framed`` texts."""
    number = -(-(np.diff(bounds) - CONTEXT - 1) // (WINDOW - CONTEXT))
    text = np.repeat(np.arange(len(number)), number)
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    return bounds[text] + nth * (WINDOW - CONTEXT), text


def framed(slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with as many ends before each as a window only reads, and one after it."""
    before = (CONTEXT + 2) * np.arange(len(bounds))
    out = np.zeros(len(slots) + before[-1], slots.dtype)
    out[np.arange(len(slots)) + np.repeat(before[:-1], np.diff(bounds)) + CONTEXT + 1] = slots
    return out, bounds + before


class Attention:
    """The model with given weights.  Texts are ``framed`` sequences of slots."""

    def __init__(self, weights: np.ndarray, label: np.ndarray):
        self.weights, self.label = weights, label
        self.w = unflatten(weights)

    def hidden(self, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """What is known after each slot from ``CONTEXT`` on, for the windows in the rows, and the values on the way there."""
        w = self.w
        x = w["embed"].take(slots, 0)
        x += w["place"]
        late, windows = flat(x[:, CONTEXT:]), (len(slots), -1, WIDTH)
        q, k, v = (a.reshape(windows) for a in (late @ (w["query"] * np.float32(WIDTH**-0.5)), flat(x) @ w["key"], flat(x) @ w["value"]))
        seen = q @ turned(k)
        seen += w["back"][BACK] + LATER
        seen, total = powers(seen)
        mixed = seen @ v
        mixed /= total
        h = flat(mixed) @ w["join"]
        h += late
        up = h @ w["up"]
        up += w["up_bias"]
        np.maximum(up, np.zeros_like(up), out=up)
        known = up @ w["down"]
        known += h
        return known.reshape(windows), up, h, mixed, seen, total, q, k, v, x, late

    def classes(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much likelier than usual each class is to follow, how likely it usually is, and the sum of their products."""
        often = np.exp(self.w["class_bias"])
        classes = flat(known) @ self.w["class"]
        np.exp(classes, out=classes)
        return classes, often, classes @ often

    def scores(self, slots: np.ndarray, bounds: np.ndarray, members: np.ndarray) -> np.ndarray:
        """The natural logarithm of each text's probability."""
        starts, text = windows_of(bounds)
        padded = np.append(slots, np.zeros(WINDOW + 1, slots.dtype))
        label, place = self.label[padded], np.arange(WINDOW)
        found = np.empty((len(starts), WINDOW - CONTEXT), np.float32)
        for at in range(0, len(starts), SCORED):
            own = starts[at : at + SCORED, None] + place
            classes, often, total = self.classes(self.hidden(padded[own])[0])
            target = label[own[:, CONTEXT:] + 1].ravel()
            found[at : at + SCORED] = (classes[np.arange(len(target)), target] * often[target] / total).reshape(len(own), -1)
        place = starts[:, None] + place[CONTEXT:]
        found = np.log(np.maximum(found, 1e-30, out=found), out=found)
        found += members[padded[place], padded[place + 1]]
        found[place + 1 >= bounds[text + 1][:, None]] = 0
        return np.bincount(text, found.sum(1, dtype=np.float64), len(bounds) - 1)


class Trainer:
    """Trains weights in place with Adam."""

    def __init__(self, weights: np.ndarray, label: np.ndarray):
        self.model = Attention(weights, label)
        self.mean, self.square, self.steps = np.zeros_like(weights), np.zeros_like(weights), 0
        self.gradient = np.zeros_like(weights)
        self.g = unflatten(self.gradient)

    def step(self, slots: np.ndarray, real: np.ndarray) -> None:
        """One step on windows of ``WINDOW + 1`` slots; ``real`` marks those after ``CONTEXT`` that belong to the text."""
        w, g, gradient = self.model.w, self.g, self.gradient
        g["embed"][:] = 0
        known, up, h, mixed, seen, total, q, k, v, x, late = self.model.hidden(slots[:, :-1])
        seen /= total
        # Sums over long columns are products with ones, which are several times faster.
        column = lambda a: np.ones(a.size // a.shape[-1], np.float32) @ flat(a)

        classes, often, total = self.model.classes(known)
        target = self.model.label[slots[:, CONTEXT + 1 :]].ravel()
        classes[np.arange(len(target)), target] -= total / often[target]
        share = real.ravel() / (total * np.float32(max(real.sum(), 1)))
        g["class"][:], g["class_bias"][:] = summed(flat(known) * share[:, None], classes) * often, share @ classes * often
        d_known = classes @ turned(w["class"] * often)
        d_known *= share[:, None]

        g["down"][:] = summed(up, d_known)
        d_up = d_known @ turned(w["down"])
        d_up *= up > 0
        g["up"][:], g["up_bias"][:] = summed(h, d_up), column(d_up)
        d_h = d_up @ turned(w["up"])
        d_h += d_known
        g["join"][:] = summed(mixed, d_h)
        d_mixed = (d_h @ turned(w["join"])).reshape(mixed.shape)
        d_seen = d_mixed @ turned(v)
        d_seen -= np.einsum("abc,abc->ab", d_mixed, mixed)[..., None]
        d_seen *= seen
        g["back"][:] = np.bincount(BACK.ravel(), column(d_seen.reshape(len(slots), -1)), WINDOW)
        # Those of keys and values lie side by side, so that later products take both at once.
        d_q, d_both = flat(d_seen @ k), np.empty((*x.shape[:2], 2 * WIDTH), np.float32)
        np.matmul(d_seen.transpose(0, 2, 1), q, out=d_both[..., :WIDTH])
        np.matmul(seen.transpose(0, 2, 1), d_mixed, out=d_both[..., WIDTH:])
        scale = np.float32(WIDTH**-0.5)
        g["query"][:], (g["key"][:], g["value"][:]) = summed(late, d_q) * scale, np.split(summed(x, d_both), 2, 1)
        d_x = (flat(d_both) @ np.concatenate([w["key"].T, w["value"].T])).reshape(x.shape)
        d_h += d_q @ (turned(w["query"]) * scale)
        d_x[:, CONTEXT:] += d_h.reshape(mixed.shape)
        g["place"][:] = column(d_x.reshape(len(slots), -1)).reshape(WINDOW, WIDTH)
        # Two numbers are added at a time, as the parts of a complex one.
        np.add.at(g["embed"].reshape(-1).view(np.complex64), PAIRS.take(slots[:, :-1], 0).ravel(), d_x.reshape(-1).view(np.complex64))

        self.steps += 1
        gradient *= np.float32(0.1)
        self.mean *= np.float32(0.9)
        self.mean += gradient
        gradient *= gradient
        self.square *= np.float32(0.99)
        self.square += gradient
        scale = RATE / (1 - 0.9**self.steps) * (1 - 0.99**self.steps) ** 0.5
        change = np.sqrt(self.square, out=gradient)
        change += np.float32(1e-8)
        np.divide(self.mean, change, out=change)
        change *= np.float32(scale)
        self.model.weights -= change
