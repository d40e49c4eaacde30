"""Minimal word acceptors as arrays, and their composition with a one-edit transducer.

Words are rows of numbers of one length. Equal endings share their states, and the
words below a state are numbered, so a path through an acceptor gives the number of
its word without spelling it.
"""

from __future__ import annotations

import numpy as np

from tooltally.llm.textbytes import mixed


def ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``first``, each with the index of its range."""
    of = np.repeat(np.arange(len(first)), count)
    return of, np.arange(len(of)) + np.repeat(first - np.cumsum(count) + count, count)


class Acceptor:
    """The minimal automaton of ``words``: distinct rows in order.

    State 0 accepts; every other state's moves stand together, by label. ``skip``
    counts the words of a state that come before those of the move."""

    def __init__(self, words: np.ndarray) -> None:
        n, length = words.shape
        differ = words[1:] != words[:-1]
        shared = np.concatenate([[-1], differ.argmax(1)]) if n else np.zeros(0, np.int64)
        below, state = np.arange(n), np.zeros(n, np.int64)
        first, label, target, skip = [np.zeros(2, np.int64)], [], [], []
        states, moves = 1, 0
        for depth in range(length - 1, -1, -1):
            nodes = np.flatnonzero(shared < depth)
            parent = np.searchsorted(nodes, below, "right") - 1
            letter = words[below, depth].astype(np.int64)
            ends = np.append(np.flatnonzero(np.diff(parent)) + 1, len(parent))
            begins = np.append(0, ends[:-1])
            # States with the same moves are one.
            look = np.add.reduceat(mixed(mixed(letter.astype(np.uint64)) + state.astype(np.uint64)), begins) if n else np.zeros(0, np.uint64)
            _, kept, same = np.unique(look, return_index=True, return_inverse=True)
            order = np.argsort(kept)
            number = np.empty(len(kept), np.int64)
            number[order] = np.arange(len(kept))
            kept = kept[order]
            size = ends[kept] - begins[kept]
            at = ranges(begins[kept], size)[1]
            first.append(moves + np.cumsum(size))
            label.append(letter[at])
            target.append(state[at])
            skip.append(below[at] - nodes[parent[at]])
            below, state = nodes, number[same] + states
            states, moves = states + len(kept), moves + len(at)
        self.root = int(state[0]) if n else 0
        self.first = np.concatenate(first)
        self.label, self.target, self.skip = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (label, target, skip))
        self.width = int(words.max(initial=0)) + 1
        self.keys = np.repeat(np.arange(states), np.diff(self.first)) * self.width + self.label

    def moves(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All moves of ``states``, each with the index of its state."""
        return ranges(self.first[states], self.first[states + 1] - self.first[states])

    def move(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The move of each state by a label, and whether there is one."""
        if not len(self.keys):
            return np.zeros(len(states), np.int64), np.zeros(len(states), bool)
        key = states * self.width + labels
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, (self.keys[at] == key) & (labels < self.width)


def _together(a: Acceptor, b: Acceptor, p: np.ndarray, q: np.ndarray, banned: np.ndarray | None = None):
    """Where states ``p`` and ``q`` go by the same label: index, both next states, words skipped in both."""
    of, t = a.moves(p)
    s, found = b.move(q[of], a.label[t])
    if banned is not None:
        found &= a.label[t] != banned[of]
    of, t, s = of[found], t[found], s[found]
    return of, a.target[t], b.target[s], a.skip[t], b.skip[s]


def _replaced(a: Acceptor, p: np.ndarray):
    """Where two different labels lead from each state."""
    of, t = a.moves(p)
    i, s = ranges(t + 1, a.first[p[of] + 1] - t - 1)
    return of[i], a.target[t[i]], a.target[s], a.skip[t[i]], a.skip[s]


def _inserted(a: Acceptor, b: Acceptor, p: np.ndarray, q: np.ndarray):
    """Where ``q`` reads one label more before both go on. The next label differs from it, so that a run grows in one way only."""
    of, t = b.moves(q)
    i, to_p, to_q, skip_a, skip_b = _together(a, b, p[of], b.target[t], b.label[t])
    return of[i], to_p, to_q, skip_a, skip_b + b.skip[t[i]]


def one_edit_apart(a: Acceptor, b: Acceptor, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of ``a`` and ``b`` that differ by exactly one edit after their first label.

    Words of ``a`` have ``length`` labels. If ``b`` is ``a``, one label is replaced
    and each pair comes once; else ``b`` has one label more."""
    # Composed states before (0) and after (1) the edit; arcs lead from one label's states to the next one's.
    states = [(np.array([a.root]), np.array([b.root])), (np.zeros(0, np.int64), np.zeros(0, np.int64))]
    steps = []
    for depth in range(length + 1):
        (p, q), edited = states
        if depth < length:
            found = [(0, 0, *_together(a, b, p, q)), (1, 1, *_together(a, b, *edited))]
            if depth:
                found.append((0, 1, *(_replaced(a, p) if a is b else _inserted(a, b, p, q))))
        else:
            found = [(1, 1, np.arange(len(edited[0])), *edited, *np.zeros((2, len(edited[0])), np.int64))]
            if a is not b:
                of, t = b.moves(q)
                found.append((0, 1, of, p[of], b.target[t], np.zeros(len(t), np.int64), b.skip[t]))
        states, arcs, before = [], [], 0
        for stage in (0, 1):
            some = [x for x in found if x[1] == stage]
            source, to_p, to_q, skip_a, skip_b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(
                *[(of + (len(p) if had else 0), *rest) for had, _, of, *rest in some])) if some else np.zeros((5, 0), np.int64)
            key, target = np.unique(to_p * len(b.first) + to_q, return_inverse=True)
            states.append((key // len(b.first), key % len(b.first)))
            arcs.append((source, target + before, skip_a, skip_b))
            before += len(key)
        steps.append([np.concatenate(x) for x in zip(*arcs)])
    # Drop what leads to no accepted pair, from the end; then follow every path that is left.
    live = np.arange(len(states[0][0]) + len(states[1][0])) >= len(states[0][0])
    for i in range(len(steps) - 1, -1, -1):
        source, target, skip_a, skip_b = (x[live[steps[i][1]]] for x in steps[i])
        order = np.argsort(source, kind="stable")
        steps[i] = [x[order] for x in (source, target, skip_a, skip_b)]
        live = np.zeros(len(steps[i - 1][1]) + 1 if i else 1, bool)
        live[source] = True
    at = u = v = np.zeros(1, np.int64)
    for source, target, skip_a, skip_b in steps:
        lo, hi = np.searchsorted(source, at), np.searchsorted(source, at, "right")
        of, t = ranges(lo, hi - lo)
        at, u, v = target[t], u[of] + skip_a[t], v[of] + skip_b[t]
    return u, v
