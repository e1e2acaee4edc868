"""One deterministic automaton for many byte patterns.

Rules are regular expressions over bytes. They become one non-deterministic automaton
that may start a match anywhere; subset construction makes it deterministic and Moore's
refinement merges equal states. The result is a transition array that reads any number of
rules in one pass.

Some bytes lead back to the start from every state. Between two of them a text can be read
on its own, so a whole batch of texts falls into thousands of short runs, and NumPy
advances all runs by one byte at a time.
"""

from __future__ import annotations

import re
from re import _parser as regex_parser

import numpy as np

# With fewer runs than this still unread, a plain loop is faster than array steps.
FEW_RUNS = 48


class _Nfa:
    """Thompson's construction over the parsed form of a pattern."""

    def __init__(self):
        self.free: list[list[int]] = []  # moves that read nothing
        self.reads: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.reads.append([])
        return len(self.free) - 1

    def _read(self, start: int, letters: frozenset[int]) -> int:
        end = self.state()
        self.reads[start].append((letters, end))
        return end

    def add(self, start: int, items, fold: bool) -> int:
        """Append the parsed ``items`` behind ``start``; returns the state after them."""
        for op, arg in items:
            name = str(op)
            if name == "LITERAL":
                letters = {arg}
                if fold:
                    letters |= {ord(chr(arg).lower()), ord(chr(arg).upper())}
                start = self._read(start, frozenset(letters))
            elif name == "IN":
                start = self._read(start, _letters(arg))
            elif name == "SUBPATTERN":
                _, on, off, inner = arg
                start = self.add(start, inner, (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
            elif name == "BRANCH":
                end = self.state()
                for inner in arg[1]:
                    self.free[self.add(start, inner, fold)].append(end)
                start = end
            elif name == "MAX_REPEAT":
                low, high, inner = arg
                for _ in range(low):
                    start = self.add(start, inner, fold)
                if high is regex_parser.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.free[start] += [loop, end]
                    self.free[self.add(loop, inner, fold)] += [loop, end]
                    start = end
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(start, inner, fold)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"patterns may not use {name}")
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _letters(items) -> frozenset[int]:
    found: set[int] = set()
    for op, arg in items:
        if str(op) == "LITERAL":
            found.add(arg)
        elif str(op) == "RANGE":
            found.update(range(arg[0], arg[1] + 1))
        elif str(op) != "NEGATE":
            raise ValueError(f"classes may not use {op}")
    negated = any(str(op) == "NEGATE" for op, _ in items)
    return frozenset(range(256)) - found if negated else frozenset(found)


def _merge_equal(moves: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Moore's refinement: states stay together while they accept alike and every byte
    class takes them to states that are together."""
    _, group = np.unique(accepts, return_inverse=True)
    n = 0
    while group.max() + 1 > n:
        n = group.max() + 1
        _, first, group = np.unique(np.column_stack([group, group[moves]]), axis=0,
                                    return_index=True, return_inverse=True)
        group = group.ravel()
    order = np.argsort(accepts[first] != 0, kind="stable")  # accepting states last
    rank = np.argsort(order)
    kept = first[order]
    return rank[group[moves[kept]]], accepts[kept], rank[group[0]]


class Automaton:
    """``patterns``: up to 62 byte patterns; bit i of a result stands for pattern i."""

    def __init__(self, patterns: list[bytes]):
        nfa = _Nfa()
        root = nfa.state()
        ends = {}
        for i, pattern in enumerate(patterns):
            entry = nfa.state()
            nfa.free[root].append(entry)
            ends[nfa.add(entry, regex_parser.parse(pattern), False)] = 1 << i
        sets = sorted({letters for reads in nfa.reads for letters, _ in reads}, key=sorted)
        signature = np.array([[b in s for s in sets] for b in range(256)])
        _, self.byte_class = np.unique(signature, axis=0, return_inverse=True)
        self.byte_class = self.byte_class.ravel().astype(np.uint8)
        sample = [int(np.argmax(self.byte_class == c)) for c in range(self.byte_class.max() + 1)]

        always = nfa.closure([root])
        names, todo, moves = {always: 0}, [always], []
        for current in todo:
            row = []
            for byte in sample:
                after = nfa.closure([t for s in current for letters, t in nfa.reads[s] if byte in letters]) | always
                if after not in names:
                    names[after] = len(names)
                    todo.append(after)
                row.append(names[after])
            moves.append(row)
        accepts = np.array([sum(bit for s, bit in ends.items() if s in states) for states in todo], np.int64)
        moves, self.accepts, self.start = _merge_equal(np.array(moves), accepts)
        self.first_accepting = int(np.argmax(self.accepts != 0))
        self.resets = (moves == self.start).all(axis=0)[self.byte_class]
        self.n_classes = moves.shape[1]
        # States are stored as row offsets, so that a step is one addition and one look-up.
        self.moves = (moves * self.n_classes).ravel().astype(np.intp)

    def scan(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """Read ``data``, the joined bytes of several texts that begin at ``starts``. Returns
        (begin, end, patterns) for every run between resets in which a pattern matches."""
        cuts = np.flatnonzero(self.resets[data])
        begins = np.union1d(cuts + 1, starts)
        begins = begins[begins < len(data)]
        if not len(begins):
            return []
        sizes = np.diff(begins, append=len(data))
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[order], sizes[order]
        classes = self.byte_class[data]
        alive = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 2), "left")
        states = np.full(len(sizes), self.start * self.n_classes, np.intp)
        limit, found, step = self.first_accepting * self.n_classes, {}, 0
        while alive[step] > FEW_RUNS:
            n = alive[step]
            now = self.moves[states[:n] + classes[begins[:n] + step]]
            states[:n] = now
            for lane in np.flatnonzero(now >= limit).tolist():
                found[lane] = found.get(lane, 0) | int(self.accepts[now[lane] // self.n_classes])
            step += 1
        moves = self.moves.tolist() if alive[step] else []
        for lane in range(alive[step]):
            state = int(states[lane])
            for c in classes[begins[lane] + step:begins[lane] + sizes[lane]].tolist():
                state = moves[state + c]
                if state >= limit:
                    found[lane] = found.get(lane, 0) | int(self.accepts[state // self.n_classes])
        return sorted((int(begins[i]), int(begins[i] + sizes[i]), bits) for i, bits in found.items())
