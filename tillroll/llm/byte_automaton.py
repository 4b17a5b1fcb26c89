"""One deterministic automaton that finds the matches of many rules in one pass over bytes.

A rule's pattern becomes a set of places (one for each character it names) with
the places that may follow each. Subset construction turns the places of all
rules into states, minimisation merges states that behave alike, and the result
is one array of transitions. Patterns know literals, escapes, [classes],
(groups), ``|``, ``?``, ``*`` and ``+``, all over ASCII.

Matches of a rule are leftmost, longest and don't overlap, as with ``re.finditer``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np


class Rule(NamedTuple):
    """What is searched: ``head``, then one character or more of the class ``tail``.

    A match doesn't count, but takes its text, if its last part has fewer than
    ``least`` characters or all of it fewer than ``shortest``. The first limit is
    part of the automaton, which grows with it; it suits matches that are mostly
    too short. No whole match may fit into the head of another.
    """

    kind: str
    head: str
    tail: str
    least: int = 1
    shortest: int = 0
    any_case: bool = False


class Part(NamedTuple):
    """A piece of a pattern: whether it may be empty, its first and its last places."""

    empty: bool
    first: frozenset[int]
    last: frozenset[int]


NOTHING = Part(True, frozenset(), frozenset())
#: A token is a character, an escape or a class.
TOKEN = re.compile(rb"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]])+\]|.", re.DOTALL)


class Places:
    """The places of one rule, and its states as sets of places."""

    def __init__(self, rule: Rule):
        self.case = re.IGNORECASE if rule.any_case else 0
        self.chars: list[frozenset[int]] = []
        self.after: list[set[int]] = []
        self.tokens = TOKEN.findall(rule.head.encode("ascii"))[::-1]
        whole = self.choice()
        if self.tokens:
            raise ValueError(f"unbalanced bracket in {rule.head!r}")
        self.tail = range(len(self.chars), len(self.chars) + rule.least)
        for _ in self.tail:
            run = self.place(rule.tail.encode("ascii"))
            whole = self.join(whole, run)
        self.join(run, run)
        self.first = whole.first
        # Short matches only matter where a later match could reach back into them.
        self.counted = self.tail if rule.head else self.tail[-1:]

    def place(self, token: bytes) -> Part:
        one = re.compile(token, self.case | re.DOTALL)
        self.chars.append(frozenset(c for c in range(128) if one.fullmatch(bytes([c]))))
        self.after.append(set())
        here = frozenset([len(self.chars) - 1])
        return Part(False, here, here)

    def join(self, a: Part, b: Part) -> Part:
        for p in a.last:
            self.after[p] |= b.first
        first = a.first | b.first if a.empty else a.first
        return Part(a.empty and b.empty, first, a.last | b.last if b.empty else b.last)

    def choice(self) -> Part:
        part = self.sequence()
        while self.tokens and self.tokens[-1] == b"|":
            self.tokens.pop()
            other = self.sequence()
            part = Part(part.empty or other.empty, part.first | other.first, part.last | other.last)
        return part

    def sequence(self) -> Part:
        part = NOTHING
        while self.tokens and self.tokens[-1] not in (b"|", b")"):
            part = self.join(part, self.repeated())
        return part

    def repeated(self) -> Part:
        token = self.tokens.pop()
        part = self.choice() if token == b"(" else self.place(token)
        if token == b"(" and (not self.tokens or self.tokens.pop() != b")"):
            raise ValueError("unbalanced bracket")
        while self.tokens and self.tokens[-1] in (b"?", b"*", b"+"):
            sign = self.tokens.pop()
            if sign != b"?":
                self.join(part, part)
            part = part._replace(empty=part.empty or sign != b"+")
        return part

    def step(self, state: frozenset[int], char: int) -> tuple[frozenset[int], bool | None]:
        """The next state, and whether a match that ends before ``char`` counts (None: none ends)."""
        follow = {q for p in state for q in self.after[p] if char in self.chars[q]}
        within = [p for p in state if p in self.tail]
        if within and follow:
            return frozenset(follow), None
        # A match in its last part leaves no room for another one to begin.
        follow |= {p for p in self.first if char in self.chars[p]}
        begun = frozenset(p for p in follow if p in self.tail) or frozenset(follow)
        ended = within[0] if within and within[0] in self.counted else None
        return begun, None if ended is None else ended == self.tail[-1]

    def start(self, data: bytes, end: int, free: int) -> int:
        """Where the longest match that ends at ``end`` and begins at ``free`` or later begins."""
        found, before = end, {self.tail[-1]}
        for at in range(end - 1, free - 1, -1):
            here = {p for p in before if data[at] in self.chars[p]}
            if not here:
                break
            if here & self.first:
                found = at
            before = set().union(*(self.before(p) for p in here))
        return found

    def before(self, place: int) -> set[int]:
        return {p for p, after in enumerate(self.after) if place in after}


class Automaton(NamedTuple):
    """Transitions of all rules together. A state is the index of its first transition."""

    symbols: bytes  # of each byte, the number of its group of bytes that all rules treat alike
    step: list[int]
    events: int  # from this state on, matches end where the state is entered
    ended: dict[int, tuple[tuple[int, bool], ...]]  # those matches: the rule, whether it counts


def merged(table: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The number of each state's group: states of one kind that no input tells apart."""
    groups = kinds
    while True:
        seen = np.column_stack([groups, groups[table]])
        finer = np.unique(seen, axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == groups.max():
            return finer
        groups = finer


def build(rules: Sequence[Places]) -> Automaton:
    """The smallest automaton that follows all rules at once."""
    alike = [tuple(tuple(c in chars for chars in r.chars) for r in rules) for c in range(256)]
    groups = {pattern: n for n, pattern in enumerate(dict.fromkeys(alike))}
    members = [alike.index(pattern) for pattern in groups]
    rows = [cache(lambda state, r=r: [r.step(state, char) for char in members]) for r in rules]
    begin = (tuple(frozenset() for _ in rules), ())
    states, table = {begin: 0}, []
    for sets, _ in (queue := [begin]):
        row = []
        for after in zip(*(r(s) for r, s in zip(rows, sets, strict=True)), strict=True):
            reached, counts = zip(*after, strict=True)
            ended = tuple((k, c) for k, c in enumerate(counts) if c is not None) 
            state = (reached, ended)
            if state not in states:
                states[state] = len(states)
                queue.append(state)
            row.append(states[state])
        table.append(row)
    outputs = {ended: n for n, ended in enumerate(sorted({e for _, e in states}))}
    group = merged(np.array(table), np.array([outputs[e] for _, e in states]))
    # States in which nothing ends come first, the one at the beginning before all.
    named = dict(zip(group.tolist(), states, strict=True))
    order = sorted(named, key=lambda g: (named[g][1] != (), g != group[0]))
    place = {g: n * len(members) for n, g in enumerate(order)}
    some = {g: n for n, g in enumerate(group.tolist())}
    step = [place[group[t]] for g in order for t in table[some[g]]]
    ended = {place[g]: named[g][1] for g in order if named[g][1]}
    return Automaton(bytes(groups[a] for a in alike), step, min(ended, default=len(step)), ended)


class Scanner:
    """Finds the matches of ``rules`` in texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.places = [Places(rule) for rule in rules]
        self.automaton = build(self.places)

    def ends(self, data: bytes) -> Iterator[tuple[int, int, bool]]:
        """End, rule and whether it counts, of each match in ``data``."""
        symbols, step, events, ended = self.automaton
        state = 0
        for at, symbol in enumerate((data + b"\xff").translate(symbols)):
            state = step[state + symbol]
            if state >= events:
                for rule, counts in ended[state]:
                    yield at, rule, counts

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end (in characters) of each match that counts, by start and rule."""
        data = text.encode()
        free = [0] * len(self.rules)
        found = []
        for end, rule, counts in self.ends(data):
            start = self.places[rule].start(data, end, free[rule]) if counts else end
            if counts and end - start >= self.rules[rule].shortest:
                found.append((start, rule, end))
            free[rule] = end
        if found and len(data) != len(text):
            found = in_characters(data, found)
        return [(self.rules[rule].kind, start, end) for start, rule, end in sorted(found)]


def in_characters(data: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The same matches with their places counted in characters instead of bytes."""
    chars, last, count = {}, 0, 0
    for at in sorted({x for start, _, end in found for x in (start, end)}):
        count += len(data[last:at].decode())
        chars[at] = count
        last = at
    return [(chars[start], rule, chars[end]) for start, rule, end in found]
