"""Suffix order of texts larger than memory, by induced sorting with queues that spill to disk.

A suffix is of type L if it is larger than the next one and S otherwise; an S suffix behind an L suffix is
a cut.  The pieces between cuts are sorted and numbered, and if pieces repeat, the string of their numbers is
sorted the same way.  The sorted cuts then induce the order of all L suffixes in one rising sweep, and these
that of all S suffixes in one falling sweep: the suffix one to the left of the smallest one known so far is
the next of its first character.

The queue entries carry the length of the prefix that a suffix shares with the one before it.  It is one more
than the least such length between the two suffixes that induced them.
"""

from __future__ import annotations

import pickle
import tempfile
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

#: Entries that a queue holds in memory.
IN_MEMORY = 500_000
BLOCK = 5_000


class SpillQueue:
    """A priority queue of tuples; beyond ``in_memory`` entries the larger half goes to a temporary file.

    The files have no name and vanish with the task.
    """

    def __init__(self, in_memory: int = IN_MEMORY):
        self.heap: list[tuple] = []
        self.in_memory = in_memory
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, entry: tuple) -> None:
        heappush(self.heap, entry)
        if len(self.heap) > self.in_memory:
            self.heap.sort()
            half = len(self.heap) // 2
            rest = self._stored(self.heap[half:])
            del self.heap[half:]
            heappush(self.runs, (next(rest), len(self.runs), rest))

    @staticmethod
    def _stored(entries: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for i in range(0, len(entries), BLOCK):
            pickle.dump(entries[i: i + BLOCK], file, pickle.HIGHEST_PROTOCOL)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while True:
                    try:
                        yield from pickle.load(file)
                    except EOFError:
                        return

        return read()

    def head(self) -> tuple | None:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            first, number, rest = heappop(self.runs)
            following = next(rest, None)
            if following is not None:
                heappush(self.runs, (following, number, rest))
            return first
        return heappop(self.heap)


class _Shared:
    """The least shared length since any earlier step."""

    def __init__(self) -> None:
        self.times, self.least, self.last = [0], [0], {}

    def step(self, time: int, shared: int) -> None:
        while self.least and self.least[-1] >= shared:
            self.least.pop()
            self.times.pop()
        self.least.append(shared)
        self.times.append(time)

    def since(self, char: int, time: int) -> int:
        """Least length after the last call for ``char``; -1 at the first call."""
        before = self.last.get(char)
        self.last[char] = time
        return -1 if before is None else self.least[bisect_right(self.times, before)]


def _common(text: Sequence[int], a: int, b: int, most: int) -> int:
    """How many elements the suffixes at ``a`` and ``b`` share, up to ``most``."""
    if text[a: a + most] == text[b: b + most]:
        return min(most, len(text) - max(a, b))
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        if text[a + low: a + middle] == text[b + low: b + middle]:
            low = middle
        else:
            high = middle
    return low


def _cuts(text: Sequence[int]) -> array:
    """Positions of S suffixes behind L suffixes, from right to left; the last element counts as one."""
    found, rising, after = array("q", [len(text) - 1]), False, text[-1]
    for i in range(len(text) - 2, -1, -1):
        char = text[i]
        if char != after:
            if char > after and rising:
                found.append(i + 1)
            rising = char < after
        after = char
    return found


def _sorted_cuts(text: Sequence[int], in_memory: int) -> array:
    cuts = _cuts(text)
    pieces, width = SpillQueue(in_memory), 4
    end = cuts[0]
    for number, start in enumerate(cuts):
        # A piece that is the beginning of another one is the larger: there the other goes on falling.
        piece = b"".join([c.to_bytes(width) for c in text[start: end + 1]]) + b"\xff" * width if number else b""
        pieces.push((piece, number))
        end = start
    names, name, last = array("I", bytes(4 * len(cuts))), -1, None
    order = array("q")
    while pieces.head():
        piece, number = pieces.pop()
        if piece != last:
            name, last = name + 1, piece
        names[len(cuts) - 1 - number] = name
        order.append(cuts[number])
    if name + 1 == len(cuts):
        return order
    cuts.reverse()
    return array("q", [cuts[i] for i, _ in sorted_suffixes(names, 0, in_memory)][::-1])


def sorted_suffixes(text: Sequence[int], most: int, in_memory: int = IN_MEMORY) -> Iterator[tuple[int, int]]:
    """``(position, shared)`` of all suffixes, largest first.

    ``text`` must end with an element smaller than all others.  ``shared`` is the length of the prefix in
    common with the suffix yielded before, counted up to ``most``; 0 for ``most`` asks for the order alone.
    """
    if len(text) == 1:
        yield 0, 0
        return
    cuts = _sorted_cuts(text, in_memory)
    larger = SpillQueue(in_memory)  # L suffixes by first character, then in order of arrival
    done = SpillQueue(in_memory)  # the same, to be read from the largest on
    lengths, time, before, was_large, next_cut = _Shared(), 0, None, False, 0
    while next_cut < len(cuts) or larger.head():
        time += 1
        head = larger.head()
        is_large = bool(head) and (next_cut == len(cuts) or head[0] <= text[cuts[next_cut]])
        if is_large:
            char, _, at, shared = larger.pop()
            done.push((-char, -time, at, shared))
        else:
            at, next_cut = cuts[next_cut], next_cut + 1
            char = text[at]
        if most:
            if before is None or text[before] != char:
                shared = 0
            elif not (is_large and was_large):
                shared = _common(text, before, at, most)
            lengths.step(time, shared)
            before, was_large = at, is_large
        if at and text[at - 1] >= char:
            left = text[at - 1]
            larger.push((left, time, at - 1, min(most, lengths.since(left, time) + 1) if most else 0))
    del cuts

    smaller = SpillQueue(in_memory)  # S suffixes, largest character first
    lengths, time, before, was_small, carried = _Shared(), 0, None, False, 0
    while done.head() or smaller.head():
        time += 1
        small, large = smaller.head(), done.head()
        is_small = bool(small) and (not large or small[0] <= large[0])
        char, _, at, shared = smaller.pop() if is_small else done.pop()
        char = -char
        if most:
            # An L suffix carries what it shares with the next smaller one, an S suffix with the next larger.
            own = shared
            if before is None or text[before] != char:
                shared = 0
            elif is_small != was_small:
                shared = _common(text, before, at, most)
            elif not is_small:
                shared = carried
            carried, was_small, before = own, is_small, at
            lengths.step(time, shared)
        yield at, shared
        if at and (text[at - 1] < char or text[at - 1] == char and is_small):
            left = text[at - 1]
            smaller.push((-left, time, at - 1, min(most, lengths.since(left, time) + 1) if most else 0))
    yield len(text) - 1, 0
