"""T-occurrence search over the inverted lists of one segment of documents, inside a task.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008). Here a list stands for all shingles that have it, and counts with that weight.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# The paper's coefficient for choosing how many lists count as long.
_MU = 0.0085

WeightedList = tuple[list[int], int]


class ShingleSet(NamedTuple):
    """A document as the weights of its shared lists. ``root`` names what it is linked to so far."""

    doc: int
    root: int
    size: int
    weights: dict[int, int]


class InvertedIndex:
    """Finds the sets whose Jaccard similarity with a query is at least ``percent`` / 100."""

    def __init__(self, members: Iterable[ShingleSet], percent: int):
        self.members = list(members)
        self._percent = percent
        self._least_size = min((member.size for member in self.members), default=0)
        self._lists = defaultdict(list)
        for number, member in enumerate(self.members):
            for key in member.weights:
                self._lists[key].append(number)

    def matches(
        self, query: ShingleSet, wanted: Callable[[ShingleSet], bool]
    ) -> Iterator[ShingleSet]:
        """The similar members that are ``wanted`` when their turn comes, found one by one."""

        def required_for(size: int) -> int:
            return -(-self._percent * (query.size + size) // (100 + self._percent))

        def required(number: int) -> float:
            member = self.members[number]
            return required_for(member.size) if wanted(member) else math.inf

        known = filter(self._lists.__contains__, query.weights)
        lists = [(self._lists[key], query.weights[key]) for key in known]
        least_size = max(self._least_size, -(-self._percent * query.size // 100))
        return (
            self.members[at]
            for at in divide_skip(lists, required_for(least_size), required)
        )


def divide_skip(
    lists: list[WeightedList], threshold: int, required: Callable[[int], float]
) -> Iterator[int]:
    """The numbers whose lists weigh what is ``required`` of each, which is ``threshold`` or more.

    The longest lists are set aside while they weigh less than the threshold. Whatever reaches it
    must then turn up in the short lists, and only those numbers are looked up in the long ones.
    """
    if sum(weight for _, weight in lists) < threshold:
        return
    short = sorted(lists, key=lambda entry: len(entry[0]))
    allowance = min(threshold - 1, threshold / (_MU * math.log2(len(short[-1][0])) + 1))
    long, long_weight = [], 0
    while long_weight + short[-1][1] <= allowance:
        long.append(short.pop())
        long_weight += long[-1][1]

    for number, weight in merge_skip(short, threshold - long_weight):
        slack = weight + long_weight - required(number)
        for numbers, weight in reversed(long):
            if slack < 0:
                break
            at = bisect_left(numbers, number)
            if at == len(numbers) or numbers[at] != number:
                slack -= weight
        if slack >= 0:
            yield number


def merge_skip(lists: list[WeightedList], threshold: int) -> Iterator[tuple[int, int]]:
    """Merge sorted lists through a heap into the numbers that reach a weight, with that weight.

    Heads are popped until they weigh enough. No number below the last of them can reach the
    threshold, so the popped lists skip ahead to it by binary search.
    """
    heap = [(numbers[0], which) for which, (numbers, _) in enumerate(lists)]
    heapq.heapify(heap)
    while heap:
        least = target = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == target):
            target, which = heapq.heappop(heap)
            popped.append(which)
            weight += lists[which][1]
        if weight < threshold:
            return
        if least == target:
            yield target, weight
            target += 1
        for which in popped:
            numbers = lists[which][0]
            if (at := bisect_left(numbers, target)) < len(numbers):
                heapq.heappush(heap, (numbers[at], which))


def link_similar_sets(members: list[ShingleSet], percent: int) -> list[ShingleSet]:
    """Give the members that chains of similar sets connect the same root.

    The search starts from the last member. One that has been reached needn't be found again, so
    the index shrinks as it goes on, and a group of near copies costs about one query in all.
    """
    unreached = {member.doc: member for member in members}
    index = InvertedIndex(members, percent)
    connected = []
    while unreached:
        root, start = unreached.popitem()
        frontier = [start]
        while frontier:
            query = frontier.pop()
            connected.append(query._replace(root=root))
            if 2 * len(unreached) < len(index.members):
                index = InvertedIndex(unreached.values(), percent)
            for match in index.matches(query, lambda member: member.doc in unreached):
                frontier.append(unreached.pop(match.doc))
    return connected
