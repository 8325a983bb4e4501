"""Suffix arrays in linear time, by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import repeat


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order.

    Suffixes are first grouped by their longest Lyndon prefix. Groups start as single
    letters and are taken from the highest down. The members of a group stand right after
    the prefix of the nearest earlier suffix that is still in a lower group, so they extend
    it; suffixes of one group that are extended equally often move into a new group just
    above. What is left after that is the order within groups: it is the order of the
    suffixes that follow the Lyndon prefixes, which are smaller and thus placed before."""
    n = len(text)
    letters = {c: g for g, c in enumerate(sorted(set(text)))}
    group = [letters[c] for c in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [len(m) for m in members]
    below, above = list(range(-1, len(letters) - 1)), list(range(1, len(letters) + 1))
    length, earlier, done = [1] * n, list(range(-1, n - 1)), [False] * n
    order, now = [], len(letters) - 1
    while now >= 0:
        own = members[now]
        if len(own) > size[now]:
            own = [i for i in own if group[i] == now]
        order.append(now)
        for i in own:
            done[i] = True
        extended = []
        for i in own:
            before = earlier[i]
            while before >= 0 and done[before]:
                before = earlier[before]
            earlier[i] = before
            if before >= 0:
                extended.append(before)
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in Counter(extended).items() if len(set(extended)) < len(extended) else zip(extended, repeat(1)):
            moves.setdefault((times, group[i]), []).append(i)
        for (times, old), moved in sorted(moves.items(), reverse=True) if len(moves) > 1 else moves.items():
            longer = times * length[own[0]]
            for i in moved:
                length[i] += longer
            if len(moved) == size[old]:  # the whole group is extended alike and stays one
                continue
            new, up = len(members), above[old]
            members.append(moved)
            size.append(len(moved))
            size[old] -= len(moved)
            below.append(old)
            above.append(up)
            above[old] = new
            below[up] = new
            for i in moved:
                group[i] = new
        now = below[now]

    first, at = [0] * len(members), 0
    for g in reversed(order):
        first[g] = at
        at += size[g]
    # Suffixes whose Lyndon prefixes end at one place differ in group, so their order here is free.
    slot, latest, next_one = [0] * n, [-1] * (n + 1), [-1] * n
    for i, long in enumerate(length):
        next_one[i] = latest[i + long]
        latest[i + long] = i
    for rank in range(-1, n):
        i = latest[n if rank < 0 else slot[rank]]
        while i >= 0:
            g = group[i]
            slot[first[g]] = i
            first[g] += 1
            i = next_one[i]
    return slot
