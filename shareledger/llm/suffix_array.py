"""Suffix sorting by Lyndon grouping, in linear time and without recursive renaming (Baier, 2016)."""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    First the suffixes are grouped by their longest Lyndon prefix. Groups start out as first
    letters and are taken from the highest down. Each member points to the nearest suffix
    before it in a lower group, whose prefix it extends; suffixes that get more such
    extensions move up within their group and form one of their own.

    Then the order within groups follows from the order of what comes after the prefix: going
    through the result from the front, a suffix settles those whose prefix ends where it
    starts, each at the next free place of its group.
    """
    n = len(text)
    letters = np.frombuffer(text, np.uint8)
    by_letter = np.argsort(letters, kind="stable")
    order = by_letter.tolist()
    starts = np.searchsorted(letters[by_letter], np.arange(257))
    group = starts[letters].tolist()  # a group is named by its first place in ``order``
    stop = [0] * n
    for s, e in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if e > s:
            stop[s] = e
    place = np.argsort(by_letter).tolist()
    lower = [-1] * n
    end = n
    while end:
        i = order[end - 1]
        begin = group[i]
        if end - begin == 1:  # as below, for a group of one
            p = i - 1
            while p >= 0 and group[p] >= begin:
                p = lower[p]
            lower[i], end = p, begin
            if p >= 0:
                home = group[p]
                last = stop[home] - 1
                if last > home:
                    at, other = place[p], order[last]
                    order[at], place[other] = other, at
                    order[last], place[p] = p, last
                    stop[home], stop[last], group[p] = last, last + 1, last
            continue
        extended: dict[int, int] = {}
        for i in sorted(order[begin:end]):
            p = i - 1
            while p >= 0 and group[p] >= begin:
                p = lower[p]
            lower[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, count in extended.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            ends: dict[int, int] = {}
            for p in by_count[count]:
                home = group[p]
                last = stop[home]
                if home not in ends:
                    ends[home] = last
                last -= 1
                at, other = place[p], order[last]
                order[at], place[other] = other, at
                order[last], place[p] = p, last
                stop[home] = last
            fresh = {home: stop[home] for home in ends}
            for p in by_count[count]:
                group[p] = fresh[group[p]]
            for home, last in ends.items():
                stop[fresh[home]] = last
        end = begin

    free = list(range(n))  # next free place by group
    settled = [False] * n
    done = [0] * n
    i, at = n, 0
    while True:
        p = i - 1
        while p >= 0 and not settled[p]:
            settled[p] = True
            home = group[p]
            done[free[home]] = p
            free[home] += 1
            p = lower[p]
        if at == n:
            return done
        i, at = done[at], at + 1
