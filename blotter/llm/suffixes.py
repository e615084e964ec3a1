"""Suffix array by linear grouping: no recursion and no renaming of the text.

Phase one groups suffixes by their Lyndon prefix.  Groups are taken in descending order; each run of
equal members is appended to the prefix of the suffix before it, the previous smaller one, which
thereby moves up within its group.  Phase two emits suffixes in ascending order: a suffix takes the next
free place of its group as soon as the smaller suffix behind its Lyndon prefix has been emitted.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer sequence in ascending order."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    descending, behind = _lyndon_groups(symbols)
    return _emit(descending[::-1], behind)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Suffixes with the same Lyndon prefix, from the largest prefix to the smallest, and where
    the Lyndon prefix of each suffix ends."""
    n = len(symbols)
    ranks = np.unique(symbols, return_inverse=True)[1]
    order = np.argsort(ranks, kind="stable")
    members = [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(ranks[order])) + 1)]
    group = ranks.tolist()
    lower, higher = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    # Nearest position on either side whose group has not been taken; the prefix of a suffix ends at ``right``.
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    descending, current = [], len(members) - 1
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        if taken:
            descending.append(taken)
        longer = defaultdict(list)
        for start in taken:
            before = left[start]
            if before >= 0 and group[before] == current:
                continue  # taken together with the first member of its run
            copies, end = 1, right[start]
            while end < n and group[end] == current:
                copies, end = copies + 1, right[end]
            if before >= 0:
                right[before] = end
                longer[copies, group[before]].append(before)
            if end < n:
                left[end] = before
        # More copies make a larger prefix, and any is larger than what stays in the old group.
        for (_, old), moved in sorted(longer.items(), key=lambda item: item[0], reverse=True):
            new = len(members)
            members.append(moved)
            for i in moved:
                group[i] = new
            lower.append(old)
            higher.append(higher[old])
            if higher[old] >= 0:
                lower[higher[old]] = new
            higher[old] = new
        current = lower[current]
    return descending, right


def _emit(ascending: list[list[int]], behind: list[int]) -> np.ndarray:
    """Order the members of every group by the suffixes behind their prefixes."""
    n = len(behind)
    free = [0] * n
    place = 0
    group_of = [0] * n
    for number, members in enumerate(ascending):
        free[number] = place
        place += len(members)
        for i in members:
            group_of[i] = number
    waiting, following = [-1] * (n + 1), [-1] * n
    for i, end in enumerate(behind):
        following[i], waiting[end] = waiting[end], i
    out = [0] * n
    emitted = n  # the empty suffix comes first
    for step in range(n + 1):
        i = waiting[emitted]
        while i >= 0:
            number = group_of[i]
            out[free[number]] = i
            free[number] += 1
            i = following[i]
        if step < n:
            emitted = out[step]
    return np.array(out, np.int64)
