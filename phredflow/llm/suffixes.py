"""Suffix arrays of byte strings in numpy."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer that orders like them; zeros follow the end."""
    ahead = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        ahead = ahead[:-width] << np.uint64(8 * width) | ahead[width:]
    return ahead


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by Larsson and Sadakane's refinement.

    Suffixes are first grouped by eight bytes. Each round orders the groups that still hold several
    by the group of what follows, which doubles the length that the order rests on; suffixes that
    stand alone are never sorted again.
    """
    n = len(data)
    order = np.argsort(eight_bytes(data), kind="stable")
    keys = eight_bytes(data)[order]
    # A group is named by its first place in the order; the rounds below tell padding from true zeros.
    new = np.append(True, keys[1:] != keys[:-1])[:n]
    name = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.zeros(n, np.int64)
    rank[order] = name
    # A suffix that ends within the depth comes before those that go on, the shortest first.
    left, depth = _several(name), 8
    while len(left):
        at = order[left]
        follows = np.where(at + depth < n, rank[np.minimum(at + depth, n - 1)], n - at - depth - 1)
        place = np.lexsort((follows, name[left]))
        at, follows = at[place], follows[place]
        order[left] = at
        groups = name[left]
        new = np.append(True, (groups[1:] != groups[:-1]) | (follows[1:] != follows[:-1]))
        name[left] = np.maximum.accumulate(np.where(new, left, 0))
        rank[at] = name[left]
        left = left[_several(name[left])]
        depth *= 2
    return order


def _several(name: np.ndarray) -> np.ndarray:
    """Places whose group holds more than one suffix; equal names are neighbours."""
    same = name[1:] == name[:-1]
    return np.flatnonzero(np.append(same, False) | np.append(False, same)[: len(name)]) if len(name) else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length that each suffix in the order shares with the one before, by Kasai's rule.

    From one start to the next in the text, that length falls by one at most. It falls by just one
    wherever the byte before equals the byte before the neighbour, so only the other starts are
    compared, eight bytes at a time.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    places = np.arange(n)
    follows = (places > 0) & (before > 0)
    follows[follows] = data[places[follows] - 1] == data[before[follows] - 1]
    compared = np.flatnonzero(~follows)
    ahead = np.append(eight_bytes(data), np.uint64(0))
    length = np.zeros(n, np.int64)
    active = compared[before[compared] >= 0]
    while len(active):
        one, other = active + length[active], before[active] + length[active]
        room = n - np.maximum(one, other)
        differ = ahead[np.minimum(one, n)] ^ ahead[np.minimum(other, n)]
        equal = np.where(differ == 0, 8, _leading_zero_bytes(differ))
        length[active] += np.minimum(equal, room)
        active = active[(equal == 8) & (room > 8)]
    source = np.maximum.accumulate(np.where(follows, 0, places))
    return (length[source] - (places - source))[order]


def _leading_zero_bytes(value: np.ndarray) -> np.ndarray:
    count = np.zeros(len(value), np.int64)
    for width in (32, 16, 8):
        empty = value >> np.uint64(64 - width) == 0
        count += np.where(empty, width // 8, 0)
        value = np.where(empty, value << np.uint64(width), value)
    return count
