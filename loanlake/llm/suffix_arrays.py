"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` sorted by at least their first ``depth`` bytes.

    ``text`` ends with eight zero bytes that don't count.  Larsson and Sadakane's
    refinement: suffixes start in groups by their first eight bytes; each round orders the
    groups that still have several by the group of the suffix that many bytes on, and
    doubles the number.
    """
    n = len(text) - 8
    head = np.ndarray((n,), ">u8", text, strides=(1,)).astype(np.uint64)
    order = np.argsort(head, kind="stable")
    new = np.ones(n, bool)
    new[1:] = head[order[1:]] != head[order[:-1]]
    group = np.full(n + 1, -1, np.int64)  # of each suffix; the empty one comes first
    group[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    done = 8
    while done < depth:
        several = np.flatnonzero(~(new & np.append(new[1:], True)))
        if len(several) == 0:
            break
        own = order[several]
        key = group[own] << 32 | group[np.minimum(own + done, n)] + 1
        by = np.argsort(key, kind="stable")
        key, own = key[by], own[by]
        order[several] = own
        new[several[1:]] |= key[1:] != key[:-1]
        group[order[several]] = np.flatnonzero(new)[np.cumsum(new)[several] - 1]
        done *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """The common prefix of each suffix in ``order`` with the one before it; exact below ``most``.

    Kasai's rule: from one place in the text to the next, the common prefix with the
    sorted neighbour shrinks by one at most, and by just one where the neighbours are also
    next to each other.  Only where they aren't are bytes compared.
    """
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    jump = np.ones(n, bool)
    jump[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0)
    at = np.flatnonzero(jump)
    # As far as the neighbours stay next to each other, plus ``most``, decides all places up to the next jump.
    need = np.diff(at, append=n) + most
    length, loads = np.zeros(len(at), np.int64), np.ndarray((n + 1,), "<u8", text, strides=(1,))
    left = np.flatnonzero(before[at] >= 0)
    while len(left):
        a, b = at[left] + length[left], before[at[left]] + length[left]
        differ = loads[np.minimum(a, n)] ^ loads[np.minimum(b, n)]
        low = differ & (~differ + np.uint64(1))  # the lowest bit that differs tells the first byte that does
        same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8).astype(np.int64)
        length[left] += np.minimum(same, np.minimum(n - a, n - b))
        left = left[(same == 8) & (np.maximum(a, b) + 8 < n) & (length[left] < need[left])]
    which = np.cumsum(jump) - 1
    return np.maximum(length[which] - (np.arange(n) - at[which]), 0)[order]
