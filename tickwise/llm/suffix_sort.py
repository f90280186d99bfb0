"""Deep-shallow suffix sorting and the longest repeats that follow from it."""

from __future__ import annotations

from collections.abc import Sequence

#: Bytes that multikey quicksort looks at before blind tries take over, and bytes compared at once.
SHALLOW, STEP = 128, 16


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes in which both strings agree."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def _blind_trie_order(suffixes: Sequence[bytes], items: list[int]) -> list[int]:
    """Order a group with a long common prefix by a trie that keeps only the bytes where suffixes part.

    A suffix first goes down blindly, reading just those bytes; one comparison
    with the leaf it reaches tells where it really branches off.
    """
    # A leaf is a list of equal suffixes; an inner node is a pair of depth and children by byte, -1 for an ended suffix.
    root: list | tuple = [items[0]]

    def byte(suffix: bytes, depth: int) -> int:
        return suffix[depth] if depth < len(suffix) else -1

    for item in items[1:]:
        suffix, node = suffixes[item], root
        while isinstance(node, tuple):
            kids = node[1]
            node = kids.get(byte(suffix, node[0])) or next(iter(kids.values()))
        other = suffixes[node[0]]
        depth = common_prefix(suffix, other)
        if depth == len(suffix) == len(other):
            node.append(item)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(suffix, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(suffix, depth)] = [item]
            continue
        parted = (depth, {byte(other, depth): node, byte(suffix, depth): [item]})
        if above is None:
            root = parted
        else:
            above[1][byte(suffix, above[0])] = parted
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][k] for k in sorted(node[1], reverse=True))
        else:
            out.extend(node)
    return out


def suffix_order(suffixes: Sequence[bytes]) -> list[int]:
    """Positions of the suffixes in lexicographic order."""
    out: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            out += items
        elif depth >= SHALLOW:
            out += _blind_trie_order(suffixes, items)
        else:
            keys = [suffixes[i][depth : depth + STEP] for i in items]
            pivot = keys[len(keys) // 2]
            same = [i for i, k in zip(items, keys, strict=True) if k == pivot]
            if len(same) == len(items):
                if len(pivot) < STEP:  # all ended: they are equal
                    out += items
                else:
                    stack.append((items, depth + STEP))
                continue
            stack.append(([i for i, k in zip(items, keys, strict=True) if k > pivot], depth))
            stack.append((same, depth))
            stack.append(([i for i, k in zip(items, keys, strict=True) if k < pivot], depth))
    return out


def longest_repeats(ahead: Sequence[bytes], behind: Sequence[bytes], length: int) -> list[int]:
    """For each place, how far ahead it agrees with another place, given that both agree on ``length`` bytes.

    A place has the bytes ``ahead`` of it and those ``behind`` it, nearest
    first. Two places match if their agreeing bytes on both sides add up to at
    least ``length``; the result is -1 for a place that matches no other. Works
    up the tree of common prefixes: places that agree on r bytes ahead match if
    they share their first ``length - r`` bytes behind.
    """
    order = suffix_order(ahead)
    best = [-1] * len(order)

    def settle(first: int, last: int, r: int) -> None:
        items = order[first : last + 1]
        if all(best[i] >= 0 for i in items):
            return
        need = max(0, length - r)
        seen: dict[bytes, int] = {}
        for i in items:
            if len(behind[i]) >= need:
                other = seen.setdefault(behind[i][:need], i)
                if other != i:
                    best[i], best[other] = max(best[i], r), max(best[other], r)

    open_runs: list[tuple[int, int]] = []  # agreed length and first place of runs that may still grow
    for k in range(1, len(order) + 1):
        r = common_prefix(ahead[order[k - 1]], ahead[order[k]]) if k < len(order) else -1
        first = k - 1
        while open_runs and open_runs[-1][0] > r:
            agreed, first = open_runs.pop()
            settle(first, k - 1, agreed)
        if r >= 0 and (not open_runs or open_runs[-1][0] < r):
            open_runs.append((r, first))
    return best
