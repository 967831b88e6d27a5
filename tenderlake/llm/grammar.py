"""Re-Pair grammar compression of token ids, with random access.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again. What remains is a short sequence and the rules that restore it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rounds of replacement; each one takes the frequent pairs of what the last one left.
ROUNDS = 12


@dataclass
class Packed:
    """Compressed sequences: those of number ``k`` are ``symbols[at[k] : at[k + 1]]``.

    Symbols below ``base`` are ids. Symbol ``base + r`` stands for the two
    symbols ``rules[r]`` and for ``lengths[r]`` ids in the end.
    """

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    at: np.ndarray


def pack(ids: np.ndarray, at: np.ndarray, base: int, least: int = 12, rules_a_round: int = 4_096) -> Packed:
    """Compress the sequences that lie between the offsets ``at``; ids are below ``base``.

    Each round counts all neighbouring pairs within sequences and gives the
    ``rules_a_round`` most frequent ones with ``least`` occurrences or more a
    new symbol. Where two such pairs overlap, every other one of the run stays.
    """
    wide = base >= 1 << 15 and base + 1_024 > 1 << 16
    kind, shift = (np.uint64, 32) if wide else (np.uint32, 16)
    top = (1 << shift) - 1
    symbols, at = ids.astype(kind), at.astype(np.int64)
    rules = np.zeros((0, 2), np.uint32)
    for _ in range(ROUNDS):
        room = min(rules_a_round, top - base - len(rules))
        if len(symbols) < 2 or room <= 0:
            break
        pairs = (symbols[:-1] << kind(shift)) | symbols[1:]
        last = at[1:-1] - 1
        pairs[last[(last >= 0) & (last < len(pairs))]] = np.iinfo(kind).max
        ordered = np.sort(pairs)
        new = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
        new = np.concatenate([[0], new])
        count = np.diff(np.append(new, len(ordered)))
        often = np.flatnonzero(count >= least)
        often = often[ordered[new[often]] != np.iinfo(kind).max]
        if len(often) > room:
            often = np.sort(often[np.argpartition(-count[often], room)[:room]])
        if not len(often):
            break
        chosen = ordered[new[often]]
        maybe = np.zeros(1 << 16, bool)
        slot = lambda x: ((x * kind(2_654_435_761)) >> kind(2 * shift - 16)).astype(np.uint16)
        maybe[slot(chosen)] = True
        place = np.flatnonzero(maybe[slot(pairs)])
        rule = np.minimum(np.searchsorted(chosen, pairs[place]), len(chosen) - 1)
        real = chosen[rule] == pairs[place]
        place, rule = place[real], rule[real]
        turn = np.arange(len(place))
        run = np.maximum.accumulate(np.where(np.diff(place, prepend=-2) != 1, turn, 0))
        first = (turn - run) % 2 == 0
        place, rule = place[first], rule[first]
        symbols[place] = (base + len(rules) + rule).astype(kind)
        stays = np.ones(len(symbols), bool)
        stays[place + 1] = False
        before = len(symbols)
        symbols = symbols[stays]
        at = at - np.searchsorted(place + 1, at)
        rules = np.concatenate([rules, np.stack([chosen >> kind(shift), chosen & kind(top)], 1).astype(np.uint32)])
        if before - len(symbols) < before // 50:
            break
    packed = Packed(base, rules, np.zeros(0, np.int64), symbols.astype(np.uint32 if wide else np.uint16), at)
    packed.lengths = np.diff(expansions(packed)[1])[base:]
    return packed


def expansions(packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every symbol, one after another, and their offsets by symbol."""
    size = packed.base + len(packed.rules)
    ids, owner = np.arange(size, dtype=np.int64), np.arange(size)
    while (large := ids >= packed.base).any():
        n = 1 + large
        at = np.cumsum(n) - n
        owner = np.repeat(owner, n)
        made = np.repeat(ids, n)
        pair = packed.rules[ids[large] - packed.base]
        made[at[large]], made[at[large] + 1] = pair[:, 0], pair[:, 1]
        ids = made
    return ids.astype(np.uint32), np.searchsorted(owner, np.arange(size + 1))


def unpack(packed: Packed, symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    ids, at = table or expansions(packed)
    begin = at[symbols]
    n = at[symbols.astype(np.int64) + 1] - begin
    total = np.cumsum(n)
    return ids[np.repeat(begin - total + n, n) + np.arange(total[-1] if len(total) else 0)]


def unpack_part(packed: Packed, sequence: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one sequence; only the symbols that hold them are expanded."""
    symbols = packed.symbols[packed.at[sequence] : packed.at[sequence + 1]].astype(np.int64)
    ends = np.cumsum(np.where(symbols < packed.base, 1, np.append(packed.lengths, 0)[np.maximum(symbols - packed.base, -1)]))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = ends[first - 1] if first else 0
    return unpack(packed, symbols[first:last])[start - skipped : stop - skipped]
