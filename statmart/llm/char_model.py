"""Character n-gram model with modified Kneser-Ney smoothing, in sorted arrays.

Bytes fall into 64 symbols, so a run of four is a 24-bit key and the model
holds at most 2**24 of them however large the corpus is. It can therefore be
sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from statmart.llm.word_arrays import TextGroup

ORDER, SYMBOL_BITS = 4, 6


def symbol_table() -> np.ndarray:
    """Symbol of each byte: letters by themselves, the rest in classes; 0 stands before a text."""
    table = np.full(256, 63, np.uint8)  # control characters
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("A"):ord("Z") + 1] = np.arange(27, 53)
    table[ord("0"):ord("9") + 1] = 53
    for symbol, characters in enumerate((b" ", b"\n\r", b".,;:", b"!?", b"'\"()-/", b"#*$%&|<>"), 54):
        table[list(characters)] = symbol
    for character in b"@[\\]^_`{}~+=":
        table[character] = 60
    table[128:] = 61 + np.arange(128) % 2  # bytes beyond ASCII
    return table


SYMBOLS = symbol_table()


def grams_of(group: TextGroup) -> np.ndarray:
    """Key of the n-gram that ends at each byte."""
    before = SYMBOLS[group.data].astype(np.uint32)
    starts = group.offsets[:-1][np.diff(group.offsets) > 0]
    keys = before.copy()
    for back in range(1, ORDER):
        before = np.r_[np.zeros(1, np.uint32), before[:-1]] if len(before) else before
        before[starts] = 0
        keys |= before << np.uint32(SYMBOL_BITS * back)
    return keys


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class CharModel:
    """For each order from 1: sorted keys with their probability, and sorted contexts with their back-off weight."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each key's last symbol after the others."""
        if order == 0:
            return np.full(len(keys), 2.0 ** -SYMBOL_BITS)
        found = look_up(*self.grams[order - 1], keys, np.nan)
        gaps = np.flatnonzero(np.isnan(found))
        if len(gaps):
            lost = keys[gaps]
            weight = look_up(*self.contexts[order - 1], lost >> np.uint32(SYMBOL_BITS), 1.0)
            shorter = lost & np.uint32(2 ** (SYMBOL_BITS * (order - 1)) - 1)
            found[gaps] = weight * self.probability(shorter, order - 1)
        return found


def fit(keys: np.ndarray, counts: np.ndarray) -> CharModel:
    """Model of sorted distinct n-gram keys and their counts.

    The highest order uses the counts; a lower one counts the different
    symbols seen before each of its n-grams. One, two, and three or more
    sightings have a discount each, estimated from how many n-grams have so
    many; where the corpus is too small for that, it is one half.
    """
    levels = [(keys.astype(np.uint32), counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        shorter, before = np.unique(levels[0][0] & np.uint32(2 ** (SYMBOL_BITS * order) - 1), return_counts=True)
        levels.insert(0, (shorter, before.astype(np.float64)))

    model = CharModel([], [])
    for order, (grams, seen) in enumerate(levels, 1):
        have = [np.count_nonzero(seen == k) for k in range(1, 5)]
        ratio = have[0] / (have[0] + 2 * have[1]) if have[0] else 0.0
        discounts = [k - (k + 1) * ratio * have[k] / have[k - 1] if have[k - 1] and ratio else 0.5 for k in (1, 2, 3)]
        discount = np.clip(discounts, 0.05, [0.95, 1.95, 2.95])[np.minimum(seen, 3).astype(int) - 1] if len(seen) else seen
        context, of = np.unique(grams >> np.uint32(SYMBOL_BITS), return_inverse=True)
        totals = np.bincount(of, seen, len(context))
        weight = np.bincount(of, discount, len(context)) / np.where(totals == 0, 1, totals)
        lower = model.probability(grams & np.uint32(2 ** (SYMBOL_BITS * (order - 1)) - 1), order - 1)
        model.grams.append((grams, (seen - discount) / totals[of] + weight[of] * lower))
        model.contexts.append((context, weight))
    return model
