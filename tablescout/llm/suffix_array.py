"""Find maximal repeats in a bounded set of byte strings using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tablescout.llm.batches import HASH_MULTIPLIER

# Sentinel left byte for a suffix at the start of a string, or for a group of suffixes preceded by different bytes.
LEFT_DIVERSE = -1


class RollingHash:
    """Computes the polynomial hash of every sliding window of a byte string."""

    def __init__(self):
        self.powers = self.inverses = np.empty(0, np.uint64)

    def __call__(self, data: bytes, width: int) -> np.ndarray:
        if len(data) > len(self.powers):
            self.powers = np.full(2 * len(data), HASH_MULTIPLIER).cumprod()
            self.inverses = (
                np.full(
                    2 * len(data), pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64
                ).cumprod()
                * HASH_MULTIPLIER
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * self.powers[: len(data)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes *= self.inverses[: len(hashes)]
        return hashes


class SuffixArray(NamedTuple):
    """Each sorted suffix's string index, offset, preceding byte and longest common prefix (LCP) with the next."""

    strings: list[int]
    offsets: list[int]
    left_bytes: list[int]
    common_prefixes: list[int]


def build_suffix_array(
    strings: Sequence[bytes],
    copies: Sequence[int],
    min_bytes: int,
    rolling_hash: RollingHash,
) -> SuffixArray:
    """Build a suffix array of the suffixes that can start a maximal repeat of at least ``min_bytes``.

    Suffixes are bucketed by their first ``min_bytes``. Buckets with a single suffix, or whose suffixes all have
    the same preceding byte, contain no maximal repeat and are pruned before sorting. A string with multiple
    copies is inserted twice.
    """
    data = b"".join(strings)
    lengths = np.array([len(string) for string in strings])
    counts = np.maximum(lengths - min_bytes + 1, 0)
    string_ids = np.repeat(np.arange(len(strings)), counts)
    offsets = np.arange(len(string_ids)) - (counts.cumsum() - counts)[string_ids]
    positions = (lengths.cumsum() - lengths)[string_ids] + offsets
    left_bytes = np.where(
        offsets > 0,
        np.frombuffer(data, np.uint8)[positions - 1].astype(np.int16),
        LEFT_DIVERSE,
    )
    multiplicity = np.minimum(copies, 2)[string_ids]

    prefix_hashes = rolling_hash(data, min_bytes)[positions]
    order = np.argsort(prefix_hashes)
    bucket_starts = np.flatnonzero(np.append(True, np.diff(prefix_hashes[order]) != 0))
    min_left = np.minimum.reduceat(left_bytes[order], bucket_starts)
    max_left = np.maximum.reduceat(left_bytes[order], bucket_starts)
    is_candidate = (np.add.reduceat(multiplicity[order], bucket_starts) > 1) & (
        (min_left != max_left) | (min_left == LEFT_DIVERSE)
    )
    selected = order[np.repeat(is_candidate, np.diff(bucket_starts, append=len(order)))]
    selected = np.repeat(selected, multiplicity[selected])

    suffixes = [
        strings[string_id][offset:]
        for string_id, offset in zip(
            string_ids[selected].tolist(), offsets[selected].tolist()
        )
    ]
    suffix_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        _common_prefix_length(a, b)
        for a, b in pairwise([*(suffixes[i] for i in suffix_order), b""])
    ]
    selected = selected[suffix_order]
    return SuffixArray(
        string_ids[selected].tolist(),
        offsets[selected].tolist(),
        left_bytes[selected].tolist(),
        lcp,
    )


def find_maximal_repeats(
    suffix_array: SuffixArray, min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each maximal repeat as (length, first, end), where suffixes ``first:end`` are all its occurrences.

    A single stack-based pass traverses the LCP interval tree bottom-up. Each interval's prefix is right-maximal,
    and it is also left-maximal if the bytes preceding its suffixes differ.
    """
    stack = [(0, 0, LEFT_DIVERSE)]
    for rank, (left_byte, lcp) in enumerate(
        zip(suffix_array.left_bytes, suffix_array.common_prefixes)
    ):
        first = rank
        depth = lcp if lcp >= min_bytes else 0
        while stack and stack[-1][0] >= depth:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
            if length > depth and left_byte == LEFT_DIVERSE:
                yield length, first, rank + 1
        stack.append((depth, first, left_byte))


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    return (
        length
        - ((int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length() + 7)
        // 8
    )
