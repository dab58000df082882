"""Find all occurrences of many short patterns in a batch of words using a suffix array."""

from __future__ import annotations

import numpy as np

from daymark.llm.batches import concat_ranges

# This byte never occurs in valid UTF-8, so no pattern can match across a word boundary.
SEPARATOR = b"\xff"
_BLOCK = 8


def _build_suffix_array(
    blocks: np.ndarray, separator_distances: np.ndarray, depth: int
) -> np.ndarray:
    """Return suffix offsets sorted by their first ``depth`` bytes. Order is only guaranteed up to a separator."""
    suffixes = np.argsort(blocks[: len(separator_distances)])
    ranks = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    for offset in range(_BLOCK, depth, _BLOCK):
        is_long_enough = separator_distances[suffixes[ranks]] >= offset
        ranks = ranks[is_long_enough]
        groups = groups[is_long_enough]
        keys = blocks[suffixes[ranks] + offset - _BLOCK]
        is_group_start = np.ones(len(ranks) + 1, bool)
        is_group_start[1:-1] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        ranks = ranks[is_tied]
        groups = np.cumsum(is_group_start[:-1])[is_tied]
        suffixes[ranks] = suffixes[ranks][
            np.lexsort((blocks[suffixes[ranks] + offset], groups))
        ]
    return suffixes


class Patterns:
    """Byte strings to search for, compared eight bytes at a time as big-endian integers."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.lengths = np.array([len(pattern) for pattern in patterns])
        self._depth = -(-self.lengths.max() // _BLOCK) * _BLOCK
        self._least, self._greatest = (
            np.frombuffer(
                b"".join(pattern.ljust(self._depth, pad_byte) for pattern in patterns),
                ">u8",
            )
            .astype(np.uint64)
            .reshape(len(patterns), -1)
            for pad_byte in (b"\x00", b"\xff")
        )

    def occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start offset of every match, ordered by pattern.

        Each word in ``text`` must end with ``SEPARATOR``.
        """
        padded = text + bytes(self._depth + _BLOCK)
        blocks = np.ndarray(len(text) + self._depth, ">u8", padded, strides=1).astype(
            np.uint64
        )
        separators = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(SEPARATOR))
        separator_distances = np.repeat(
            separators, np.diff(separators, prepend=-1)
        ) - np.arange(len(text))
        suffixes = _build_suffix_array(blocks, separator_distances, self._depth)

        def bisect(
            low: np.ndarray,
            high: np.ndarray,
            level: int,
            keys: np.ndarray,
            compare: np.ufunc,
        ) -> np.ndarray:
            while (is_active := low < high).any():
                middle = (low + high) // 2
                search_right = is_active & compare(
                    blocks[suffixes.take(middle, mode="clip") + level * _BLOCK], keys
                )
                low = np.where(search_right, middle + 1, low)
                high = np.where(search_right, high, middle)
            return low

        first_blocks = blocks[suffixes]
        low = first_blocks.searchsorted(self._least[:, 0])
        high = first_blocks.searchsorted(self._greatest[:, 0], "right")
        for level in range(1, self._depth // _BLOCK):
            pending = np.flatnonzero((self.lengths > level * _BLOCK) & (low < high))
            low[pending] = bisect(
                low[pending], high[pending], level, self._least[pending, level], np.less
            )
            high[pending] = bisect(
                low[pending],
                high[pending],
                level,
                self._greatest[pending, level],
                np.less_equal,
            )
        return (
            np.repeat(np.arange(len(low)), high - low),
            suffixes[concat_ranges(low, high - low)],
        )
