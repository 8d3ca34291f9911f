"""MD5 of many short texts at once, such as the keys of random draws."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_ADDED = [int(abs(np.sin(i + 1)) * 2**32) & 0xFFFFFFFF for i in range(64)]
_TURNS = [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def equal_digits(first: int, last: int) -> Iterator[tuple[int, int]]:
    """The whole numbers from ``first`` to ``last`` (0 or more) in runs of equally many digits."""
    while first <= last:
        end = min(last, 10 ** len(str(first)) - 1)
        yield first, end
        first = end + 1


def digit_codes(numbers: np.ndarray) -> list[np.ndarray]:
    """Character codes of decimal numbers that have equally many digits, one array per digit."""
    return [(numbers // 10**i % 10 + 48).astype(np.uint32) for i in reversed(range(len(str(int(numbers.flat[0])))))]


def md5_60_bits(text: Sequence[int | np.ndarray]) -> np.ndarray:
    """The first 15 hex digits, as numbers, of the MD5 of texts of one length.

    ``text`` has one item per byte: its code, or an array of codes where the texts differ. The arrays are broadcast.
    """
    padding = -(len(text) + 9) % 64
    message = [*text, 128, *[0] * padding, *(8 * len(text)).to_bytes(8, "little")]
    words = [np.uint32(0) + sum(np.left_shift(c, 8 * i, dtype=np.uint32) for i, c in enumerate(message[at:at + 4]))
             for at in range(0, len(message), 4)]
    state = [np.full(1, x, np.uint32) for x in _START]
    for at in range(0, len(words), 16):
        a, b, c, d = state
        for i in range(64):
            if i < 16:
                mixed, word = d ^ (b & (c ^ d)), i
            elif i < 32:
                mixed, word = c ^ (d & (b ^ c)), (5 * i + 1) % 16
            elif i < 48:
                mixed, word = b ^ c ^ d, (3 * i + 5) % 16
            else:
                mixed, word = c ^ (b | ~d), 7 * i % 16
            mixed = mixed + a + (words[at + word] + np.array([_ADDED[i]], np.uint32))
            a, d, c = d, c, b
            b = b + ((mixed << np.uint32(_TURNS[i])) | (mixed >> np.uint32(32 - _TURNS[i])))
        state = [x + y for x, y in zip(state, (a, b, c, d))]
    high, low = (x.byteswap().astype(np.int64) for x in state[:2])
    return high << 28 | low >> 4
