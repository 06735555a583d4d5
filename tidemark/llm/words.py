"""Words of UTF-8 text, split on bytes.

Both tables lower-case A-Z only. Bytes from 0x80 on belong to letters outside
ASCII, so they always stay inside a word.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER_CASE = bytes.maketrans(UPPER, UPPER.lower())
#: Also turns every ASCII character but letters and digits into a space.
LETTERS_AND_DIGITS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER_CASE)


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters."""
    return text.translate(LETTERS_AND_DIGITS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.translate(LOWER_CASE).split() if text else []


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, joined by spaces.

    Fewer words are one run; no words have none.
    """
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[size - 1 :] or ends[-1:])
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
