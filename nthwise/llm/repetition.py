"""Measure repetition within a text using word n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np


def word_ngrams(words: Sequence[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Return an iterator over all n-grams of ``size`` words, in order."""
    return zip(*(words[offset:] for offset in range(size)), strict=False)


def repeated_words(words: Sequence[bytes], size: int) -> int:
    """Count the words covered by any n-gram of ``size`` words that occurs more than once."""
    if len(set(word_ngrams(words, size))) > len(words) - size:
        return 0
    ngrams = list(word_ngrams(words, size))
    occurrences = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams))
    return int(np.count_nonzero(np.convolve(occurrences > 1, np.ones(size, bool))))
