"""Statistics of whole texts that quality rules and quality models look at."""

from __future__ import annotations

from itertools import count

import numpy as np

#: Characters that rules count as symbols.
SYMBOLS = "#*$%&|<>"

#: Counts of one text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rates of one text, comparable between texts of any length.
RATES = ("log_words", "word_length", "symbol_rate", "dup_line_rate", "repeat_rate", "distinct_rate", "capital_rate",
         "digit_rate", "stop_rate", "comma_rate", "mark_rate", "line_words", "top_word_rate")

WINDOW = 5


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text.

    ``ids`` numbers the words below ``len(ids)``.  Runs are packed into one
    integer each; before it would overflow, what is packed is numbered anew, so
    the comparison stays exact for texts of any length.
    """
    n = len(ids)
    m = n - window + 1
    if m < 2:
        return 0
    packed, bound = ids[:m], n
    for shift in range(1, window):
        if bound * n >= 1 << 63:
            packed, bound = np.unique(packed, return_inverse=True)[1], m
        packed, bound = packed * n + ids[shift:shift + m], bound * n
    _, which, often = np.unique(packed, return_inverse=True, return_counts=True)
    twice = often[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(window):
        covered[shift:shift + m] |= twice
    return int(covered.sum())


def text_statistics(raw: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """``COUNTS`` and ``RATES`` of a text given as UTF-8 bytes; an empty text has only zeros."""
    words = raw.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS), (0.0,) * len(RATES)
    text = raw.decode("utf-8", "replace")
    chars = len(text) - sum(map(text.count, " \t\n\x0b\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    counts = (n, chars, symbols, len(lines) - len(set(lines)), repeated_words(ids))
    letters = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals = sum(map(str.isupper, text)) if len(raw) != len(text) else int(letters[65:91].sum())
    rates = (np.log1p(n), chars / n, symbols / chars, counts[3] / len(lines), counts[4] / n, len(first) / n ** 0.8,
             capitals / chars, letters[48:58].sum() / chars, letters[46] / n, letters[44] / n, (letters[33] + letters[63]) / n,
             min(n / len(lines), 200.0), np.bincount(ids).max() / n)
    return counts, tuple(map(float, rates))
