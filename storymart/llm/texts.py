"""Word tokenization patterns, and windowing to process text of any length with bounded working memory."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Pickle modules containing task code by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

WINDOW_CHARS = 1 << 18
WHITESPACE_BOUNDARY = re.compile(SPACE)


def iter_windows(
    text: str, size: int = WINDOW_CHARS, boundary: re.Pattern = WHITESPACE_BOUNDARY
) -> Iterator[str]:
    """Yield the full text in consecutive windows, each ending at the first `boundary` after `size` characters."""
    start = 0
    while len(text) - start > size and (match := boundary.search(text, start + size)):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
