"""Texts as chunks between white space (space and the control characters 9 to 13)."""

from __future__ import annotations

import re
from collections.abc import Iterator

_PART = 4 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def chunk_lists(text: str | None) -> Iterator[list[bytes]]:
    """The chunks of a text in order, in lists from at most about 4 MB of text each."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        space = _SPACE.search(data, at + _PART)
        stop = space.start() if space else len(data)
        yield data[at:stop].split()
        at = stop + 1
