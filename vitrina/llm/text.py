"""Reading text columns inside Python tasks as UTF-8 bytes.

Working on bytes skips decoding, and ``bytes.lower`` and ``bytes.split`` treat
exactly A-Z and the ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), whatever the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS_AT_ONCE = 256


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text in turn; a null text is empty."""
    data = texts.cast(pa.large_binary())
    for start in range(0, len(data), ROWS_AT_ONCE):
        for value in data.slice(start, ROWS_AT_ONCE).to_pylist():
            yield value or b""
