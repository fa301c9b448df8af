"""Splitting text into cacheable units for byte-level BPE.

The split pattern of byte-level BPE never joins text across the start of a
unit: a run of non-space characters with at most one space before it, or a run
of white space. Encoding each distinct unit once and joining the stored ids
therefore gives the same ids as encoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

SPACE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
MAX_UNITS = 1_000_000
MAX_WORDS = 200_000  # words that units are made of
LONGEST_CACHED = 64


class UnitCache(dict):
    """Unit to encoded ids (little-endian unsigned 32-bit), filled on demand.

    At most ``max_units`` units are stored, so its memory is bounded. The first ones
    stay, as frequent units come early; later ones, and units over ``LONGEST_CACHED``
    characters, are encoded each time.
    """

    def __init__(self, encode: Callable[[str], bytes], max_units: int = MAX_UNITS):
        super().__init__()
        self.encode = encode
        self.max_units = max_units

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode(unit)
        if len(unit) <= LONGEST_CACHED and len(self) < self.max_units:
            self[unit] = ids
        return ids

    def encode_text(self, text: str | None) -> bytes:
        """Ids of the whole text; null counts as empty."""
        return b"".join(map(self.__getitem__, UNIT.findall(text))) if text else b""


def unit_encoder(encode_word: Callable[[str], bytes], split: Callable[[str], list[str]]) -> UnitCache:
    """Encodes whole texts by units, and units not seen before by the words that ``split`` finds."""
    word_ids = UnitCache(encode_word, MAX_WORDS).__getitem__

    def encode_unit(unit: str) -> bytes:
        if unit.isascii() and unit.removeprefix(" ").isalpha():  # a single word
            return word_ids(unit)
        return b"".join(map(word_ids, split(unit)))

    return UnitCache(encode_unit)
