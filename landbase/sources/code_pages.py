"""Decode text that Windows programs wrote in single-byte code pages.

The only such code page Spark reads is Latin-1, which maps every byte to a character. Other code pages are read as
Latin-1 and then translated character by character, which keeps their files splittable across tasks.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import translate

RAW_READ_ENCODING = "ISO-8859-1"

_ALL_BYTES = bytes(range(256))


class TextEncodingError(ValueError):
    """A layer's text does not match the expected encoding, or its declared encoding is unsupported."""


@dataclass(frozen=True)
class CodePage:
    """A single-byte code page. ``characters`` is the decoding table for the 256 byte values."""

    characters: str

    @classmethod
    def named(cls, wording: str | None) -> CodePage | None:
        """Look up a code page such as 1252, 'ANSI 1252', 88591 or 'ISO-8859-15'. Return None for UTF-8 or no name."""
        name = re.sub(r"(?i)^(ANSI|OEM)\s+", "", (wording or "").strip()) or "utf-8"
        name = re.sub(r"(?i)^(ISO\W?)?8859\W?", "iso8859-", name)
        try:
            codec = codecs.lookup(f"cp{name}" if name.isdigit() else name).name
            characters = _ALL_BYTES.decode(codec, "replace")
        except LookupError:
            raise TextEncodingError(f"Unknown code page {wording!r}") from None
        if (
            len(characters) != len(_ALL_BYTES)
            or characters[:128] != _ALL_BYTES[:128].decode()
        ):
            raise TextEncodingError(
                f"Unsupported code page {wording!r}: use UTF-8, or one byte per character"
            )
        return None if codec.startswith("utf-8") else cls(characters)

    def text(self, raw_text: str) -> str:
        """Decode a string that was read as ``RAW_READ_ENCODING``."""
        return raw_text.translate(self.characters)

    def column(self, raw_col: Column) -> Column:
        """Decode a string column that was read as ``RAW_READ_ENCODING``."""
        chars_to_replace = "".join(
            char
            for char in _ALL_BYTES.decode(RAW_READ_ENCODING)
            if self.text(char) != char
        )
        return translate(raw_col, chars_to_replace, self.text(chars_to_replace))
