"""Words of letters and digits, as searches and licence templates compare them."""

from __future__ import annotations

# Other ASCII characters separate words; characters beyond ASCII belong to them.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | bytes) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
    return data.translate(_WORD_BYTES).split()
