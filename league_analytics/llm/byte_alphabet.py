"""The printable alphabet in which byte-level BPE vocabularies are written.

Bytes that are visible Latin-1 characters stand for themselves; the others
take the characters from U+0100 on, in order.
"""

from __future__ import annotations

_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = sorted(set(range(256)) - set(_VISIBLE))
BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(0x100 + n): b for n, b in enumerate(_HIDDEN)}


def token_bytes(token: str) -> bytes:
    """The bytes that a vocabulary entry stands for."""
    return bytes(map(BYTE_OF.__getitem__, token))
