"""The byte behind each character of byte-level vocabulary files."""

from __future__ import annotations

from functools import cache

from tokenizers.pre_tokenizers import ByteLevel


@cache
def byte_of_character() -> dict[str, int]:
    """Characters below 256 in the byte-level alphabet are their own byte; the others stand, in order, for the bytes left."""
    alphabet = sorted(ByteLevel.alphabet())
    own = {c: ord(c) for c in alphabet if ord(c) < 256}
    left = [b for b in range(256) if b not in own.values()]
    return own | dict(zip((c for c in alphabet if c not in own), left, strict=True))
