"""Keyed, format-preserving permutations of bounded integers and strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Orders a domain with a keyed Feistel network and maps each value to the one `step` positions later.

    This avoids fixed points. The same secret with a negated step gives the inverse permutation.
    """

    secret: str
    step: int = 1

    def number(self, value: int, bound: int, tweak: str) -> int:
        """Permute an integer in [0, `bound`). Each combination of `tweak` and `bound` has its own permutation."""
        key = hashlib.sha256(f"{tweak} {bound:x} {self.secret}".encode()).digest()
        rank = _cycle_walk(value, bound, key, range(ROUNDS))
        return _cycle_walk((rank + self.step) % bound, bound, key, range(ROUNDS)[::-1])

    def choices(self, items: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute a sequence of items, each from its own domain, as a single mixed-radix integer."""
        value = 0
        for item, domain in zip(items, domains, strict=True):
            value = value * len(domain) + domain.index(item)
        value = self.number(value, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            value, index = divmod(value, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def string(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute characters found in the lowercase `alphabets`, each within its own alphabet, preserving case."""
        lower = [character.lower() for character in text]
        domains = {
            pos: alphabet
            for pos, letter in enumerate(lower)
            for alphabet in alphabets
            if letter in alphabet
        }
        replacements = self.choices(
            [lower[pos] for pos in domains], list(domains.values()), tweak
        )
        characters = list(text)
        for pos, replacement in zip(domains, replacements):
            characters[pos] = (
                replacement.upper() if text[pos].isupper() else replacement
            )
        return "".join(characters)


def _cycle_walk(value: int, bound: int, key: bytes, rounds: range) -> int:
    """Apply the Feistel network until the result is below `bound`. Reversing `rounds` gives the inverse."""
    half_bits = ((bound - 1).bit_length() + 1) // 2
    while True:
        left, right = divmod(value, 1 << half_bits)
        for round_idx in rounds:
            digest = hashlib.shake_256(key + f"{round_idx} {right:x}".encode()).digest(
                half_bits // 8 + 1
            )
            left, right = right, left ^ int.from_bytes(digest, "big") % (1 << half_bits)
        value = right << half_bits | left
        if value < bound:
            return value
