"""Tokenise batches of texts into words and character n-grams, stored as flat arrays."""

from collections.abc import Callable, Iterator, Sequence
from unicodedata import category

import numpy as np

# Multipliers of the SplitMix64 finaliser, and the 32-bit golden ratio.
_MIX_64 = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_MIX_32 = np.uint32(0x9E3779B1)
_CODE_POINT_BITS = 21


def is_letter(character: str) -> bool:
    """Return whether the character is a letter or a mark (many scripts write vowels as marks)."""
    return category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Return whether the character is a Unicode letter, mark or number."""
    return category(character)[0] in "LMN"


def is_not_space(character: str) -> bool:
    """Return whether the character is not whitespace, as defined by ``str.split``."""
    return not character.isspace()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    for multiplier in _MIX_64:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values ^ (values >> np.uint64(31))


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class TokenizedTexts:
    """Lowercased texts split into words, which are runs of characters matching ``is_word_char``.

    ``codes`` concatenates all words, each prefixed with a 0 separator. Word ``w`` spans the
    positions from ``first_code[w]`` up to ``first_code[w + 1]``. Likewise, the words of text ``t``
    start at ``first_word[t]``. A word's features do not depend on its neighbours.
    """

    def __init__(self, texts: Sequence[str], is_word_char: Callable[[str], bool]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
        for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
            if is_word_char(chr(code_point)):
                lowercase_lookup[code_point] = ord(chr(code_point).lower()[0]) + 1
        codes = lowercase_lookup.take(code_points)
        word_mask = codes != 0
        word_starts = np.flatnonzero(word_mask[1:] & ~word_mask[:-1])
        self.codes = codes[:-1][word_mask[1:] | word_mask[:-1]]
        self.first_code = np.append(np.flatnonzero(self.codes == 0), len(self.codes))
        self.first_word = np.searchsorted(
            word_starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        positions = ranks_within_groups(np.diff(self.first_code)).view(np.uint64)
        char_hashes = mix_hash64(positions << np.uint64(_CODE_POINT_BITS) | self.codes)
        return np.add.reduceat(char_hashes, self.first_code[:-1])

    def grams(self, lengths: Sequence[int], bits: int) -> Iterator[np.ndarray]:
        """For each length, yield ``bits``-bit hashes of the n-grams starting at each position.

        An n-gram may include its word's boundaries and is truncated at the trailing boundary.
        """
        padded = np.pad(self.codes, (0, max(lengths)))
        hashes = np.zeros(len(self.codes), np.uint32)
        is_active = np.ones(len(self.codes), bool)
        for offset in range(max(lengths)):
            next_codes = padded[offset : offset + len(hashes)]
            next_hashes = (
                (hashes ^ (hashes >> np.uint32(15))) + next_codes + np.uint32(1)
            ) * _MIX_32
            hashes += (next_hashes - hashes) * is_active
            if offset:
                is_active &= next_codes != 0
            if offset + 1 in lengths:
                yield hashes >> np.uint32(32 - bits)
