"""Characters that the tokenizer library knows by another version of Unicode than Python does.

Which characters are letters or digits, and what their lower case is, changes as
scripts are added to Unicode.  Words are split with ``regex`` here and with the
library's own tables there, so the differences are looked up once where a job is
planned and sent along with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# A private character, neither letter, digit nor space to either side.
NEITHER = "\uE000"
BLOCK = 2048


@dataclass(frozen=True)
class Differences:
    """``marks``: letters and digits to ``regex`` that are neither to the library, as a pattern.
    ``lower``: the library's lower case where it is another one than Python's."""

    marks: str
    lower: dict[str, str] = field(hash=False)

    def lowered(self, text: str) -> str:
        """Lower case letter by letter: a final capital sigma is not treated apart."""
        if not text.isascii() and not self.lower.keys().isdisjoint(text):
            return "".join([self.lower[c] if c in self.lower else self.lowered(c) for c in text])
        return text.replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()


class WordSplitter:
    """Finds the words of a text by a pattern, as the library does."""

    def __init__(self, words: str, differences: Differences):
        self.words, self.odd = regex.compile(words), regex.compile(differences.marks)

    def usual(self, text: str) -> bool:
        """Whether the library knows all characters of ``text`` as ``regex`` does."""
        # Searching the distinct characters takes a small part of the time that the text would.
        return text.isascii() or not self.odd.search("".join(set(text)))

    def split(self, text: str) -> list[str]:
        if self.usual(text):
            return self.words.findall(text)
        # Both texts have the same length, so words lie at the same places.
        return [text[m.start():m.end()] for m in self.words.finditer(self.odd.sub(NEITHER, text))]


def as_class(characters: list[str]) -> str:
    """A pattern for any of ``characters`` (ascending); one that never matches for none."""
    ranges: list[list[int]] = []
    for code in map(ord, characters):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "[" + "".join(f"\\U{a:08X}-\\U{b:08X}" for a, b in ranges) + "]" if ranges else r"(?!)"


@cache
def library_differences() -> Differences:
    known = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed", invert=True)
    lower_case, plain = normalizers.Lowercase(), Differences(r"(?!)", {})
    word = regex.compile(r"[\p{L}\p{N}]")
    marks, lower = [], {}
    for first in range(0, 0x110000, BLOCK):
        block = [chr(code) for code in range(first, first + BLOCK) if not 0xD800 <= code < 0xE000]
        text = "".join(block)
        if not word.search(text):
            continue
        inside = {i for _, (start, end) in known.pre_tokenize_str(text) for i in range(start, end)}
        marks += [c for i, c in enumerate(block) if i not in inside and word.match(c)]
        own = [plain.lowered(c) for c in block]
        if lower_case.normalize_str(text) != "".join(own):
            lower.update({c: found for c, mine in zip(block, own) if (found := lower_case.normalize_str(c)) != mine})
    return Differences(as_class(marks), lower)
