"""Encoding words with a public BPE tokenizer, once per distinct word.

The ``tokenizers`` library spends most of its time on the same words again and again, and
on bookkeeping that token ids don't need. Text is therefore cut at white space, where no
token of either layout can reach across, and every distinct chunk is encoded once per
worker. Plain words go straight to the library's BPE model; whatever has digits, inner
marks or rare characters goes through its whole encoding.
"""

from __future__ import annotations

import os
import re
import unicodedata
from struct import pack
from typing import Any

# The white space of the tokenizers' split patterns (Unicode White_Space).
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARKS = ".,!?;:|$%&*#\"()-"
_LONG_GAP = re.compile(f"[{_WHITE}][{_WHITE}](?:[{_WHITE}]|$)")
_WORD = re.compile(f"[^{_WHITE}]+")
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
NEW_WORDS = 100_000  # words a worker learns before it forgets those not seen meanwhile


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE's printable stand-in for each byte: itself, or the next free one."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class WordCodes(dict):
    """Chunk of text to what ``value`` makes of its token ids; filled on first use.

    Words come in two generations. When the newer one is full it becomes the older one, and
    a word found there moves back, so that frequent words stay and rare ones go.
    """

    def __init__(self, source: str, value: Any, known: dict[str, Any] | None = None):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lower = self.tokenizer.normalizer is not None
        self.letters = _byte_letters()
        self.value = value
        self.known = known or {}
        self.older: dict[str, Any] = {}
        super().__init__(self.known)

    def __missing__(self, chunk: str) -> Any:
        if len(self) >= NEW_WORDS + len(self.known):
            self.older = {k: v for k, v in self.items() if k not in self.known}
            self.clear()
            self.update(self.known)
        out = self.older.pop(chunk, None)
        if out is None:
            out = self.encoded(chunk)
        self[chunk] = out
        return out

    def encoded(self, chunk: str) -> Any:
        """``value`` of a chunk's token ids, by way of the plain word in it if it has one."""
        text = chunk.lower() if self.lower and "\u03a3" not in chunk else chunk
        word = text.rstrip(_MARKS)
        if len(word) < len(text) and word.removeprefix(" ").isalpha():
            return self[word] + self[text[len(word):]]
        if (word == text and word.removeprefix(" ").isalpha() and len(word) < 100
                and not (self.lower and "\u03a3" in word)
                and (word.isascii() or unicodedata.is_normalized("NFC", word))):
            plain = (word.replace(" ", self.letters[32]) if word.isascii()
                     else "".join(map(self.letters.__getitem__, word.encode())))
            return self.value([t.id for t in self.model.tokenize(plain)])
        return self.value(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def chunks(self, text: str) -> list[str]:
        """``text`` in pieces that can be encoded one by one.

        With white space as part of tokens, a piece takes the space before it; a text with
        long gaps is cut by pattern, and one that spells out a special token stays whole.
        """
        if self.lower:
            odd = any(c in text for c in "\x1c\x1d\x1e\x1f")  # white space to Python alone
            return _WORD.findall(text) if odd else text.split()
        if any(s in text for s in self.special):
            return [text]
        if _LONG_GAP.search(text):
            return _CHUNK.findall(text)
        head, *rest = text.split(" ")
        return [head, *[" " + w for w in rest]] if head else [" " + w for w in rest]


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)
