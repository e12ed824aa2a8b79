"""Token ids of whole texts, from a public tokenizer file whose tokens end with their word.

The tokenizer lower-cases, drops white space and splits words into pieces
independently of their neighbours. So the ids of a text are the ids of its
space-separated chunks in order, and each worker remembers the chunks it has
met. Plain letters go straight to the tokenizer's word model; all
others go through the whole tokenizer, which stays the judge of what is a word.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

# Chunks and words a worker remembers before it starts afresh.
REMEMBERED = 600_000

# Lower-case letters that are single, composed characters, then a run of ASCII punctuation or none.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


class WordIds(dict):
    """Chunk of text -> its ids as little-endian unsigned 32-bit integers; learns what it lacks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            spelled = word if word.isascii() else _BYTES.pre_tokenize_str(word)[0][0]
            found = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def __missing__(self, chunk: str) -> bytes:
        plain = _PLAIN.fullmatch(chunk.lower())
        if plain:
            found = self.word(plain[1])
            if plain[2]:
                mark = self.words.get(plain[2])
                if mark is None:
                    mark = self.words[plain[2]] = self.whole(plain[2])
                found += mark
        else:
            found = self.whole(chunk)
        if len(chunk) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found

    def ids(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's own instance for a tokenizer file."""
    return WordIds(path)
