"""Token ids of whole texts by a byte-level tokenizer, each distinct word encoded once.

The tokenizer cuts a text before it merges bytes, and always does so before a space
that a word follows.  So a text can be cut there, and what lies between encoded alone.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: New words encoded in one call.
WORDS = 20_000


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit numbers.

    With ``plain``, special tokens written out in a text are ordinary text;
    otherwise they get their own ids, as the tokenizer does by default.  Up to
    about ``most`` words are remembered from one call to the next.
    """

    def __init__(self, tokenizer_file: str, plain: bool = False, most: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain
        self._whole = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._most = most

    def _words(self, text: str) -> list[str]:
        if any(special in text for special in self._whole):
            return [text]
        if "\0" in text or re.search(r" \s", text):
            return re.split(r"(?= \S)", text)
        return text.replace(" ", "\0 ").split("\0")

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > self._most:
            self._known.clear()
        split = [self._words(t) for t in texts]
        new = [*set().union(*split).difference(self._known)]
        for start in range(0, len(new), WORDS):
            some = new[start : start + WORDS]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self._known[word] = array("I", found.ids).tobytes()
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, plain: bool = False) -> WordEncoder:
    """The encoder of a tokenizer, made once in each Python process."""
    return WordEncoder(tokenizer_file, plain)
