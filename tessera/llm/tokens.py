"""Token ids of whole texts, encoded word by word with a memory of words.

A tokenizer that drops white space gives a text the ids of its words, one
after the other. Text repeats most of its words, so looking them up saves most
of the encoding. Other tokenizers encode each text as a whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END = 1
WORDS_HELD = 1_000_000


def tokenizer_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with the tokenizer file ``path``, without special tokens,
    and ends each with the id ``end``.

    What may be left out for speed is first tried on the tokenizer itself: white
    space, capitals A-Z, and the steps before the model for words of a-z."""

    def __init__(self, path: str, end: int = END):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.uint32(end).tobytes()
        self.held: dict[bytes, bytes] = {b"": b""}
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        words = ["one", "Two,", "three.", ascii_lowercase, ascii_lowercase.upper()]
        alone = self._encode(words)
        self.by_word = self._encode([" ".join(words), "\n".join(words)]) == [b"".join(alone)] * 2 and alone[3] == alone[4]
        before, normal = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        self.plain = (
            self.by_word and before is not None and normal is not None
            and normal.normalize_str(ascii_lowercase) == ascii_lowercase
            and [w for w, _ in before.pre_tokenize_str(ascii_lowercase + ", a.")] == [ascii_lowercase, ",", "a", "."]
        )
        self.stops = {ord(c): ids for c, ids in zip(",.", self._encode([",", "."]))}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: set[bytes]) -> None:
        """Hold the ids of new words; words of a-z, with a comma or full stop or
        without, go straight to the tokenizer's model."""
        held, rest, tokenize = self.held, [], self.tokenizer.model.tokenize
        for word in words:
            stop = self.stops.get(word[-1], b"")
            stem = word[:-1] if stop else word
            if not (self.plain and stem.isalpha() and stem.isascii()):
                rest.append(word)
                continue
            if stem not in held:
                held[stem] = array("I", [t.id for t in tokenize(stem.decode())]).tobytes()
            held[word] = held[stem] + stop
        if rest:
            held.update(zip(rest, self._encode([w.decode() for w in rest])))

    def __call__(self, text: str | None) -> np.ndarray:
        """Little-endian unsigned 32-bit ids; NULL counts as empty."""
        text = text or ""
        data = text.encode("utf-8", "replace").lower()
        if not self.by_word or any(s in data for s in self.special):
            return np.frombuffer(self._encode([text])[0] + self.end, "<u4")
        words = data.replace(b"\n", b" ").split(b" ")
        new = set(words).difference(self.held)
        if new:
            if len(self.held) > WORDS_HELD:
                self.held = {b"": b""}
                new = set(words) - {b""}
            self._learn(new)
        return np.frombuffer(b"".join(map(self.held.__getitem__, words)) + self.end, "<u4")


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, with the words it has met."""
    return TextEncoder(path)
