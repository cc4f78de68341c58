"""Token ids of whole texts from a tokenizer file, encoding each distinct word once per worker.

Pre-tokenizers that split words at spaces never join text across a space between two
words, so a text's ids are those of its pieces laid end to end.  Each Python worker keeps
what it has learnt of the words it has met; only new words reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# A space with white space on both sides belongs to a longer run, which the pre-tokenizer
# reads as a whole: such texts are encoded in one piece.
_RUN = re.compile(r"\s \s")

# Words remembered by one Python worker (about 200 bytes each).
MAX_WORDS = 1_000_000


class _Learnt(dict):
    """Maps a piece of text to what ``learn`` says of it, asking once."""

    def __init__(self, learn: Callable[[str], object]):
        self.learn = learn

    def __missing__(self, piece: str):
        if len(self) >= MAX_WORDS:
            self.clear()
        value = self[piece] = self.learn(piece)
        return value


class Encoder:
    """Ids of texts for a ``tokenizers`` JSON file or a ``sentencepiece`` model file.

    ``by_word`` says that the tokenizer splits at spaces, which allows reusing words;
    SentencePiece models see spaces as part of their pieces and always encode whole texts.
    """

    def __init__(self, path: str, by_word: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        self.by_word = by_word and path.endswith(".json")
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_padding()
            model.no_truncation()
            self.vocabulary = model.get_vocab_size(with_added_tokens=True)
            self._encode = lambda text: model.encode(text, add_special_tokens=False).ids
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.vocabulary = model.get_piece_size()
            self._encode = model.encode
        self.dtype = np.dtype("<u2") if self.vocabulary <= 1 << 16 else np.dtype("<u4")
        self._ids = _Learnt(lambda word: self._raw(" " + word))
        self._lengths = _Learnt(lambda word: len(self._encode(" " + word)))

    def _raw(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype=self.dtype).tobytes()

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian integers of ``dtype``."""
        if not self.by_word or _RUN.search(text):
            return self._raw(text)
        first, *rest = text.split(" ")
        return self._raw(first) + b"".join(map(self._ids.__getitem__, rest))

    def length(self, text: str) -> int:
        """The text's number of ids."""
        if not self.by_word or _RUN.search(text):
            return len(self._encode(text))
        first, *rest = text.split(" ")
        return len(self._encode(first)) + sum(map(self._lengths.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str, by_word: bool = True) -> Encoder:
    """One encoder per Python worker and file, so that its words last over many tasks."""
    return Encoder(path, by_word)
