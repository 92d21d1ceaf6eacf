"""Token ids of whole texts, from a tokenizer file that splits at white space."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator

import numpy as np

from epilake.llm.common import kept

TOKENIZER_FILE = "word_bpe_49k.json"
SYMBOLS = string.punctuation.encode()


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the word-based one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    The tokenizer drops white space, never looks across it, and ignores case,
    so the ids of a text are those of its words in a row.  Remembered words
    save most of the work; the memory is emptied beyond ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.n_ids = self._tokenizer.get_vocab_size()
        self._ends = np.zeros(self.n_ids, bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._limit = limit
        self._known: dict[bytes, bytes] = {}

    def _one_by_one(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        for at in range(0, len(words), 1000):  # what the tokenizer returns is far larger than the ids
            group = words[at : at + 1000]
            coded = self._tokenizer.encode_batch_fast([word.decode() for word in group], add_special_tokens=False)
            yield from ((word, np.array(code.ids, "<u4").tobytes()) for word, code in zip(group, coded, strict=True))

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of words, the symbols that close a word apart.

        The tokenizer takes a run of symbols as one unit, so the whole run is
        split off, and only after an ASCII letter or digit.  Words that may
        hold a special token, which is case-sensitive, are encoded as they stand.

        Words of letters alone are encoded many at a time, which is much
        faster: each is one unit of the tokenizer, so its ids end where a
        token ends a word.
        """
        known, parts = self._known, {}
        for word in words:
            letters = word.rstrip(SYMBOLS).lower()
            apart = letters[-1:].isalnum() and b"|>" not in word
            parts[word] = (letters, word[len(letters) :]) if apart else (word, b"")
        new = {part for pair in parts.values() for part in pair} - known.keys() - {b""}
        plain = [word for word in new if word.decode().isalpha()]
        known.update(self._one_by_one(list(new.difference(plain))))
        for at in range(0, len(plain), 1000):
            group = plain[at : at + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([b" ".join(group).decode()], add_special_tokens=False)[0].ids, "<u4")
            ends = (np.flatnonzero(self._ends[ids]) + 1) * 4
            if len(ends) == len(group):
                data = ids.tobytes()
                known.update((word, data[i:j]) for word, i, j in zip(group, [0, *ends[:-1].tolist()], ends.tolist(), strict=True))
            else:
                known.update(self._one_by_one(group))
        known[b""] = b""
        known.update((word, known[letters] + known[marks]) for word, (letters, marks) in parts.items())

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        if len(self._known) > self._limit:
            self._known.clear()
        rows, gaps, new = [], [], set()
        for text in texts:
            words = text.split()
            ids = list(map(self._known.get, words))
            rows.append(ids)
            if None in ids:
                missing = [place for place, known in enumerate(ids) if known is None]
                gaps += [(ids, place, words[place]) for place in missing]
                new.update(words[place] for place in missing)
        self._learn(new)
        for ids, place, word in gaps:
            ids[place] = self._known[word]
        return [b"".join(ids) for ids in rows]


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process; it keeps its memory from task to task."""
    return kept(("word encoder", path), lambda: WordEncoder(path))
