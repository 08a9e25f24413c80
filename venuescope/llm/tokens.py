"""Token ids of whole text columns by a tokenizer file that parts words at
white space.

Such a tokenizer gives a word the same ids wherever it stands, so each distinct
word of a task is encoded once and its ids are gathered with numpy.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from venuescope.llm.words import Words, split_words

#: Distinct words after which a task forgets those it has seen.
MOST_WORDS = 1_000_000

#: Runs of letters that stay as they are when the tokenizer normalizes them:
#: a-z and ß to ÿ.  Its model takes them directly.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")

#: The model reads bytes as characters; these three of such letters have others
#: than their own.
_BYTE_SIGNS = {0x9F: 321, 0xA0: 322, 0xAD: 323}


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes blocks of texts, and remembers the words of earlier blocks."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.codes = np.empty(0, np.uint64)  # sorted hashes of the known words
        self.first = np.empty(0, np.int64)  # where each one's ids begin in self.ids
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's
        begin, with the total at the end."""
        words = _parted(split_words(text))
        codes, first, place = np.unique(words.codes(), return_index=True, return_inverse=True)
        if len(self.codes) > MOST_WORDS:
            self._forget()
        known = np.zeros(len(codes), bool)
        if len(self.codes):
            known = self.codes[np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)] == codes
        self._learn(codes[~known], first[~known], words)
        at = np.searchsorted(self.codes, codes)[place]
        lengths = self.length[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.first[at] - ends + lengths, lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[words.first_words()]

    def _learn(self, codes: np.ndarray, first: np.ndarray, words: Words) -> None:
        data, model = words.data.tobytes(), self.tokenizer.model
        found: list[list[int] | None] = []
        other = []
        for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True):
            word = data[a:b]
            if _LETTERS.fullmatch(word):
                found.append([token.id for token in model.tokenize(word.decode("latin-1").translate(_BYTE_SIGNS))])
            else:
                other.append((len(found), word.decode()))
                found.append(None)
        for (place, _), encoded in zip(other, self.tokenizer.encode_batch_fast([word for _, word in other], add_special_tokens=False), strict=True):
            found[place] = encoded.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for word in found for i in word), np.uint32, int(lengths.sum()))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.codes, self.length = np.concatenate([self.codes, codes]), np.concatenate([self.length, lengths])
        order = np.argsort(self.codes)
        self.codes, self.first, self.length = self.codes[order], self.first[order], self.length[order]


def _parted(words: Words) -> Words:
    """The words in lower case, each cut before the signs that follow its last
    letter, as the tokenizer does.  It keeps the names of its special tokens
    whole, so a block with a sign that begins one stays as it is."""
    data = words.data
    if not len(words.starts) or b"<|" in data.tobytes():
        return words
    small = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    # Signs of ASCII but the apostrophe, which can begin a run with letters.
    sign = (small > 32) & (small < 127) & (small != 39) & ~((small >= 97) & (small <= 122)) & ~((small >= 48) & (small <= 57))
    last = np.maximum.accumulate(np.where(sign, 0, np.arange(len(data))))
    cut = last[words.ends - 1] + 1
    letter = small[np.maximum(cut - 1, 0)]
    split = np.flatnonzero((cut > words.starts) & (cut < words.ends) & (letter >= 97) & (letter <= 122))
    counts = np.diff(np.concatenate([[0], np.cumsum(np.bincount(split, minlength=len(words.starts)) + 1)])[words.first_words()])
    starts, ends = np.insert(words.starts, split + 1, cut[split]), np.insert(words.ends, split, cut[split])
    return Words(small, words.offsets, starts, ends, counts)
