"""Token ids of whole texts, made by a public tokenizer file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from phredflow.llm.text import coded_words, gather

#: The vocabulary used unless a caller names another file.
TOKENIZER_FILE = "word_bpe_49k.json"

#: Id appended to each document.
END_ID = 1

#: Words whose ids a worker process remembers at a time.
REMEMBERED_WORDS = 3 << 18

#: Words that the tokenizer gets as one text.
JOINED_WORDS = 512

#: Bytes of text encoded at a time: more than other tasks take, as each distinct word is looked up once.
ENCODED_BYTES = 4 << 20


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


class WordEncoder:
    """Encodes texts word by word.

    The vocabulary drops white space and never joins text across it, so a text's ids are its
    words' ids end to end, and each distinct word needs the tokenizer only once.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(definition)
        added = self._tokenizer.get_added_tokens_decoder().items()
        self._mark = next(((token.content, i) for i, token in sorted(added) if token.special and not (token.lstrip or token.rstrip or token.single_word)), None)
        self._places: dict[bytes, int] = {}
        self._flat = np.array([end_id], np.uint32)
        self._starts, self._sizes = np.array([0]), np.array([1], np.int32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has.

        Many words are encoded as one text, parted by a special token, which costs less than a
        text for each. Should a word hold that token itself, all are encoded one by one.
        """
        if self._mark:
            token, mark = self._mark
            joined = [token.join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
            flat = np.concatenate([np.array([*e.ids, mark], np.uint32) for e in self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(flat == mark)
            if len(ends) == len(words):
                return flat[flat != mark], np.diff(ends, prepend=-1) - 1
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(words))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def _learn(self, new: list[bytes]) -> None:
        flat, sizes = self._encode([word.decode("utf-8", "replace") for word in new])
        self._places.update(zip(new, range(len(self._sizes), len(self._sizes) + len(new))))
        self._starts = np.append(self._starts, len(self._flat) + np.cumsum(sizes) - sizes)
        self._flat = np.append(self._flat, flat)
        self._sizes = np.append(self._sizes, sizes.astype(np.int32))

    def _forget(self, new: list[bytes]) -> None:
        """Drop the words learned last; those met first are the ones that come again."""
        for word in new:
            del self._places[word]
        self._flat = self._flat[: self._starts[-len(new)]]
        self._starts, self._sizes = self._starts[: -len(new)], self._sizes[: -len(new)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by the end id, and len + 1 bounds of the texts."""
        codes, known, bounds = coded_words(texts)
        # One look at each distinct word; -1 marks those not met before, which are learned in this order.
        place = np.fromiter(map(self._places.get, known, repeat(-1)), np.int64, len(known))
        unknown = np.flatnonzero(place < 0)
        if new := [known[i] for i in unknown.tolist()]:
            place[unknown] = np.arange(len(self._sizes), len(self._sizes) + len(new))
            self._learn(new)
        place = np.append(place, 0)
        with_ends = place[np.insert(codes, bounds[1:], len(known))]
        sizes = self._sizes[with_ends]
        ids = gather(self._flat, self._starts[with_ends], sizes)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        if new and len(self._places) > REMEMBERED_WORDS:
            self._forget(new)
        return ids, total[bounds + np.arange(len(bounds))]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process: later tasks go on with the words that earlier ones met."""
    return WordEncoder(definition)
