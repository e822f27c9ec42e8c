"""Token ids of whole Arrow text columns by a tokenizer file, with each different word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from typewise.llm.words import Words

# Words and ids that each Python worker remembers; the memory starts anew when it is full.
WORD_SLOTS = 1 << 21
POOL_IDS = 1 << 24
# New words are encoded together with a control character between them, which no other word has.
SEPARATOR = "\x01"
ENCODED_TOGETHER = 100


class WordIds:
    """Remembered ids of words, found by the words' hashes without a Python object per word.

    This needs a tokenizer that gives white space no ids, as that never joins words across it.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        (self.separator,) = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        # No hash falls into the slot that holds the next number, so empty slots match none.
        self.hashes = np.arange(1, WORD_SLOTS + 1, dtype=np.uint64)
        self.starts, self.lengths = np.zeros(WORD_SLOTS, np.int64), np.zeros(WORD_SLOTS, np.int64)
        self.pool, self.used = np.full(POOL_IDS, self.end_id, np.uint32), 1

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word stand in the pool, and how many they are."""
        groups, group = [], []
        for text in texts:
            if SEPARATOR in text:
                groups += [group, [text]]
                group = []
                continue
            group.append(text)
            if len(group) == ENCODED_TOGETHER:
                groups.append(group)
                group = []
        groups = [x for x in [*groups, group] if x]
        joined = self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(x) for x in groups], add_special_tokens=False)
        found, lengths = [], []
        for words, encoding in zip(groups, joined):
            ids = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(ids == self.separator) if len(words) > 1 else np.zeros(0, np.int64)
            found.append(np.delete(ids, ends))
            lengths.append(np.diff(ends, prepend=-1, append=len(ids)) - 1)
        new, lengths = np.concatenate(found), np.concatenate(lengths)
        starts = self.used + np.cumsum(lengths) - lengths
        if self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(self.used + len(new), np.uint32)])
        self.pool[self.used : self.used + len(new)] = new
        self.used += len(new)
        return starts, lengths

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows one after another, each row's followed by the end id, and their numbers."""
        if self.used > POOL_IDS // 2:
            self.forget()
        hashes = words.hashes()
        slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
        starts, lengths = self.starts[slots], self.lengths[slots]
        unknown = np.flatnonzero(self.hashes[slots] != hashes)
        if len(unknown):
            _, first, same = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at, data = unknown[first], words.data.tobytes()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            new_starts, new_lengths = self._encode(texts)
            self.hashes[slots[at]], self.starts[slots[at]], self.lengths[slots[at]] = hashes[at], new_starts, new_lengths
            starts[unknown], lengths[unknown] = new_starts[same], new_lengths[same]
        # The pool begins with the end id, so an end is a word of length one.
        starts, lengths = np.insert(starts, words.bounds[1:], 0), np.insert(lengths, words.bounds[1:], 1)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.pool[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]
        return ids, np.diff(bounds[words.bounds + np.arange(len(words.bounds))])


@lru_cache(maxsize=2)
def word_ids(tokenizer: str, end_id: int) -> WordIds:
    """The word memory of this Python worker for a tokenizer, given as the text of its file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(tokenizer)
    if found.encode(" \t\n", add_special_tokens=False).ids:
        raise ValueError("the tokenizer has to give white space no ids")
    return WordIds(found, end_id)

