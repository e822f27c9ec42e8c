"""Exact byte-pair encoding with a SentencePiece model, and decoding, through a prefix table.

The usual way merges pairs again and again. Here every text prefix is visited once. The encoding of a
prefix ends in exactly one token: the one that matches there and is compatible with the last token
of the prefix before it, where two tokens are compatible if their joined text encodes to just these
two. An automaton lists the tokens that end at a position. With the last token of each prefix stored,
the encoding is read off backwards from the end of the text.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from typewise.llm.rows import beside_rows
from typewise.llm.words import CHUNK_BYTES, text_bytes

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
# Encoded words remembered by each Python worker; the memory starts anew when it is full.
REMEMBERED_WORDS = 150_000
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTable:
    """The pieces of a byte-pair model with byte fallback, a leading space and no text normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model has to be a byte-pair model with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("the model's text normalisation is not supported")
        self.ids, self.scores, self.byte_ids, self.texts = {}, {}, [0] * 256, []
        self.matches = ahocorasick.Automaton()
        for number, piece in enumerate(proto.pieces):
            text = piece.piece.replace(SPACE, " ").encode()
            if piece.type == _NORMAL:
                self.ids[piece.piece] = number
                self.scores[piece.piece] = piece.score
                self.matches.add_word(piece.piece, (number, len(piece.piece)))
            elif piece.type == _BYTE:
                text = bytes([int(piece.piece[3:5], 16)])
                self.byte_ids[text[0]] = number
            elif piece.type == _UNKNOWN:
                text = proto.trainer_spec.unk_surface.encode()
            elif piece.type == _CONTROL:
                text = b""
            else:
                raise ValueError(f"pieces of type {piece.type} are not supported")
            self.texts.append(text)
        self.matches.make_automaton()
        self.names = {number: piece for piece, number in self.ids.items()}
        # Parts of a text can be encoded alone if no piece reaches across their border: a border lies
        # before each space that follows another character, and mostly between letters and other signs.
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("pieces with a space after other characters are not supported")
        mixed = re.compile(f"{LETTER}(?!{LETTER})[^{SPACE}]|(?!{LETTER})[^{SPACE}]{LETTER}")
        apart = not any(mixed.search(piece) for piece in self.ids)
        self.words = re.compile(
            f"{SPACE}*(?:{LETTER}+|(?:(?!{LETTER})[^{SPACE}])+)|{SPACE}+" if apart else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        )
        self.edges: dict[int, tuple[list, list] | None] = {-1: ([], [])}
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How the first and the last part of a piece grow while its best pairs are merged.

        Each part stands with the least score that had to be merged until then. None: merging ends
        before it gives the whole piece.
        """
        parts, score = list(piece), float("inf")
        left, right = [(parts[0], score)], [(parts[-1], score)]
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -float("inf")) for a, b in pairwise(parts)]
            best = max(scores)
            if best == -float("inf"):
                return None
            at, score = scores.index(best), min(score, best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], score))
            if at == len(parts) - 1:
                right.append((parts[-1], score))
        return left, right

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether two tokens are compatible: no merge joins parts of both before each is complete."""
        for number in (before, token):
            if number not in self.edges:
                self.edges[number] = self._edges(self.names[number])
        if self.edges[before] is None or self.edges[token] is None:
            return False
        left, right = list(self.edges[before][1]), list(self.edges[token][0])
        i = j = 0
        while left:
            grows_left = left[i + 1][1] if i + 1 < len(left) else -float("inf")
            grows_right = right[j + 1][1] if j + 1 < len(right) else -float("inf")
            joined = self.scores.get(left[i][0] + right[j][0])
            # Of equal scores the pair further left is merged first.
            if joined is not None and joined > grows_left and joined >= grows_right:
                return False
            if grows_left == grows_right == -float("inf"):
                break
            i, j = (i + 1, j) if grows_left >= grows_right else (i, j + 1)
        return True

    def _encode_word(self, word: str) -> list[int]:
        # The last token of each prefix and its length; -1: a character that is no token.
        last, lengths = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        compatible = self.compatible
        for at, (token, length) in self.matches.iter(word):
            if lengths[at + 1]:
                continue
            before = last[at + 1 - length]
            key = before << 32 | token
            fits = compatible.get(key)
            if fits is None:
                fits = compatible[key] = self._stay_apart(before, token)
            if fits:
                last[at + 1], lengths[at + 1] = token, length
        ids, end = [], len(word)
        while end:
            if last[end] >= 0:
                ids.append(last[end])
                end -= lengths[end]
            else:
                end -= 1
                ids.extend(self.byte_ids[x] for x in reversed(word[end].encode()))
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words, known = self.words.findall(SPACE + text.replace(" ", SPACE)), self.known
        if missing := set(words).difference(known):
            if len(known) + len(missing) > REMEMBERED_WORDS:
                known.clear()
                missing = set(words)
            for word in missing:
                known[word] = np.array(self._encode_word(word), np.int32).tobytes()
        return np.frombuffer(b"".join([known[x] for x in words]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids that have no begin or end marks; bytes that make no character become one
        replacement character each."""
        text = b"".join([self.texts[x] for x in ids])
        if ids and self.names.get(ids[0], "").startswith(SPACE):
            text = text[1:]
        return text.decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Each row of `docs` (text and any other columns) as `row`, with the ids of its text as `ids`.

    `decoded` holds the text that the ids decode to, made on the spot so that ids needn't travel twice.

    `model` holds the bytes of a SentencePiece model file. The ids are those of the sentencepiece
    library without begin and end marks. A null or empty text has none.
    """

    def encode(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        table = piece_table(model)
        _, bounds = text_bytes(column)
        first = 0
        while first < len(column):
            end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
            ids = [table.encode(x or "") for x in column.slice(first, end - first).to_pylist()]
            offsets = np.fromiter(chain([0], map(len, ids)), np.int64).cumsum().astype(np.int32)
            decoded = pa.array([table.decode(x.tolist()) for x in ids], pa.string())
            yield first, end, [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))), decoded]
            first = end

    return beside_rows(docs, "text", "ids array<int>, decoded string", encode)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Each row of `encoded` (ids and any other columns) as `row`, with their text as `decoded`; no ids give ''."""

    def decode(column: pa.Array) -> Iterator[tuple[int, int, list[pa.Array]]]:
        table = piece_table(model)
        for first in range(0, len(column), 500):
            rows = column.slice(first, 500)
            yield first, first + len(rows), [pa.array([table.decode(x or []) for x in rows.to_pylist()], pa.string())]

    return beside_rows(encoded, "ids", "decoded string", decode)
