"""Token ids of texts with a cache of pieces in front of the ``tokenizers`` library.

Most words of a corpus occur many times, and the vocabularies used here never
merge across the end of a word that white space follows, nor from a letter to a
mark. So texts are cut there, each distinct piece is encoded once per Python
worker and the ids are joined. Pieces are known by 64-bit hashes in sorted
arrays, so a worker can remember many of them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lares.llm.hashing import find_sorted, hash_spans

# White space beyond ASCII.
WIDE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

# Kinds of bytes: others, ASCII letters, ASCII marks and white space.
OTHER, LETTER, MARK, WHITE = range(4)
KINDS = bytes(
    WHITE if chr(b) in " \t\n\v\f\r" else LETTER if chr(b).isalpha() else MARK if 32 < b < 127 and not chr(b).isdigit() else OTHER
    for b in range(128)
) + bytes(128)

# Put between words that are encoded in one go, and how many those are.
DIGIT = " 0"
LINE_WORDS = 64

# Texts that the library encodes at a time.
GROUP = 256

# Pieces that a worker remembers, about 40 bytes each; it starts anew beyond.
CACHE_ENTRIES = 1_500_000

# Rows of a table that are encoded at a time.
ROWS = 500

# Characters of text that are cut into pieces at a time.
CHUNK = 2_000_000

ID_BYTES = 4


def blanks(found: re.Match[str]) -> str:
    """As many spaces as a character has bytes."""
    return " " * len(found[0].encode())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens around them.

    A text that holds the string of a special token is encoded as a whole, since
    such a string is a token of its own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("Az") == "az"
        self.digit = self.tokenizer.encode(DIGIT, add_special_tokens=False).ids[-1]
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, "u8")  # sorted hashes of pieces
        self.places = np.empty((2, 0), "u4")  # where the ids of each piece start and how many they are
        self.stored = np.empty(0, "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text has none."""
        out: list[bytes] = []
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= CHUNK:
                out += self._encode(group)
                group, size = [], 0
        return out + self._encode(group)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHE_ENTRIES:
            self._forget()
        whole = [any(string in text for string in self.special) for text in texts]
        if any(whole):
            ids = map(np.ndarray.tobytes, self._ids(list(compress(texts, whole))))
            others = iter(self._encode([text for text, alone in zip(texts, whole) if not alone]))
            return [next(ids if alone else others) for alone in whole]
        parts = [(text.lower() if self.lowers and text.isascii() else text).encode() for text in texts]
        ends = np.cumsum([len(part) for part in parts], dtype="i8")
        data = b"".join(parts)
        if not data:
            return [b""] * len(texts)
        shown = b"".join(part if text.isascii() else WIDE.sub(blanks, text).encode() for text, part in zip(texts, parts))
        cuts = self._cuts(shown, ends)
        first, size = self._look_up(data, cuts)
        upto = np.cumsum(size)
        ids = self.stored[np.repeat(first - (upto - size), size) + np.arange(upto[-1])].tobytes()
        upto = np.concatenate([[0], upto])[np.searchsorted(cuts, np.concatenate([[0], ends]))] * ID_BYTES
        return [ids[a:b] for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]

    @staticmethod
    def _cuts(data: bytes, ends: np.ndarray) -> np.ndarray:
        """Where pieces start, and the end: after each text, word and letter before a mark."""
        kinds = np.frombuffer(data.translate(KINDS), "u1")
        before, after = kinds[:-1], kinds[1:]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (before != WHITE) & (after == WHITE) | (before == LETTER) & (after == MARK)
        cut[ends] = True
        return np.flatnonzero(cut)

    def _look_up(self, data: bytes, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece start among the stored ones, and how many they are."""
        hashes = hash_spans(data, cuts[:-1], cuts[1:])
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        distinct, samples = ranked[new], order[new]
        at, hit = find_sorted(self.known, distinct)
        missing = ~hit
        if missing.any():
            rows = samples[missing]
            spans = zip(cuts[rows].tolist(), cuts[rows + 1].tolist())
            found = self._encode_words([data[a:b].decode() for a, b in spans])
            size = np.fromiter(map(len, found), "i8", len(found)) // ID_BYTES
            first = len(self.stored) + np.cumsum(size) - size
            self.stored = np.concatenate([self.stored, np.frombuffer(b"".join(found), "<u4")])
            self.known = np.insert(self.known, at[missing], distinct[missing])
            self.places = np.insert(self.places, at[missing], [first, size], axis=1)
            at = np.searchsorted(self.known, distinct)
        place = np.empty(len(order), "i8")
        place[order] = at[np.cumsum(new) - 1]
        first, size = self.places[:, place].astype("i8")
        return first, size

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words are encoded a line at a time with a digit between them, which is a token of its own."""
        digits = "".join(filter(str.isnumeric, set("".join(words))))
        if digits:
            holds = re.compile(f"[{digits}]").search
            numeric = [holds(word) is not None for word in words]
            single = map(np.ndarray.tobytes, self._ids(list(compress(words, numeric))))
            plain = iter(self._encode_lines([word for word, has in zip(words, numeric) if not has]))
            return [next(single if has else plain) for has in numeric]
        return self._encode_lines(words)

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, a group at a time, as the library's results take many times the memory of the ids."""
        for at in range(0, len(texts), GROUP):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + GROUP], add_special_tokens=False):
                yield np.array(found.ids, "<u4")

    def _encode_lines(self, words: list[str]) -> list[bytes]:
        """Ids of words without digits."""
        lines = [words[at : at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
        out: list[bytes] = []
        for ids in self._ids([DIGIT.join(line) + DIGIT for line in lines]):
            ends = np.flatnonzero(ids == self.digit).tolist()
            data, at = ids.tobytes(), 0
            for end in ends:
                out.append(data[at * ID_BYTES : end * ID_BYTES])
                at = end + 1
        return out


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ROWS at a time, as texts and ids in Python take several times the memory of a batch."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
