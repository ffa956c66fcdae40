"""Byte-pair encoding of whole corpora, exact and linear in the text, and its decoding.

A greedy longest match over the vocabulary is not what merging pairs by rank gives, but
a token sequence is exactly the merged one when every adjacent pair of its tokens is
itself stable: merging the two tokens' joined text gives back the same two tokens. The
encoder takes the longest match at each position from an Aho-Corasick automaton, keeps
it if it is compatible with the token before, and otherwise shortens it or steps back.
Positions known to lead nowhere are never tried again, so the work stays linear.

The vocabulary file is one of the ``tokenizers`` library's JSON files with word-end
markers: texts are normalised to NFC, lower-cased and cut into letters, single digits
and symbol runs; white space is dropped. Special tokens written out in a text become
their own ids. Null and empty texts have no tokens.
"""

from __future__ import annotations

import copy
import hashlib
import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from tidemark.llm.corpus import map_texts
from tidemark.session import table

#: The pieces a text is cut into before merging, as the vocabulary file states them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: A word's last symbol and the same symbol inside a word are different; this offset keeps them apart in one string.
END_SHIFT = 0x1000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Codec:
    """Encoder and decoder over one vocabulary file."""

    def __init__(self, path: str, cached_words: int = 100_000, cached_chunks: int = 50_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.symbols = byte_symbols()
        self.ids = {self._marked(token): i for token, i in vocab.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            pair = vocab[a], vocab[b]
            self.rank[pair] = rank
            self.parts[vocab[a + b]] = pair
        self.made_at = {i: self.rank[pair] for i, pair in self.parts.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        #: Of every token, its length and the longest other token that it begins with, or -1.
        self.sizes = {i: len(token) for token, i in self.ids.items()}
        self.shorter = {i: next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1) for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        written = {**{i: token for token, i in vocab.items()}, **{i: s for s, i in self.special.items()}}
        pieces = [written.get(i, "").encode() + b" " for i in range(max(written) + 1)]
        self.offsets = np.cumsum([0, *map(len, pieces)])
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)
        self.decimal = [str(i) for i in range(len(pieces))]
        self.cached = cached_words, cached_chunks
        self._add_caches()

    def _add_caches(self) -> None:
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.word_ids = lru_cache(self.cached[0])(self._word_ids)
        self.chunk_ids = lru_cache(self.cached[1])(self._chunk_ids)

    def with_own_caches(self) -> Codec:
        """A codec over the same tables whose caches are new, so that they go when it does."""
        other = copy.copy(self)
        other._add_caches()
        return other

    @staticmethod
    def _marked(token: str) -> str:
        """One character a symbol: the word-end marker is folded into the last character."""
        word = token.removesuffix(WORD_END)
        return word if word == token or not word else word[:-1] + chr(ord(word[-1]) + END_SHIFT)

    def _compatible(self, left: int, right: int) -> bool:
        """True if no merge across the seam between two tokens comes before the merges inside them.

        Both tokens are taken apart along the seam from the latest merge to the earliest;
        a pair that meets there joins first if its rank is below both merges that use up its parts.
        """
        left_used = right_used = len(self.rank)  # rank of the merge that consumes the part at the seam
        while True:
            joined = self.rank.get((left, right))
            # Equal ranks cannot meet: one merge rule makes one token. Ties of place go to the left.
            if joined is not None and joined < left_used and joined <= right_used:
                return False
            a, b = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a >= b:
                left_used, left = a, self.parts[left][1]
            else:
                right_used, right = b, self.parts[right][0]

    def _word_ids(self, piece: str) -> tuple[int, ...]:
        text = piece if piece.isascii() and piece.isalnum() else "".join(map(self.symbols.__getitem__, piece.encode("utf-8")))
        text = text[:-1] + chr(ord(text[-1]) + END_SHIFT)
        if (whole := self.ids.get(text)) is not None and whole in self.parts:
            return (whole,)
        size, compatible, sizes, shorter = len(text), self.compatible, self.sizes, self.shorter
        found: list[int] = []
        dead: set[int] = set()
        longest, at, before = self.automaton.iter_long(text), 0, -1
        while at < size:
            token = next(longest)[1]
            while token >= 0 and ((before >= 0 and not compatible(before, token)) or at + sizes[token] in dead):
                token, longest = shorter[token], None
                while token < 0 and found:
                    # Nothing fits here, so the token that led here is shortened in turn.
                    dead.add(at)
                    last = found.pop()
                    at, before, token = at - sizes[last], found[-1] if found else -1, shorter[last]
            found.append(token)
            at, before = at + sizes[token], token
            if longest is None and at < size:
                longest = self.automaton.iter_long(text, at)
        return tuple(found)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if self.special_cut and "<|" in text:
            parts = self.special_cut.split(text)
            return [i for k, part in enumerate(parts) for i in ([self.special[part]] if k % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[int]:
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return list(chain.from_iterable(map(self.chunk_ids, lowered.replace("\n", " ").split(" "))))

    def _chunk_ids(self, chunk: str) -> tuple[int, ...]:
        """Ids of a text between spaces, which no piece crosses."""
        return tuple(chain.from_iterable(map(self.word_ids, PIECES.findall(chunk))))

    def decode(self, ids: list[int]) -> bytes:
        """Token texts joined by one space, gathered from one table by offset."""
        at = np.asarray(ids, np.int64)
        if not len(at):
            return b""
        starts, sizes = self.offsets[at], self.offsets[at + 1] - self.offsets[at]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.blob[places[:-1]].tobytes()


@lru_cache(1)
def codec(path: str) -> Codec:
    """One set of tables a Python worker, for all of the worker's tasks."""
    return Codec(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Per document: number of tokens, SHA-256 digests of its ids and of the text decoded from them, and the ``token_ids``.

    ``vocabulary`` is a path that every executor can read.
    """

    def start():
        own = codec(vocabulary).with_own_caches()

        def work(found: list[bytes]) -> list[list]:
            sizes, ids_digests, text_digests, all_ids = [], [], [], []
            for raw in found:
                ids = own.encode(raw.decode("utf-8", "replace"))
                sizes.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(own.decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(ids)).hexdigest())
                if with_ids:
                    all_ids.append(np.array(ids, np.int32))
            return [sizes, ids_digests, text_digests, *([all_ids] if with_ids else [])]

        return work

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    if with_ids:
        fields.append(StructField("token_ids", ArrayType(IntegerType())))
    return map_texts(docs, id_col, text_col, fields, start)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(table(spark, data_dir, "documents"), path, with_ids=False)
