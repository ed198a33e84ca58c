"""Byte-pair encoding by backtracking over longest token matches, and decoding.

Merging pairs one after another costs more than linear time in the length of a word.
The same tokens are found from left to right: take the longest vocabulary entry that
starts here, and keep it if it may follow the token before; otherwise try the
next-shorter one, or go back.  Two tokens may stand side by side if merging their joint
characters leaves exactly these two.  A sequence all of whose neighbours may do so is
the one that merging gives.  One Aho-Corasick pass over the reversed word finds the
longest entry that starts at each place.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache
from hashlib import sha256
from unicodedata import normalize

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from doclake.llm.common import map_texts

#: Words of the split pattern.
SPLIT = regex.compile(r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
#: UTF-8 bytes of texts without rare characters.  Rare are U+001C to U+001F, which Python alone takes
#: for white space, and all from U+0500 on, where tables of letters differ between Unicode versions.
COMMON = bytes([*range(0x1C), *range(0x20, 0xD4)])
CACHED = 500_000


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in visible else next(rest)) for byte in range(256)}


class Filled(dict):
    """A cache of ``make(key)`` that starts anew when it is full."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= CACHED:
            self.clear()
        self[key] = value = self.make(key)
        return value


class Encoder:
    """Encodes and decodes as the tokenizer file ``spec`` (its JSON text) says.

    For byte-level BPE with a marked end of word, lower-cased and without white space.  With
    ``by_library``, words not met before go to the tokenizers library instead of ``backtrack``.
    """

    def __init__(self, spec: str, by_library: bool = False) -> None:
        described = json.loads(spec)
        model = described["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        library = Tokenizer.from_str(spec)
        self.model = library.model
        self.normalize, self.pre_tokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.letters = {byte: ord(char) for byte, char in byte_alphabet().items()}
        self._build_matches()
        self._build_offsets()
        #: The pair-compatibility table, filled as pairs occur.
        self.pairs = Filled(lambda pair: self.merge("".join(pair)) == [token for token in pair if token])
        self.words = Filled(self.library_word if by_library else self.encode_word)
        self.runs = Filled(self.encode_run)

    # Symbols: one character each; the last of a word is moved up by 0x1000, as it is another symbol than inside.
    def _symbols(self, token: str) -> str:
        if not self.end or not token.endswith(self.end):
            return token
        stem = token[: -len(self.end)]
        return stem[:-1] + chr(ord(stem[-1]) + 0x1000)

    def _build_matches(self) -> None:
        self.ids = {self._symbols(token): i.to_bytes(4, "little") for token, i in self.vocab.items() if token != self.end}
        #: Length of the longest other entry that a token starts with.
        self.shorter = {x: next((k for k in range(len(x) - 1, 0, -1) if x[:k] in self.ids), 0) for x in self.ids}
        self.joined = {
            (self._symbols(a), self._symbols(b)): rank for (a, b), rank in self.ranks.items() if a + b in self.vocab
        }
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # A node's branches are searched in the order they came in, and merged tokens come by frequency.
        for token in sorted(self.ids, key=lambda token: len(token) == 1):
            self.automaton.add_word(token[::-1])
        self.automaton.make_automaton()

    def _build_offsets(self) -> None:
        names = {i: token for token, i in (self.vocab | self.special).items()}
        pieces = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in pieces])])
        self.pieces = np.frombuffer(b"".join(pieces), np.uint8)

    def merge(self, symbols: str) -> list[str]:
        """Plain merging, lowest rank first; only ever asked about two tokens side by side."""
        parts, joined, never = list(symbols), self.joined, 1 << 60
        ranks = [joined.get(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = joined.get((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = joined.get((parts[i], parts[i + 1]), never)
        return parts

    def backtrack(self, symbols: str) -> list[str]:
        """The tokens of one word, given as symbols."""
        n = len(symbols)
        longest = [1] * n
        for end, length in self.automaton.iter(symbols[::-1]):
            if length > longest[n - 1 - end]:
                longest[n - 1 - end] = length
        if longest[0] == n:
            return [symbols]
        pairs, shorter = self.pairs, self.shorter
        tokens, dead = [""], set()
        at, size = 0, longest[0]
        while at < n:
            token = symbols[at : at + size]
            if at + size not in dead and pairs[tokens[-1], token]:
                tokens.append(token)
                at += size
                size = longest[at] if at < n else 0
                continue
            size = shorter.get(token, 0)
            while not size:  # nothing fits here: give up the token before and shorten it
                dead.add(at)
                token = tokens.pop()
                at -= len(token)
                size = shorter.get(token, 0)
        return tokens[1:]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        symbols = word.encode().decode("latin-1").translate(self.letters)
        if self.end:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + 0x1000)
        return b"".join([self.ids.get(token, b"") for token in self.backtrack(symbols)])

    def library_word(self, word: str) -> bytes:
        """The same from the library, which takes a third of the time for words not met before."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])

    def encode_run(self, run: str) -> bytes:
        """Ids of a lower-cased run without white space."""
        return b"".join(map(self.words.__getitem__, SPLIT.findall(run)))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        White space always parts words, so runs between it can be looked up whole.  A
        capital sigma is lowered alike at the end of a word.
        """
        if text.encode().translate(None, COMMON):
            text = self.normalize(text)
            return b"".join([self.words[text[a:b]] for _, (a, b) in self.pre_tokenize(text)])
        text = normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.runs.__getitem__, text.split()))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        for found in self.special_split.finditer(text):
            out += self.encode_plain(text[at : found.start()]), self.special[found[0]].to_bytes(4, "little")
            at = found.end()
        out.append(self.encode_plain(text[at:]))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """Tokens of the ids with one space between, in UTF-8: copied from one table by offsets."""
        which = np.frombuffer(ids, "<u4")
        if not len(which):
            return b""
        starts = self.offsets[which]
        lengths = self.offsets[which + 1] - starts
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
        return self.pieces[places[:-1]].tobytes()


@lru_cache(maxsize=2)
def encoder(spec: str, by_library: bool = False) -> Encoder:
    """One encoder for each worker process and tokenizer."""
    return Encoder(spec, by_library)


class TaskEncoder:
    """Finds the encoder once in each task: comparing whole tokenizer files for each text is slow."""

    def __init__(self, spec: str, by_library: bool = False) -> None:
        self.spec, self.by_library = spec, by_library

    @cached_property
    def found(self) -> Encoder:
        return encoder(self.spec, self.by_library)


def read_spec(path: str) -> str:
    """The tokenizer file's text, which travels to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, spec: str, by_library: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every text.

    Null and empty texts have no tokens.  Rows that repeat are encoded each.
    """
    coder = TaskEncoder(spec, by_library)

    def of_text(text: str) -> tuple:
        ids = coder.found.encode(text)
        return len(ids) // 4, ids

    return map_texts(docs, of_text, "n_tokens long, ids binary")


def round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 of every text's ids and of what they decode to."""
    coder = TaskEncoder(spec)

    def of_text(text: str) -> tuple:
        ids = coder.found.encode(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(coder.found.decode(ids)).hexdigest()

    return map_texts(docs, of_text, "n_tokens long, ids_sha256 string, decoded_sha256 string")
