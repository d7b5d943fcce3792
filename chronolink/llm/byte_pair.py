"""Byte-pair encoding by backtracking over longest token matches, and decoding.

An Aho-Corasick automaton finds every token at every place of a word.  The encoder takes
the longest one that is compatible with the token before it, that is, whose border no
merge would cross, and steps back where nothing fits.  The result is exactly what
applying the merges in order gives, in time that grows with the text's length.

Words repeat, so each distinct word is encoded once per Python worker, and its ids are
copied into place for all texts of a batch at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.llm.frames import whole_text
from chronolink.llm.text_arrays import SPACE, Block, blocks

#: How byte-level vocabularies split text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words that a Python worker remembers before it starts anew.
MOST_WORDS = 500_000
#: Pairs of tokens whose compatibility a Python worker remembers before it starts anew.
MOST_PAIRS = 500_000
#: Texts decoded at once.
DECODED_ROWS = 256


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, and the byte.

    Printable Latin-1 characters stand for themselves, the others for those from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _read(path: str) -> tuple[dict, Callable[[str], bytes]]:
    """A vocabulary file, and what turns its tokens into bytes."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    symbols = byte_symbols()
    return content, lambda token: bytes(symbols[c] for c in token)


class TokenBytes:
    """The bytes of all tokens in a row, with the offsets where each begins."""

    def __init__(self, path: str):
        content, raw = _read(path)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: raw(t) for t, i in content["model"]["vocab"].items() if t not in special} | {i: t.encode() for t, i in special.items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in parts])])
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def decode_many(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts whose ids lie between the ``bounds``; broken characters become U+FFFD."""
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.bytes[np.repeat(self.offsets[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[bounds[:-1]], ends[bounds[1:]])]


class BytePairs:
    """A vocabulary with its merges."""

    def __init__(self, path: str):
        content, raw = _read(path)
        ids = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.length = {i: len(raw(t)) for t, i in ids.items() if t not in self.special}
        self.rank = {(ids[a], ids[b]): n for n, (a, b) in enumerate(merges)}
        self.made = {ids[a + b]: (ids[a], ids[b], n) for n, (a, b) in reversed(list(enumerate(merges)))}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                self.automaton.add_word(raw(token).decode("latin-1"), i)
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that in turn stand at one end of ``token`` while it is merged, and until which merge."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if token not in self.made:
                return out
            parts = self.made[token]
            token, until = parts[side], parts[2]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two."""
        known = self.compatible.get((left, right))
        if known is None:
            known = not any(
                (n := self.rank.get((a, b))) is not None and n < until_a and n <= until_b
                for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0)
            )
            if len(self.compatible) >= MOST_PAIRS:
                self.compatible.clear()
            self.compatible[left, right] = known
        return known

    def _longest(self, symbols: str) -> list[int] | None:
        """The longest tokens one after another, where these cover the word and fit together."""
        out: list[int] = []
        end = 0
        for last, token in self.automaton.iter_long(symbols):
            end += self.length[token]
            if end != last + 1 or out and not self.fits(out[-1], token):
                return None
            out.append(token)
        return out if end == len(symbols) else None

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, as its merges in order would leave them.

        Only one row of compatible tokens covers a word, so the longest ones need no second look
        if they are such a row.
        """
        symbols = word.decode("latin-1")
        if (found := self._longest(symbols)) is not None:
            return found
        matches: list[list[int]] = [[] for _ in word]
        for last, token in self.automaton.iter(symbols):
            matches[last + 1 - self.length[token]].append(token)
        out: list[int] = []
        tried = [len(m) for m in matches]
        at = 0
        dead = bytearray(len(word) + 1)
        while at < len(word):
            while tried[at]:
                tried[at] -= 1
                token = matches[at][tried[at]]
                end = at + self.length[token]
                if not dead[end] and (not out or self.fits(out[-1], token)):
                    out.append(token)
                    at = end
                    if at < len(word):
                        tried[at] = len(matches[at])
                    break
            else:
                if not out:
                    raise ValueError(f"the vocabulary has no tokens for {word!r}")
                dead[at] = 1
                at -= self.length[out.pop()]
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens in it become these tokens."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self.encode_word(text.encode())  # one word, by the pattern above
        out: list[int] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for word in WORDS.findall(part):
                    out += self.encode_word(word.encode())
        return out


class WordTable:
    """Ids of the words met so far, found by hash for a whole block of texts."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most_words: int = MOST_WORDS):
        self.encode, self.most_words = encode, most_words
        self._clear()

    def _clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = self.encode(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum()))
        places = len(self.ends) - 1 + np.arange(len(keys))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.place = np.insert(self.keys, at, keys), np.insert(self.place, at, places)

    def tokens(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where those of each text begin (and the last ends)."""
        hashes = block.span_hashes(block.running_hash(), starts, ends)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most_words:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            data = block.data.tobytes()
            self._learn(keys[new], [data[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
            at = np.searchsorted(self.keys, keys)
        place = self.place[at][which]
        lengths = self.ends[place + 1] - self.ends[place]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[place] - sums[:-1], lengths) + np.arange(sums[-1])]
        return ids, sums[block.bounds(starts)]


def spaced_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Spans that each hold white space and the word after it; merges never cross their borders.

    A border needs ASCII white space on its right and surely none on its left.  After
    bytes that may end another kind of white space there is no border.
    """
    data, n = block.data, len(block.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = SPACE[data]
    unsure = data >= 0x80
    unsure[1:] &= (data[:-1] == 0xC2) | np.concatenate([[False], (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)])
    border = np.zeros(n, bool)
    border[1:] = space[1:] & ~space[:-1] & ~unsure[:-1]
    border[block.offsets[block.offsets < n]] = True
    starts = np.flatnonzero(border)
    return starts, np.append(starts[1:], n)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _shared_file(df: DataFrame, path: str) -> str:
    """Gives a file to every executor; returns the name it has there."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordTable:
    pairs = BytePairs(SparkFiles.get(name))
    return WordTable(lambda words: [pairs.encode(w) for w in words])


@lru_cache(maxsize=2)
def _decoder(name: str) -> TokenBytes:
    return TokenBytes(SparkFiles.get(name))


def with_column(schema, name: str, kind: str) -> str:
    """The schema as DDL with one column replaced or added at the end."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != name), f"`{name}` {kind}"])


def replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in names), values], names=[*names, name])


def _encode(batches: Iterator[pa.RecordBatch], text_col: str, name: str) -> Iterator[pa.RecordBatch]:
    table = _encoder(name)
    for batch in batches:
        for block in blocks(batch[text_col]):
            ids, bounds = table.tokens(block, *spaced_words(block))
            values = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield replaced(batch.slice(block.first, block.last - block.first), "token_ids", values)


def _decode(batches: Iterator[pa.RecordBatch], ids_col: str, decoded_col: str, name: str) -> Iterator[pa.RecordBatch]:
    table = _decoder(name)
    for batch in batches:
        for first in range(0, len(batch), DECODED_ROWS):
            part = batch.slice(first, DECODED_ROWS)
            bounds = part[ids_col].offsets.to_numpy()
            texts = table.decode_many(part[ids_col].values.to_numpy()[bounds[0]:bounds[-1]], bounds - bounds[0])
            yield replaced(part, decoded_col, pa.array(texts, pa.string()))


def encode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text (null and empty texts: none)."""
    name = _shared_file(docs, vocabulary or default_vocabulary())
    return docs.withColumn(text_col, whole_text(text_col)).mapInArrow(
        lambda batches: _encode(batches, text_col, name), with_column(docs.schema, "token_ids", "array<int>"))


def decode_tokens(tokens: DataFrame, ids_col: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the text of the ids (null counts as none)."""
    name = _shared_file(tokens, vocabulary or default_vocabulary())
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return tokens.withColumn(ids_col, ids).mapInArrow(
        lambda batches: _decode(batches, ids_col, "decoded", name), with_column(tokens.schema, "decoded", "string"))


def recode_texts(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, and with each text replaced by what its ids decode to.

    Both happen in one pass, so that an executor holds one set of Python workers and no text
    travels back only to be decoded.  Null and empty texts have no ids and decode to an empty text.
    """
    name = _shared_file(docs, vocabulary or default_vocabulary())
    ordered = docs.select(*[c for c in docs.columns if c not in (text_col, "token_ids")], whole_text(text_col).alias(text_col))
    schema = with_column(ordered.drop(text_col).schema, "token_ids", "array<int>") + f", `{text_col}` string"
    return ordered.mapInArrow(
        lambda batches: _decode(_encode(batches, text_col, name), "token_ids", text_col, name), schema)
