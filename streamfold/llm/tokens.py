"""BPE encoding and decoding of whole texts, however long and whatever they hold.

Byte-pair merges never cross a space or a line break, so a text is encoded word
by word, and each word only once for many uses. A stretch without any break can
be as long as the text itself. Such a stretch is cut in halves, these again, and
the parts are encoded on their own; at every join a window of tokens from both
sides is encoded anew and grows until it begins and ends with the very tokens
that the two sides had there. From such a point on, both encodings agree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from streamfold.llm.batches import map_slices

TOKENIZER_FILE = "word_bpe_49k.json"
#: Longest stretch, in characters, that is encoded in one piece.
LEAF = 4096
#: Words whose tokens a task remembers, about 300 bytes each; a few megabytes of text have more than 100,000.
REMEMBERED = 250_000


#: Words of Latin letters, digits and signs, which every rule below treats alike in Python and in the tokenizer.
_LATIN = re.compile("[\x21-\x7e\xa1-\xac\xae-\u024f]+")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


_BYTES = _byte_characters()


def _split_pattern(described: dict):
    """The pattern of word pieces, if the tokenizer normalises and splits in the one way that `_latin_pieces` knows."""
    steps = [n["type"] for n in (described["normalizer"] or {}).get("normalizers", [])]
    split = (described["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    known = [p.get("type") for p in split] == ["Split", "ByteLevel"] and not split[1]["add_prefix_space"]
    if steps == ["NFC", "Replace", "Lowercase"] and known and split[0]["invert"] and split[0]["behavior"] == "Removed":
        return regex.compile(split[0]["pattern"]["Regex"])
    return None


class _Words(dict):
    """What ``find`` gives for a word, remembered for short ones."""

    def __init__(self, find: Callable[[str], tuple[bytes, bytes] | None]):
        self.find = find

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        found = self.find(word)
        if len(word) <= 64:
            self[word] = found
        return found


class Codec:
    """Encodes and decodes like the tokenizer that ``spec`` (its JSON text) describes."""

    def __init__(self, spec: str, leaf: int = LEAF):
        self.whole, self.leaf = Tokenizer.from_str(spec), leaf
        self.whole.no_truncation()
        self.whole.no_padding()
        described = json.loads(spec)
        self.suffix = described["model"]["end_of_word_suffix"] or ""
        self.vocab = described["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in described["model"]["merges"]]
        self.ending = models.BPE(self.vocab, merges, end_of_word_suffix=self.suffix or None)
        self.inner = models.BPE(self.vocab, merges)
        added = [t["content"] for t in described["added_tokens"]]
        self.added = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        self.split = _split_pattern(described)
        self.names = {i: t for t, i in self.whole.get_vocab(with_added_tokens=True).items()}
        self.words = _Words(self._word)
        self.pieces: dict[str, list[int]] = {}

    def ids(self, word: str) -> list[int]:
        """Token ids of a stretch of text."""
        out: list[int] = []
        for part in self.added.split(word) if self.added and self.added.search(word) else [word]:
            if self.added and self.added.fullmatch(part):
                out.append(self.whole.token_to_id(part))
                continue
            for piece in self._pieces(part):
                known = self.pieces.get(piece)
                if known is None:
                    known = self._tree(piece, True)
                    if len(piece) <= 64:
                        self.pieces[piece] = known
                out += known
        return out

    def _pieces(self, text: str) -> list[str]:
        """The pieces that merges stay within, one character for each byte."""
        if self.split and _LATIN.fullmatch(text):
            plain = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
            found = self.split.findall(plain)
            return found if plain.isascii() else ["".join([_BYTES[b] for b in p.encode()]) for p in found]
        plain = self.whole.normalizer.normalize_str(text) if self.whole.normalizer else text
        return [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(plain)]

    def _encode(self, piece: str, ends: bool) -> list[int]:
        return [t.id for t in (self.ending if ends else self.inner).tokenize(piece)]

    def _tree(self, piece: str, ends: bool) -> list[int]:
        """Encode halves apart and join them. ``ends``: the word ends with this piece."""
        if len(piece) <= self.leaf:
            return self._encode(piece, ends)
        half = len(piece) // 2
        return self._join(self._tree(piece[:half], False), self._tree(piece[half:], ends), ends)

    def _join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            closed = len(b) == len(right)
            text = "".join(self.names[i] for i in a + b)
            window = self._encode(text.removesuffix(self.suffix) if closed and ends else text, closed and ends)
            if (len(a) == len(left) or window[:2] == a[:2]) and (closed or window[-2:] == b[-2:]):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            size *= 2

    def _word(self, word: str) -> tuple[bytes, bytes] | None:
        """Ids as text and decoded text of a word; None if it has no tokens."""
        if len(self.words) >= REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        ids = self.ids(word)
        return (" ".join(map(str, ids)).encode(), " ".join([self.names[i] for i in ids]).encode()) if ids else None

    def encode(self, text: str) -> tuple[int, bytes, bytes]:
        """Number of tokens, ids as text, and decoded text, of a whole text."""
        words = text.replace("\n", " ").split(" ")
        found = [*filter(None, map(self.words.__getitem__, words))]
        if not found:
            return 0, b"", b""
        ids, decoded = map(b" ".join, zip(*found, strict=True))
        return ids.count(b" ") + 1, ids, decoded


def read_tokenizer(file: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        return source.read()


def encode_texts(docs: DataFrame, spec: str, keep_ids: bool = False) -> DataFrame:
    """Tokens of every row's whole ``text``; null counts as empty and has no tokens.

    Returns ``doc_id``, ``n_tokens``, SHA-256 digests of the ids (in decimal,
    joined by a space) and of the decoded text, and with ``keep_ids`` also
    ``token_ids``: the ids as little-endian 32-bit numbers one after another.
    """
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def start():
        encode = Codec(sent.value).encode  # goes with the task, and with it all words it remembers

        def apply(part):
            rows = [encode(t) for t in part.column("text").fill_null("").to_pylist()]
            return {
                "doc_id": part.column("doc_id"),
                "n_tokens": [r[0] for r in rows],
                "ids_sha256": [hashlib.sha256(r[1]).hexdigest() for r in rows],
                "decoded_sha256": [hashlib.sha256(r[2]).hexdigest() for r in rows],
                "token_ids": [_packed(r[1]) for r in rows] if keep_ids else None,
            }

        return apply

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(kept, "text", start, schema + (", token_ids binary" if keep_ids else ""))


def _packed(ids: bytes) -> bytes:
    return np.array(ids.split(), dtype="<i4").tobytes()


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens and digests of the encoded and decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_tokenizer(tokenizer_file))
