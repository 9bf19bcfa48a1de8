"""Token counts of whole texts, huge ones included, as SentencePiece's BPE gives them.

BPE looks for merges over a whole text, so the work and memory for one text grow
with its length. A huge text is encoded in chunks that overlap. Both encodings of an
overlap are searched for a token that they have in common: two neighbouring tokens
that stay apart in one valid encoding stay apart in every text, so the tokens up to the
common one and those after it together are the encoding of the whole. Where an
overlap holds no common token, it is widened until it does.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from streamfold.llm.batches import map_slices

MODEL_FILE = "piece_bpe_32k.model"
#: Characters encoded at once, and the overlap of two chunks to begin with.
CHUNK, OVERLAP = 1 << 16, 64


class TokenCounter:
    """Counts the tokens of a BPE ``model`` (the bytes of its file) that leaves texts as they are."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        described = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = described.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models that do not normalise texts can be counted in chunks")
        self.chunk, self.overlap = chunk, overlap
        self.whole = SentencePieceProcessor(model_proto=model)
        self.lead = int(rules.add_dummy_prefix)
        rules.add_dummy_prefix = False
        self.inner = SentencePieceProcessor(model_proto=described.SerializeToString())
        pieces = [self.whole.id_to_piece(i) for i in range(self.whole.get_piece_size())]
        kept = [int(p[1:-1], 16) if self.whole.is_byte(i) else None for i, p in enumerate(pieces)]
        # A character without a token of its own becomes its UTF-8 bytes: the first one has its length.
        self.later_byte = np.array([b is not None and b & 0xC0 == 0x80 for b in kept])
        self.length = np.where(
            [b is not None for b in kept], ~self.later_byte, [len(p) for p in pieces]
        ).astype(np.int64)

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = iter(self.whole.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else len(self.starts(t)) for t in texts]

    def starts(self, text: str) -> array:
        """Where each token of ``text`` starts; at -1 if it starts with the space put before a text."""
        known, end = self._encode(text, 0, self.chunk), min(self.chunk, len(text))
        while end < len(text):
            more, overlap = min(end + self.chunk, len(text)), self.overlap
            while True:
                # The tokens known so far are the encoding of text[:end]; the next chunk begins with one of them.
                at = min(int(np.searchsorted(np.frombuffer(known, np.int64), end - overlap)), len(known) - 1)
                begin = max(known[at], 0)
                fresh = self._encode(text, begin, more)
                if begin == 0:
                    known = fresh
                    break
                meeting = _common_token(np.frombuffer(known, np.int64)[at:], end, np.frombuffer(fresh, np.int64), more)
                if meeting is not None:
                    del known[at + meeting[0] :]
                    known += fresh[meeting[1] :]
                    break
                overlap *= 2
            end = more
        return known

    def _encode(self, text: str, begin: int, end: int) -> array:
        ids = np.array((self.inner if begin else self.whole).encode(text[begin:end]), dtype=np.int64)
        length = self.length[ids]
        starts = np.cumsum(length) - length - self.later_byte[ids] + begin - (0 if begin else self.lead)
        return array("q", starts.tobytes())


def _common_token(left: np.ndarray, left_end: int, right: np.ndarray, right_end: int) -> tuple[int, int] | None:
    """Where the first token that both encodings hold ends, as an index in each; None if there is none."""
    one, two = np.unique(left), np.unique(right)
    after_one, after_two = np.append(one[1:], left_end), np.append(two[1:], right_end)
    _, i, j = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    same = np.flatnonzero(after_one[i] == after_two[j])
    if not len(same):
        return None
    cut = after_one[i[same[0]]]
    return int(np.searchsorted(left, cut)), int(np.searchsorted(right, cut))


def read_model(file: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as source:
        return source.read()


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every row's whole ``text``; a null text counts as empty and has neither.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``: whether there
    are more than ``limit`` tokens. Rows with equal or null ids are counted one by
    one; other columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        counter = TokenCounter(sent.value)

        def apply(part):
            texts = part.column("text").fill_null("").to_pylist()
            return {"doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"), "n_tokens": counter.count(texts)}

        return apply

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = map_slices(kept, "text", start, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is too long for a window of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_model(model_file))
