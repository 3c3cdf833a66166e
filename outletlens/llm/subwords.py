"""Encoding and decoding texts with a SentencePiece BPE model, one table entry per prefix.

BPE merges the best pair of neighbouring pieces until none is left. Its result has two properties:
it contains the result of each prefix that ends with one of its pieces, and a sequence of pieces is
a result exactly if each two neighbours are. So every prefix of a text has one last piece, and it
can be found from left to right: of the pieces that end there (an automaton of all pieces finds
them in one pass), the one that is compatible with the last piece of the prefix before it.
The ids are then read backwards from the end. A long run without spaces takes time in proportion
to its length, where merging a list takes more.

Pieces of most models never span a space that follows another character. Then texts are cut
there, and the ids of frequent parts are kept: the parts seen last, in a newer and an older half. When the newer
half is full, the older one goes, so that a frequent part never has to be encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from outletlens.llm.common import once_per_process, record_batches
from outletlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: How SentencePiece writes a space.
SPACE = "▁"
#: Most parts of texts, and most pairs of pieces, whose result is kept in a process.
KEPT_PARTS, KEPT_PAIRS = 400_000, 1_000_000
#: Longer parts are not kept.
KEPT_CHARS = 48
#: The rank of two pieces that don't merge.
NEVER = float("inf")


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PrefixEncoder:
    """Encodes texts by the last piece of each prefix. Made for BPE models with or without byte fallback."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        usual = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        #: The order in which pieces are merged: best score first, the left one among equals.
        self.order = {self.pieces[i]: -self.library.get_score(i) for i in usual}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        self.unknown = self.library.unk_id()
        self.lengths = [len(p) for p in self.pieces]
        self.shift = len(self.pieces).bit_length()  # both ids of a pair in one small number
        self.pairs: dict[int, bool] = {}  # by both ids
        self.parts: dict[str, tuple[int, ...]] = {}
        self.older_parts: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for i in usual:  # pieces that merging never makes can't end a prefix
            if self._merge(self.pieces[i]) == [self.pieces[i]]:
                self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i))
        self.automaton.make_automaton()
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.order)
        self.cut = re.compile(f"(?:{SPACE}+|^)[^{SPACE}]*" if not crossing else r"(?s:.+)")

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging, which defines them."""
        parts, order = list(text), self.order.get
        ranks = [order(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            ranks.pop(at)
            if at:
                ranks[at - 1] = order(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = order(parts[at] + parts[at + 1], NEVER)
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces as they are when they are neighbours."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        a, b = self.pieces[left], self.pieces[right]
        known = self.pairs[left << self.shift | right] = self._merge(a + b) == [a, b]
        return known

    def _fallback(self, char: str) -> list[int]:
        """The ids of a character that is no piece."""
        coded = char.encode("utf-8", "replace")
        return [self.bytes[b] for b in coded] if self.bytes else [self.unknown]

    def _encode_part(self, part: str) -> tuple[int, ...]:
        last = [-1] * (len(part) + 1)  # the last piece of each prefix; -1: its last character is no piece
        known_pair, shift, lengths = self.pairs.get, self.shift, self.lengths
        for end, (length, piece) in self.automaton.iter(part):
            if last[end + 1] < 0:
                left = last[end + 1 - length]  # any piece can follow the start, or a character that is no piece
                known = True if left < 0 else known_pair(left << shift | piece)
                if self._compatible(left, piece) if known is None else known:
                    last[end + 1] = piece
        ids: list[int] = []
        at = len(part)
        while at:
            piece = last[at]
            if piece < 0:
                ids += reversed(self._fallback(part[at - 1]))
                at -= 1
            else:
                ids.append(piece)
                at -= lengths[piece]
        return tuple(ids[::-1])

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.parts
        for part in self.cut.findall(self.library.normalize(text)):
            found = known.get(part)
            if found is None:
                found = self.older_parts.get(part) or self._encode_part(part)
                if len(part) <= KEPT_CHARS:
                    if len(known) >= KEPT_PARTS // 2:
                        self.older_parts, self.parts = known, {}
                        known = self.parts
                    known[part] = found
            ids += found
        return ids


def encoder(path: str) -> PrefixEncoder:
    """The encoder of a model file, loaded once in each process."""
    return once_per_process(("sentencepiece", path), lambda: PrefixEncoder(path))


ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
DECODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "text": pa.string()})


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(path).encode
    return record_batches(((doc_id.as_py(), encode(text.as_py() or "")) for batch in batches
                           for doc_id, text in zip(*batch.columns)), ENCODED)


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    library = once_per_process(("sentencepiece library", path), lambda: SentencePieceProcessor(model_file=path))

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for doc_id, ids in zip(*batch.columns):
                ids = ids.values and ids.values.to_numpy()  # a number at a time, lists take longer to unpack than to decode
                yield doc_id.as_py(), ids, library.decode(ids.tolist()) if ids is not None and len(ids) else ""

    return record_batches(rows(), DECODED)


def encode_texts(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, ids)``: the ids of each whole text of ``documents(doc_id, text)``.

    They are those of the SentencePiece library, without ids for begin and end. Null and empty texts have
    none. Repeated rows are encoded each; other columns are ignored. ``model`` is a path that every
    executor can open.
    """
    path = model or model_path()
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(lambda b: _encode(b, path), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded(doc_id, ids)`` with the ``text`` that the ids stand for; null and empty lists give an empty one."""
    path = model or model_path()
    return encoded.select("doc_id", "ids").mapInArrow(lambda b: _decode(b, path), "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's ids, and a digest of the text decoded from them."""
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents", ["doc_id", "text"])))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
