"""SentencePiece byte-pair encoding and decoding of text columns.

The encoder fills a table that holds, for every prefix of a word, the last
token of that prefix's encoding. That token is unique: of all vocabulary
pieces ending at a position (found by an Aho-Corasick automaton), exactly one
stays separate when it is merged next to the last token before it. Walking
the table backwards from the end of the word gives the ids. The work is
linear in the text, whatever the length of its words.

Text is cut where no piece of the vocabulary can join two neighbouring
characters, so every such word is encoded on its own and repeated words are
looked up in a cache of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from closingbell.llm.spans import hand_over_in_small_batches

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 150_000  # twice so many take about 50 MB in each Python worker
CACHED_LENGTH = 64
CACHED_PAIRS = 150_000
START = -1


class PieceCodec:
    """Encoder and decoder of one model: BPE with byte fallback and no character mapping."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        spec = proto.normalizer_spec
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        plain = spec.escape_whitespaces and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        if len(byte_ids) != 256 or not plain or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("the model must be BPE with byte fallback, without character mapping or own symbols")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces must hold spaces only in front")

        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.score = {piece: proto.pieces[i].score for piece, i in pieces.items()}
        joining = {c for piece in pieces if len(piece) > 1 for c in piece}
        letters = "".join(map(re.escape, sorted(joining - {SPACE})))
        self.words = re.compile(f"{SPACE}+[{letters}]*|[{letters}]+|." if letters else f"{SPACE}+|.", re.DOTALL)

        # Characters without a piece of their own are tokens too; they are written as bytes.
        self.text = list(pieces) + sorted(joining - pieces.keys())
        self.ids = [self._id_bytes(pieces, byte_ids, piece) for piece in self.text]
        self.unknown = lambda char: self._id_bytes({}, byte_ids, char)
        self.token = {piece: n for n, piece in enumerate(self.text)}
        self.automaton = ahocorasick.Automaton()
        for piece, n in self.token.items():
            self.automaton.add_word(piece, (len(piece), n))
        self.automaton.make_automaton()
        self.stays_apart: dict[int, bool] = {}
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

        self.raw = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in proto.pieces]
        for value, i in byte_ids.items():
            self.raw[i] = bytes([value])
        self.raw[proto.trainer_spec.unk_id] = proto.trainer_spec.unk_surface.encode()

    @staticmethod
    def _id_bytes(pieces: dict[str, int], byte_ids: dict[int, int], piece: str) -> bytes:
        ids = [pieces[piece]] if piece in pieces else [byte_ids[b] for b in piece.encode()]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def merged(self, text: str) -> list[str]:
        """``text`` after merging the best-scored neighbours, leftmost first, until none can be merged."""
        parts, none = list(text), float("-inf")
        scores = [self.score.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for i in range(max(at - 1, 0), min(at + 1, len(scores))):
                scores[i] = self.score.get(parts[i] + parts[i + 1], none)
        return parts

    def _compatible(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        pair = ([] if before == START else [self.text[before]]) + [self.text[token]]
        if len(self.stays_apart) >= CACHED_PAIRS:
            self.stays_apart.clear()
        apart = self.stays_apart[before * len(self.text) + token] = self.merged("".join(pair)) == pair
        return apart

    def encode_word(self, word: str) -> bytes:
        if len(word) == 1 and word not in self.token:
            return self.unknown(word)
        last, begin = [START] * (len(word) + 1), [0] * (len(word) + 1)
        known, tokens, done = self.stays_apart, len(self.text), 0
        for end, (size, token) in self.automaton.iter(word):
            if end < done:
                continue  # this prefix already has its only token
            before = last[end + 1 - size]
            fits = known.get(before * tokens + token)
            if fits or fits is None and self._compatible(before, token):
                done = end + 1
                last[done], begin[done] = token, done - size
        found, at = [], len(word)
        while at:
            found.append(self.ids[last[at]])
            at = begin[at]
        return b"".join(reversed(found))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if not text:
            return b""
        cache, out = self.cache, []
        for word in self.words.findall(self.prefix + text.replace(" ", SPACE)):
            ids = cache.get(word)
            if ids is None:
                ids = self.older.get(word) or self.encode_word(word)
                if len(word) <= CACHED_LENGTH:
                    cache[word] = ids
            out.append(ids)
        if len(cache) >= CACHED_WORDS:  # words in use return from the older half
            self.cache, self.older = {}, cache
        return b"".join(out)

    def forget_words(self) -> None:
        """Empty the word caches, so that a worker that goes on to other jobs doesn't hold them."""
        self.cache, self.older = {}, {}

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def codec_of(model: bytes) -> PieceCodec:
    """One codec per model and Python worker, since building it takes half a second."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, read where the job is defined and sent along with it (about 0.5 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def tokenized(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``documents`` with ``ids`` (array<int>, no begin or end ids) of a text column and ``decoded``, the text they give.

    A null text gives nulls, an empty one no ids. Columns of these names are
    replaced. Rows are worked on a few megabytes at a time, so long texts need little memory.
    """
    hand_over_in_small_batches(documents.sparkSession)
    kept = documents.drop("ids", "decoded")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            texts = batch.column(text).to_pylist()
            ids = [None if t is None else np.frombuffer(codec.encode(t), "<i4") for t in texts]
            decoded = [None if i is None else codec.decode(i.tolist()) for i in ids]
            new = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "ids", "decoded"])
        codec.forget_words()

    schema = StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return kept.mapInArrow(work, schema)
