"""SentencePiece encoding that keeps the place of every piece in the source.

A text is normalised by longest prefix through the model's compiled character
map, noting for each character how many source bytes it stands for. The
normalised text is split into pieces by the model's own merges, and the piece
boundaries are projected back, so each piece names the bytes it came from.

If the model's map is empty and its vocabulary never joins what stands before
a space with the space, texts are encoded word by word and each word once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tiermart.llm.texts import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
BYTE_PIECE = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
CONTROL_PIECE = sentencepiece_model_pb2.ModelProto.SentencePiece.CONTROL
#: Distinct words that a process remembers before it starts afresh.
REMEMBERED = 500_000
#: A word with the spaces before it; no piece crosses from one to the next.
WORD = f"[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+|\n"
#: Characters of text that are coded before results are handed on.
BATCH_CHARS = 4_000_000


class CharacterMap:
    """A compiled character map: a double-array trie of source strings whose
    leaves point at their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size :]

    def longest_prefix(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped string at ``at``."""
        found, node = None, self._children(0)
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= self._shift(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start : self.replacements.index(0, start)]
        return found

    def _children(self, node: int) -> int:
        return node ^ self._shift(self.units[node])

    @staticmethod
    def _shift(unit: int) -> int:
        return unit >> 10 << (8 if unit >> 9 & 1 else 0)

    def replace(self, text: str) -> list[tuple[str, int]]:
        """The text as (replacement, source bytes) in order."""
        if not self.units:
            return [(c, len(c.encode())) for c in text]
        source, at, out = text.encode(), 0, []
        while at < len(source):
            if found := self.longest_prefix(source, at):
                length, new = found
            else:
                first = source[at]
                length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                new = source[at : at + length]
            out.append((new.decode(), length))
            at += length
        return out


class PieceCodec:
    """Encodes and decodes texts as the model in ``model`` (its file's bytes)
    does, with an end id and without sampling."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.end_id = self.decoder.eos_id()
        self.byte_ids = {i for i, p in enumerate(proto.pieces) if p.type == BYTE_PIECE}
        self.widths = np.array([1 if i in self.byte_ids else len(p.piece.encode()) for i, p in enumerate(proto.pieces)])
        plain = [p.piece for p in proto.pieces if p.type not in (BYTE_PIECE, CONTROL_PIECE)]
        self.by_word = (
            not self.map.units
            and len(self.byte_ids) == 256
            and not self.rules.remove_extra_whitespaces
            and not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in plain)
        )
        # Normalisation is done here, so the merges get a model without any.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(proto.normalizer_spec, rule, False)
        self.merger = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.words: dict[str, bytes] = {}

    def normalise(self, text: str, first: bool = True) -> tuple[str, list[int]]:
        """The normalised text, and for each of its characters the source
        bytes that it uses up. ``first``: the text begins a document."""
        chars: list[str] = []
        used: list[int] = []
        skipped = 0
        tidy = self.rules.remove_extra_whitespaces
        for new, length in self.map.replace(text):
            if tidy and (not chars or chars[-1] == " "):
                new = new.lstrip(" ")
            if not new:
                if chars:
                    used[-1] += length
                else:
                    skipped += length
                continue
            chars.extend(new)
            used.extend([length] + [0] * (len(new) - 1))
        while tidy and chars and chars[-1] == " ":
            chars.pop()
            last = used.pop()
            if used:
                used[-1] += last
        if first and chars and self.rules.add_dummy_prefix:
            chars.insert(0, " ")
            used.insert(0, skipped)
        elif chars:
            used[0] += skipped
        joined = "".join(chars)
        return joined.replace(" ", SPACE) if self.rules.escape_whitespaces else joined, used

    def _pieces(self, text: str, first: bool) -> bytes:
        """Pairs of id and source bytes for each piece, as packed 32-bit numbers."""
        normal, used = self.normalise(text, first)
        # Source bytes before each byte of the normalised text.
        before, total = [], 0
        for char, n in zip(normal, used):
            width = len(char.encode())
            # A character taken over as it is can be split between its bytes.
            before += [total + i if n == width else total + n * (i > 0) for i in range(width)]
            total += n
        before.append(total)
        pairs, at, place = [], 0, 0
        for piece in self.merger.encode(normal, return_type="proto").pieces:
            at += 1 if piece.id in self.byte_ids else piece.end - piece.begin
            pairs.append((piece.id, before[at] - place))
            place = before[at]
        return np.array(pairs, np.int32).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Codes words in one call. Each holds no space but perhaps one in
        front, so a piece is as long in the source as it is spelled."""
        order = list(words)
        ids = self.merger.encode([w.replace(" ", SPACE) for w in order], num_threads=1)
        ends = np.cumsum([len(i) for i in ids])
        pairs = np.empty((ends[-1], 2), np.int32)
        pairs[:, 0] = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
        pairs[:, 1] = self.widths[pairs[:, 0]]
        pairs[np.append(0, ends[:-1]), 1] -= [(len(SPACE.encode()) - 1) * (w[0] == " ") for w in order]
        packed, ends = pairs.tobytes(), (ends * pairs.itemsize * 2).tolist()
        self.words.update(zip(order, [packed[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the end of each piece in the source's UTF-8 bytes. A piece
        begins where the one before it ends; the end id covers nothing."""
        if self.by_word:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            first, *words = re.findall(WORD, text) or [""]
            new = set(words).difference(self.words)
            odd = {w for w in new if SPACE in w or " " in w[1:] or w == " "}
            self.words.update((w, self._pieces(w, False)) for w in odd)
            if new := new - odd:
                self._learn(new)
            coded = b"".join([self._pieces(first, True), *map(self.words.__getitem__, words)])
        else:
            coded = self._pieces(text, True)
        pairs = np.frombuffer(coded, np.int32).reshape(-1, 2)
        ends = np.cumsum(pairs[:, 1], dtype=np.int32)
        return np.append(pairs[:, 0], np.int32(self.end_id)), np.append(ends, ends[-1:] if len(ends) else np.int32(0))

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a Python process, so words stay known."""
    return PieceCodec(model)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(np.int32))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``ids``, ``ends`` and ``decoded``, the text that the ids
    give back.

    A NULL text counts as empty and has the end id alone. Texts are coded
    whole; repeated rows are coded alike. Columns named like a result are
    replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    docs = docs.drop("ids", "ends", "decoded")
    schema = StructType(docs.schema.fields[:])
    for name, kind in (("ids", ArrayType(IntegerType())), ("ends", ArrayType(IntegerType())), ("decoded", StringType())):
        schema = schema.add(name, kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts, start = batch.column(batch.schema.get_field_index("text")), 0
            while start < len(batch):
                coded, chars = [], 0
                while start + len(coded) < len(batch) and chars < BATCH_CHARS:
                    text = texts[start + len(coded)].as_py() or ""
                    coded.append(codec.encode(text))
                    chars += len(text)
                part = batch.slice(start, len(coded))
                new = [_lists([c[0] for c in coded]), _lists([c[1] for c in coded]), pa.array([codec.decode(c[0]) for c in coded], pa.string())]
                yield pa.RecordBatch.from_arrays(part.columns + new, names=schema.names)
                start += len(coded)

    return docs.mapInArrow(encode, schema)


def model_file() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and digest of what they
    decode to."""
    coded = encode_documents(read(spark, folder, "documents").select("doc_id", "text"), model_path or model_file())
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("ends", -1) == F.octet_length(F.coalesce("text", F.lit("")))).alias("covers_text"),
    )
