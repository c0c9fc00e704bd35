"""Encode texts into SentencePiece ids with the byte span of every piece, and decode them.

Encoding has three steps.  Normalisation replaces, from left to right, the
longest prefix that the model's compiled character map knows, and records for
every byte of the normalised text where it came from.  The normalised text is
cut where a space mark follows another character; no piece crosses such a cut
when the vocabulary has the space mark only at the start of pieces, so every
word is encoded once per worker and then looked up.  At last the pieces'
lengths, added up, project each piece to its span in the original bytes.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from railspark.llm.common import slices, texts

SPACE = "▁".encode()

#: Bytes of the words that a worker remembers, each with the cost of its place in the memory.
WORD_BYTES, PLACE_BYTES = 24 << 20, 180

#: Bytes of texts that are encoded together.
TEXT_BYTES = 1 << 20


class CharacterMap:
    """Longest-prefix replacement by the double-array trie of a SentencePiece model."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix at ``start`` and its replacement."""
        found, node = None, self._child(0)
        for i in range(start, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._child_offset(unit)
            if unit >> 8 & 1:
                at = self.units[node] & 0x7FFFFFFF
                found = i + 1 - start, self.replacements[at : self.replacements.index(b"\0", at)]
        return found

    def _child(self, node: int) -> int:
        return node ^ self._child_offset(self.units[node])

    @staticmethod
    def _child_offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The replaced text, and for each of its bytes and its end the place in ``text``."""
        if not self.units:
            return text, np.arange(len(text) + 1, dtype=np.int32)
        out, origin, i = [], [], 0
        while i < len(text):
            length, new = self.longest(text, i) or (0, b"")
            if not length:
                first = text[i]
                length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                new = text[i : i + length]
            out.append(new)
            origin += [i] * len(new) if new != text[i : i + length] else range(i, i + length)
            i += length
        return b"".join(out), np.array([*origin, len(text)])


class PieceCodec:
    """Encoder and decoder of one model, given as the content of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if not (rules.add_dummy_prefix and rules.escape_whitespaces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark spaces at the start of words are supported")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        mark = SPACE.decode()
        if any(mark in p.piece.lstrip(mark) or p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("a piece of this model may cross the start of a word")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.single_spaces = rules.remove_extra_whitespaces
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Words reach the library normalised, so its own map must not act again.
        rules.precompiled_charsmap, rules.remove_extra_whitespaces, rules.name = b"", False, "identity"
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown, self.end = self.decoder.unk_id(), self.decoder.eos_id()
        alone = self.decoder.piece_to_id(mark)
        bytes_of_mark = [self.decoder.piece_to_id(f"<0x{b:02X}>") for b in SPACE]
        self.words: dict[bytes, bytes] = {}
        self.held = 0
        self.alone = [alone] if alone != self.unknown or self.unknown in bytes_of_mark else bytes_of_mark

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised text with plain spaces for marks, and the origin of its bytes and its end."""
        new, origin = self.characters.apply(text)
        if SPACE in new:
            keep = np.ones(len(new) + 1, bool)
            for m in re.finditer(SPACE, new):
                keep[m.start() + 1 : m.end()] = False
            new, origin = new.replace(SPACE, b" "), origin[keep]
        if self.single_spaces:
            data = np.frombuffer(new, np.uint8)
            space = data == 32
            keep = ~space | np.r_[False, ~space[:-1]] if len(data) else space
            while len(keep) and keep.any() and space[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            new, origin = data[keep].tobytes(), origin[np.r_[keep, True]]
        return (b" " + new, np.r_[origin[0], origin]) if new else (b"", origin[:1])

    def _learn(self, words: list[bytes]) -> None:
        """Merge words into pieces in one call and remember their ids as 32-bit integers."""
        found = self.merger.encode([w[1:].decode() for w in words], num_threads=1)
        for word, ids in zip(words, found):
            coded = self.words[word] = array("i", ids).tobytes()
            self.held += len(word) + len(coded) + PLACE_BYTES
        self.words[b" "] = array("i", self.alone).tobytes()

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids with the start and end of each piece in the bytes of ``text``."""
        return self.encode_all([text])[0]

    def encode_all(self, contents: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``encode`` for several texts, whose new words are merged together."""
        normalised = [self.normalise(text) for text in contents]
        words = [re.findall(rb" *[^ ]+| +", new) for new, _ in normalised]
        distinct = set(chain.from_iterable(words))
        if self.held > WORD_BYTES:
            # Words of these texts are likely to come again; all others are forgotten.
            self.words = {w: self.words[w] for w in distinct if w in self.words}
            self.held = sum(len(w) + len(ids) + PLACE_BYTES for w, ids in self.words.items())
        missing = distinct.difference(self.words)
        if missing:
            self._learn(list(missing))
        return [self._project(*text, own) for text, own in zip(normalised, words)]

    def _project(self, new: bytes, origin: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of known words and the places of their pieces in the original text."""
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
        # Pieces count three bytes for each space mark; the text has one.
        data = np.frombuffer(new, np.uint8)
        place = np.append(np.repeat(np.arange(len(data)), np.where(data == 32, 3, 1)), len(data))
        edges = origin[place[np.append(0, np.cumsum(self._piece_bytes(ids, words)))]].astype(np.int32)
        return ids, edges[:-1], edges[1:]

    def _piece_bytes(self, ids: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Normalised bytes that each id covers; an unknown piece covers what its word has left."""
        sizes = self.lengths[ids]
        if self.unknown in ids:
            at = 0
            for word in words:
                own = np.frombuffer(self.words[word], np.int32)
                if self.unknown in own:
                    pieces = self.merger.encode(word[1:].decode(), out_type=str) if len(word) > 1 else [SPACE.decode()]
                    sizes[at : at + len(own)] = [self.lengths[i] if i != self.unknown else len(p.encode()) for i, p in zip(own, pieces)]
                at += len(own)
        return sizes

    def decode(self, ids: list[int]) -> str:
        return self.decoder.decode(ids)


def encode_documents(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """Encode ``text`` of every row, with an end id after the last piece.

    Returns the columns of ``docs`` and ``ids``, ``starts``, ``ends`` (arrays:
    piece ids and the UTF-8 byte span of each in ``text``; the end id has an
    empty span), and with ``decode`` also ``decoded``, the text that the ids
    give back.  Input columns of these names are replaced.  A null or empty
    text has the end id alone and decodes to an empty text.
    """
    added = ["ids", "starts", "ends", *["decoded"] * decode]
    docs = docs.drop(*added, "decoded") if decode else docs.drop(*added)
    kinds = [ArrayType(IntegerType())] * 3 + [StringType()] * decode

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in slices(batches, "text", TEXT_BYTES):
            coded, contents = [], texts(batch)
            for text, (ids, starts, ends) in zip(contents, codec.encode_all(contents)):
                size = np.int32(len(text))
                coded.append((np.append(ids, np.int32(codec.end)), np.append(starts, size), np.append(ends, size)))
            offsets = np.cumsum([0, *(len(x[0]) for x in coded)]).astype(np.int32)
            values = [np.concatenate(x) for x in zip(*coded)] if coded else [np.empty(0, np.int32)] * 3
            columns = [pa.ListArray.from_arrays(offsets, v) for v in values]
            if decode:
                columns.append(pa.array([codec.decode(x[0].tolist()) for x in coded], pa.string()))
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = StructType([*docs.schema.fields, *(StructField(n, k) for n, k in zip(added, kinds))])
    return docs.mapInArrow(run, schema)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids and of the decoded text."""
    coded = encode_documents(docs.select("doc_id", "text"), model, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
