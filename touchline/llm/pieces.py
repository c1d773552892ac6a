"""SentencePiece encoding that keeps the source span of every piece.

A text is normalised first: at each character the longest source string in the
model's compiled character map is replaced, and the byte each result byte came
from is recorded. The pieces of the normalised text are then projected back, so
every piece has a span of bytes in the original text. Decoding is the
library's own.

Defined results: a null text counts as empty. Rows are independent, so repeated
ones get equal results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_MARK = "▁".encode()
USER_DEFINED, BYTE = 4, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Fields of a serialized protocol buffer message: number and value."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = number() if kind == 2 else 8 if kind == 1 else 4
        yield key >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """Longest-prefix lookup in a compiled character map.

    The map is a double-array trie over UTF-8 bytes, whose leaves point to
    replacement strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.strings = compiled[4 + size :]

    def _next(self, node: int, byte: int) -> int | None:
        unit = self.units[node]
        node ^= (unit >> 10) << ((unit & 512) >> 6) ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, data: bytes, at: int = 0) -> tuple[int, bytes] | None:
        """Length and replacement of the longest source string at ``data[at:]``."""
        found, node = None, 0
        if self.units:
            unit = self.units[0]
            node = (unit >> 10) << ((unit & 512) >> 6)
        for end in range(at, len(data)) if self.units else ():
            node ^= data[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.strings[start : self.strings.index(0, start)]
        return found

    def starts(self, char: str) -> bool:
        """Whether a source string may start with ``char``."""
        data = char.encode()
        if not self.units:
            return False
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for byte in data:
            node ^= byte
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != byte:
                return False
            node ^= (unit >> 10) << ((unit & 512) >> 6)
        return True


@dataclass
class NormalizerRules:
    """Settings of a model's normaliser."""

    map: CharacterMap = field(default_factory=lambda: CharacterMap(b""))
    dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    mark_spaces: bool = True
    as_is: re.Pattern | None = None

    @classmethod
    def of(cls, model: bytes) -> NormalizerRules:
        rules, words = cls(), []
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                if piece.get(3) == USER_DEFINED:
                    words.append(piece[1].decode())
            elif number == 3:
                for key, setting in _fields(value):
                    if key == 2:
                        rules.map = CharacterMap(setting)
                    elif key in (3, 4, 5):
                        setattr(rules, ("dummy_prefix", "remove_extra_spaces", "mark_spaces")[key - 3], bool(setting))
        if words:
            rules.as_is = re.compile("|".join(map(re.escape, sorted(words, key=len, reverse=True))))
        return rules


def _replaced(text: str, rules: NormalizerRules) -> tuple[bytes, np.ndarray]:
    """``text`` after the character map, and the source byte of each byte."""
    data = text.encode()
    changing = "".join(re.escape(c) for c in set(text) if rules.map.starts(c)) if rules.map.units else ""
    if not changing:
        return data, np.arange(len(data))
    candidates = re.compile(f"[{changing}]" + (f"|{rules.as_is.pattern}" if rules.as_is else ""))
    parts, origins, last, seen, at = [], [], 0, 0, 0
    for match in candidates.finditer(text):
        at += len(text[seen : match.start()].encode())
        seen = match.start()
        if at < last:
            continue
        if rules.as_is and (word := rules.as_is.match(text, seen)):
            size, new = (len(word[0].encode()),) * 2, None
            size = size[0]
        else:
            size, new = rules.map.longest(data, at) or (0, None)
        if not size:
            continue
        parts.append(data[last:at])
        origins.append(np.arange(last, at))
        new = data[at : at + size] if new is None else new
        parts.append(new)
        origins.append(np.arange(at, at + size) if new == data[at : at + size] else np.full(len(new), at))
        last = at + size
    parts.append(data[last:])
    origins.append(np.arange(last, len(data)))
    return b"".join(parts), np.concatenate(origins)


def normalize(text: str, rules: NormalizerRules) -> tuple[bytes, np.ndarray]:
    """The normalised text, and for each of its bytes the byte of ``text`` it came
    from, with the end of the text as one more entry."""
    data, origin = _replaced(text, rules)
    end = len(text.encode())
    space = np.frombuffer(data, np.uint8) == 32
    if rules.remove_extra_spaces:
        kept = ~(space & np.concatenate(([True], space[:-1])))
        if len(kept) and kept.any() and space[np.flatnonzero(kept)[-1]]:
            last = np.flatnonzero(kept)[-1]
            kept[last] = False
            end = int(origin[last])
        data, origin, space = np.frombuffer(data, np.uint8)[kept].tobytes(), origin[kept], space[kept]
    if not data:
        return b"", np.array([end])
    mark = SPACE_MARK if rules.mark_spaces else b" "
    if rules.mark_spaces:
        origin = np.repeat(origin, np.where(space, len(SPACE_MARK), 1))
        data = data.replace(b" ", SPACE_MARK)
    if rules.dummy_prefix:
        first = int(origin[0]) if rules.remove_extra_spaces else 0
        data, origin = mark + data, np.concatenate((np.full(len(mark), first), origin))
    return data, np.append(origin, end)


class PieceEncoder:
    """A model whose own normaliser is switched off, behind ``normalize``."""

    def __init__(self, model: bytes):
        self.rules = NormalizerRules.of(model)
        # Later fields of a message override earlier ones: an empty character map,
        # no dummy prefix, spaces left alone.
        plain = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(plain)]) + plain)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.whole.get_piece_size()
        pieces = [self.whole.id_to_piece(i) for i in range(count)]
        self.sizes = np.array([1 if self.whole.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.unknown = self.whole.unk_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end ids, and start and end bytes of each piece."""
        data, origin = normalize(text, self.rules)
        string = data.decode()
        ids = np.array(self.cutter.encode(string), np.int32)
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = np.array([n if i != self.unknown else len(p.encode()) for i, n, p in zip(ids, sizes, self.cutter.encode(string, out_type=str))])
        ends = np.cumsum(sizes)
        starts, ends = origin[ends - sizes], origin[ends]
        around = np.array([self.whole.bos_id()], np.int32), np.array([self.whole.eos_id()], np.int32)
        return (
            np.concatenate((around[0], ids, around[1])),
            np.concatenate(([0], starts, origin[-1:])),
            np.concatenate(([0], ends, origin[-1:])),
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids.tolist())


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    with open(model_file, "rb") as file:
        return PieceEncoder(file.read())


def _int_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], pa.int32()))


def _encoded(batches: Iterator[pa.RecordBatch], model_file: str, rows: int = 512) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(model_file)
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            batch = whole.slice(start, rows)
            found = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(_int_lists, map(list, zip(*found)))], ["doc_id", "ids", "starts", "ends"])


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, ends``: the piece ids of every text with begin and
    end ids, and the span of UTF-8 bytes that each piece covers in it."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return texts.mapInArrow(lambda batches: _encoded(batches, model_file), schema)


def _decoded(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(model_file)
    for batch in batches:
        texts = [encoder.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, model_file), "doc_id long, ids array<int>, text string")
