"""Subword ids for texts from a SentencePiece model file, with byte offsets.

Texts are normalised first: at each place the longest sequence that the
model's compiled character map knows is rewritten. Every normalised byte
remembers where it came from, so each piece is traced to the bytes of the
original text, whatever the normaliser did to them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of text whose pieces are returned at once.
AT_ONCE = 1 << 22
#: Normaliser settings without a character map, a first blank and the merging of blanks.
NOT_NORMALISED = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


def _fields(message: bytes) -> dict[int, list]:
    """A protocol buffer message's values by field number."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            value = number()
        else:
            size = number() if kind == 2 else 4 if kind == 5 else 8
            value, at = message[at : at + size], at + size
        found.setdefault(field, []).append(value)
    return found


class CharacterMap:
    """Rewrites texts by a compiled map: a double-array trie and the texts that its values point to."""

    def __init__(self, compiled: bytes, dummy_prefix: bool = True, merge_spaces: bool = True):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]
        self.dummy_prefix, self.merge_spaces = dummy_prefix, merge_spaces

    def _longest(self, text: bytes, at: int) -> tuple[int, int] | None:
        """Where the longest known sequence at a place ends, and its value."""
        below = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        place, found = below(self.units[0]), None
        for end in range(at, len(text)):
            place ^= text[end]
            unit = self.units[place]
            if unit & 0x800000FF != text[end]:
                break
            place ^= below(unit)
            if unit & 256:
                found = end + 1, self.units[place] & 0x7FFFFFFF
        return found

    def _rewritten(self, text: bytes) -> Iterator[tuple[bytes, int]]:
        """What stands in the normalised text for each sequence, and the place where that starts."""
        at = 0
        while at < len(text):
            found = self._longest(text, at) if self.units else None
            if found:
                end, value = found
                yield self.texts[value : self.texts.index(0, value)], at
            else:
                end = at + 1
                while end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                yield text[at:end], at
            at = end

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as pieces see it, and for each of its UTF-8 bytes, and its end, the place in the original bytes."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int64)
        mark = SPACE.encode()
        if not self.units and not self.merge_spaces:
            raw = np.frombuffer(data, np.uint8)
            places = np.repeat(np.arange(len(raw)), np.where(raw == 32, len(mark), 1))
            before = np.zeros(len(mark) if self.dummy_prefix else 0, np.int64)
            return (SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE), np.concatenate([before, places, [len(raw)]])
        out, places, after_space, started = bytearray(), [], self.merge_spaces, False
        for new, at in self._rewritten(data):
            if after_space:
                new = new.lstrip(b" ")
            if new and not started:
                started = True
                if self.dummy_prefix:
                    out += mark
                    places += [at] * len(mark)
            if new:
                after_space = self.merge_spaces and new.endswith(b" ")
                new = new.replace(b" ", mark)
                out += new
                places += [at] * len(new)
        places.append(len(data))
        while self.merge_spaces and out.endswith(mark):
            del out[-len(mark) :], places[-len(mark) :]
        return out.decode(), np.array(places if started else [0])


class Pieces:
    """A model that tells where in the original bytes its pieces lie.

    The library only segments texts that are normalised already.
    """

    def __init__(self, model: bytes):
        parts = _fields(model)
        trainer, rules = _fields(parts[2][-1]), _fields(parts[3][-1])
        if not trainer.get(35, [0])[-1] or trainer.get(24, [0])[-1]:
            raise ValueError("only models with byte fallback and blanks before words can be encoded")
        self.characters = CharacterMap(rules.get(2, [b""])[-1], bool(rules.get(3, [1])[-1]), bool(rules.get(4, [1])[-1]))
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Later fields win, so this one segments without normalising again.
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model + NOT_NORMALISED)
        every = [self.library.id_to_piece(k) for k in range(self.library.get_piece_size())]
        self.bytes = np.full(len(every), -1)
        self.bytes[[self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]] = range(256)
        self.lengths = np.where(self.bytes < 0, [len(piece.encode()) for piece in every], 0)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and where their bytes start and end in it."""
        normal, places = self.characters.normalise(text)
        ids = self.segmenter.encode(normal, return_type="numpy")
        lengths, spelled = self.lengths[ids], self.bytes[ids]
        # Of the bytes that spell a character, the last one stands for all of it.
        first = np.flatnonzero((spelled >= 0) & (spelled & 0xC0 != 0x80))
        size = np.searchsorted([0xC0, 0xE0, 0xF0], spelled[first], side="right") + 1
        lengths[first + size - 1] = size
        ends = np.cumsum(lengths)
        return ids, places[ends - lengths], places[ends]


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """The encoder of a model file's bytes, kept for the next batch."""
    return Pieces(model)


def read_model(path: str | os.PathLike) -> bytes:
    """A model file's bytes. They travel with the job, so only the driver needs the file."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", begin_end: bool = True) -> DataFrame:
    """The pieces of every whole text: its id, ``ids``, ``starts`` and ``ends``.

    All three are packed little-endian 32-bit numbers, one for each piece, as
    training shards hold them; starts and ends count bytes of the UTF-8 text.
    With ``begin_end`` the model's begin and end ids stand around the pieces,
    with empty spans. Of the bytes that spell a character without a piece of
    its own, the last has its span. Null texts count as empty. Null and
    repeated ids are ordinary rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        first, last = ([pieces.library.bos_id()], [pieces.library.eos_id()]) if begin_end else ([], [])

        def packed(text: str) -> list[bytes]:
            ids, starts, ends = pieces.encode(text)
            size = [len(text.encode())] * len(last)
            around = (first, ids, last), ([0] * len(first), starts, size), ([0] * len(first), ends, size)
            return [np.concatenate(x).astype("<u4").tobytes() for x in around]

        for batch in batches:
            # Pieces take more room than their texts, so a batch is returned in parts.
            sizes = np.cumsum(pc.utf8_length(batch.column(1)).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + AT_ONCE, side="right")))
                columns = zip(*(packed(text) for text in batch.column(1)[start:stop].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], *(pa.array(column, pa.binary()) for column in columns)], ["id", "ids", "starts", "ends"])
                start = stop

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, starts binary, ends binary"
    return rows.mapInArrow(apply, schema).withColumnRenamed("id", id_col)


def decode(rows: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``rows`` with their packed ``ids_col`` turned back into ``decoded`` text; null ids stay null."""
    at = rows.columns.index(ids_col)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = load(model).library
        for batch in batches:
            texts = [ids.as_py() and library.decode(np.frombuffer(ids.as_py(), "<u4").tolist()) for ids in batch.column(at)]
            texts = ["" if text == b"" else text for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(apply, rows.withColumn("decoded", F.lit("")).schema)
