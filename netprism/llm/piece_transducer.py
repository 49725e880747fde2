"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model file compiles to three parts: the normaliser, which writes white space as a visible mark; the
pieces, whose arcs read characters and write ids; and byte fallback arcs for characters without a piece.
Composing them with a text gives a lattice of arcs over its characters. In the tropical semiring an arc
weighs 0 if its piece can follow the piece before it, and infinity if the model would have merged across
their boundary. So exactly one path has a finite weight, and it is the model's segmentation.

No piece reaches from letters into other characters or over a line feed, so a text falls into short units
whose paths do not depend on each other. Equal units are solved once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netprism.llm.common import documents

MARK = "▁"
#: Units and piece pairs a process remembers, and documents it encodes at once.
_UNITS, _PAIRS, _DOCS_AT_ONCE = 250_000, 500_000, 500
#: Fields of the model file: its normaliser, and there the rule table and the four switches.
_NORMALISER, _RULES, _PREFIX, _SQUEEZE, _ESCAPE = 3, 2, 3, 4, 5


def _fields(data: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol-buffer message."""
    found: dict[int, int | bytes] = {}
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            found[key >> 3] = number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        found[key >> 3] = data[at:at + size]
        at += size
    return found


class PieceTransducer:
    """Encodes and decodes texts by a merge-based SentencePiece model with an identity rule table."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        with open(model_file, "rb") as f:
            normaliser = _fields(_fields(f.read()).get(_NORMALISER, b""))
        if normaliser.get(_RULES) or normaliser.get(_SQUEEZE, 1) or not normaliser.get(_ESCAPE, 1):
            raise ValueError("only models that keep white space and characters as they are can be compiled")
        self._prefix = MARK if normaliser.get(_PREFIX, 1) else ""
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self._piece_id = {model.id_to_piece(i): i for i in plain}
        self._score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self._byte_id = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        # Every beginning of a piece: its id if it is a piece itself, or 0.
        self._arcs = {p[:n]: 0 for p in self._piece_id for n in range(1, len(p))} | self._piece_id
        # What an arc writes, by its piece or its byte.
        self._written = {x: i.to_bytes(4, "little") for x, i in (self._piece_id | self._byte_id).items()}
        self._text_of = [b""] * len(ids)
        for piece, i in self._piece_id.items():
            self._text_of[i] = piece.replace(MARK, " ").encode()
        for byte, i in self._byte_id.items():
            self._text_of[i] = bytes([byte])
        # Marks with the letters or the other characters after them; a line feed stands alone.
        signs = re.escape("".join({c for c in "".join(self._piece_id) if c.isalnum() and not c.isalpha()}))
        self._unit = re.compile(rf"{MARK}*[^\W\d_{signs}]+|{MARK}*(?:[\d_{signs}]|[^\w{MARK}\n])+|{MARK}+|\n")
        if any(len(self._unit.findall(p)) > 1 for p in self._piece_id):
            raise ValueError("a piece reaches over the end of a unit")
        self._known: dict[str, bytes] = {}
        self._finite: dict[int, bool] = {}
        self._merges: dict[str, list[tuple[float, str, str]]] = {}

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """How the model merges a piece from its characters: the score of each merge, and the first and the
        last part after it. Neighbours with the highest score merge first, the leftmost of equals."""
        steps = self._merges.get(piece)
        if steps is None:
            parts, steps = list(piece), []
            while options := [(-self._score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                              if a + b in self._score]:
                cost, i = min(options)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                steps.append((-cost, parts[0], parts[-1]))
            self._merges[piece] = steps
        return steps

    def _follows(self, left: str, right: str) -> bool:
        """Whether the arc of ``right`` after ``left`` has weight 0: merging both never joins their edges."""
        left_steps, right_steps = iter(self._history(left)), iter(self._history(right))
        last, first, end = left[-1], right[0], (-math.inf, "", "")
        left_next, right_next = next(left_steps, end), next(right_steps, end)
        while True:
            joined = self._score.get(last + first)
            if joined is not None and joined > left_next[0] and joined >= right_next[0]:
                return False
            if left_next is end and right_next is end:
                # A piece that merging does not lead to has no arcs.
                return last == left and first == right
            if left_next[0] >= right_next[0]:
                last, left_next = left_next[2], next(left_steps, end)
            else:
                first, right_next = right_next[1], next(right_steps, end)

    def path(self, unit: str) -> list[str]:
        """The pieces on the path of finite weight through the lattice of a unit.

        Every beginning of the unit has exactly one such path, so the last arc of each is all to remember.
        A character without a piece is an arc of its own.
        """
        size = len(unit)
        last: list[str | None] = [None] * (size + 1)
        code = [0] * (size + 1)
        finite, arcs = self._finite, self._arcs
        if len(finite) > _PAIRS:
            finite.clear()
        for start in range(size):
            before = code[start] << 21
            for end in range(start + 1, size + 1):
                piece = unit[start:end]
                arc = arcs.get(piece)
                if last[end] is None and (arc or end == start + 1):
                    number = arc or len(self._text_of) + ord(piece)
                    follows = not start or finite.get(before | number)
                    if follows is None:
                        follows = finite[before | number] = self._follows(last[start], piece)
                    if follows:
                        last[end], code[end] = piece, number
                if arc is None:
                    break
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _unit_ids(self, unit: str) -> bytes:
        written = self._written
        return b"".join([written.get(p) or b"".join(written[b] for b in p.encode()) for p in self.path(unit)])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, "<u4")
        units = self._unit.findall(self._prefix + text.replace(" ", MARK))
        known = self._known
        if new := set(units).difference(known):
            if len(known) > _UNITS:
                known.clear()
                new = set(units)
            known.update((u, self._unit_ids(u)) for u in new)
        return np.frombuffer(b"".join(map(known.__getitem__, units)), "<u4")

    def forget(self) -> None:
        """Drop what the encoder has remembered of texts."""
        self._known.clear()
        self._finite.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, with white space for its mark and without the mark that encoding puts first."""
        text = b"".join(map(self._text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def transducer(model_file: str) -> PieceTransducer:
    """The compiled model, once for each Python process."""
    return PieceTransducer(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pieces, ids, lossless`` for every row of ``docs``, in any order.

    ``lossless`` tells whether decoding the ids gives the text back; only a text that holds the white-space
    mark itself does not come back. A NULL text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(model_file)
        for batch in batches:
            yield from encode_batch(model, batch)
        # The process lives on and may serve other work.
        model.forget()

    def encode_batch(model: PieceTransducer, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
            part = batch.slice(at, _DOCS_AT_ONCE)
            texts = [t or "" for t in part.column(1).to_pylist()]
            ids = [model.encode(t) for t in texts]
            sizes = np.array([len(i) for i in ids])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                             pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int32()), lists,
                 pa.array([model.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())],
                ["doc_id", "n_pieces", "ids", "lossless"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_pieces int, ids array<int>, lossless boolean")


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, each decoded again to check the round trip."""
    return encode_documents(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
