"""SentencePiece encoding and decoding with a weighted transducer.

The normaliser, the pieces and the fallback to bytes are compiled into arcs from
characters to ids.  An arc is open after another only if merging would leave the two
pieces apart; any other pair weighs infinity.  A text that merging turns into certain
pieces has exactly that one path of finite weight, so the shortest path is the
encoding.  Paths never run on across a space or a character without a piece, and each
distinct stretch is solved once.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED = 500_000
CACHED_PAIRS = 1_000_000


class PieceTransducer:
    """Encoder and decoder for a SentencePiece model of merged pieces with byte fallback."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        sp = SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(sp.serialized_model_proto())
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only merged pieces over unchanged characters are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        ids = range(sp.vocab_size())
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): i for i in ids if sp.is_byte(i)}
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.pieces = {i: p for p, i in self.ids.items()}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that run on across a space are not supported")
        #: Length of the longest arc by its first three characters; 2 where no arc has them.
        self.reach: dict[str, int] = {}
        for p in self.ids:
            self.reach[p[:3]] = max(len(p), self.reach.get(p[:3], 2))
        self.written = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()} \
            | {i: bytes([b]) for b, i in self.bytes.items()}
        stops = "" if "\n" in self.ids else "\n"
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}{stops}]+|{SPACE}+" + f"|{stops}" * bool(stops))
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Join the neighbours with the best-scored piece, leftmost first, until none is left."""
        parts = list(text)
        while True:
            options = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not options:
                return parts
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _open(self, before: int, piece: int) -> bool:
        """Whether the arc of ``piece`` has a finite weight after that of ``before``."""
        key = before << 32 | piece
        if key not in self.apart:
            if len(self.apart) > CACHED_PAIRS:
                self.apart.clear()
            pair = [self.pieces[before], self.pieces[piece]]
            self.apart[key] = self._merged("".join(pair)) == pair
        return self.apart[key]

    def _path(self, text: str) -> list[int]:
        """Ids on the path of finite weight through ``text``, whose characters all have pieces."""
        ids, size, reach = self.ids, len(text), self.reach
        path: list[tuple[int, int]] = []  # piece, where it ends
        closed: set[tuple[int, int]] = set()  # states that no path of finite weight leaves
        at, end = 0, min(size, reach.get(text[:3], 2))
        while at < size:
            while end > at:
                piece = ids.get(text[at:end])
                if piece is not None and (end, piece) not in closed and (
                        self._open(path[-1][0], piece) if path else self._whole(piece)):
                    break
                end -= 1
            if end > at:
                path.append((piece, end))
                at, end = end, min(size, end + reach.get(text[end:end + 3], 2))
            else:
                piece, end = path.pop()
                closed.add((end, piece))
                at, end = path[-1][1] if path else 0, end - 1
        return [piece for piece, _ in path]

    def _whole(self, piece: int) -> bool:
        """Whether merging yields the piece from its own characters."""
        key = ~piece
        if key not in self.apart:
            self.apart[key] = self._merged(self.pieces[piece]) == [self.pieces[piece]]
        return self.apart[key]

    def _solve(self, stretch: str) -> bytes:
        ids: list[int] = []
        start = 0
        for i, c in enumerate(stretch):
            if c not in self.ids:
                ids += self._path(stretch[start:i]) + [self.bytes[b] for b in c.encode()]
                start = i + 1
        return array("I", ids + self._path(stretch[start:])).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as unsigned 32-bit numbers."""
        if not text:
            return b""
        stretches = self.stretches.findall(self.prefix + text.replace(" ", SPACE))
        try:
            return b"".join(map(self.known.__getitem__, stretches))
        except KeyError:
            if len(self.known) > CACHED:
                self.known, self.earlier = {}, self.known
            for s in stretches:
                if s not in self.known:
                    self.known[s] = self.earlier.get(s) or self._solve(s)
            return b"".join(map(self.known.__getitem__, stretches))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.written.__getitem__, array("I", ids))).decode(errors="replace")
        return text[len(self.prefix):] if text.startswith(" " * len(self.prefix)) else text


def encode_pieces(docs: DataFrame, model: str, keep_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_crc32, round_trip, ids) of each whole text.

    ``model`` is the path of the SentencePiece file.  A null text counts as empty and has
    no tokens.  ``round_trip`` tells whether decoding gives the text back, which fails only
    for texts that hold U+2581 itself.  The checksum is of the ids as little-endian
    unsigned 32-bit numbers; without ``keep_ids`` it stands in for them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = PieceTransducer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [x.as_py() or "" for x in part["text"]]
                coded = [fst.encode(x) for x in texts]
                columns = [part["doc_id"], pa.array([len(c) // 4 for c in coded], pa.int64()),
                           pa.array([zlib.crc32(c) for c in coded], pa.int64()),
                           pa.array([fst.decode(c) == x for c, x in zip(coded, texts, strict=True)])]
                if keep_ids:
                    columns.append(pa.array([array("I", c) for c in coded], pa.list_(pa.int32())))
                yield pa.record_batch(columns, names)

    names = ["doc_id", "n_tokens", "ids_crc32", "round_trip"] + ["ids"] * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, round_trip boolean"
                    + ", ids array<int>" * keep_ids)
