"""Encode texts into SentencePiece ids and decode them again.

An Aho-Corasick automaton holds all pieces.  It reads a text once; at each
position its output links give every piece that ends there, longest first,
and each may improve the best score of that position (Viterbi).  The best
segmentation is then read backwards.  Characters without a piece become
byte pieces, so decoding returns every text exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: How far below the rarest piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
#: Segmented words that a process remembers before it starts anew.
REMEMBERED = 1_000_000
UNREACHED = -1e300
#: (characters, score, id) of a character that is coded by its bytes.
NO_PIECE = (1, 0.0, -1)
SLICE_ROWS = 1000


class PieceCoder:
    """Encoder and decoder for a serialized SentencePiece model with byte pieces; the text is not normalised."""

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.automaton, self.byte_ids, self.table, scores = ahocorasick.Automaton(), {}, [], []
        names = []
        for k in range(known.get_piece_size()):
            name = known.id_to_piece(k)
            if known.is_byte(k):
                self.byte_ids[int(name[3:5], 16)] = k
                self.table.append(bytes([int(name[3:5], 16)]))
            elif known.is_control(k) or known.is_unknown(k) or known.is_unused(k):
                self.table.append(b"")
            else:
                self.table.append(name.replace(SPACE, " ").encode())
                scores.append(known.get_score(k))
                names.append(name)
                self.automaton.add_word(name, (len(name), known.get_score(k), k))
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.single = {n for n in names if len(n) == 1}
        # A text may be cut where no piece reaches across: before a space that follows another character, and around line ends.
        inner_space = any(SPACE in n.lstrip(SPACE) for n in names)
        line_end = any("\n" in n for n in names)
        self.cut = re.compile(".+" if inner_space or line_end else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+", re.S)
        self.seen: dict[str, bytes] = {}

    def segment(self, part: str) -> bytes:
        """Ids (int32) of the best segmentation of ``part``, in which spaces are marked."""
        best = [0.0] + [UNREACHED] * len(part)
        last: list[tuple[int, float, int]] = [NO_PIECE] * (len(part) + 1)
        bare = [] if self.single.issuperset(part) else [k for k, c in enumerate(part) if c not in self.single]
        done = 0
        for end, piece in self.automaton.iter(part):
            while done < len(bare) and bare[done] < end:
                self._step_over(best, last, bare[done])
                done += 1
            end += 1
            score = best[end - piece[0]] + piece[1]
            if score > best[end]:
                best[end] = score
                last[end] = piece
        for at in bare[done:]:
            self._step_over(best, last, at)
        ids, at = array("i"), len(part)
        while at:
            length, _, k = last[at]
            if k >= 0:
                ids.append(k)
            else:
                ids.extend(self.byte_ids[b] for b in reversed(part[at - 1].encode()))
            at -= length
        ids.reverse()
        return ids.tobytes()

    def _step_over(self, best: list[float], last: list[tuple[int, float, int]], at: int) -> None:
        """Let the character at ``at``, which is no piece, stand as bytes."""
        if best[at] + self.unknown > best[at + 1]:
            best[at + 1] = best[at] + self.unknown
            last[at + 1] = NO_PIECE

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text behind one added space; a space mark in the text itself is coded by its bytes."""
        if not text:
            return np.zeros(0, np.int32)
        out = []
        for k, run in enumerate((" " + text).split(SPACE)):
            if k:
                out.append(np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes())
            for part in self.cut.findall(run.replace(" ", SPACE)):
                ids = self.seen.get(part)
                if ids is None:
                    if len(self.seen) >= REMEMBERED:
                        self.seen.clear()
                    ids = self.segment(part)
                    if len(part) < 64:
                        self.seen[part] = ids
                out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.__getitem__, ids.tolist()))[1:].decode()


_coders: dict[int, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """The process's coder for a model, built on first use."""
    key = hash(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes, *carried: str) -> DataFrame:
    """Return doc_id, ids, n_ids and round_trip (decoding the ids gives the text) for each row of ``docs``.

    Null and empty texts have no ids.  Every text is encoded whole.  The columns named in ``carried`` follow unchanged.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(model)
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(first, SLICE_ROWS)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids = [own.encode(t) for t in texts]
                sizes = [len(x) for x in ids]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes], dtype=np.int32)), pa.array(np.concatenate(ids)))
                same = [own.decode(x) == t for x, t in zip(ids, texts)]
                columns = [batch.column("doc_id"), lists, pa.array(sizes, pa.int64()), pa.array(same), *map(batch.column, carried)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_ids", "round_trip", *carried])

    kinds = "".join(f", {f.name} {f.dataType.simpleString()}" for f in docs.select(*carried).schema)
    return docs.select("doc_id", "text", *carried).mapInArrow(encode, f"doc_id long, ids array<int>, n_ids long, round_trip boolean{kinds}")


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and whether decoding them returned its text."""
    return encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
