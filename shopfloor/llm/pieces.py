"""SentencePiece encoding and decoding as a finite-state transducer.

The model's normaliser, pieces and byte fallback are compiled into a
transducer. Composing it with a stretch of text gives a lattice: states are
places in the text, arcs are pieces, and an arc is open only if byte-pair
merging would leave the two neighbouring pieces apart. That leaves one path to the
end of any text, so arcs need no weights: it is the encoding.

No piece continues past a word's end or joins letters to other marks, so
words and marks are composed one by one and remembered; a remembered word costs
a dictionary look-up.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

#: The visible character that stands for a space.
SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words remembered during a task, and the longest word worth remembering.
REMEMBERED_WORDS = 600_000
REMEMBERED_LENGTH = 64

Merges = tuple[list[float], list[str], list[str]]


class PieceTransducer:
    """The text-to-ids relation of one byte-pair SentencePiece model, and its inverse."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE:
            raise ValueError("only byte-pair models are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and white space are supported")
        if not spec.trainer_spec.byte_fallback or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models with byte fallback and leading spaces are supported")
        self.lead = SPACE_MARK if rules.add_dummy_prefix else ""
        kinds = spec.SentencePiece
        self.ids = {p.piece: n for n, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.score = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.byte_ids = [0] * 256
        for number, piece in enumerate(spec.pieces):
            if piece.type == kinds.BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = number
        self.surface: list[bytes] = [
            bytes([int(p.piece[3:5], 16)])
            if p.type == kinds.BYTE
            else p.piece.replace(SPACE_MARK, " ").encode()
            if p.type == kinds.NORMAL
            else b""
            for p in spec.pieces
        ]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ids):
            raise ValueError("only models whose pieces end with the word are supported")
        letters = re.escape("".join(sorted(self._letters())))
        self.words = re.compile(f"{SPACE_MARK}*[{letters}]+|{SPACE_MARK}*[^{SPACE_MARK}{letters}]+|{SPACE_MARK}+")
        self.merges: dict[str, Merges | None] = {}
        self.apart: dict[int, bool] = {}
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.names = [piece.piece for piece in spec.pieces]
        #: Characters per piece; the last entry, also found at -1, is an unknown character's.
        self.length = [*map(len, self.names), 1]
        self.longest = max(self.length)
        self.arcs = self._compile_arcs()

    def _letters(self) -> set[str]:
        """ASCII letters and all characters that pieces have next to them, in any number of steps."""
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:], strict=False)}
        pairs = [pair for pair in pairs if SPACE_MARK not in pair]
        letters, size = set(string.ascii_letters), 0
        while size < len(letters):
            size = len(letters)
            letters.update(*(pair for pair in pairs if not letters.isdisjoint(pair)))
        return letters

    def _compile_arcs(self) -> dict:
        """The pieces that merging can build, as a tree: by next character, with the id under ""."""
        root: dict = {}
        for piece, number in self.ids.items():
            if self.derivation(piece) is not None:
                node = root
                for char in piece:
                    node = node.setdefault(char, {})
                node[""] = number
        return root

    def derivation(self, piece: str) -> Merges | None:
        """How merging builds a piece from characters, or None if it never does.

        Scores of the merges in order, and the leftmost and rightmost symbol
        before each merge and at the end.
        """
        if piece not in self.merges:
            symbols, scores, left, right = list(piece), [], [piece[0]], [piece[-1]]
            while len(symbols) > 1:
                pairs = [self.score.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:], strict=False)]
                best = max(pairs)
                if best == -np.inf:
                    break
                at = pairs.index(best)
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
                scores.append(best)
                left.append(symbols[0])
                right.append(symbols[-1])
            self.merges[piece] = (scores, left, right) if len(symbols) == 1 else None
        return self.merges[piece]

    def stays_apart(self, first: str, second: str) -> bool:
        """Whether merging the characters of both pieces together gives just these two.

        Both pieces' merges run in order of score, the left one's first among
        equals. The pieces stay apart if the symbols that touch never have a
        joint piece that is due before either side's next merge.
        """
        scores, _, edge = self.derivation(first)
        others, start, _ = self.derivation(second)
        i = j = 0
        while True:
            due = scores[i] if i < len(scores) else -np.inf
            other = others[j] if j < len(others) else -np.inf
            joint = self.score.get(edge[i] + start[j], -np.inf)
            if joint > due and joint >= other and joint > -np.inf:
                return False
            if due == other == -np.inf:
                return True
            if due >= other:
                i += 1
            else:
                j += 1

    def _arcs_from(self, word: str, start: int) -> list[int]:
        """Pieces that begin at a place of the word, shortest first; -1 for an unknown character."""
        node, pieces = self.arcs, []
        for char in word[start : start + self.longest]:
            node = node.get(char)
            if node is None:
                break
            if "" in node:
                pieces.append(node[""])
        return pieces or [-1]

    def shortest_path(self, word: str) -> tuple[int, ...]:
        """Ids on the cheapest path through the lattice of one word.

        Merging leaves a single open path to any place of the text, so the
        first path that reaches the end is the cheapest. Long arcs are tried
        first, and no place is left twice.
        """
        size, apart, length, names = len(word), self.apart, self.length, self.names
        path: list[int] = []
        waiting: list[list[int]] = []
        dead: set[int] = set()
        start, before = 0, -1
        arcs = self._arcs_from(word, 0) if word else []
        while start < size:
            if not arcs:
                dead.add(start)
                start -= length[path.pop()]
                arcs, before = waiting.pop(), path[-1] if path else -1
                continue
            piece = arcs.pop()
            if start + length[piece] in dead:
                continue
            if before >= 0 and piece >= 0:
                pair = before << 32 | piece
                open_ = apart.get(pair)
                if open_ is None:
                    open_ = apart[pair] = self.stays_apart(names[before], names[piece])
                if not open_:
                    continue
            path.append(piece)
            waiting.append(arcs)
            start, before = start + length[piece], piece
            arcs = self._arcs_from(word, start) if start < size else arcs
        if -1 in path:
            return self._with_bytes(word, path)
        return tuple(path)

    def _with_bytes(self, word: str, path: list[int]) -> tuple[int, ...]:
        """The path's ids with the bytes of each unknown character in its place."""
        ids, start = [], 0
        for piece in path:
            ids.extend([piece] if piece >= 0 else (self.byte_ids[code] for code in word[start].encode()))
            start += self.length[piece]
        return tuple(ids)

    def forget(self) -> None:
        """Give back the memory of remembered words."""
        self.remembered.clear()
        self.apart.clear()

    def encode_word(self, word: str) -> tuple[int, ...]:
        found = self.remembered.get(word)
        if found is None:
            found = self.shortest_path(word)
            if len(word) <= REMEMBERED_LENGTH:
                if len(self.remembered) >= REMEMBERED_WORDS:
                    self.forget()
                self.remembered[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        words = self.words.findall(self.lead + text.replace(" ", SPACE_MARK))
        return np.fromiter(chain.from_iterable(map(self.encode_word, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Bytes that aren't UTF-8 become the replacement character."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.lead and text.startswith(" ") else text


@lru_cache(maxsize=1)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept for the life of a Python worker."""
    return PieceTransducer(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file's bytes; they travel with the tasks, so only the caller needs the file.

    ``folder`` defaults to the one named by the environment variable ``TOKENIZER_DIR``.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encode_texts(documents: DataFrame, model: bytes, output: str = "ids") -> DataFrame:
    """Every row of ``documents``, its ``text`` replaced by the ids in ``output``.

    A null or empty text has no ids. ``decodes`` says whether decoding the ids
    gives the text back; that fails only where the text holds the mark that
    stands for a space. Repeated rows are all kept. The time for a text follows
    its length, whatever the length of its words.
    """
    rest = [name for name in documents.columns if name not in ("text", output, "decodes")]
    schema = T.StructType(
        [
            *(documents.schema[name] for name in rest),
            T.StructField(output, T.ArrayType(T.IntegerType())),
            T.StructField("decodes", T.BooleanType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, ready = transducer(model), None
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = [text or "" for text in batch["text"].to_pylist()]
                ids = [codec.encode(text) for text in texts]
                same = [codec.decode(found) == text for found, text in zip(ids, texts, strict=True)]
                offsets = np.concatenate(([0], np.cumsum([len(found) for found in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                columns = [*(batch[name] for name in rest), lists, pa.array(same)]
                if ready is not None:
                    yield ready
                ready = pa.RecordBatch.from_arrays(columns, [*rest, output, "decodes"])
        codec.forget()  # before the last batch: a worker still busy afterwards would not be used again
        if ready is not None:
            yield ready

    return documents.select(*rest, "text").mapInArrow(encode, schema)


def piece_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document's whole text, and whether they decode to the text."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, read_model())


def encode_documents(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Every row of ``documents`` with its text as piece ids, ready for training."""
    return encode_texts(documents, read_model())
