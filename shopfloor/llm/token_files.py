"""Token ids in binary files: Simple-8b words in blocks that decode on their own.

A file holds 64-bit little-endian words followed by its index. The top four
bits of a word select how many ids it holds and in how many bits each; 3 to 6
ids of a usual vocabulary share a word. Ids run on across documents and are cut
into blocks of ``BLOCK_IDS``. The index has the first word of every block, so
any range of ids can be read alone, and the escapes: the rare ids of over 20
bits, which are stored there with their places.

Each task writes one file. The driver lists the files of successful tasks in
``_files.json``, in order, with the number of ids before each; files of failed
attempts are never listed. ``TokenFiles`` is the Spark data source that reads
them back.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from tokenizers import Tokenizer

from shopfloor.llm.pieces import read_model
from shopfloor.llm.storage import new_folder

BLOCK_IDS = 1024
MAGIC = b"s8btoken"
MANIFEST = "_files.json"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
#: Ids per word and bits per id, by selector. Wider ids are escapes.
COUNTS = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
PAYLOAD_BITS = 60
#: The narrowest selector for every id that fits.
NARROWEST = np.searchsorted(2 ** WIDTHS, np.arange(1 << 20), side="right").astype(np.uint8)
#: Parts of texts whose ids a Python worker remembers from task to task.
REMEMBERED = 1_000_000
#: Ids encoded or decoded at once, and characters tokenized at once.
RUN_IDS = BLOCK_IDS << 9
CHARS_AT_ONCE = 1 << 20


def _selectors(values: np.ndarray) -> np.ndarray:
    """The selector of the fullest word that could begin at each value.

    Values after the last one that matters must be zeros, a word's worth.
    """
    widest, covered = NARROWEST[values], 1
    selector = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for choice in range(len(COUNTS) - 2, -1, -1):
        while covered < COUNTS[choice]:
            step = min(covered, int(COUNTS[choice]) - covered)
            widest = np.maximum(widest, np.append(widest[step:], widest[:step]))
            covered += step
        selector[widest <= choice] = choice
    return selector


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the ids, the first word of each block, and the places of escapes.

    All blocks advance together, each by one word at a step.
    """
    ids = ids.astype(np.uint32)
    escapes = np.flatnonzero(ids >> np.uint32(WIDTHS[-1]))
    ids[escapes] = 0
    blocks = -(-len(ids) // BLOCK_IDS)
    row = BLOCK_IDS + int(COUNTS[0])
    ids.resize(blocks * BLOCK_IDS, refcheck=False)
    padded = np.zeros((blocks, row), np.uint32)
    padded[:, :BLOCK_IDS] = ids.reshape(blocks, BLOCK_IDS)
    values = padded.ravel()
    selector = _selectors(values)
    count = COUNTS[selector]
    at, ends = np.arange(blocks) * row, np.arange(blocks) * row + BLOCK_IDS
    starts = []
    while len(at):
        starts.append(at)
        at = at + count[at]
        open_ = at < ends
        at, ends = at[open_], ends[open_]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    chosen = selector[start]
    words = chosen.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    for choice in np.unique(chosen):
        mine = np.flatnonzero(chosen == choice)
        for slot in range(COUNTS[choice] if WIDTHS[choice] else 0):
            words[mine] |= values[start[mine] + slot].astype(np.uint64) << np.uint64(slot * WIDTHS[choice])
    return words, np.searchsorted(start, np.arange(blocks) * row), escapes


def unpack(words: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of consecutive blocks whose first words are at ``first``."""
    chosen = (words >> np.uint64(PAYLOAD_BITS)).astype(np.int64)
    counts = COUNTS[chosen]
    before = np.cumsum(counts) - counts
    sizes = np.diff(np.append(first, len(words)))
    block = np.repeat(np.arange(len(first)), sizes)
    start = before - np.repeat(before[first], sizes)
    out = np.zeros((len(first), BLOCK_IDS + int(COUNTS[0])), np.uint32)
    for choice in np.unique(chosen):
        mine = np.flatnonzero(chosen == choice)
        mask = np.uint64((1 << int(WIDTHS[choice])) - 1)
        for slot in range(COUNTS[choice] if WIDTHS[choice] else 0):
            out[block[mine], start[mine] + slot] = words[mine] >> np.uint64(slot * WIDTHS[choice]) & mask
    return out[:, :BLOCK_IDS].ravel()[:count]


class TokenFileWriter:
    """Appends documents to one file."""

    def __init__(self, stream) -> None:
        self.stream = stream
        self.waiting: list[np.ndarray] = []
        self.held = self.written = self.words = 0
        self.keys: list[pa.Array] = []
        self.sizes: list[np.ndarray] = []
        self.blocks: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        self.escaped: list[np.ndarray] = []

    def append(self, keys: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Add documents: their keys, how many ids each has, and all ids in a row."""
        self.keys.append(keys)
        self.sizes.append(sizes)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= RUN_IDS:
            ids = np.concatenate(self.waiting)
            full = len(ids) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, full, RUN_IDS):
                self._write(ids[start : min(start + RUN_IDS, full)])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        words, first, escapes = pack(ids)
        self.stream.write(words.astype("<u8").tobytes())
        self.blocks.append(first + self.words)
        self.escapes.append(escapes + self.written)
        self.escaped.append(ids[escapes].astype(np.uint32))
        self.words += len(words)
        self.written += len(ids)

    def close(self) -> int:
        """Write what is left and the index; returns the number of ids."""
        if self.held:
            self._write(np.concatenate(self.waiting))
        index = io.BytesIO()
        keys = pa.chunked_array(self.keys, pa.int64())
        known = np.array(keys.is_valid()).astype(np.uint8)
        columns = [keys.fill_null(0).to_numpy(), known, *map(_joined, (self.sizes, self.blocks, self.escapes))]
        np.savez(index, *columns, _joined(self.escaped, np.uint32))
        self.stream.write(index.getvalue())
        self.stream.write(self.words.to_bytes(8, "little") + self.written.to_bytes(8, "little") + MAGIC)
        return self.written


def _joined(parts: list[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind)


def read_token_file(stream, size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, sizes and ids of a file's documents, a bounded number of ids at once."""
    stream.seek(size - 24)
    tail = stream.read(24)
    if tail[16:] != MAGIC:
        raise ValueError("not a token file")
    n_words, n_ids = int.from_bytes(tail[:8], "little"), int.from_bytes(tail[8:16], "little")
    stream.seek(8 * n_words)
    index = np.load(io.BytesIO(stream.read(size - 24 - 8 * n_words)))
    keys, known, sizes, blocks, escapes, escaped = (index[f"arr_{n}"] for n in range(6))
    keys = pa.array(keys, mask=known == 0)
    ends = np.cumsum(sizes)
    document = 0
    while document < len(sizes):
        begin = int(ends[document] - sizes[document])
        until = max(document + 1, int(np.searchsorted(ends, begin + RUN_IDS, side="right")))
        end = int(ends[until - 1])
        low, high = begin // BLOCK_IDS, -(-end // BLOCK_IDS)
        first = blocks[low:high]
        if len(first):
            stop = int(blocks[high]) if high < len(blocks) else n_words
            stream.seek(8 * int(first[0]))
            words = np.frombuffer(stream.read(8 * (stop - int(first[0]))), "<u8")
            ids = unpack(words, first - first[0], min(n_ids, high * BLOCK_IDS) - low * BLOCK_IDS)
            mine = (escapes >= low * BLOCK_IDS) & (escapes < high * BLOCK_IDS)
            ids[escapes[mine] - low * BLOCK_IDS] = escaped[mine]
            ids = ids[begin - low * BLOCK_IDS : end - low * BLOCK_IDS]
        else:
            ids = np.zeros(0, np.uint32)
        yield keys[document:until], sizes[document:until], ids
        document = until


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the folder's path there."""
    folder = re.sub(r"^s3[an]://", "s3://", folder)
    return fs.FileSystem.from_uri(re.sub(r"^dbfs:/+", "/dbfs/", folder))


@dataclass
class FilePart(InputPartition):
    name: str
    start: int


class TokenFiles(DataSource):
    """Spark data source ``token_ids``, for reading; the option ``path`` names the folder.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit numbers in a row.
    """

    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> TokenFileReader:
        return TokenFileReader(self.options["path"])


class TokenFileReader(DataSourceReader):
    """Reads each file in a task of its own."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def partitions(self) -> Sequence[FilePart]:
        store, folder = file_system(self.folder)
        with store.open_input_stream(f"{folder}/{MANIFEST}") as stream:
            files = json.loads(stream.read())["files"]
        return [FilePart(f["name"], f["start"]) for f in files] or [FilePart("", 0)]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        store, folder = file_system(self.folder)
        path = f"{folder}/{partition.name}"
        start = partition.start
        with store.open_input_file(path) as stream:
            for keys, sizes, ids in read_token_file(stream, store.get_file_info(path).size):
                offsets = np.append(0, np.cumsum(sizes))
                ends = pa.py_buffer((4 * offsets).astype(np.int32))
                data = pa.py_buffer(ids.astype("<u4"))
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, ends, data])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(start + offsets[:-1]), packed], ["doc_id", "start", "ids"]
                )
                start += int(offsets[-1])


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Parts of a text between which a byte-level tokenizer always starts a new
#: token: a word with its leading space, marks before a word, or anything up to
#: a space before a visible character. "<" may begin a special token.
WORDS = re.compile(
    rf" ?[{LETTERS}]++(?!\w)|(?:[.,;:!?]++\n?|\n)(?=[{LETTERS}]| [^\s<])|[\s\S][^ ]*(?: (?![^\s<])[^ ]*)*"
)


def _byte_marks() -> dict[int, int]:
    """The character that stands for each byte in the tokenizer's vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [code for code in range(256) if code not in visible]
    return {code: 256 + n for n, code in enumerate(hidden)}


BYTE_MARKS = _byte_marks()


class WordTokenizer:
    """A byte-level tokenizer that encodes each different part of its texts once."""

    def __init__(self, model: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(model)
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        parts = list(map(WORDS.findall, texts))
        count = np.fromiter(map(len, parts), np.int64, len(parts))
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, count.sum())
        new = len(self.numbers) - len(self.ends) + 1
        if new:
            ids, sizes = self._encode_parts(list(islice(reversed(self.numbers), new))[::-1])
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        begin = self.ends[number]
        size = self.ends[number + 1] - begin
        ends = np.append(0, np.cumsum(size))
        place = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)
        return self.ids[place], np.diff(ends[np.append(0, np.cumsum(count))])

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts in a row, and how many each has. Words need no further splitting."""
        model = self.tokenizer.model
        found = [
            [token.id for token in model.tokenize(part.encode().decode("latin-1").translate(BYTE_MARKS))]
            if part.removeprefix(" ").isalpha()
            else self.tokenizer.encode(part, add_special_tokens=False).ids
            for part in parts
        ]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))


@lru_cache(maxsize=1)
def word_tokenizer(model: bytes) -> WordTokenizer:
    """The tokenizer, kept for the life of a Python worker."""
    return WordTokenizer(model)


def _text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of consecutive documents, a bounded number of characters at once."""
    keys, texts = batch["doc_id"], [text or "" for text in batch["text"].to_pylist()]
    begin, held = 0, 0
    for place, text in enumerate(texts):
        if place > begin and held + len(text) > CHARS_AT_ONCE:
            yield keys[begin:place], texts[begin:place]
            begin, held = place, 0
        held += len(text)
    if texts:
        yield keys[begin:], texts[begin:]


def write_token_files(documents: DataFrame, model: bytes, folder: str) -> None:
    """Write the ids of all documents to ``folder``, in ascending order of ``doc_id``.

    Each text's ids are followed by ``END_OF_DOCUMENT``; a null text is empty.
    Documents without an id come first. Rows that share an id are neighbours in
    no fixed order. ``folder`` is a new path or URI that all executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(model)
        task = TaskContext.get().partitionId()
        name, documents = f"part-{task:06d}-{uuid4().hex}.s8b", 0
        store, path = file_system(folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}") as stream:
            file = TokenFileWriter(stream)
            for batch in batches:
                for keys, texts in _text_blocks(batch):
                    ids, sizes = tokenizer.encode(texts)
                    file.append(keys, sizes + 1, np.insert(ids, np.cumsum(sizes), END_OF_DOCUMENT))
                    documents += len(texts)
            total = file.close()
        yield pa.RecordBatch.from_pylist([{"task": task, "name": name, "documents": documents, "ids": total}])

    first = F.col("doc_id").asc_nulls_first()
    ordered = documents.select("doc_id", "text").repartitionByRange(first).sortWithinPartitions(first)
    written = ordered.mapInArrow(write, "task long, name string, documents long, ids long").collect()
    files, start = [], 0
    for file in sorted(written):
        if file.documents:
            files.append({"name": file.name, "start": start})
            start += file.ids
    store, path = file_system(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{MANIFEST}") as stream:
        stream.write(json.dumps({"ids": start, "files": files}).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before) and ``ids``."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format(TokenFiles.name()).load(folder)


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's ids, read the files back, and return place, size and checksum."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = new_folder(spark, "token-ids")
    write_token_files(documents, read_model(name=TOKENIZER_FILE), folder)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
