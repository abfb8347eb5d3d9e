"""Token ids of a corpus as Arrow files of equal-length sequences.

The documents, in the order of their keys, form one stream of token ids with
an end id after each. Every file holds the stream of a range of documents, cut
into sequences of ``LENGTH`` ids: one fixed-size list of ids and one of mask
bits, which are false only in the padding after the file's last id. Lists of
one size need no offsets, so a memory-mapped file gives any sequence as a view,
without reading or copying the rest. A second, small file says where each
document begins.

Tasks write files under names of their own and report them in a table that
Spark commits. A retried task thus leaves at most a file that no table names.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.frames import stored, table
from tillstar.session import work_root

LENGTH = 2048
SEQUENCES = 256  # in each batch of a file but its last
END = 0
# Texts are encoded in groups of about so many characters.
GROUP_CHARS = 1 << 22
KNOWN_WORDS = 1 << 20
VOCABULARY = "byte_bpe_50k.json"
FILES = "part int, path string, n_documents long, n_ids long"

# A space between two other characters always begins a token of a byte-level vocabulary.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Runs of white space that are not one token for each of their spaces; and a zero byte.
SPACE = r"[\s\x0b\x{85}\p{Z}]"
ODD = rf"{SPACE} ({SPACE}|$)|\x00"


def location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    uri = re.sub("^s3[an]:", "s3:", path)
    return fs.FileSystem.from_uri(uri) if re.match("[a-z0-9]+:/", uri) else (fs.LocalFileSystem(), uri)


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """An Arrow file, memory-mapped if it lies on this machine or a mounted folder."""
    system, name = location(path)
    local = isinstance(system, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


def pieces(texts: Iterable[str], size: int = GROUP_CHARS) -> Iterator[tuple[str, bool]]:
    """Texts as (piece, whether it is the text's last); those above ``size`` characters are cut between words.

    A text without single spaces stays whole.
    """
    for text in texts:
        begin = 0
        while len(text) - begin > size and (cut := WORD_START.search(text, begin + size)):
            yield text[begin : cut.start()], False
            begin = cut.start()
        yield text[begin:], True


class Encoder:
    """Token ids of texts by a byte-level vocabulary file.

    Such a vocabulary never joins a character and a space after it, so words
    (with the space before them) are encoded by themselves, each once while
    it stays among the known ones. Texts with unusual white space are encoded
    as a whole.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts = np.zeros(0, self.dtype), np.zeros(1, np.int64)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Places of the words' ids in ``starts``, after encoding those not known yet."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        found = self._plain(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.starts = np.concatenate([self.starts, ends])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(found), self.dtype)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        column = pa.array(texts, pa.large_string())
        odd = pc.match_substring_regex(column, ODD)
        regular = pc.if_else(odd, "", column)
        lists = pc.split_pattern(pc.replace_substring(regular, " ", "\0 "), "\0")
        words = lists.flatten().dictionary_encode()
        word = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        first = self.starts[word]
        begins = np.append(0, np.cumsum(self.starts[word + 1] - first))
        ids = self.pool[np.repeat(first - begins[:-1], np.diff(begins)) + np.arange(begins[-1])]
        out = np.split(ids, begins[lists.offsets.to_numpy()[1:-1]])
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            out[i] = np.array(self._plain([texts[i]])[0], self.dtype)
        return out

    def streams(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, bool]]:
        """The ids of all texts in turn, as (ids, whether they end a text), with bounded memory."""
        group, last, size = [], [], 0
        for piece, ends in pieces(texts):
            group.append(piece)
            last.append(ends)
            size += len(piece)
            if size >= GROUP_CHARS:
                yield from zip(self.encode(group), last)
                group, last, size = [], [], 0
        if group:
            yield from zip(self.encode(group), last)


@functools.cache
def encoder(vocabulary: str) -> Encoder:
    """This process's encoder, kept between its tasks."""
    return Encoder(vocabulary)


class SequenceFile:
    """Writes a stream of ids as sequences of one length with their masks."""

    def __init__(self, path: str, dtype, length: int):
        self.length, self.size = length, 0
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        system, name = location(path)
        self.sink = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.ids, self.filled = np.zeros(length * SEQUENCES, dtype), 0

    def add(self, ids: np.ndarray) -> None:
        self.size += len(ids)
        while len(ids):
            some = ids[: len(self.ids) - self.filled]
            self.ids[self.filled : self.filled + len(some)] = some
            self.filled += len(some)
            ids = ids[len(some) :]
            if self.filled == len(self.ids):
                self._flush()

    def _flush(self) -> None:
        end = -(-self.filled // self.length) * self.length
        self.ids[self.filled : end] = 0
        columns = [pa.array(self.ids[:end]), pa.array(np.arange(end) < self.filled)]
        lists = [pa.FixedSizeListArray.from_arrays(values, self.length) for values in columns]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.filled = 0

    def close(self) -> None:
        if self.filled:
            self._flush()
        self.writer.close()
        self.sink.close()


class SequenceReader:
    """Views into a file written by ``SequenceFile``."""

    def __init__(self, path: str):
        self.file = open_file(path)
        self.length = self.file.schema.field("ids").type.list_size
        self._number, self._batch = -1, None

    def _values(self, number: int, column: str) -> pa.Array:
        if self._number != number:
            self._number, self._batch = number, self.file.get_batch(number)
        return self._batch.column(column).flatten()

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence, neither copied from a memory-mapped file."""
        batch, row = divmod(number, SEQUENCES)
        ids, mask = (self._values(batch, c).slice(row * self.length, self.length) for c in ("ids", "mask"))
        return ids.to_numpy(), mask

    def span(self, start: int, size: int) -> Iterator[np.ndarray]:
        """Views that together hold ``size`` ids of the stream from position ``start`` on."""
        while size > 0:
            number, at = divmod(start, self.length * SEQUENCES)
            view = self._values(number, "ids").slice(at, size).to_numpy()
            yield view
            start, size = start + len(view), size - len(view)


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, end: int = END
) -> DataFrame:
    """Write the ids of all documents below ``folder``; return one row per file: (part, path, n_documents, n_ids).

    Files and the documents in them follow the integer keys, nulls first; the
    order of equal keys is fixed by their texts. Null and empty texts hold the
    end id alone. Beside each file lies ``<path>.documents`` with (key, start,
    n_tokens), ``start`` being the position in the file. An empty table gives
    no files. ``vocabulary`` and ``folder`` must be reachable from every
    executor.
    """
    rows = docs.select(
        F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    )
    places = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def write(part: int, batches: Iterator[pa.RecordBatch]) -> dict:
        system, name = location(folder)
        system.create_dir(name)
        path, encode = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow", encoder(vocabulary)
        ids_file, n_documents = SequenceFile(path, encode.dtype, length), 0
        stop = np.array([end], encode.dtype)
        system, name = location(f"{path}.documents")
        with system.open_output_stream(name) as sink, pa.ipc.new_file(sink, places) as index:
            for batch in batches:
                starts = [ids_file.size]
                for ids, last in encode.streams(batch.column(1).to_pylist()):
                    ids_file.add(ids)
                    if last:
                        ids_file.add(stop)
                        starts.append(ids_file.size)
                columns = [batch.column(0), pa.array(starts[:-1], pa.int64()), pa.array(np.diff(starts))]
                index.write_batch(pa.RecordBatch.from_arrays(columns, schema=places))
                n_documents += batch.num_rows
        ids_file.close()
        return {"part": [part], "path": [path], "n_documents": [n_documents], "n_ids": [ids_file.size]}

    def run(batches):
        filled = (b for b in batches if b.num_rows)
        if first := next(filled, None):
            row = write(TaskContext.get().partitionId(), chain([first], filled))
            yield pa.RecordBatch.from_pydict(row, report)

    report = pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])
    # Ranges follow the text's hash too, so that many rows of one key fill several files.
    return stored(rows.orderBy(F.col("key").asc_nulls_first(), F.xxhash64("text")).mapInArrow(run, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document, read back from the files that ``files`` lists.

    ``start`` counts the ids of all documents before it, in all files. The
    checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def checksum(views: Iterable[np.ndarray]) -> int:
        return functools.reduce(lambda found, ids: zlib.crc32(ids.astype("<u4"), found), views, 0)

    def run(batches):
        for path, offset in ((p.as_py(), o.as_py()) for b in batches for p, o in zip(b.column(0), b.column(1))):
            sequences, documents = SequenceReader(path), open_file(f"{path}.documents")
            for number in range(documents.num_record_batches):
                keys, starts, sizes = documents.get_batch(number).columns
                sums = [checksum(sequences.span(*place)) for place in zip(starts.to_pylist(), sizes.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts.to_numpy() + offset), sizes, pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    # Few rows name much data, so they are dealt out one by one.
    return (
        placed.repartitionByRange(max(1, files.count()), "part")
        .select("path", "before")
        .mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids: doc_id, start, n_tokens, ids_crc32.

    The vocabulary is the 50k byte-level one of the folder that TOKENIZER_DIR
    names, unless another file is given.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    target = f"{work_root(spark)}/token-ids-{uuid.uuid4().hex}"
    files = write_token_files(table(spark, folder, "documents"), vocabulary, target)
    return read_token_files(files).withColumnRenamed("key", "doc_id")
