"""Token ids of a corpus as Arrow files of equal-length sequences.

The documents' ids follow each other in order of ``doc_id``, each closed by an end
id, and are cut into sequences of one length. Sequences are stored as fixed-size
lists in uncompressed Arrow files, so a trainer that maps a file into memory finds
sequence ``i`` at a known offset and copies nothing. Each file (shard) holds a
range of documents:

* ``tokens``: fixed-size list of ids, in the smallest unsigned type that holds the
  vocabulary; the last sequence of a file is filled up with zeros
* ``mask``: fixed-size list of booleans, false where filled up
* ``doc_ids``, ``doc_ends``: the documents that end in the sequence, and the
  positions after their last ids
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakewatch.llm.worker_memory import keep
from wakewatch.workspace import materialize, run_folder

SEQUENCE = 2048
BATCH_SEQUENCES = 512
#: What an encoder remembers.
MAX_WORDS, MAX_WORD_CHARS = 800_000, 64
#: Letters, and marks that neither join with them nor begin a contraction.
LETTERS = string.ascii_letters + "".join(chr(i) for i in range(0xC0, 0x100) if chr(i).isalpha())
MARKS = string.punctuation.replace("'", "")
RUNS = re.compile(f"[{LETTERS}]+|[{re.escape(MARKS)}]+")


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How the model is given each letter of ``LETTERS`` and each mark of ``MARKS``.

    Empty if the vocabulary's own rules do not cut words just between letters and marks.
    """
    def pieces(text: str) -> list[str]:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    spelling = {ord(c): "".join(pieces(c)) for c in LETTERS + MARKS}
    word = "".join(LETTERS + marks for marks in [*MARKS, MARKS])
    known = pieces(word) == [run.translate(spelling) for run in RUNS.findall(word)]
    return spelling if known and not any(t.normalized for t in tokenizer.get_added_tokens_decoder().values()) else {}


class WordEncoder(dict[str, bytes]):
    """Encodes texts with a vocabulary whose tokens never span a space or line feed.

    Maps words to the bytes of their ids. It stops growing at a fixed number of words;
    later ones are encoded each time they occur, so memory is bounded.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        self._spelling = _spelling(self._tokenizer)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encode_word(word), self.dtype).tobytes()
        if len(self) < MAX_WORDS and len(word) <= MAX_WORD_CHARS:
            self[word] = ids
        return ids

    def _encode_word(self, word: str) -> list[int]:
        """Words of plain letters and marks go straight to the model, which takes far less time."""
        runs = RUNS.findall(word) if self._spelling else []
        if sum(map(len, runs)) < len(word) or any(t in word for t in self._added):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        return [t.id for run in runs for t in self._model.tokenize(run.translate(self._spelling))]

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), self.dtype)


def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each vocabulary in a Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return keep(hash(vocabulary), lambda: WordEncoder(vocabulary))


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; local files are mapped into memory."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    store, path = fs.FileSystem.from_uri(uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path


class SequenceWriter:
    """Packs documents into sequences and writes them to one Arrow file."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        self._length, self._dtype = length, dtype
        self._schema = pa.schema([
            ("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        store, path = open_store(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        self._sink = store.open_output_stream(path)
        self._file = pa.ipc.new_file(self._sink, self._schema)
        self._held: list[np.ndarray] = []
        self._n_held = self.n_tokens = 0
        self._ids: list[int | None] = []
        self._ends: list[int] = []  # counted from the first id held

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._held.append(ids)
        self._n_held += len(ids)
        self.n_tokens += len(ids)
        self._ids.append(doc_id)
        self._ends.append(self._n_held)
        if self._n_held >= BATCH_SEQUENCES * self._length:
            self._write(self._n_held // self._length)

    def _write(self, rows: int) -> None:
        flat = np.concatenate(self._held) if self._held else np.zeros(0, self._dtype)
        room, ends = rows * self._length, np.array(self._ends, np.int64)
        rest, used = flat[room:], min(room, len(flat))
        tokens = np.zeros(room, self._dtype)
        tokens[:used] = flat[:used]
        here = int(np.searchsorted(ends, room, "right"))
        per_row = np.searchsorted((ends[:here] - 1) // self._length, np.arange(rows + 1))
        offsets = pa.array(per_row, pa.int32())
        self._file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(room) < used), self._length),
            pa.ListArray.from_arrays(offsets, pa.array(self._ids[:here], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array((ends[:here] - 1) % self._length + 1, pa.int32())),
        ], schema=self._schema))
        self._held, self._n_held = [rest], len(rest)
        self._ids, self._ends = self._ids[here:], (ends[here:] - room).tolist()

    def close(self) -> None:
        if self._n_held:
            self._write(-(-self._n_held // self._length))
        self._file.close()
        self._sink.close()


def write_token_files(documents: DataFrame, folder: str, vocabulary_path: str, end_id: int,
                      sequence: int = SEQUENCE) -> DataFrame:
    """Encodes every whole text and writes the ids in order of ``doc_id``.

    A null text counts as empty; rows with the same ``doc_id`` follow each other in
    order of text, null ids come first, and other columns are not read. Returns a row
    for each file: ``shard`` (ascending with ``doc_id``), ``path`` and ``n_tokens``.
    A task that runs again writes a new file; only the files in this table count.
    An empty table gives no file.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, out, path = TaskContext.get(), _encoder(vocabulary.value), None, ""
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if out is None:
                    path = f"{folder}/shard-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
                    out = SequenceWriter(path, encoder.dtype, sequence)
                out.add(doc_id, np.concatenate([encoder.encode(text.as_py()), end]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "path": [path], "n_tokens": [out.n_tokens]})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, "shard long, path string, n_tokens long"))


def read_documents(files: DataFrame) -> DataFrame:
    """Reads token files back, given the table that ``write_token_files`` returned.

    Returns for each document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (unsigned CRC-32 of its ids as little-endian
    unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                yield from documents_of(path, start)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_of(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, a batch of sequences at a time; ``start`` is the
    number of ids before the file."""
    store, path = open_store(uri)
    with store.open_input_file(path) as source:
        reader, crc, n = pa.ipc.open_file(source), 0, 0
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            length = batch.schema.field("tokens").type.list_size
            flat = batch["tokens"].values.to_numpy(zero_copy_only=True)[:np.count_nonzero(batch["mask"].values)]
            row = np.repeat(np.arange(len(batch)), batch["doc_ends"].value_lengths())
            ends = row * length + batch["doc_ends"].flatten().to_numpy()
            starts, sizes, crcs, at = [], [], [], 0
            for end in ends.tolist():
                sizes.append(n + end - at)
                crcs.append(zlib.crc32(flat[at:end].astype("<u4"), crc))
                starts.append(start)
                start, at, crc, n = start + sizes[-1], end, 0, 0
            crc, n = zlib.crc32(flat[at:].astype("<u4"), crc), n + len(flat) - at
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"].flatten(), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's ids lie in the corpus's token files, which are written
    to the shared folder and read back, with a checksum of the ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return read_documents(write_token_files(documents, run_folder(spark, "tokens"), vocabulary, end_id=1))
