"""Tokenize documents and keep their token ids in compact files."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm.frame_of_reference import decode_ids, encode_ids
from motorlake.llm.text_arrays import text_slices
from motorlake.session import new_run_id, scratch_path

#: Words whose ids a Python worker remembers; beyond that it starts afresh.
KNOWN_WORDS = 400_000
#: Text bytes that are encoded at once and make a segment.
SEGMENT_BYTES = 4 << 20
_SEGMENTS = "part int, segment int, first long, n_ids long, doc_ids binary, lengths binary, ids binary"


class WordTokenizer:
    """Encode whole texts, running the tokenizer only on words that were not seen before.

    It suits tokenizers that drop white space and never join characters across it: there, a
    text's ids are those of its words, one after the other.
    """

    #: Stands between words that are encoded in one call; words that hold it are encoded alone.
    MARK = "^"

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        probe = "ab  c\n d, e"
        if self._encode_each([probe]) != [b"".join(self._encode_each(probe.split()))]:
            raise ValueError("this tokenizer's ids depend on white space")
        self._ignores_case = self._encode_each(["Ab"]) == self._encode_each(["ab"])
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode_each(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """The same in one call, cut at the mark's id."""
        mark = np.frombuffer(self._encode_each([self.MARK])[0], "<u4")
        joined = f" {self.MARK} ".join(words)
        ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(cuts) != len(words) - 1:
            return self._encode_each(words)
        data = ids.tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])]

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        fresh = [w for w in words if w not in self._known]
        plain = [w for w in fresh if self.MARK not in w]
        marked = [w for w in fresh if self.MARK in w]
        if plain:
            self._known.update(zip(plain, self._encode_together(plain)))
        self._known.update(zip(marked, self._encode_each(marked)))

    def _fold_case(self, texts: pa.Array) -> pa.Array:
        """Lower-case texts, but for those where that would make one of the tokenizer's own tokens, such as an end of text."""
        lower = pc.ascii_lower(texts)
        data = (lower.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        for token in self._added:
            if token.encode() in data:  # rare, and found much faster in all texts at once
                lower = pc.if_else(pc.match_substring(lower, token), texts, lower)
        return lower

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and the number of ids of each."""
        split = pc.ascii_split_whitespace(self._fold_case(texts) if self._ignores_case else texts)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        found = split.flatten().dictionary_encode()
        words, places = found.dictionary.to_pylist(), found.indices.to_numpy()
        self._learn(words)
        coded = [self._known[w] for w in words]
        pool = np.frombuffer(b"".join(coded), "<u4")
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = np.cumsum(sizes) - sizes
        # Each word of the texts takes its run of ids from the pool.
        counts = sizes[places]
        ends = np.r_[0, np.cumsum(counts)]
        ids = pool[np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], counts)]
        return ids, np.diff(ends[bounds])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the token ids of all texts to the new folder ``path``, in ascending order of id.

    Each row of the written table is a segment of whole documents: their ids and lengths, and
    their tokens in patched frame-of-reference blocks. ``end_id`` follows each document. A null
    text is empty; documents without an id come first; rows with equal ids are ordered by a
    hash of the text. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, rows, _, _ in text_slices(batch.column(1), SEGMENT_BYTES):
                ids, lengths = _tokenizer(tokenizer_path).encode(batch.column(1).slice(row, rows).fill_null(""))
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = (lengths + 1).astype("<i8")
                # A document without an id is kept as the lowest possible number.
                doc_ids = batch.column(0).slice(row, rows).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.record_batch(
                    [pa.array([x], kind) for x, kind in ((part, pa.int32()), (segment, pa.int32()), (first, pa.int64()), (len(ids), pa.int64()), (doc_ids.tobytes(), pa.binary()), (lengths.tobytes(), pa.binary()), (encode_ids(ids), pa.binary()))],
                    ["part", "segment", "first", "n_ids", "doc_ids", "lengths", "ids"],
                )
                segment, first = segment + 1, first + len(ids)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    rows.mapInArrow(encode, _SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, and its ids if asked for.

    ``start`` is the number of ids of all documents before it; ``ids_crc32`` is the checksum of
    the document's ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    starts = parts.selectExpr("part", "sum(n) over (order by part) - n as part_start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, data = (batch.column(k)[row].as_py() for k in range(4))
                ids, lengths = decode_ids(data).astype("<u4"), np.frombuffer(lengths, "<i8")
                ends = np.cumsum(lengths)
                own = np.frombuffer(doc_ids, "<i8")
                columns = [
                    pa.array(own, mask=own == -(1 << 63)),
                    pa.array(start + ends - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(ids[b - n : b]) for b, n in zip(ends, lengths)], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    placed = segments.join(starts, "part").select((F.col("part_start") + F.col("first")).alias("start"), "doc_ids", "lengths", "ids")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token files of ``docs`` to the shared scratch folder and read them back.

    ``tokenizer_path`` is a file that every executor can open; by default, the lower-casing
    word tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = scratch_path(spark, "tokens", new_run_id())
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_token_files(spark, path)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents: where each one's ids are, and their checksum."""
    return encode_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
