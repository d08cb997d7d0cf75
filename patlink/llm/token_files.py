"""Token ids of a corpus in binary shards: one compressed frame per document, all sharing a trained dictionary.

Layout under the target folder, written and read by Spark so that it can lie in any store:

``dictionary``  one row: the zstandard dictionary, its SHA-256, bytes per id
``shards``      rows of about SHARD_BYTES: ``part`` and ``shard`` give the order; ``doc_ids``, ``sizes`` (ids of each
                document) and ``offsets`` index the frames in ``payload``; ``start`` counts the ids before the shard in
                its part; ``dictionary`` repeats the SHA-256 that the frames need
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.llm.batches import text_frame
from patlink.llm.byte_pairs import Memory, read_definition

SAMPLES, SAMPLE_CHARS = 512, 2000  # texts that the dictionary is trained on, and what is used of each
DICTIONARY_BYTES = 64 << 10
SHARD_BYTES = 4 << 20
SPACE = "\u0120"  # stands for a space in byte-level vocabularies
SHARD = ("part int, shard int, start long, n_tokens long, dictionary string, doc_ids array<long>, "
         "sizes array<long>, offsets array<long>, payload binary")


class LibraryEncoder:
    """The tokenizers library behind a memory of the text units it has encoded."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are shared by its tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.opens = np.array([self.tokenizer.id_to_token(i)[:1] == SPACE
                               for i in range(self.tokenizer.get_vocab_size())])
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = Memory(special, self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; those that begin with a space, and have no other, are encoded many at a time."""
        made = [b""] * len(pieces)
        joined = [i for i, p in enumerate(pieces) if p[0] == " " and len(p) > 1 and not p[1].isspace()]
        alone = sorted(set(range(len(pieces))).difference(joined))
        for i, x in zip(alone, self.tokenizer.encode_batch_fast([pieces[i] for i in alone], add_special_tokens=False)):
            made[i] = np.array(x.ids, "<u4").tobytes()
        runs = [joined[low:low + 1000] for low in range(0, len(joined), 1000)]
        texts = ["".join([pieces[i] for i in run]) for run in runs]
        for run, x in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(x.ids, "<u4")
            data, starts = ids.tobytes(), (np.flatnonzero(self.opens[ids]) * 4).tolist()
            for i, low, high in zip(run, starts, [*starts[1:], len(data)], strict=True):
                made[i] = data[low:high]
        return made

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(x, "<u4") for x in self.memory.encode(texts)]


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


def train_dictionary(docs: DataFrame, definition: str, width: str) -> bytes:
    """A zstandard dictionary for id arrays, from at most SAMPLES texts chosen by the hash of their key."""
    code = F.xxhash64("doc_id")
    rows = (docs.where("text != ''")
            .select(F.pmod(code, F.lit(SAMPLES)).alias("slot"), code.alias("code"),
                    F.substring("text", 1, SAMPLE_CHARS).alias("text"))
            .groupBy("slot").agg(F.max_by("text", F.struct("code", "text")).alias("text")).collect())
    ids = library_encoder(definition).encode([row["text"] for row in sorted(rows)])
    samples = [x.astype(width).tobytes() for x in ids]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on; the ids themselves serve
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, vocabulary: str, target: str, end_id: int, parts: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending key order under ``target``.

    ``vocabulary`` is a JSON file of the tokenizers library.  A null text counts as empty; null keys come first, and
    rows with equal keys are ordered by text.
    """
    spark = docs.sparkSession
    definition = read_definition(spark, vocabulary)
    largest = max(library_encoder(definition).tokenizer.get_vocab_size(), end_id + 1)
    width = "<u2" if largest <= 1 << 16 else "<u4"
    rows = text_frame(docs, key, text)
    dictionary = train_dictionary(rows, definition, width)
    name = hashlib.sha256(dictionary).hexdigest()
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        keys, sizes, frames, held = [], [], [], 0
        for batch in chain(batches, [None]):
            slices = [] if batch is None else [batch.slice(i, 1000) for i in range(0, len(batch), 1000)]
            for some in slices:
                for key, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    keys.append(key)
                    sizes.append(len(ids) + 1)
                    frames.append(compressor.compress(np.append(ids, np.uint32(end_id)).astype(width).tobytes()))
                    held += len(frames[-1])
                    if held >= SHARD_BYTES:
                        yield packed(part, shard, start, name, keys, sizes, frames)
                        shard, start = shard + 1, start + sum(sizes)
                        keys, sizes, frames, held = [], [], [], 0
        if keys:
            yield packed(part, shard, start, name, keys, sizes, frames)

    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SHARD).write.option("compression", "uncompressed").parquet(f"{target}/shards"))
    spark.createDataFrame([(name, bytearray(dictionary), int(width[-1]))], "name string, content binary, width int") \
        .coalesce(1).write.parquet(f"{target}/dictionary")


def packed(part: int, shard: int, start: int, name: str, keys: list, sizes: list, frames: list) -> pa.RecordBatch:
    offsets = [0, *accumulate(map(len, frames))]
    values = [part, shard, start, sum(sizes), name, keys, sizes, offsets, b"".join(frames)]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                      names=[field.split()[0] for field in SHARD.split(", ")])


def read_token_files(spark: SparkSession, source: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of token files: doc_id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, the
    ids as little-endian 32-bit numbers.  With ``keys``, only the frames of those documents are decompressed."""
    stored = spark.read.parquet(f"{source}/dictionary").first()
    dictionary, width, name = bytes(stored["content"]), f"<u{stored['width']}", stored["name"]
    shards = spark.read.schema(SHARD).parquet(f"{source}/shards")
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = dict(zip([row["part"] for row in totals], accumulate([0, *(row["n"] for row in totals)])))
    if keys is not None:
        shards = shards.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(k).cast("long") for k in keys])))
    wanted = None if keys is None else frozenset(keys)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for i in range(len(batch)):
                row = {field: batch.column(j)[i] for j, field in enumerate(batch.schema.names)}
                if row["dictionary"].as_py() != name:
                    raise ValueError("a shard was written with another dictionary")
                data = memoryview(row["payload"].as_buffer())
                docs, sizes, offsets = (row[x].as_py() for x in ("doc_ids", "sizes", "offsets"))
                starts = accumulate([before[row["part"].as_py()] + row["start"].as_py(), *sizes])
                found = [(doc, start, size, np.frombuffer(reader.decompress(data[a:b]), width).astype("<u4").tobytes())
                         for doc, start, size, a, b in zip(docs, starts, sizes, offsets, offsets[1:])
                         if wanted is None or doc in wanted]
                for low in range(0, len(found), 500):
                    columns = zip(*found[low:low + 500])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
