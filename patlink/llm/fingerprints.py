"""Document fingerprints from Lempel-Ziv phrases: texts that would compress each other have alike fingerprints.

A text is parsed into the phrases of an LZ78 dictionary of its own, built over words.  Of the hashed phrase set,
each of BINS equal parts of the hash range keeps its smallest member; the share of parts that agree estimates
how much of both phrase sets is common.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patlink.llm.batches import text_frame

BINS = 128
# A word with what follows it; a single character in scripts written without spaces.
TOKEN = re.compile(r"[^\W฀-໿က-႟ក-៿⺀-힯豈-﫿\U00020000-\U0003FFFF]+\W*"
                   r"|\w\W*|\W+")


def phrases(text: str) -> set[str]:
    """The dictionary that LZ78 builds over the tokens of a text."""
    seen: set[str] = set()
    phrase = ""
    for token in TOKEN.findall(text):
        phrase += token
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def signature(text: str) -> np.ndarray:
    """For each bin of the hash range, 15 bits of its smallest phrase hash, plus one; 0 where it is empty."""
    found = phrases(text)
    codes = np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))
    bins, first = np.unique(codes >> np.uint64(57), return_index=True)
    least = np.zeros(BINS, np.uint16)
    least[bins.astype(np.int64)] = (codes[first] & np.uint64(0x7FFF)).astype(np.uint16) + np.uint16(1)
    return least


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the bins in use that agree; 1 for two empty texts."""
    used = int(((a > 0) | (b > 0)).sum())
    return float(((a == b) & (a > 0)).sum() / used) if used else 1.0


def block_starts(docs: DataFrame, parts: int) -> np.ndarray:
    """At most ``parts`` identifiers, in order, that cut all of them into ranges of like size; the smallest is the first."""
    ranges = docs.select("doc_id").repartitionByRange(parts, "doc_id")
    found = ranges.groupBy(F.spark_partition_id().alias("part")).agg(F.min("doc_id").alias("doc_id")).collect()
    return np.array(sorted({row["doc_id"] for row in found}), np.int64)


def with_next_document(docs: DataFrame, parts: int) -> DataFrame:
    """Texts in ``parts`` blocks of rising doc_id, each sorted and followed by the first row of the next block.

    That row has ``guest`` set; the last block is followed by the very first row.  Cuts between blocks are
    identifiers that occur, so they fit any distribution of them.  Null identifiers come first.
    """
    rows = docs.withColumn("known", F.col("doc_id").isNotNull()).withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    starts = block_starts(rows, parts)
    own_id = F.when(F.col("known"), F.col("doc_id"))
    if not len(starts):
        return rows.select(own_id.alias("doc_id"), "text", F.lit(False).alias("guest"))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), "right") - 1)

    rows = rows.withColumn("block", block_of("doc_id"))
    opens = F.element_at(F.lit(starts.tolist()), F.col("block") + 1) == F.col("doc_id")
    own = F.struct("block", F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("block") - 1, F.lit(len(starts))).alias("block"), F.lit(True).alias("guest"))
    return (rows.select("doc_id", "known", "text", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own))).alias("to"))
            .repartitionById(parts, F.col("to.block"))
            .sortWithinPartitions("to.guest", "doc_id", "known", "text")
            .select(own_id.alias("doc_id"), "text", F.col("to.guest").alias("guest")))


def compare_edits(docs: DataFrame, parts: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint against those of an edited copy and of the next document.

    The edited copy has its last quarter of characters replaced by as many from the start of the next document in
    ascending key order (after the last one comes the first).  Rows with equal keys are ordered by text; a null
    text counts as empty.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, the last two from 0 to 1.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = [] if batch is None else zip(*(batch.column(i).to_pylist() for i in range(3)))
            made = []
            for key, text, guest in rows:
                if guest and held is None:
                    continue
                mark = signature(text)
                if held is not None:
                    made.append(compared(*held, text, mark))
                held = None if guest else (key, text, mark)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made)], names=NAMES)

    return with_next_document(text_frame(docs, key, text), parts).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compared(key: int | None, text: str, mark: np.ndarray, after: str, after_mark: np.ndarray) -> tuple:
    size = len(text) // 4
    edited = text[:len(text) - size] + after[:size]
    edited_mark = signature(edited)
    return (key, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark.tobytes().hex(),
            edited_mark.tobytes().hex(), likeness(mark, edited_mark), likeness(mark, after_mark))
