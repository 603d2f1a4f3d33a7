"""Count the tokens of whole documents, however long they are.

Documents up to ``chunk_chars`` are encoded in one go. A longer one is encoded
in overlapping chunks with offsets. Two neighbouring chunks are joined at a
position inside their overlap where both start a token and the character before
it is white space: the tokenizer drops white space, so nothing before such a
position can change the tokens after it. When an overlap has no such position
it is widened, in the end to the whole open stretch, so the count always equals
that of the whole text while memory follows the chunk size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import shared_memo
from .units import by_size

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
WHITE = " \t\n\x0b\x0c\r"


def token_starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Start offsets, in the whole text, of the tokens of ``text[begin:end]``."""
    encoded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return np.array([a for a, _ in encoded.offsets], np.int64) + begin


def count_by_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The token count of ``text`` from overlapping chunks joined at common boundaries."""
    total, joint, end = 0, 0, chunk
    left = token_starts(tokenizer, text, 0, end)
    while end < len(text):
        width = overlap
        while True:
            begin = max(joint, end - width)
            # With no boundary in the whole open stretch, the stretch itself doubles.
            right_end = end + (chunk if begin > joint else max(chunk, end - joint))
            right = token_starts(tokenizer, text, begin, right_end)
            common = [p for p in np.intersect1d(left, right).tolist() if p > begin and text[p - 1] in WHITE]
            if common or begin == joint:
                break
            width *= 4
        if common:
            total += int(np.count_nonzero(left < common[0]))
            joint = common[0]
        left, end = right[right >= joint], right_end
    return total + len(left)


def count_tokens(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row (id, n_bytes, n_tokens) per row of ``docs``.

    ``tokenizer`` is the path of a tokenizers file whose tokens never hold white
    space. Null and empty texts have 0 bytes and 0 tokens; repeated rows are
    counted each; other columns of ``docs``, whatever their names, are ignored.
    There is no shuffle: every task counts the documents it reads.
    """

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = shared_memo(tokenizer)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            long = pc.greater(pc.utf8_length(texts), chunk_chars).fill_null(False).to_numpy(zero_copy_only=False)
            short = np.flatnonzero(~long)
            done = 0
            for part in by_size(texts.take(pa.array(short))):
                counts[short[done:done + len(part)]] = memo.counts(part)
                done += len(part)
            for i in np.flatnonzero(long).tolist():
                counts[i] = count_by_chunks(memo.tokenizer, texts[i].as_py(), chunk_chars, overlap_chars)
            yield pa.array(counts)

    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                       n_tokens(text).alias("n_tokens"))


def token_budget_report(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Token counts of all documents, with a flag for those over a model's window."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
