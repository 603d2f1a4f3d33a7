"""Pack documents into training windows filled with lexically related text.

1. Every document is tokenised and ended with a separator id. Its full windows
   stand for themselves; what is left, shorter than a window, is a piece that
   needs company.
2. Document frequencies of all token ids are counted over all pieces.
3. Pieces are range-partitioned into shards by a similarity-preserving sort key
   (minima of their token sets under three orders), so that related pieces tend
   to share a shard and a hot key is split. Each shard holds a BM25 inverted index.
4. In a shard, a seed piece opens a window, the index returns its best unused
   neighbours, and these fill the window; the last one is cut to fit and the
   rest of it opens the next window. Only a shard's last window is not full.

The cost grows in proportion to the data. In return a seed finds neighbours in
its own shard only: the larger ``shard_tokens``, the more of the best ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from .tokens import shared_byte_tokens

WINDOW = 2048
SHARD_TOKENS = 4_000_000  # what one task holds and indexes at once
QUERY_TERMS = 20  # a piece asks for its strongest terms, as search engines do for "more like this"
NEIGHBOURS = 16  # fetched at once; the index is asked again while the window has room
K1, B = 1.2, 0.75

_PIECES = "id {id}, doc_tokens long, start long, ids binary, key long, window long"


class ShardIndex:
    """BM25 postings over the pieces of one shard."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray):
        sizes = np.array([len(p) for p in pieces], np.int64)
        vocabulary = len(idf)
        keys, tf = np.unique(np.repeat(np.arange(len(pieces)), sizes) * vocabulary + np.concatenate(pieces),
                             return_counts=True)
        doc, term = np.divmod(keys, vocabulary)
        norm = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        weight = (idf[term] * tf * (K1 + 1) / (tf + norm[doc])).astype(np.float32)
        strongest = np.lexsort((-weight, doc))
        starts = np.searchsorted(doc, np.arange(len(pieces) + 1))
        self.terms = [term[strongest[a:b]] for a, b in zip(starts[:-1], starts[1:])]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(vocabulary + 1))
        self.unused = np.ones(len(pieces), np.float32)

    def neighbours(self, piece: int) -> list[int]:
        """Unused pieces that share terms with ``piece``, best first (ties: lower number).

        The piece asks with its strongest terms and, if these find nothing unused, with the others.
        """
        terms = self.terms[piece]
        return self._search(terms[:QUERY_TERMS]) or self._search(terms[QUERY_TERMS:])

    def _search(self, terms: np.ndarray) -> list[int]:
        scores = np.zeros(len(self.unused), np.float32)
        for term in terms:
            a, b = self.first[term], self.first[term + 1]
            scores[self.doc[a:b]] += self.weight[a:b]
        scores *= self.unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[np.lexsort((best, -scores[best]))]
        return [i for i in best.tolist() if scores[i] > 0]


def fill_windows(pieces: list[np.ndarray], idf: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (piece, begin, end, sequence, offset) that lay every id into one window."""
    if not pieces:
        return
    index = ShardIndex(pieces, idf)
    sequence, room, query, rest, seed = 0, window, None, None, 0
    waiting: list[int] = []
    while True:
        if rest is not None:  # the cut end of the last neighbour opens the window
            piece, begin = rest
            rest = None
        else:
            begin = 0
            waiting = [i for i in waiting if index.unused[i]]
            if query is not None and not waiting:
                waiting = index.neighbours(query)
            if waiting:
                piece = waiting.pop(0)
            else:  # a new seed, or no unused piece shares a term
                while seed < len(pieces) and not index.unused[seed]:
                    seed += 1
                if seed == len(pieces):
                    return
                piece = seed
            index.unused[piece] = 0
        end = min(len(pieces[piece]), begin + room)
        yield piece, begin, end, sequence, window - room
        if query is None:
            query, waiting = piece, []
        room -= end - begin
        if end < len(pieces[piece]):
            rest = piece, end
        if room == 0:
            sequence, room, query, waiting = sequence + 1, window, None, []


def _tokenise(docs: DataFrame, tokenizer: str, separator: int, window: int, id_type: str) -> DataFrame:
    """Pieces of at most ``window`` ids; full ones carry the number of their own window."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared_byte_tokens(tokenizer)
        vocabulary = max(tokens.size, separator + 1)
        orders = [np.random.default_rng(seed).permutation(vocabulary).astype(np.int64) for seed in (1, 2, 3)]
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin in range(0, len(batch), 500):
                row, total, start, ids, key, own = [], [], [], [], [], []
                for i, text in enumerate(batch["text"].slice(begin, 500), begin):
                    found = np.append(tokens.encode(text.as_py()), np.uint32(separator)).astype("<u4")
                    for a in range(0, len(found), window):
                        piece = found[a:a + window]
                        lows = [int(order[piece].min()) for order in orders]
                        row.append(i)
                        total.append(len(found))
                        start.append(a)
                        ids.append(piece.astype("<u2" if vocabulary <= 65_536 else "<u4").tobytes())
                        key.append((lows[0] << 42) + (lows[1] << 21) + lows[2])
                        own.append(number if len(piece) == window else None)
                        number += len(piece) == window
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row, pa.int64())), pa.array(total, pa.int64()),
                     pa.array(start, pa.int64()), pa.array(ids, pa.binary()), pa.array(key, pa.int64()),
                     pa.array(own, pa.int64())], ["id", "doc_tokens", "start", "ids", "key", "window"])

    return docs.mapInArrow(pieces, _PIECES.format(id=id_type))


def _document_frequencies(pieces: DataFrame, width: str) -> tuple[np.ndarray, int]:
    """How many pieces hold each token id, and the number of pieces.

    The result has one entry per token id, so it stays small at any data size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                terms = np.unique(np.frombuffer(ids, width))
                if terms[-1] >= len(found):
                    found = np.pad(found, (0, int(terms[-1]) + 1 - len(found)))
                found[terms] += 1
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "n"])

    rows = pieces.select("ids").mapInArrow(count, "term long, n long") \
        .groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 1, np.int64)
    n[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return n, pieces.count()


def pack_documents(docs: DataFrame, tokenizer: str, *, separator: int = 1, window: int = WINDOW,
                   shard_tokens: int = SHARD_TOKENS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pieces (id, start, length, token_ids, doc_tokens, sequence_id, offset) of all windows.

    A document is its token ids and then ``separator``; piece by piece every id
    lies in exactly one window, at ``offset`` gapless from 0. ``token_ids`` is
    little-endian unsigned 32-bit. Null and empty texts are a lone separator;
    each repeated row is packed; an empty table gives no rows; other columns of
    ``docs`` are ignored. Reruns over the same files give the same windows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    width = "<u2" if max(shared_byte_tokens(tokenizer).size, separator + 1) <= 65_536 else "<u4"
    table = scratch_dir(spark, "pieces")
    _tokenise(docs, tokenizer, separator, window, docs.schema["id"].dataType.simpleString()).write.parquet(table)
    pieces = spark.read.parquet(table)

    n, total = _document_frequencies(pieces, width)
    idf = np.log1p((total - n + 0.5) / (n + 0.5)).astype(np.float32)
    frequencies = spark.sparkContext.broadcast(idf)

    part = pieces.where(F.col("window").isNull())
    tokens = part.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    shards = max(1, round(tokens / int(width[-1]) / shard_tokens))
    schema = "id {}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    schema = schema.format(docs.schema["id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [b for b in batches if len(b)]
        if not shard:
            return
        rows = pa.Table.from_batches(shard).sort_by([("key", "ascending"), ("id", "ascending"), ("ids", "ascending")]).combine_chunks()
        ids = [np.frombuffer(x, width) for x in rows["ids"].to_pylist()]
        base = TaskContext.get().partitionId() << 33
        laid = list(fill_windows(ids, frequencies.value, window))
        for a in range(0, len(laid), 20_000):
            piece, begin, end, sequence, offset = map(np.array, zip(*laid[a:a + 20_000]))
            taken = rows.take(pa.array(piece))
            yield pa.RecordBatch.from_arrays([
                taken["id"].combine_chunks(), pa.array(taken["start"].to_numpy() + begin), pa.array(end - begin),
                pa.array([ids[p][b:e].astype("<u4").tobytes() for p, b, e in zip(piece, begin, end)], pa.binary()),
                taken["doc_tokens"].combine_chunks(), pa.array((base + sequence) * 2 + 1), pa.array(offset),
            ], ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    @F.arrow_udf("binary")
    def widen(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(x, width).astype("<u4").tobytes() for x in ids.to_pylist()], pa.binary())

    filled = part.select("id", "doc_tokens", "start", "ids", "key") \
        .repartitionByRange(shards, "key", "id", "start").mapInArrow(pack, schema)
    whole = pieces.where(F.col("window").isNotNull()).select(
        "id", "start", F.lit(window).cast("long").alias("length"), widen("ids").alias("token_ids"), "doc_tokens",
        (F.col("window") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(filled).withColumnRenamed("id", id_column)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(docs.select("doc_id", "text"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Training windows of 2048 ids over all documents."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet"))
