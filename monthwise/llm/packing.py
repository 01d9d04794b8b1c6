"""Packing documents into training sequences of fixed length with little padding.

Shortest-pack-first over the histogram of piece lengths: lengths are placed
longest first, each into the open pack that is shortest so far, for as many
packs as there are. Packs alike are one pattern with a count, so the work
depends on the sequence length and not on the number of documents. Pieces then
find their place through their rank among pieces of their length.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthwise.llm.common import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
BATCH_TOKENS = 1 << 20


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes, tokenizer: bytes) -> Callable[[str], list[int]]:
    """A byte-level BPE encoder from the contents of a rank file and of its tokenizer file.

    Both give the same ids. The one made from ranks is several times as fast, but
    gives up on very long blank stretches; texts with these go to the other.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=special)

    @functools.cache
    def full() -> Tokenizer:
        return Tokenizer.from_buffer(tokenizer)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return full().encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, rank_file: str, length: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of whole texts, cut into pieces of at most ``length``.

    Rows ``doc_id, start, length, doc_tokens, ids_crc32`` and, if wanted,
    ``ids``. Every text ends with id 1; null and empty texts consist of it alone.
    The tokenizer's special strings have their own ids in a text. Repeated rows are texts of
    their own, rows without an id are cut like any other, no rows give none, and
    other columns are ignored.

    ``rank_file`` ends in ``.tiktoken``; the full tokenizer lies beside it under the
    same name with ``.json``. Both are read once here and sent to the tasks.
    """
    contents = []
    for path in (rank_file, os.path.splitext(rank_file)[0] + ".json"):
        with open(path, "rb") as file:
            contents.append(file.read())
    vocabulary = docs.sparkSession.sparkContext.broadcast(contents)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*vocabulary.value)
        for batch in batches:
            names, rows, pieces, held = batch.column(0), [], [], 0
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append((at, start, len(piece), len(ids), zlib.crc32(piece.tobytes())))
                    if with_ids:
                        pieces.append(piece)
                held += len(ids) if with_ids else 1
                if held >= BATCH_TOKENS:
                    yield packed(names, rows, pieces)
                    rows, pieces, held = [], [], 0
            if rows:
                yield packed(names, rows, pieces)

    def packed(names, rows, pieces) -> pa.RecordBatch:
        at, *columns = np.array(rows, dtype=np.int64).T
        arrays = [names.take(pa.array(at)), *map(pa.array, columns)]
        fields = ["doc_id", "start", "length", "doc_tokens", "ids_crc32"]
        if with_ids:
            ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(
                np.concatenate(pieces).astype(np.int32))))
            fields.append("ids")
        return pa.RecordBatch.from_arrays(arrays, fields)

    return docs.select(id_col, text_col).mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns ``(count, lengths)`` that use up ``counts`` exactly."""
    open_packs: dict[int, dict[tuple[int, ...], int]] = {}
    for piece in sorted((n for n, count in counts.items() if count), reverse=True):
        left = counts[piece]
        # Shortest packs first; packs just filled take part again.
        while left:
            filled = min(open_packs, default=length)
            if filled + piece > length:
                break
            packs = open_packs[filled]
            pattern, number = packs.popitem()
            used = min(number, left)
            if number > used:
                packs[pattern] = number - used
            if not packs:
                del open_packs[filled]
            grown = open_packs.setdefault(filled + piece, {})
            grown[(*pattern, piece)] = grown.get((*pattern, piece), 0) + used
            left -= used
        # New packs take as many pieces as they hold, and the last one what is left.
        held = length // piece
        for number, pieces in ((left // held, held), (int(left % held > 0), left % held)):
            if number:
                started = open_packs.setdefault(pieces * piece, {})
                pattern = (piece,) * pieces
                started[pattern] = started.get(pattern, 0) + number
    return [(n, pattern) for filled in sorted(open_packs, reverse=True)
            for pattern, n in open_packs[filled].items()]


def place_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (which have a ``length``).

    Pieces of equal length go by ``doc_id``, nulls first, and ``start``; pieces
    equal there too take each other's places. ``pieces`` are made once and stored. Only the histogram, at most ``length``
    rows, and the patterns made from it reach the driver and the broadcast.
    """
    # Ranks within a length are counted per slice of the table, so the many
    # pieces of one length are spread over tasks.
    slices = stored(pieces.withColumn("_slice", F.spark_partition_id()), "pieces")
    sizes = slices.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "start")
    ranked = (slices.withColumn("_row", F.row_number().over(within) - 1)
              .join(starts, ["length", "_slice"])
              .withColumn("_rank", F.col("_start") + F.col("_row")).drop("_slice", "_start", "_row"))

    counts = {r["length"]: r["count"] for r in slices.groupBy("length").count().collect()}
    used, places, first = dict.fromkeys(counts, 0), [], 0
    for number, pattern in pack_histogram(counts, length):
        offset = 0
        for piece in pattern:
            places.append((piece, used[piece], used[piece] + number, first, offset))
            used[piece] += number
            offset += piece
        first += number
    table = pieces.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _first long, offset long")
    inside = (ranked["_rank"] >= table["_from"]) & (ranked["_rank"] < table["_to"])
    return (ranked.join(F.broadcast(table), (ranked["length"] == table["length"]) & inside)
            .drop(table["length"])
            .withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from"))
            .drop("_rank", "_from", "_to", "_first"))
