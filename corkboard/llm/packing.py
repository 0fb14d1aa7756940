"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_slices,
    release_memory,
    share,
)
from corkboard.llm.columns import named, unique_column_name, sanitize_text
from corkboard.llm.tokens import Encoder

SEQUENCE_TOKENS = 4096

_POOL_PIECES = 500_000


def tokenize_and_chunk(
    documents: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split anything over ``capacity`` into full chunks and a remainder.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    the packed ``ids``. A null or empty text yields one chunk containing only ``end_id``. Every row is treated
    as a separate document, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    shared_encoder = share(documents.sparkSession, encoder)

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> list:
        token_ids, offsets = shared_encoder.value.encode(texts)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        )
        chunk_lengths = np.minimum(
            capacity, doc_lengths[doc_indices] - chunk_indices * capacity
        )
        packed_ids = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(chunk_lengths)
        )
        return [
            doc_ids.take(doc_indices),
            chunk_indices,
            chunk_indices * capacity,
            chunk_lengths,
            packed_ids,
        ]

    texts = documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    return map_slices(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _RemainingItems:
    """Items not yet assigned to a bin, indexed by length. Items of equal length are taken in input order."""

    def __init__(self, lengths: Sequence[int]):
        self.items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.items[lengths[item]].append(item)
        self.lengths = sorted(self.items)

    def take(self, length: int) -> int:
        if len(self.items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self.items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self.items[length]:
            insort(self.lengths, length)
        self.items[length].append(item)

    def longest(self, free_space: int) -> int | None:
        """Return the greatest length that fits in ``free_space``, or None if nothing fits."""
        num_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[num_fitting - 1] if num_fitting else None

    def best_two(self, free_space: int) -> tuple[int, ...]:
        """Return the lengths of the pair that best fills ``free_space``, or ``()``. Ties go to the most even pair."""
        best_pair: tuple[int, ...] = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, free_space // 2)]
        ):
            longer = self.longest(free_space - shorter)
            if shorter + longer > sum(best_pair) and (
                longer > shorter or len(self.items[shorter]) > 1
            ):
                best_pair = (longer, shorter)
                if shorter + longer == free_space:
                    break
        return best_pair


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of item indices. No length may exceed ``capacity``.

    Each bin is filled greedily with the longest item that fits. If it then holds several items and is not full,
    its shortest item is swapped for the best-fitting pair of remaining items, provided that wastes less space.
    """
    remaining = _RemainingItems(lengths)
    while remaining.lengths:
        items, free_space = [], capacity
        while (length := remaining.longest(free_space)) is not None:
            items.append(remaining.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := remaining.best_two(free_space + shortest)) > shortest
        ):
            replacements = [remaining.take(length) for length in pair]
            remaining.put_back(items.pop(), shortest)
            items += replacements
        yield items


def _split_into_pools(batches: Iterator[pa.Array]) -> Iterator[list[int]]:
    """Group a task's lengths into as few pools as memory allows. Nulls count as 0."""
    pool = []
    for lengths in batches:
        pool += lengths.fill_null(0).to_pylist()
        if len(pool) >= _POOL_PIECES:
            yield pool
            pool = []
    if pool:
        yield pool


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_task: int = 25_000,
    about: int | None = None,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence by its ``length``. Offsets leave no gaps.

    One round-robin shuffle creates partitions of roughly ``pieces_per_task`` chunks, regardless of source, id or
    length, so all partitions have the same mix and packing them separately costs less than one extra sequence each.
    Pass an estimated row count as ``about`` to avoid computing ``chunks`` twice. Duplicate rows are each packed
    and a null length counts as 0. A length below 0 or above ``capacity`` fails the job.

    Only the lengths are sent to Python. Other columns, such as the ids, stay in Spark-managed memory that can spill.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_partitions = (chunks.count() if about is None else about) // pieces_per_task + 1

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        sequence_ids = count(TaskContext.get().partitionId(), num_partitions)
        for lengths in _split_into_pools(batches):
            if num_invalid := sum(not 0 <= length <= capacity for length in lengths):
                raise ValueError(
                    f"{num_invalid} pieces have a length outside 0 to {capacity}"
                )
            positions = np.empty((2, len(lengths)), np.int64)
            for items, sequence_id in zip(
                best_two_fit(lengths, capacity), sequence_ids, strict=False
            ):
                positions[0, items], positions[1, items] = (
                    sequence_id,
                    lengths_to_offsets([lengths[item] for item in items])[:-1],
                )
            yield pa.StructArray.from_arrays(list(positions), ["sequence_id", "offset"])

    # Sort so that task retries are deterministic, and by a hash so that the order doesn't skew a pool.
    shuffled = chunks.repartition(num_partitions).sortWithinPartitions(
        F.xxhash64(*map(named, chunks.columns))
    )
    # A position depends on other rows, so the optimizer must not duplicate the UDF call or push filters below it.
    position = assign_positions.asNondeterministic()(F.col("length").cast("bigint"))
    temp_column = unique_column_name(chunks, "place")
    return shuffled.withColumn(temp_column, position).select(
        *map(named, chunks.columns), f"{temp_column}.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its packed ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
