"""Span-level deduplication of a corpus, using matching statistics from suffix automata.

The corpus is matched against itself, split into shards of ``SHARD_WORDS`` words. Streaming every document through
every shard would be quadratic, so each window of words is routed by its *anchor*: the minimum hash of the n-grams
in it (a minimizer). Equal windows have equal anchors, and each anchor is assigned to the shard where it first
occurs. Hashes are only used for routing; duplicates are always confirmed by an automaton on the actual words.

The automata of the hottest shards are broadcast, up to a fixed size, and documents are matched against them
map-side. All other passages are shuffled to their shard, whose automaton is built incrementally as they arrive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple
from zlib import adler32, crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import derive_columns, map_batches, map_slices, share
from corkboard.llm.columns import look_up, unique_column_name, version, sanitize_text
from corkboard.llm.suffix_automaton import SuffixAutomaton
from corkboard.llm.words import WordIndex, rolling_hashes, sliding_reduce
from corkboard.operators.joins import split_by_key, union_all, detect_hot_keys
from corkboard.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
    stored_result,
)

SHARD_WORDS = 256

_PASSAGE_SCHEMA = "shard bigint, parts bigint, doc_id bigint, version int, start int, end int, words binary"
_PASSAGES_PER_BATCH = 4096


class Passage(NamedTuple):
    """Words ``start`` to ``end`` of a document, routed to a shard. ``words`` is None for a confirmed duplicate.

    The passages of a hot shard are salted across several ``parts`` to reduce skew.
    """

    shard: int
    parts: int
    doc_id: int
    version: int
    start: int
    end: int
    words: bytes | None

    def cut(
        self, start: int, end: int, words: Sequence[bytes] | None = None
    ) -> Passage:
        """Return a slice of this passage: unresolved if ``words`` is given, otherwise marked as a duplicate."""
        return Passage(
            *self[:4],
            self.start + start,
            self.start + end,
            words and b" ".join(words[start:end]),
        )


def _find_window_runs(
    match_lengths: Sequence[int], window_size: int
) -> Iterator[tuple[bool, int, int]]:
    """Yield ``(is_duplicate, start, end)``, in words, for each maximal run of all-duplicate or all-new windows."""
    start = 0
    for is_duplicate, run in groupby(
        match_lengths[window_size - 1 :], window_size.__le__
    ):
        count = len(list(run))
        yield is_duplicate, start, start + count + window_size - 1
        start += count


def _compute_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per run of windows that share an ``anchor``.

    Each row has the run's ``start``, its number of ``windows`` and whether the anchor ``recurs`` within it.
    """
    ngram_size = (window_size + 1) // 2

    def find_anchors(doc_ids: pa.Array, versions: pa.Array, text: pa.Array) -> list:
        words = WordIndex(text)
        starts = words.run_starts(window_size)
        if not len(starts):
            return []
        hashes = rolling_hashes(words.hashes(), ngram_size)
        # Pack the position into the low bits so that ties on the minimum hash resolve to the leftmost n-gram.
        keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            sliding_reduce(keys, window_size - ngram_size + 1, np.minimum)[starts]
            & 0xFFFFFFFF
        ).view(np.int64)
        anchors = hashes[positions].view(np.int64)
        rows = words.owners()[starts]
        run_starts = np.flatnonzero(
            np.concatenate(
                [[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
            )
        )
        counts = np.diff(run_starts, append=len(starts))
        rows = rows[run_starts]
        recurs = positions[run_starts] != positions[run_starts + counts - 1]
        word_offsets = starts[run_starts] - words.first[rows]
        return [
            doc_ids.take(rows),
            versions.take(rows),
            anchors[run_starts],
            word_offsets,
            counts,
            recurs,
        ]

    return map_slices(
        texts,
        find_anchors,
        "doc_id bigint, version int, anchor bigint, start int, windows int, recurs boolean",
    )


def _assign_anchor_shards(anchors: DataFrame, passages_per_part: int) -> DataFrame:
    """Return the anchors that occur more than once, with their ``shard``, its location and their number of ``parts``."""
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("home"),
        F.min_by((F.col("start") / SHARD_WORDS).cast("int"), "doc_id").alias("block"),
        F.sum(F.col("recurs").cast("int") + 1).alias("count"),
    )
    # Round up to a power of two so that a passage's anchors usually get the same value and it is shuffled unsplit.
    parts = F.pow(2, F.ceil(F.log2(F.ceil(F.col("count") / passages_per_part)))).cast(
        "bigint"
    )
    return anchor_stats.filter(F.col("count") > 1).withColumns(
        {"shard": F.xxhash64("home", "block"), "parts": parts}
    )


def _build_hot_shard_automata(
    texts: DataFrame, anchor_shards: DataFrame, window_size: int, max_shards: int
) -> dict[int, tuple]:
    """Map each of the ``max_shards`` hottest shards to its source ``(doc_id, version)`` and its automaton."""
    shard_counts = anchor_shards.groupBy(
        "shard", F.col("home").alias("doc_id"), "block"
    ).agg(F.sum("count").alias("count"))
    hot_shards = texts.join(
        F.broadcast(shard_counts.orderBy(F.desc("count"), "shard").limit(max_shards)),
        "doc_id",
    )
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    shard_words = F.slice(
        words, F.col("block") * SHARD_WORDS + 1, SHARD_WORDS + 2 * window_size
    )
    references = hot_shards.select(
        "shard", "doc_id", "version", F.array_join(shard_words, " ").alias("words")
    )
    automata = {}
    for reference in references.dropDuplicates(["shard"]).collect():
        automaton = SuffixAutomaton()
        automaton.match_and_add(reference.words.encode().split())
        automata[reference.shard] = (reference.doc_id, reference.version), automaton
    return automata


def _merge_adjacent_routes(
    routes: pa.Array,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Merge adjacent window runs with the same destination into ``(row, shard, parts, start_window, end_window)``."""
    rows = routes.value_parent_indices().to_numpy()
    starts, counts, shards, parts = (
        field.to_numpy() for field in routes.flatten().flatten()
    )
    ends = starts + counts
    can_merge = (starts[1:] == ends[:-1]) & ~np.any(
        [np.diff(column) for column in (rows, shards, parts)], axis=0
    )
    first_idx = np.flatnonzero(np.append(True, ~can_merge))
    last_idx = np.flatnonzero(np.append(~can_merge, True))
    return zip(
        *(column[first_idx].tolist() for column in (rows, shards, parts, starts)),
        ends[last_idx].tolist(),
    )


def _extract_routed_passages(
    routed: DataFrame, automata: dict[int, tuple], window_size: int
) -> DataFrame:
    """Extract the routed passages, marking duplicates of earlier documents found by the broadcast automata."""
    broadcast_automata = share(routed.sparkSession, automata)

    def match_broadcast(passage: Passage, words: list[bytes]) -> Iterator[Passage]:
        source, automaton = broadcast_automata.value.get(passage.shard, (None, None))
        if automaton is None or source >= (passage.doc_id, passage.version):
            yield passage.cut(0, len(words), words)
            return
        for is_duplicate, start, end in _find_window_runs(
            automaton.match(words), window_size
        ):
            yield passage.cut(start, end, None if is_duplicate else words)

    def extract(
        doc_ids: pa.Array, versions: pa.Array, routes: pa.Array, texts: pa.Array
    ) -> list:
        passages = []
        for row, merged_routes in groupby(
            _merge_adjacent_routes(routes), lambda route: route[0]
        ):
            doc_key = (doc_ids[row].as_py(), versions[row].as_py())
            words = texts[row].as_py().split()
            for _, shard, parts, start_window, end_window in merged_routes:
                for start, end in pairwise(
                    [*range(start_window, end_window, 2 * SHARD_WORDS), end_window]
                ):
                    end += window_size - 1
                    passages += match_broadcast(
                        Passage(shard, parts, *doc_key, start, end, None),
                        words[start:end],
                    )
        return list(zip(*passages, strict=True))

    return map_slices(
        routed.select("doc_id", "version", "routes", F.col("text").cast("binary")),
        extract,
        _PASSAGE_SCHEMA,
    )


def _match_shard_part(
    passages: Iterable[Passage], window_size: int, passages_per_part: int
) -> Iterator[Passage]:
    """Match the passages of one shard part in corpus order, yielding duplicates and unresolved windows.

    If a shard has several parts, a window that is new in this part may have occurred in another. It is re-keyed
    by its own hash with fewer parts for the next round, until all its candidate first occurrences are co-located.
    """
    automaton, first_positions = SuffixAutomaton(), {}
    for passage in passages:
        position = (passage.doc_id, passage.version, passage.start)
        if passage.words in first_positions:
            if first_positions[passage.words] != position:
                yield passage.cut(0, passage.end - passage.start)
            continue
        first_positions[passage.words], words = position, passage.words.split()
        for is_duplicate, start, end in _find_window_runs(
            automaton.match_and_add(words), window_size
        ):
            if is_duplicate:
                yield passage.cut(start, end)
            elif passage.parts > 1:
                for window_start in range(start, end - window_size + 1):
                    window = passage.cut(
                        window_start, window_start + window_size, words
                    )
                    window_shard = crc32(window.words) << 31 ^ adler32(window.words)
                    yield Passage(
                        window_shard,
                        -(-passage.parts // passages_per_part),
                        *window[2:],
                    )


def _match_in_shards(
    passages: DataFrame, window_size: int, passages_per_part: int
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        rows = chain.from_iterable(map(Passage, *batch) for batch in columns)
        parts = (
            _match_shard_part(part, window_size, passages_per_part)
            for _, part in groupby(rows, attrgetter("shard"))
        )
        results = chain.from_iterable(parts)
        while batch := list(zip(*islice(results, _PASSAGES_PER_BATCH), strict=True)):
            yield batch

    salt = F.pmod(F.xxhash64("doc_id", "version", "start"), "parts")
    salted = passages.withColumn(
        "shard", F.xxhash64("shard", "parts", salt)
    ).repartition("shard")
    return map_batches(
        salted.sortWithinPartitions("shard", "doc_id", "version", "start"),
        match_partition,
        _PASSAGE_SCHEMA,
    )


@stored_result
def repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_shards: int = 256,
    passages_per_part: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``spans`` for documents that repeat an earlier ``min_words``-word window.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Words are compared
    exactly. Each span has ``start`` and ``end`` word offsets; spans are sorted and may overlap. Rows with the same
    id and text count as one document, rows that share only an id are ordered by ``version``, and rows with a null
    id cannot be ordered and are ignored.

    The broadcast holds at most ``broadcast_shards * (SHARD_WORDS + 2 * min_words)`` words. ``passages_per_part``
    is the approximate maximum number of copies of a passage sent to one automaton. Neither ``broadcast_shards``
    nor ``passages_per_part`` affects the result.
    """
    if min_words < 1 or passages_per_part < 2:
        raise ValueError(
            "min_words must be at least 1 and passages_per_part at least 2"
        )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        version().alias("version"),
        sanitize_text().alias("text"),
    )
    texts = texts.filter(F.isnotnull("doc_id"))
    anchors = materialize(_compute_anchors(texts, min_words))
    anchor_shards, hot_anchors = detect_hot_keys(
        _assign_anchor_shards(anchors, passages_per_part), ["anchor"]
    )
    route = F.struct("start", "windows", "shard", "parts")
    by_document = hot_anchors.join(anchors, anchor_shards).groupBy("doc_id", "version")
    routes = materialize(
        by_document.agg(F.sort_array(F.collect_set(route)).alias("routes"))
    )
    drop_materialized(anchors)

    automata = _build_hot_shard_automata(
        texts, anchor_shards, min_words, broadcast_shards
    )
    routed = split_by_key(texts, "doc_id", routes)[0].join(
        routes, ["doc_id", "version"]
    )
    passages = _extract_routed_passages(routed, automata, min_words)
    duplicates = []
    while True:
        passages, metrics = materialize_with_metrics(
            passages, unsettled=F.count("words")
        )
        duplicates.append(passages.filter(F.isnull("words")))
        if not metrics["unsettled"]:
            break
        passages = _match_in_shards(
            passages.filter(F.isnotnull("words")), min_words, passages_per_part
        )
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return union_all(duplicates).groupBy("doc_id", "version").agg(spans.alias("spans"))


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(all_spans: pa.Array, texts: pa.Array) -> list:
    words = WordIndex(texts)
    deduped = [None] * len(texts)
    removed = [_merge_spans(spans or []) for spans in all_spans.to_pylist()]
    for row, spans in enumerate(removed):
        if spans:
            text_start, text_end = words.bounds[row : row + 2]
            starts = np.append(
                words.starts[words.first[row] : words.first[row + 1]], text_end
            )
            offsets = [
                text_start,
                *starts[[span[key] for span in spans for key in ("start", "end")]],
                text_end,
            ]
            deduped[row] = b"".join(
                words.data[start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2], strict=True)
            )
    return [
        deduped,
        words.counts,
        [sum(span["end"] - span["start"] for span in spans) for spans in removed],
        removed,
    ]


def remove_repeated_spans(
    documents: DataFrame, min_words: int = 50, **tuning_options: int
) -> DataFrame:
    """Remove the words in each row's ``repeated_spans`` from ``text``, along with their trailing whitespace.

    Adds ``n_words`` (before removal), ``n_removed`` and the merged ``removed_spans``. Duplicates are detected on
    the input, so the first occurrence of every passage is kept. Null texts and texts without duplicates are unchanged.
    """
    spans_col = unique_column_name(documents, "spans")
    deduped_col = unique_column_name(documents, "cut")
    with_spans = look_up(
        documents,
        version(),
        repeated_spans(documents, min_words, **tuning_options),
        spans_col,
    )
    added_schema = f"{deduped_col} string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"
    result = derive_columns(
        with_spans,
        documents.columns,
        [F.col(spans_col), sanitize_text()],
        _remove_spans,
        added_schema,
    )
    return result.withColumn("text", F.coalesce(deduped_col, "text")).drop(deduped_col)
