"""Top-k Jaccard similarity search within one block of sets that share a tag.

A block's rows have ``set``, ``size`` and ``tail``: the suffix of the set's tags that starts at the shared tag,
in a global order. Query rows have a similarity threshold ``to_beat``, which is null in candidate rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = (
    "set bigint, size int, related_set bigint, related_size int, shared_tags int"
)

# Queries are processed in chunks that have about this many tag matches in total across all candidates.
_MAX_MATCHES_PER_CHUNK = 1 << 16


class _Block:
    """A block as NumPy arrays.

    The first ``partners`` rows are the candidates, sorted by size and id. All tails are flattened into ``tags``.
    """

    def __init__(self, rows: pa.Table):
        is_query = rows["to_beat"].is_valid().to_numpy()
        rows = rows.take(
            np.lexsort((rows["set"].to_numpy(), rows["size"].to_numpy(), is_query))
        )
        self.partners = np.count_nonzero(~is_query)
        self.ids, self.sizes, self.to_beat = (
            rows[name].to_numpy() for name in ("set", "size", "to_beat")
        )
        suffixes = rows["tail"].combine_chunks()
        self.starts = np.r_[0, np.cumsum(suffixes.value_lengths().to_numpy())]
        self.tags = np.unique(suffixes.flatten().to_numpy(), return_inverse=True)[1]

    def similarity(
        self, query: np.ndarray, candidate: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return overlap / (self.sizes[query] + self.sizes[candidate] - overlap)

    def best(
        self, query: np.ndarray, candidate: np.ndarray, overlap: np.ndarray, k: int
    ) -> pa.Table:
        """Return the top ``k`` of the given row pairs per query, keeping the first occurrence of duplicate pairs."""
        idx = np.unique(query * self.partners + candidate, return_index=True)[1]
        idx = idx[self.ids[query[idx]] != self.ids[candidate[idx]]]
        query = query[idx]
        candidate = candidate[idx]
        overlap = overlap[idx]
        idx = np.lexsort(
            (self.ids[candidate], -self.similarity(query, candidate, overlap), query)
        )
        idx = idx[_expand_run_lengths(np.bincount(query))[1] < k]
        query = query[idx]
        candidate = candidate[idx]
        overlap = overlap[idx].astype(np.int32)
        columns = [
            self.ids[query],
            self.sizes[query],
            self.ids[candidate],
            self.sizes[candidate],
            overlap,
        ]
        return pa.table(
            columns, ["set", "size", "related_set", "related_size", "shared_tags"]
        )


def _expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def top_matches_by_subsets(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates per query by enumerating subsets. For short tails; linear in the row count.

    If a candidate shares exactly some subset, every set that contains this subset and is no larger is at least
    as similar. The smallest sets per subset are therefore enough, provided all shared subsets are looked up.
    """
    block = _Block(rows)
    row_idx = np.arange(len(rows))
    last_pos = block.starts[:-1]
    subset_ids = np.zeros_like(row_idx)
    lower_bound = np.zeros(len(rows))
    levels = []
    while len(row_idx):
        overlap = len(levels) + 1
        is_candidate = row_idx < block.partners
        postings = row_idx[is_candidate][
            np.argsort(subset_ids[is_candidate], kind="stable")
        ]
        posting_counts = np.bincount(
            subset_ids[is_candidate], minlength=subset_ids.max() + 1
        )
        is_matched_query = ~is_candidate & (posting_counts[subset_ids] > 0)
        query = row_idx[is_matched_query]
        query_subsets = subset_ids[is_matched_query]
        starts = (np.cumsum(posting_counts) - posting_counts)[query_subsets]
        limits = np.minimum(posting_counts[query_subsets], k + 1)
        levels.append((overlap, query, postings, starts, limits))
        # Take k + 1 candidates, because a set may appear in the posting list of its own subset.
        is_full = limits > k
        np.maximum.at(
            lower_bound,
            query[is_full],
            block.similarity(query[is_full], postings[starts[is_full] + k], overlap),
        )

        # Extend only the subsets found in both queries and candidates, by each of the row's remaining tags.
        parent, offset = _expand_run_lengths(
            np.where(
                np.isin(subset_ids, query_subsets),
                block.starts[row_idx + 1] - last_pos - 1,
                0,
            )
        )
        row_idx = row_idx[parent]
        last_pos = last_pos[parent] + offset + 1
        subset_ids = np.unique(
            subset_ids[parent] * len(block.tags) + block.tags[last_pos],
            return_inverse=True,
        )[1]

    matches = []
    for overlap, query, postings, starts, limits in reversed(levels):
        lookup, rank = _expand_run_lengths(
            np.where(
                block.similarity(query, postings[starts], overlap)
                >= lower_bound[query],
                limits,
                0,
            )
        )
        matches.append(
            (
                query[lookup],
                postings[starts[lookup] + rank],
                np.full(len(lookup), overlap),
            )
        )
    return block.best(*map(np.concatenate, zip(*matches)), k)


def top_matches_by_counting(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates above each query's ``to_beat`` by counting the overlap of every pair.

    Works for tails of any length.
    """
    block = _Block(rows)
    candidates = np.arange(block.partners)
    candidate_tags = block.tags[: block.starts[block.partners]]
    postings = np.repeat(candidates, np.diff(block.starts)[candidates])[
        np.argsort(candidate_tags, kind="stable")
    ]
    posting_counts = np.bincount(candidate_tags, minlength=block.tags.max() + 1)
    starts = np.cumsum(posting_counts) - posting_counts
    queries = np.arange(block.partners, len(rows))
    cumulative_matches = np.cumsum(
        np.add.reduceat(posting_counts[block.tags], block.starts[queries])
    )
    results = []
    for chunk in np.split(
        queries,
        np.flatnonzero(np.diff(cumulative_matches // _MAX_MATCHES_PER_CHUNK)) + 1,
    ):
        query_idx, offset = _expand_run_lengths(
            block.starts[chunk + 1] - block.starts[chunk]
        )
        tags = block.tags[block.starts[chunk][query_idx] + offset]
        tag_idx, offset = _expand_run_lengths(posting_counts[tags])
        pair_ids = (query_idx * block.partners)[tag_idx] + postings[
            starts[tags][tag_idx] + offset
        ]
        overlap = np.bincount(pair_ids, minlength=len(chunk) * block.partners).reshape(
            len(chunk), block.partners
        )
        similarity = block.similarity(chunk[:, None], candidates, overlap)
        is_match = similarity > block.to_beat[chunk, None]
        if block.partners > k:
            is_match &= similarity >= np.partition(similarity, -k - 1)[:, -k - 1, None]
        query, candidate = np.nonzero(is_match)
        results.append(
            block.best(chunk[query], candidate, overlap[query, candidate], k)
        )
    return pa.concat_tables(results).combine_chunks()
