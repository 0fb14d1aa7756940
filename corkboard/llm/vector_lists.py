"""Vectors and their current nearest neighbours, stored as compact binary rows for zero-copy reads.

A *neighbour list* is a row of ``id``, ``record`` and ``links``. The record holds the id, the vector quantized to
16 bits per component, and ``bar``, the score threshold a candidate must pass to enter a full list. Records and
links can be concatenated with ``listagg``. Graph nodes and search queries are both stored as neighbour lists.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import to_binary_array, to_byte_buffer, map_slices

CANDIDATES_SCHEMA = "id bigint, links binary"
NEIGHBOUR_LISTS_SCHEMA = (
    "id bigint, record binary, links binary, nodes array<bigint>, fresh array<bigint>"
)

# A link is fresh until it has been emitted for expansion.
LINK_DTYPE = np.dtype([("node", "<i8"), ("score", "<f8"), ("is_fresh", "?")])

_MAX_QUANTIZED_VALUE = 2**15 - 1

# Parallel arrays of owner ids, candidate node ids and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def record_type(dimensions: int) -> np.dtype:
    return np.dtype(
        [
            ("id", "<i8"),
            ("bar", "<f8"),
            ("scale", "<f8"),
            ("digits", "<i2", (dimensions,)),
        ]
    )


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dimensions``, which preserves inner products with vectors of that length."""
    rows = vectors.value_parent_indices().to_numpy()
    offsets = vectors.offsets.to_numpy()
    columns = np.arange(len(rows)) - (offsets - offsets[0])[rows]
    matrix = np.zeros((len(vectors), dimensions))
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def to_records(ids: pa.Array, matrix: np.ndarray) -> np.ndarray:
    records = np.empty(len(ids), record_type(matrix.shape[1]))
    records["id"], records["bar"] = ids, -np.inf
    records["scale"] = np.maximum(
        np.abs(matrix).max(axis=1) / _MAX_QUANTIZED_VALUE, np.finfo(float).tiny
    )
    records["digits"] = np.rint(matrix / records["scale"][:, None])
    return records


def serialize_records(records: np.ndarray) -> pa.Array:
    """Serialize records to a binary column."""
    return to_binary_array(
        records.view(np.uint8), np.arange(len(records) + 1) * records.itemsize
    )


def deserialize_records(
    column: pa.Array, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's records or links as one flat array, along with each row's offsets into it."""
    data, byte_offsets = to_byte_buffer(column)
    return data.view(kind), byte_offsets // kind.itemsize


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of two record sets. Quantized sums are exact, so scores are deterministic."""
    return (
        left["digits"].astype(float)
        @ right["digits"].astype(float).T
        * (left["scale"][:, None] * right["scale"])
    )


def _best(
    owners: np.ndarray, links: np.ndarray, max_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each owner's top ``max_neighbours`` distinct links, sorted by owner and then by descending score.

    Deduplication keeps the first occurrence of a link.
    """
    order = np.lexsort((links["node"], -links["score"], owners))
    owners = owners[order]
    nodes = links["node"][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (owners[1:] != owners[:-1]) | (nodes[1:] != nodes[:-1])
    owners, order = owners[is_first], order[is_first]
    in_top_k = np.ones(len(order), bool)
    in_top_k[max_neighbours:] = owners[max_neighbours:] != owners[:-max_neighbours]
    return owners[in_top_k], links[order[in_top_k]]


def _group_links_by_owner(
    owners: np.ndarray, links: np.ndarray, group_keys: np.ndarray
) -> pa.Array:
    return to_binary_array(
        links.view(np.uint8),
        np.append(np.searchsorted(owners, group_keys), len(owners))
        * LINK_DTYPE.itemsize,
    )


def make_new_links(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    links = np.empty(len(nodes), LINK_DTYPE)
    links["node"], links["score"], links["is_fresh"] = nodes, scores, True
    return links


def to_candidate_columns(matches: Iterable[Matches], max_neighbours: int) -> list:
    """Build the ``CANDIDATES_SCHEMA`` columns, keeping only each owner's top ``max_neighbours`` matches."""
    owners, nodes, scores = map(np.concatenate, zip(*matches, strict=True))
    owners, links = _best(owners, make_new_links(nodes, scores), max_neighbours)
    unique_owners = np.unique(owners)
    return [unique_owners, _group_links_by_owner(owners, links, unique_owners)]


def to_neighbour_list_columns(
    records: np.ndarray,
    links: np.ndarray,
    link_counts: np.ndarray | int,
    max_neighbours: int,
    follow: int,
) -> list:
    """Build the ``NEIGHBOUR_LISTS_SCHEMA`` columns, keeping each record's top ``max_neighbours`` links.

    ``link_counts`` gives the number of ``links`` that belong to each record. ``nodes`` holds all linked nodes by
    descending score. The top ``follow`` fresh links are emitted in ``fresh`` for expansion and lose their flag.
    """
    records, rows = records.copy(), np.arange(len(records))
    owners, links = _best(np.repeat(rows, link_counts), links, max_neighbours)
    offsets = np.append(np.searchsorted(owners, rows), len(owners))
    is_full = np.diff(offsets) == max_neighbours
    records["bar"][is_full] = links["score"][offsets[1:][is_full] - 1]
    fresh_indices = np.flatnonzero(links["is_fresh"])
    fresh_indices = fresh_indices[
        np.arange(len(fresh_indices))
        - np.searchsorted(fresh_indices, offsets)[owners[fresh_indices]]
        < follow
    ]
    links["is_fresh"][fresh_indices] = False
    nodes = pa.ListArray.from_arrays(offsets, links["node"].copy())
    nodes_to_expand = pa.ListArray.from_arrays(
        np.searchsorted(fresh_indices, offsets), links["node"][fresh_indices]
    )
    return [
        records["id"].copy(),
        serialize_records(records),
        _group_links_by_owner(owners, links, rows),
        nodes,
        nodes_to_expand,
    ]


def merge_candidates(
    neighbour_lists: DataFrame,
    candidates: DataFrame,
    kind: np.dtype,
    max_neighbours: int,
    follow: int,
) -> DataFrame:
    """Merge ``candidates`` into the existing links of ``neighbour_lists`` using ``to_neighbour_list_columns``."""

    def merge(record_column: pa.Array, combined_links: pa.Array) -> list:
        links, offsets = deserialize_records(combined_links, LINK_DTYPE)
        return to_neighbour_list_columns(
            deserialize_records(record_column, kind)[0],
            links,
            np.diff(offsets),
            max_neighbours,
            follow,
        )

    joined = neighbour_lists.join(
        candidates.groupBy("id").agg(F.listagg("links").alias("offered")), "id", "left"
    )
    return map_slices(
        joined.select("record", F.concat("links", F.coalesce("offered", F.lit(b"")))),
        merge,
        NEIGHBOUR_LISTS_SCHEMA,
    )
