import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from corkboard.llm import packing, queries, tokens
from corkboard.llm.corpus import Corpus
from corkboard.llm.tokens import Encoder, load_tokenizer, get_tokenizer_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    numbers,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(get_tokenizer_path(queries.TRAINING_VOCABULARY))


def expected_chunks(tokenizer, documents, capacity):
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk_ids), np.array(
                chunk_ids, "<u4"
            ).tobytes()


def validated_sequence_lengths(packed_df, capacity) -> list[int]:
    """Return each sequence's length, asserting that it has no gaps or overlaps and fits within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values())
    return list(end_offsets.values())


def test_best_two_fit_replaces_shortest_item_with_tighter_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        [lengths[item] for item in items] for items in packing.best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(0, 30), max_size=60))
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = list(packing.best_two_fit(lengths, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


@pytest.mark.parametrize("by_word", [True, False])
def test_chunks_match_full_text_tokenization(spark, tokenizer, by_word):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(1, 300)), "a " * 63]),
        (3, "one"),
        (3, "other"),
        (None, "no id"),
    ]
    chunks_df = packing.tokenize_and_chunk(
        table(spark, rows, DOCUMENT_SCHEMA), Encoder(tokenizer, by_word), 1, capacity=64
    )
    assert_same_rows(chunks_df, expected_chunks(tokenizer, rows, 64))


@pytest.mark.parametrize(("slots", "room"), [(7, 10**6), (10**6, 200), (10**6, 0)])
def test_token_ids_are_independent_of_word_cache_size(
    monkeypatch, tokenizer, slots, room
):
    monkeypatch.setattr(tokens, "_MEMORY_SLOTS", slots)
    encoder = Encoder(tokenizer, remembered_bytes=room)
    for texts in (
        [],
        [None],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
        *([" ".join(generate_words(seed, 200))] for seed in range(5)),
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]
        ] == expected


def test_assembled_sequences_concatenate_their_chunks(spark, tokenizer):
    docs_df = make_documents(
        spark, [" ".join(generate_words(seed, seed)) for seed in range(60)]
    )
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, Encoder(tokenizer), 1, 50),
        50,
        pieces_per_task=40,
    )
    sequences = {
        row.sequence_id: numbers(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(map(len, sequences.values())) == sorted(
        validated_sequence_lengths(packed_df, 50)
    )
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ] == numbers(chunk.ids)


def test_pack_preserves_duplicate_rows_and_handles_column_collisions(spark):
    chunks_df = table(
        spark,
        [(7, "mine", -1, 5)] * 300,
        "length int, row string, offset int, pool int",
    )
    packed_df = packing.pack(chunks_df, capacity=21, pieces_per_task=100)
    assert collect_rows(packed_df, "row", "pool") == [("mine", 5)] * 300
    assert len(validated_sequence_lengths(packed_df, 21)) <= 100 + 4


def test_udf_receives_only_lengths_and_downstream_filter_preserves_packing(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS place", "id % 23 + 1 AS length", "repeat('x', id) AS `wide.ids`"
    )
    packed_df = packing.pack(chunks_df, capacity=50, pieces_per_task=200)
    (arrow_node,) = (
        line
        for line in packed_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
        if "Arrow" in line
    )
    assert "wide" not in arrow_node
    assert_same_rows(
        packed_df.filter("length = 5"),
        [tuple(row) for row in packed_df.collect() if row.length == 5],
    )


def test_oversized_partition_is_packed_in_multiple_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "_POOL_PIECES", 15_000)
    packed_df = packing.pack(
        spark.range(35_000).selectExpr("id % 40 + 1 AS length"), capacity=500, about=0
    )
    assert sum(validated_sequence_lengths(packed_df, 500)) == 35_000 * 41 // 2


def test_treats_null_length_as_zero_and_rejects_oversized_chunks(spark):
    assert collect_rows(
        packing.pack(table(spark, [(None,)], "length int")), "offset"
    ) == [(0,)]
    with pytest.raises(PythonException, match="1 pieces"):
        packing.pack(table(spark, [(11,), (10,)], "length int"), capacity=10).collect()


def test_empty_input_returns_no_chunks(spark):
    assert (
        packing.pack(queries.build_training_chunks(make_documents(spark, []))).count()
        == 0
    )


def test_sample_corpus_packing_is_near_optimal(spark, datasets, tokenizer):
    packed_df = queries.packed_sequences(spark, datasets["sf0.01"])
    documents = collect_rows(
        Corpus(spark, datasets["sf0.01"]).documents(), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_chunks(tokenizer, documents, 4096)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = validated_sequence_lengths(packed_df, 4096)
    assert len(lengths) <= -(-sum(lengths) // 4096) + 1
