import random
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corkboard.llm import queries
from corkboard.llm.corpus import Corpus
from corkboard.llm.repeated_spans import remove_repeated_spans
from corkboard.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, table


def longest_matching_suffix_length(
    text: str, end: int, indexed_texts: list[str]
) -> int:
    return max(
        length
        for length in range(end + 1)
        if any(text[end - length : end] in other for other in [*indexed_texts, ""])
    )


@given(st.lists(st.text("ab", max_size=20), max_size=5))
def test_matching_statistics_equal_longest_matching_suffix_lengths(passages):
    automaton = SuffixAutomaton()
    for i, text in enumerate(passages):
        end_offsets, indexed_texts = range(1, len(text) + 1), passages[:i]
        assert automaton.match(text) == [
            longest_matching_suffix_length(text, end, indexed_texts)
            for end in end_offsets
        ]
        assert automaton.match_and_add(text) == [
            longest_matching_suffix_length(text, end, [*indexed_texts, text[: end - 1]])
            for end in end_offsets
        ]


def generate_overlapping_texts() -> list[str | None]:
    """Generate texts with overlapping excerpts of one source, a common footer and internal repetition."""
    rng = random.Random(0)
    source = generate_words(0, 1500)
    footer = generate_words(1, 25)
    word_lists = [
        footer[:14],
        generate_words(2, 2000, vocabulary=3),
        ["again"] * 1500,
        generate_words(3, 7) * 100,
    ]
    for seed in range(10, 130):
        start = rng.randrange(1500)
        excerpt = source[start : start + rng.randrange(400)]
        word_lists.append(
            [
                *generate_words(seed, 30),
                *excerpt,
                *footer,
                *generate_words(-seed, seed % 9),
            ]
        )
    return [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice([" ", "\n", " \t"]).join(words)
            for words in [*word_lists, source, source]
        ),
    ]


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (20, {}),
        (20, {"broadcast_shards": 0, "passages_per_part": 6}),
        (1, {"broadcast_shards": 2}),
    ],
)
def test_remaining_words_match_brute_force(spark, window, sizes):
    texts = generate_overlapping_texts()
    actual_rows = remove_repeated_spans(
        make_documents(spark, texts), window, **sizes
    ).collect()
    expected_words = brute_force.remaining_words(enumerate(texts), window)
    assert {
        row.doc_id: brute_force.split_words(row.text) for row in actual_rows
    } == expected_words
    for row in actual_rows:
        assert (
            row.n_words
            == len(brute_force.split_words(texts[row.doc_id]))
            == row.n_removed + len(expected_words[row.doc_id])
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\na  b c y\nz"),
        (2, "a b c"),
        (3, None),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"spans": F.lit(7), "n_words": F.lit(7)}
    )
    result_df = remove_repeated_spans(docs_df, 3).select(
        "doc_id", "text", "spans", "removed_spans"
    )
    expected = [(*row, 7, []) for row in (*rows[:3], rows[5])] + [
        (2, "x\ny\nz", 7, [(1, 4)]),
        (2, "", 7, [(0, 3)]),
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, datasets):
    rows = collect_rows(Corpus(spark, datasets["sf0.01"]).documents(), "doc_id", "text")
    expected_words = brute_force.remaining_words(rows, 20)
    word_counts = {doc_id: len(brute_force.split_words(text)) for doc_id, text in rows}
    digests = {
        doc_id: sha256(b" ".join(words)).hexdigest()
        for doc_id, words in expected_words.items()
    }
    expected = [
        (doc_id, word_count, word_count - len(expected_words[doc_id]), digests[doc_id])
        for doc_id, word_count in word_counts.items()
    ]
    assert_same_rows(queries.repeated_passages(spark, datasets["sf0.01"]), expected)
