import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corkboard.llm import queries
from corkboard.llm.corpus import Corpus
from corkboard.llm.token_counts import TokenCountCache, TokenCounter, count_tokens
from corkboard.llm.tokens import load_tokenizer, get_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(get_tokenizer_path("piece_bpe_32k.model"))


def expected_token_counts(rows):
    model = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    return [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in rows
    ]


def test_counts_tokens_for_every_edge_case_row(spark, tmp_path, counter):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
        (None, None),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"digest": F.lit(1), "n_tokens": F.lit(-1)}
    )
    assert_same_rows(
        count_tokens(docs_df, counter, TokenCountCache(spark, tmp_path)),
        expected_token_counts(rows),
    )


def test_only_distinct_cache_misses_are_encoded_and_stored(spark, tmp_path, counter):
    cache = TokenCountCache(spark, tmp_path)
    count_tokens(
        make_documents(spark, ["a copied text"] * 50 + ["single", "", None]),
        counter,
        cache,
    )
    assert cache.entries().count() == 3
    texts = ["single", "a copied text", "new", "new"]
    assert_same_rows(
        count_tokens(make_documents(spark, texts), counter, cache),
        expected_token_counts(enumerate(texts)),
    )
    assert cache.entries().count() == 4


def test_cache_hit_skips_encoding(spark, tmp_path, counter):
    cache = TokenCountCache(spark, tmp_path)
    docs_df = make_documents(spark, ["known"])
    entry_df = docs_df.select(
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.lit(99).cast("bigint").alias("n_tokens"),
    )
    cache.append(entry_df.union(entry_df), counter)
    assert collect_rows(count_tokens(docs_df, counter, cache)) == [(0, 5, 99)]


def test_cache_is_keyed_by_tokenizer(spark, tmp_path, counter):
    cache = TokenCountCache(spark, tmp_path)
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "1234567890"
    count_tokens(make_documents(spark, [text]), counter, cache)
    recounted_df = count_tokens(
        make_documents(spark, [text]), TokenCounter(path), cache
    )
    assert collect_rows(recounted_df, "n_tokens") == [
        (len(load_tokenizer(path).encode(text)),)
    ]
    assert cache.entries().select("n_tokens").distinct().count() == 2


def test_empty_input_returns_no_counts(spark, tmp_path, counter):
    assert (
        count_tokens(
            make_documents(spark, []), counter, TokenCountCache(spark, tmp_path)
        ).count()
        == 0
    )


def test_sample_corpus_counts_match_sentencepiece(spark, datasets):
    rows = collect_rows(Corpus(spark, datasets["sf0.01"]).documents(), "doc_id", "text")
    expected = [(*row, row[2] > 4096) for row in expected_token_counts(rows)]
    assert_same_rows(queries.cached_token_counts(spark, datasets["sf0.01"]), expected)
