import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corkboard.llm import queries
from corkboard.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from corkboard.llm.corpus import Corpus
from corkboard.llm.tokens import load_tokenizer, get_tokenizer_path, unpack_array
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    numbers,
    generate_words,
)
from tests.support import assert_same_rows, collect_rows, table

# Synthetic random strings built from characters that exercise pre-tokenization boundaries.
FUZZ_TEXTS = [
    "".join(random.Random(seed).choices("ab1's.  \n\t  \x1c€é🙂", k=seed % 40))
    for seed in range(600)
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks):
    return ByteBpe(ranks)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, codec):
    texts = [*EDGE_CASE_TEXTS, *FUZZ_TEXTS, " ".join(generate_words(1, 300_000))]
    encode = make_tiktoken_encoder(ranks)
    decoded_df = codec.decode(
        codec.encode(make_documents(spark, texts)), keep=["doc_id", "ids"]
    )
    actual = {row.doc_id: (numbers(row.ids), row.text) for row in decoded_df.collect()}
    assert actual == {
        doc_id: (encode(text or ""), text or "") for doc_id, text in enumerate(texts)
    }


def test_offsets_match_tokenizers_library(spark, codec):
    reference_tokenizer = load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, *FUZZ_TEXTS]
    encoded_df = codec.encode(make_documents(spark, texts))
    for doc_id, starts, ends in encoded_df.select(
        "doc_id", unpack_array("starts"), unpack_array("ends")
    ).collect():
        assert (
            list(zip(starts, ends, strict=True))
            == reference_tokenizer.encode(texts[doc_id] or "").offsets
        )


def test_concatenating_decoded_bytes_restores_split_multibyte_character(
    spark, ranks, codec
):
    ids = np.array(make_tiktoken_encoder(ranks)("a漢b"), "<u4")
    chunks_df = table(
        spark,
        [(0, ids[:2].tobytes()), (1, ids[2:].tobytes())],
        "doc_id int, ids binary",
    )
    first, second = codec.decode(chunks_df).orderBy("doc_id").collect()
    assert first.text == "a�" and second.text.endswith("�b")
    assert (first.decoded + second.decoded).decode() == "a漢b"


def test_decode_handles_unknown_and_null_ids(spark, codec):
    df = table(spark, [(0, None), (1, b"\xff\xff\xff\xff")], "doc_id int, ids binary")
    assert_same_rows(
        collect_rows(codec.decode(df), "doc_id", "text"), [(0, ""), (1, "�")]
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, codec):
    df = table(spark, [(None, "hi"), (None, "hi")], DOCUMENT_SCHEMA).withColumns(
        {"ids": F.lit(1), "a.b": F.lit(2)}
    )
    encoded_df = codec.encode(df, keep=df.columns)
    assert encoded_df.columns == ["doc_id", "text", "a.b", "ids", "starts", "ends"]
    assert (
        collect_rows(codec.decode(encoded_df), "doc_id", "text") == [(None, "hi")] * 2
    )
    assert codec.decode(codec.encode(make_documents(spark, []))).count() == 0


def test_sample_corpus_round_trips(spark, datasets, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in collect_rows(
        Corpus(spark, datasets["sf0.01"]).documents(), "doc_id", "text"
    ):
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
                len(text),
            )
        )
    assert_same_rows(queries.byte_bpe_round_trip(spark, datasets["sf0.01"]), expected)
