"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "trailing spaces  ",
    "  leading and   inner spaces\n\n\nand blank lines\r\n",
    "no break   and wide 　spaces \u0085 next line \x1c separator",
    "it's we'll 'quoted' <|endoftext|> <s> </s>",
    "Grüße, ÉTÉ, 漢字, é and 🧑‍🚀 \x00 nul",
    "x" * 20_000,
]


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic lowercase words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ne", "ru", "sta", "ti", "vo", "an", "el")
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def make_documents(spark, texts):
    """Create a multi-partition DataFrame of documents with ids starting at 0."""
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(3)


def numbers(packed_bytes) -> list[int]:
    return np.frombuffer(packed_bytes, "<u4").tolist()
