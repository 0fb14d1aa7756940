"""Named queries that each apply one operator to a full table in a corpus directory and summarise the output.

Texts and token ids are reduced to digests so that runs can be compared cheaply. Output files go to scratch
space; call the operator directly to keep them. Vocabularies are read from the ``TOKENIZER_DIR`` directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm import packing, quality, warc
from corkboard.llm.byte_bpe import ByteBpe, read_ranks
from corkboard.llm.columns import sanitize_text
from corkboard.llm.corpus import Corpus
from corkboard.llm.minhash import SimilarityConfig
from corkboard.llm.near_duplicates import near_duplicate_classes
from corkboard.llm.neighbours import NeighbourGraph
from corkboard.llm.repeated_spans import remove_repeated_spans
from corkboard.llm.secret_examples import generate_synthetic_findings
from corkboard.llm.secret_scan import SecretFilter
from corkboard.llm.token_counts import TokenCountCache, TokenCounter, count_tokens
from corkboard.llm.tokens import (
    Encoder,
    load_tokenizer,
    packed_length,
    get_tokenizer_path,
    unpack_array,
)
from corkboard.sources.scratch import scratch_path

# The vocabulary used to encode training sequences, and its end-of-document token id.
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents with the training vocabulary, chunk them to fit a sequence and checksum each chunk's ids."""
    encoder = Encoder(load_tokenizer(get_tokenizer_path(TRAINING_VOCABULARY)))
    return packing.tokenize_and_chunk(
        documents, encoder, END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document chunk after packing into 4,096-token sequences."""
    documents = Corpus(spark, data_dir).documents()
    return packing.pack(
        build_training_chunks(documents).drop("ids"), about=documents.count()
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product of every vector whose id is divisible by 20."""
    vectors = Corpus(spark, data_dir).embeddings()
    return NeighbourGraph.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and classification of each candidate secret, with its value replaced by a digest."""
    findings = SecretFilter.fit(generate_synthetic_findings(spark)).find_secrets(
        Corpus(spark, data_dir).documents(), "source"
    )
    digest = F.sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "length", digest, "score", "is_secret")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and its last end offset."""
    codec = ByteBpe(read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken")))
    last_end_offset = F.coalesce(
        F.get(unpack_array(F.substring("ends", -4, 4)), 0), F.lit(0)
    )
    return codec.round_trip(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        packed_length("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        last_end_offset.alias("covered_chars"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles and a similarity threshold of 0.8."""
    similarity = SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_duplicate_classes(Corpus(spark, data_dir).documents(), similarity).drop(
        "version"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier spans of 20+ words, returning word counts and a digest of the remaining text."""
    remaining_text = F.trim(F.regexp_replace(sanitize_text(), r"\s{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_spans(
        Corpus(spark, data_dir).documents().select("doc_id", "text"), min_words=20
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. The labels of a quarter of the documents are held out for evaluation."""
    corpus = Corpus(spark, data_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    features = quality.store_features(corpus.documents())
    model = quality.fit_quality_model(
        features, corpus.labels().filter((F.col("quality") == 1) & ~is_held_out)
    )
    predicted = (F.col("score") >= quality.ACCEPTED_SCORE).cast("int")
    scored = quality.score_quality(features, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read each page back through the index.

    Fails if an archive is corrupt or contains fewer records than were written.
    """
    seekable_dir = scratch_path(spark, "seekable-archives")
    archives = warc.write_archives(
        Corpus(spark, data_dir).pages(), scratch_path(spark, "archives")
    )
    warc.validate_archives(archives, warc.normalise_archives(archives, seekable_dir))
    return warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, seekable_dir))
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens from an empty cache, and flag those over the sequence length."""
    counter = TokenCounter(get_tokenizer_path("piece_bpe_32k.model"))
    cache = TokenCountCache(spark, scratch_path(spark, "token-counts"))
    counts = count_tokens(Corpus(spark, data_dir).documents(), counter, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > packing.SEQUENCE_TOKENS)
