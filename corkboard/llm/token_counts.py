"""Token counting with a cache keyed by content digest, so that each text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
from importlib.metadata import version as library_version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corkboard.llm.batches import derive_columns, share
from corkboard.llm.columns import sanitize_text
from corkboard.llm.tokens import load_tokenizer
from corkboard.operators.joins import detect_hot_keys
from corkboard.sources.folders import Folder
from corkboard.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)


class TokenCounter:
    """Counts tokens with a sentencepiece ``.model`` or a ``tokenizers`` ``.json``, without adding special tokens.

    ``version`` is a digest of the file content and the library version, so it covers everything that affects counts.
    """

    def __init__(self, path: str):
        content = Path(path).read_bytes()
        self._library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        is_sentencepiece = self._library == "sentencepiece"
        self._model = (
            SentencePieceProcessor(model_proto=content)
            if is_sentencepiece
            else load_tokenizer(path)
        )
        release = f"{self._library} {library_version(self._library)}\n"
        self.version = hashlib.sha256(release.encode() + content).hexdigest()

    def count(self, texts: pa.Array) -> list[int]:
        options = (
            {} if self._library == "sentencepiece" else {"add_special_tokens": False}
        )
        return [len(self._model.encode(text, **options)) for text in texts.to_pylist()]


class TokenCountCache:
    """An append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by ``tokenizer`` version.

    Concurrent or retried runs may write duplicate entries, which are harmless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path).create()

    def entries(self) -> DataFrame:
        """Return the current cache entries for all tokenizers."""
        reader = self._folder.spark.read.schema(
            "digest binary, n_tokens bigint, tokenizer string"
        )
        return reader.parquet(self._folder.path)

    def counts(self, counter: TokenCounter) -> DataFrame:
        return (
            self.entries()
            .filter(F.col("tokenizer") == counter.version)
            .drop("tokenizer")
        )

    def append(self, counts: DataFrame, counter: TokenCounter) -> None:
        entries = counts.withColumn("tokenizer", F.lit(counter.version))
        entries.write.mode("append").partitionBy("tokenizer").parquet(self._folder.path)


@stored_result
def count_tokens(
    documents: DataFrame,
    counter: TokenCounter,
    cache: TokenCountCache,
    instalments: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and rows with a null id.

    Text is normalised only in ways that can't change a count: null becomes empty, and bytes are made valid UTF-8.
    The cache lookup shuffles digests rather than texts. One copy of each uncached text is then encoded and its
    count appended, so a second run over the same corpus never starts a tokenizer. Cache misses are processed in
    ``instalments`` batches: only one batch is shuffled at a time, and a failed run keeps the completed batches.
    """
    contents = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests = materialize(
        contents.select(
            "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    unique_digests, hot_digests = detect_hot_keys(digest_counts, ["digest"])

    uncached = unique_digests.join(cache.counts(counter), "digest", "anti").select(
        "first_id", F.col("digest").alias("missed")
    )
    miss_batch_id = F.pmod(F.xxhash64("first_id"), F.lit(instalments))
    misses, metrics = materialize_with_metrics(
        uncached, due=F.collect_set(miss_batch_id)
    )
    is_first_copy = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("digest") == F.col("missed")
    )
    broadcast_counter = share(documents.sparkSession, counter)
    for batch_id in sorted(metrics["due"]):
        texts = contents.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(instalments)) == batch_id
        )
        texts = texts.join(
            misses.filter(miss_batch_id == batch_id), is_first_copy, "semi"
        )
        counts = derive_columns(
            texts,
            ["digest"],
            [F.col("text")],
            lambda text: [broadcast_counter.value.count(text)],
            "n_tokens bigint",
        )
        cache.append(counts, counter)

    cached_counts = cache.counts(counter).dropDuplicates(["digest"])
    return hot_digests.join(digests, cached_counts).select(
        "doc_id", "n_bytes", "n_tokens"
    )
