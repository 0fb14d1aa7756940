"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the session, the previous stage's documents and the corpus directory. All but the last preserve
their input columns. Order matters: quality filtering runs first so a low-quality document can't represent a
duplicate cluster, and document deduplication precedes span removal, which would leave only fragments of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.columns import named
from corkboard.llm.corpus import Corpus
from corkboard.llm.minhash import SimilarityConfig
from corkboard.llm.near_duplicates import drop_near_duplicates
from corkboard.llm.packing import pack
from corkboard.llm.quality import drop_low_quality, fit_quality_model
from corkboard.llm.queries import build_training_chunks
from corkboard.llm.repeated_spans import remove_repeated_spans
from corkboard.llm.secret_examples import generate_synthetic_findings
from corkboard.llm.secret_scan import SecretFilter
from corkboard.sources.scratch import drop_materialized, materialize

SIMILARITY = SimilarityConfig(shingle_words=5, threshold=0.8)
MIN_REPEATED_WORDS = 50


def _apply_text_edit(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and recompute ``n_chars`` where the length changed. Other columns are preserved."""
    passthrough = F.struct(*map(named, docs.drop("text").columns)).alias("others")
    edited_df = transform(
        docs.select(
            "doc_id",
            "text",
            "source",
            F.length("text").alias("chars_before"),
            passthrough,
        )
    )
    n_chars = F.when(
        F.length("text") != F.col("chars_before"), F.length("text")
    ).otherwise(F.col("others.n_chars"))
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return edited_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on those labelled good.

    If no document is labelled good, all documents with words are kept.
    """
    positive_labels = Corpus(spark, sf_dir).labels().filter(F.col("quality") == 1)
    return drop_low_quality(docs, fit_quality_model(docs, positive_labels))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs, SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long repeated span, and drop documents emptied as a result."""
    is_not_emptied = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    return _apply_text_edit(
        docs,
        lambda df: remove_repeated_spans(df, MIN_REPEATED_WORDS).filter(is_not_emptied),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. All rows are kept, and text without credentials is unchanged."""
    secret_filter = SecretFilter.fit(generate_synthetic_findings(spark))
    return _apply_text_edit(docs, lambda df: secret_filter.redact(df, path="source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ids and sequence positions. Null text counts as an empty document."""
    return pack(build_training_chunks(docs), about=docs.count())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
