import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corkboard.llm.corpus import Corpus
from corkboard.llm.secret_scan import REDACTED
from corkboard.sources.scratch import materialize
from tests.support import collect_rows, table

# Fake credential, used only for testing.
CREDENTIAL = "9f3b07c1e5a24d68b0"

CLASHING_COLUMNS = (
    "score",
    "kept",
    "version",
    "spans",
    "n_words",
    "scan",
    "given",
    "ids",
    "row",
)


def run_pipeline_stages(spark, docs_df, dataset_dir) -> list:
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, dataset_dir))
        stage_dfs.append(docs_df)
    return stage_dfs


@pytest.fixture(scope="module")
def planted(spark, datasets):
    """Extend the sample corpus with test documents built by reordering a high-quality document's words."""
    corpus = Corpus(spark, datasets["sf0.001"])
    high_quality_df = corpus.documents().join(
        corpus.labels().filter("quality = 1"), "doc_id", "semi"
    )
    words = high_quality_df.orderBy(F.desc("n_chars")).first().text.split(" ")[::-1]
    clean_text, repeated_span_text, secret_text, null_id_text = (
        " ".join(words[start::4][:300]) for start in range(4)
    )
    passage = " ".join(clean_text.split(" ")[100:160])
    texts = {
        1000: clean_text,
        1001: clean_text,
        1002: clean_text + " more",
        1003: f"{repeated_span_text} {passage}",
        1004: f"{secret_text} password={CREDENTIAL}",
        1005: "!! ".join(words[:200]).upper(),
        1006: None,
        None: null_id_text,
    }
    rows = [
        (doc_id, text, None, None, text and len(text)) for doc_id, text in texts.items()
    ]
    docs_df = corpus.documents().union(
        table(spark, [*rows, rows[0]], corpus.documents().schema)
    )
    return (
        docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine"))),
        texts,
        passage,
    )


def test_each_stage_changes_only_targeted_documents(spark, datasets, planted):
    docs_df, texts, passage = planted
    *cleaned_dfs, packed_df = run_pipeline_stages(spark, docs_df, datasets["sf0.001"])
    assert all(df.dtypes == docs_df.dtypes for df in cleaned_dfs)
    rows_by_stage = [
        collect_rows(df.filter("coalesce(doc_id, 1000) >= 1000"), "doc_id", "text")
        for df in cleaned_dfs
    ]

    expected = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in (1005, 1006)
    }
    assert dict(rows_by_stage[0]) == expected
    del expected[1001], expected[1002]
    assert dict(rows_by_stage[1]) == expected and len(rows_by_stage[1]) == len(expected)
    expected[1003] = expected[1003].removesuffix(passage)
    assert dict(rows_by_stage[2]) == expected
    expected[1004] = expected[1004].replace(CREDENTIAL, REDACTED)
    assert dict(rows_by_stage[3]) == expected

    assert collect_rows(cleaned_dfs[-1].select(*CLASHING_COLUMNS).distinct()) == [
        ("mine",) * len(CLASHING_COLUMNS)
    ]
    assert cleaned_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert set(collect_rows(packed_df, "doc_id")) == set(
        collect_rows(cleaned_dfs[-1], "doc_id")
    )


def test_empty_corpus_returns_no_sequences(spark, datasets, tmp_path):
    corpus = Corpus(spark, datasets["sf0.001"])
    corpus.documents().limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    corpus.labels().write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
