import pytest
from pyspark.sql import functions as F

from corkboard.llm import fingerprints
from corkboard.llm.fingerprints import (
    add,
    update_fingerprint,
    fingerprint_to_hex,
    fingerprint,
    fingerprint_similarity,
    subtract,
)
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_documents
from tests.support import get_executed_plan, collect_rows, table


def of(text):
    return fingerprint(F.lit(text).cast("string"))


def lines(indices) -> str:
    return "\n".join(f"paragraph {index}" for index in indices)


def values(spark, *columns) -> tuple:
    return tuple(
        spark.range(1).select(*(column.alias("value") for column in columns)).first()
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\nb\nB", "ab\nb"]
    original, reordered, *others = values(
        spark, *(fingerprint_to_hex(of(text)) for text in texts)
    )
    assert original == reordered and len({original, *others}) == 4
    assert len(original) == 512 and int(original, 16) > 0


def test_incremental_update_matches_full_recompute(spark):
    updated, recomputed = values(
        spark,
        update_fingerprint(of("a\nb\nc"), F.lit("b"), F.lit("x\ny")),
        of("a\nx\ny\nc"),
    )
    assert updated == recomputed


def test_lanes_wrap_on_overflow(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1), fingerprints.LANES)
    doubled, restored = values(
        spark, add(max_lanes, max_lanes), subtract(add(max_lanes, of("a")), of("a"))
    )
    assert set(doubled) == {-2} and set(restored) == {2**31 - 1}


def test_similarity_approximates_paragraph_overlap(spark):
    baseline = of(lines(range(100)))
    similarities = values(
        spark,
        *(
            fingerprint_similarity(baseline, of(lines(range(shift, shift + 100))))
            for shift in (0, 10, 50, 100)
        ),
    )
    assert similarities[0] == 1 and similarities[1:] == pytest.approx(
        (0.9, 0.5, 0.0), abs=0.25
    )
    assert values(
        spark,
        fingerprint_similarity(of(None), of("")),
        fingerprint_similarity(of(""), baseline),
    ) == (1, 0)


def test_fingerprints_every_row_without_python_udf_or_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, lines(range(20_000))]),
        (None, "one"),
        (None, "one"),
    ]
    result_df = fingerprints.with_fingerprint(
        table(spark, rows, DOCUMENT_SCHEMA).withColumn("fingerprint", F.lit("old"))
    )
    actual = [tuple(row.fingerprint) for row in result_df.collect()]
    assert actual[0] == actual[1] == (0,) * fingerprints.LANES
    assert len(actual) == len(rows) and len(set(actual)) == len(EDGE_CASE_TEXTS)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert fingerprints.with_fingerprint(make_documents(spark, [])).count() == 0


def test_aggregated_fingerprint_matches_combined_paragraphs(spark):
    df = table(
        spark,
        [(1, "a\nb"), (1, "c"), (None, "c\nb"), (None, None), (None, "a")],
        DOCUMENT_SCHEMA,
    )
    aggregated_df = fingerprints.aggregate_fingerprints(
        fingerprints.with_fingerprint(df), ["doc_id"]
    )
    assert (
        collect_rows(aggregated_df, "fingerprint") == [values(spark, of("a\nb\nc"))] * 2
    )
