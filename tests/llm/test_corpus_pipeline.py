"""The corpus pipeline on small made-up tables with null ids, repeats and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from hirescope.session import new_work_path

SCHEMA = "doc_id long, text string, lang string, source string, score double, kept string, words string, size int"


def prose(seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeinorstl", k=pick.randrange(2, 8))) for _ in range(60)) + "."


@pytest.fixture(scope="module")
def tables(spark):
    """Good texts, one of them a copy, near copy and repeated row; others without an id; and texts to reject."""
    first = prose(0)
    rows = [(i, prose(i)) for i in range(12)]
    rows += [(20, first.replace(" ", "\n")), (21, first + " end"), (5, prose(5)), (None, prose(30)), (None, prose(31)), (None, prose(31))]
    rows += [(40, None), (41, ""), (42, "too short"), (43, "again and again " * 50)]
    base = new_work_path(spark, "pipeline-test")
    full = [(i, text, "en", "ab"[n % 2], n / 2, f"kept {n}", f"words {n}", n) for n, (i, text) in enumerate(rows)]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    return base, {row[7]: row for row in full}


def test_stages_keep_rows_without_id_and_all_columns(spark, tables):
    base, full = tables
    docs, left = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, base), "test")
        assert docs.columns == [column.split()[0] for column in SCHEMA.split(", ")]
        rows = list(map(tuple, docs.collect()))
        assert all(row == full[row[7]] for row in rows)
        left[name] = sorted(row[7] for row in rows)
    assert left["quality rules"] == list(range(18))
    kept = left["exact duplicates"]
    assert len(kept) == 15 and len({0, 12} & set(kept)) == 1 and len({5, 14} & set(kept)) == 1 and len({16, 17} & set(kept)) == 1 and 15 in kept
    versions = left["near duplicates"]
    assert len(versions) == 14 and set(versions) < set(kept) and 15 in versions
    assert set(left["source mix"]) <= set(versions)


def test_pipeline_of_an_empty_table(spark, tables):
    base = new_work_path(spark, "pipeline-test")
    spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0).write.parquet(f"{base}/documents.parquet")
    spark.read.parquet(f"{tables[0]}/labels.parquet").write.parquet(f"{base}/labels.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
