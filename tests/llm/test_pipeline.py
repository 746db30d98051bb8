"""End-to-end pipeline tests on a corpus with one case per stage. The offensive words are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.builders import collect_sorted
from tests.llm.corpus import create_documents_df, generate_text

BENCHMARK_ITEM = generate_text(30, 0, prefix="q")
CLEAN_DOCS = [
    (doc_id, generate_text(40, doc_id, 900), "ab"[doc_id % 2]) for doc_id in range(140)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(40, doc_id, 900)} grobl zarnk", "a")
    for doc_id in range(200, 240)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[3],
    (300, CLEAN_DOCS[0][1], "b"),
    (301, f"{CLEAN_DOCS[1][1]} more", "a"),
]
CONTAMINATED_DOC = (400, f"{generate_text(30_000, 400, 900)} {BENCHMARK_ITEM}", "a")
DOCS_WITH_NULLS = [(None, generate_text(40, 500, 900), "a"), (501, None, None)]


def write_tables(spark, output_dir: Path, docs: list[tuple]) -> str:
    labels = [(row[0], 1, int(row in TOXIC_DOCS)) for row in docs if (row[0] or 0) % 4]
    tables = {
        "documents": (docs, "doc_id bigint, text string, source string"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_documents_df(spark, rows, schema).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> list[tuple[list, Counter]]:
    """Capture the column types and document ID counts of each stage's input."""
    captured = []

    def spy_on_stage(stage):
        def run(spark, docs, sf_dir):
            captured.append(
                (
                    docs.dtypes,
                    Counter(doc_id for (doc_id,) in docs.select("doc_id").collect()),
                )
            )
            return stage(spark, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, stage_inputs):
    result_df = corpus_pipeline.run(
        spark,
        write_tables(
            spark,
            tmp_path,
            [
                *CLEAN_DOCS,
                *TOXIC_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                *DOCS_WITH_NULLS,
            ],
        ),
    )
    schemas, (raw, non_toxic, deduplicated, decontaminated, mixed) = zip(*stage_inputs)

    assert all(schema == schemas[0] for schema in schemas)
    assert raw - non_toxic == Counter(row[0] for row in TOXIC_DOCS)
    assert non_toxic - deduplicated == Counter(row[0] for row in DUPLICATE_DOCS)
    assert deduplicated - decontaminated == Counter([CONTAMINATED_DOC[0]])
    # With 141 documents of 40 words each, the target mix is 5/7 from source a and 2/7 from source b.
    assert Counter((doc_id or 0) % 2 for doc_id in mixed.elements()) == {0: 101, 1: 40}

    output_rows = collect_sorted(result_df, "start", "n_tokens", "doc_id")
    assert Counter(row[2] for row in output_rows) == mixed
    assert [row[0] for row in output_rows] == [
        0,
        *(start + count for start, count, _ in output_rows[:-1]),
    ]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
