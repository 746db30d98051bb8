"""Tests the containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re

import pytest

from feedmill.llm import decontamination
from feedmill.llm.decontamination import SearchConfig
from tests.builders import collect_sorted
from tests.llm.corpus import create_documents_df, generate_text, split

ITEMS_SCHEMA = "item_id bigint, text string"
ITEM_SIZES = [5, 6, 9, 14, 20, 37, 70, 150, 600]
BENCHMARK = [
    (item_id, generate_text(size, item_id, prefix="q"))
    for item_id, size in enumerate(ITEM_SIZES)
]


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(tokens[start:] for start in range(5))))


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = [
            (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
            for item_id, item in items
            if (item_shingles := shingles(item))
        ]
        leaks = [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= 0.5
        ]
        max_containment = max((containment for _, containment in leaks), default=0.0)
        results.append(
            (
                doc_id,
                bool(leaks),
                max_containment,
                sorted({item_id for item_id, _ in leaks}),
            )
        )
    return results


def generate_contaminated_text(seed: int) -> str:
    """Generate filler text containing one to three spans of a benchmark item, which may be far apart."""
    rng = random.Random(seed)
    item_words = split(rng.choice(BENCHMARK)[1])
    parts = [generate_text(rng.randrange(400), seed)]
    for i in range(rng.randint(1, 3)):
        start = rng.randrange(len(item_words) // 2)
        parts += [
            *item_words[start : start + rng.randint(4, len(item_words))],
            generate_text(rng.randrange(900), seed + i),
        ]
    return " ".join(parts)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(index_bytes=12_000)],
    ids=["one block", "several blocks"],
)
def test_find_leaks_matches_brute_force(spark, search):
    items = [
        *BENCHMARK,
        BENCHMARK[3],
        (20, BENCHMARK[4][1]),
        (21, None),
        (22, ""),
        (23, "w1 w2"),
    ]
    rows = [(doc_id, generate_contaminated_text(doc_id)) for doc_id in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (202, "w1 w2"),
        (203, BENCHMARK[0][1]),
        (203, BENCHMARK[0][1]),
    ]
    rows += [
        (204, f"{generate_text(300_000, 1)} {BENCHMARK[2][1]}"),
        (205, ",\n“".join(split(BENCHMARK[5][1].upper()))),
    ]

    expected = brute_force_contamination(rows, items)
    assert 40 < sum(row[1] for row in expected) < 140
    leaks_df = decontamination.find_leaks(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        search,
    )
    assert collect_sorted(leaks_df) == expected


def test_decontaminate_preserves_clean_rows_without_shuffle(spark, capsys):
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (None, generate_text(50, 1)),
            (2, BENCHMARK[1][1]),
            (2, generate_text(9, 2)),
        ],
    )
    clean_df = decontamination.decontaminate(
        docs_df, create_documents_df(spark, [(None, BENCHMARK[1][1])], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df, "doc_id", "matches") == [
        (None, "matches"),
        (1, "matches"),
        (2, "matches"),
    ]
    clean_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("items", [[], [(1, None)], BENCHMARK])
def test_empty_tables_and_texts(spark, items):
    benchmark_df = create_documents_df(spark, items, ITEMS_SCHEMA)
    assert (
        decontamination.find_leaks(
            create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
    assert decontamination.find_leaks(
        create_documents_df(spark, [(1, "")]), benchmark_df
    ).collect() == [(1, False, 0.0, [])]
