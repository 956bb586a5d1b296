"""All benchmark questions in this module are synthetic."""

import random

from fulfil.llm.decontamination import contamination_report, find_leaks
from fulfil.llm.queries import benchmark_contamination
from tests.builders import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

STORY_TEMPLATE = (
    "{a} walks {n} {unit} to the market with {b} and buys {m} apples. On the way home {c} eats "
    "some of them. How many are left for {d} after {n2} {unit}?"
)


def make_story(a="Tom", b="Mia", c=None, d=None, n="5", m="12", n2=None, unit="km"):
    return STORY_TEMPLATE.format(
        a=a, b=b, c=c or a, d=d or b, n=n, m=m, n2=n2 or n, unit=unit
    )


def make_benchmark_df(spark, *items):
    schema = "item_id long, text string, words string, doc_id string"
    return spark.createDataFrame(
        [(*item, "extra", "extra") for item in items], schema
    ).coalesce(1)


def test_detects_verbatim_and_consistently_reparameterised_items(spark):
    rng = random.Random(0)
    items = [
        make_story(),
        "Name the longest river of Peru.",
        "1 1 2 3 5 8 13 21 34 55",
        "Why not?",
    ]
    cases = [
        (make_story(), 0, False),
        (make_story().lower().replace(" ", "\n "), 0, False),
        (make_story().upper(), 0, False),
        (make_story("Asha", "Björn", n="1,200.5", m="seven", unit="miles"), 0, True),
        (" ".join(make_story().split()[8:24]), 0, False),
        (make_story(c="Lee", d="Kim", n2="9"), None, False),
        (make_story("Lee", "Lee"), None, False),
        ("Tom walks 5 km to the market with Mia and then takes a bus.", None, False),
        ("Name the longest river of Chad!", 1, True),
        ("Name the longest road of Peru.", None, False),
        (items[2], 2, False),
        ("7 7 2 3 5 9 14 22 35 56", None, False),
        ("Why not?", None, False),
    ]
    texts = [
        f"{generate_text(rng, 30)} {text} {generate_text(rng, 20)}"
        for text, *_ in cases
    ]
    texts += [
        f"{generate_text(rng, 20_000)} {make_story()}",
        items[1],
        *EDGE_CASE_TEXTS,
    ]
    expected = [case[1:] for case in cases] + [(0, False), (1, False)]
    expected += [(None, False)] * len(EDGE_CASE_TEXTS)

    benchmark_df = make_benchmark_df(spark, *enumerate(items))
    actual = collect_by_id(
        contamination_report(make_documents_df(spark, texts), benchmark_df)
    )

    assert [
        (actual[doc_id].item_id, actual[doc_id].reparameterised)
        for doc_id in range(len(texts))
    ] == expected
    assert all(row.contaminated == (row.item_id is not None) for row in actual.values())
    assert (actual[0].coverage, actual[4].coverage) == (1, 16 / 31)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row["text"] for row in read_input_rows(sample_dir, "benchmark")]
    rows = read_input_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items) for row in rows
    }
    actual_df = benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values())
    assert dict(actual_df.collect()) == expected


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = make_documents_df(spark, [make_story()] * 3, [4, 4, None])
    benchmark_df = make_benchmark_df(
        spark, (None, make_story()), (None, make_story()), (1, None), (2, "")
    )
    assert find_leaks(docs_df, benchmark_df).collect() == [(4, None, 31, False, 1.0)]
    assert contamination_report(docs_df, make_benchmark_df(spark)).collect() == [
        (4, False, 0, None, 0, False)
    ]
    assert contamination_report(make_documents_df(spark, []), benchmark_df).count() == 0
