import random
import re
from itertools import pairwise

import pytest

from fulfil.llm.license_catalog import COMMON_LICENSES, LicenseTemplate
from fulfil.llm.license_scan import ScanConfig, find_licenses, license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

MIT = max((t.text for t in COMMON_LICENSES if t.license == "MIT"), key=len)


def shingles(text):
    return set(pairwise(re.findall(r"[^\W_]+", (text or "").lower())))


def test_license_detection_matches_brute_force_at_any_offset(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(rng, 20_000)} All rights reserved"]
    for template in COMMON_LICENSES:
        texts += [
            f"{generate_text(rng, n)} {template.text} {generate_text(rng, 3 - n)}"
            for n in range(4)
        ]
        texts.append(template.text.upper().replace(" ", "\n * "))
        for n_insertions in (1, 2, 3):
            words = template.text.split()
            for _ in range(n_insertions):
                words.insert(rng.randrange(len(words)), "inserted")
            texts.append(f"{generate_text(rng, 9)} {' '.join(words)}")
    expected = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for license_name, _, text in COMMON_LICENSES:
            containment = len(shingles(text) & doc_shingles) / len(shingles(text))
            if containment >= max(0.9, expected.get((doc_id, license_name), 0)):
                expected[doc_id, license_name] = containment

    actual = find_licenses(make_documents_df(spark, texts)).collect()

    assert {(row.doc_id, row.license): row.containment for row in actual} == expected
    assert min(expected.values()) < 1


def test_report_returns_strictest_terms_and_ignores_scattered_matches(spark):
    rng, words = random.Random(1), MIT.split()
    texts = [
        f"{MIT} {generate_text(rng, 50)} Images: CC BY-NC 4.0.",
        " ".join([*words[:26], generate_text(rng, 400), *words[24:]]),
        "The license is not the MIT one, and all rights are not reserved.",
    ]
    actual = collect_by_id(license_report(make_documents_df(spark, texts)))
    assert actual[0][1:] == (["CC-BY-NC-4.0", "MIT"], "non-commercial", 1)
    assert actual[1][1:] == actual[2][1:] == ([], "none", 0)


@pytest.mark.parametrize(
    "scan", [ScanConfig(), ScanConfig(window=8, stride=4, rows_per_band=1)]
)
def test_lsh_bands_meet_target_collision_probability(scan):
    assert (
        1 - scan.worst_similarity**scan.rows_per_band
    ) ** scan.bands <= scan.miss_probability
    assert scan.worst_similarity == 2 / scan.window


def test_handles_custom_templates_null_ids_duplicates_and_empty_input(spark):
    custom_templates = [LicenseTemplate("House", "reserved", "For internal use only")]
    docs_df = make_documents_df(spark, ["for internal use only"] * 3, [3, 3, None])
    assert license_report(docs_df, custom_templates).collect() == [
        (3, ["House"], "reserved", 1)
    ]
    assert license_report(make_documents_df(spark, [])).count() == 0
