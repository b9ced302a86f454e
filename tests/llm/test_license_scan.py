"""Tests for license scanning, using synthetic documents with embedded license notices."""

import random
import re

import pyarrow as pa
import pytest

from spotrisk.llm import license_scan, minhash, queries
from spotrisk.llm.license_scan import Settings, TemplateIndex
from spotrisk.llm.license_templates import TEMPLATES
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def max_containment(text, template):
    """Return the largest fraction of the template's shingles found in any sliding window 1.5 times its length."""
    token_lists = (
        re.findall(r"[^\W_]+", content.lower()) for content in (text, template)
    )
    text_shingles, template_shingles = (
        [*zip(tokens, tokens[1:], tokens[2:])] for tokens in token_lists
    )
    window_size = -(-3 * len(template_shingles) // 2)
    return max(
        len(set(text_shingles[start : start + window_size]) & set(template_shingles))
        for start in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_every_template_matches_itself_at_any_offset():
    cases = [
        (name, template, offset) for name, template in TEMPLATES for offset in range(9)
    ]
    texts = [
        f"{generate_text(offset, offset)} {template.upper()} {generate_text(99, 20)}"
        for _, template, offset in cases
    ]
    findings = TemplateIndex(TEMPLATES, Settings()).scan(pa.array(texts))
    assert [
        [(match["license"], match["containment"]) for match in row] for row in findings
    ] == [[(c[0], 1)] for c in cases]


def test_findings_for_edited_notices_match_brute_force():
    rng, (name, template) = random.Random(0), TEMPLATES[0]
    edited_notices = [
        " ".join(w if rng.random() > 0.07 else "changed" for w in template.split())
        for _ in range(200)
    ]
    texts = [
        f"{generate_text(n, n)} {notice} {generate_text(-n, 30)}"
        for n, notice in enumerate(edited_notices)
    ]
    findings = TemplateIndex([(name, template)], Settings()).scan(pa.array(texts))
    expected = [
        [containment] if (containment := max_containment(text, template)) >= 0.8 else []
        for text in texts
    ]
    assert [[match["containment"] for match in row] for row in findings] == expected
    assert 40 < sum(map(len, expected)) < 160


def test_scattered_template_fragments_do_not_match():
    words = TEMPLATES[0][1].split()
    scattered_text = " ".join(
        f"{' '.join(words[n : n + 12])} {generate_text(n, 60)}"
        for n in range(0, len(words), 10)
    )
    assert TemplateIndex(TEMPLATES, Settings()).scan(pa.array([scattered_text])) == [[]]


@pytest.mark.parametrize("similarity", [1 / 11, 1 / 8, 1 / 4, 1 / 3, 1 / 2])
def test_lsh_banding_meets_target_recall(similarity):
    assert (
        minhash.collision_probability(similarity, *Settings().banding(similarity))
        >= Settings().recall
    )


def test_spans_use_code_point_offsets_throughout_long_text(spark, folder_of):
    text = f"😀 é Released under the “MIT” license.\n{generate_text(1, 60_000)}\n# © All\n# rights reserved"
    (row,) = queries.license_findings(spark, folder_of([(1, text)])).collect()
    assert row == (
        1,
        2,
        "All-Rights-Reserved,MIT",
        1,
        f"MIT:13:36,All-Rights-Reserved:{len(text) - 21}:{len(text)}",
    )


def test_edge_case_rows_return_empty_findings(spark):
    findings_df = license_scan.find_licenses(
        with_conflicting_columns(table(spark, edge_case_rows()))
    )
    assert_rows_equal(findings_df, [(row[0], []) for row in edge_case_rows()])


@pytest.mark.parametrize("templates", [[], [("short", "two words")]])
def test_rejects_invalid_templates(templates):
    with pytest.raises(ValueError, match="emplate"):
        TemplateIndex(templates, Settings())
