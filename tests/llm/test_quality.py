"""Tests for quality signals and per-host line frequency filtering."""

from spotrisk.llm import quality, queries, statements
from tests.comparison import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import edge_case_rows, edge_case_texts, generate_text, table


def test_quality_verdicts_match_reference_sql(spark, sample_rows, folder_of):
    texts = [
        "a a a a",
        "a b c x a b c y a b",
        "ab c d a bc d",
        "x\n x\nx\n \n \nx\r",
        "# <b> $5 | 10% & *",
    ]
    rows = [
        *sample_rows,
        *edge_case_texts(),
        *((10_000 + index, text, "tiny") for index, text in enumerate(texts)),
    ]
    rows += [
        (
            20_000 + n,
            f"{generate_text(n, 5 * n)}\n{generate_text(-5, 55)}\n Page  {n} ",
            "site",
        )
        for n in range(12)
    ]
    samples.assert_query_matches_sql(
        queries.quality_verdicts,
        statements.QUALITY_VERDICTS_SQL,
        spark,
        folder_of(rows),
    )


def test_boilerplate_line_is_removed_only_from_host_that_repeats_it(spark):
    footers = [
        "Page 1 of our shop",
        " page 22  OF our\tshop ",
        "PAGE 3 of our shop",
        "page 4 of our shop",
    ]
    rows = [
        (n, f"{generate_text(n, 60)}\n{footer}\n", "shop")
        for n, footer in enumerate(footers)
    ]
    blog_rows = [
        (n, f"{generate_text(n, 60)}\n{footers[0]}\n{footers[0]}", "blog")
        for n in (10, 11, 12)
    ]
    cleaned = quality.clean_documents(
        table(spark, rows + blog_rows + blog_rows),
        quality.QualityRules(max_line_documents=3),
    )
    assert_rows_equal(
        cleaned,
        [(n, f"{generate_text(n, 60)}\n", "shop") for n in range(4)]
        + blog_rows
        + blog_rows,
    )


def test_small_host_uses_fraction_threshold_and_drops_mostly_boilerplate_documents(
    spark,
):
    unique_word_counts = [0, 19, 25, 26, 200]
    rows = [
        (count, f"{generate_text(-5, 60)}\n{generate_text(count, count)}", None)
        for count in unique_word_counts
    ]
    verdicts = quality.assess_quality(table(spark, rows)).select(
        "doc_id", "n_removed_words", "base_failed", "kept"
    )
    assert_rows_equal(
        verdicts, [(count, 60, False, count >= 26) for count in unique_word_counts]
    )


def test_edge_case_rows_are_filtered_independently_and_keep_extra_columns(spark):
    repetitive_row = (1, "again and " * 50_000, "odd")
    cleaned = quality.clean_documents(
        samples.with_conflicting_columns(
            table(spark, [*edge_case_rows(), repetitive_row])
        )
    ).collect()
    assert_rows_equal(
        [row[:3] for row in cleaned],
        [row for row in edge_case_rows() if len(samples.split_words(row[1])) >= 50],
    )
    samples.assert_extra_columns_unchanged(cleaned)
