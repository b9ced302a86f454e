"""Quality filtering: remove boilerplate lines repeated across a host's documents and drop low-content documents.

Lines are normalised before comparison: lowercased, with whitespace trimmed and collapsed and every number replaced
by 0, so that a footer matches regardless of its date or page number. Blank lines are never removed.

Null text is treated as empty and rejected as too short. Documents with a null host are grouped as one host. Rows
with the same id (including null), host and text count as one document and all get the same result. Texts are never
truncated. Other columns are ignored, and empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import let, total
from spotrisk.llm.bitmaps import filter_lines, encode_keep_runs
from spotrisk.operators.keyed import join_lookup
from spotrisk.session import staged


@dataclass(frozen=True)
class QualityRules:
    host: str = "source"
    # A document fails the base checks if it has too few words, or too high a percentage of them in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if its document frequency within the host exceeds either limit. The share limit only applies
    # to lines in at least min_line_documents documents; otherwise a small host would lose every line.
    max_line_documents: int = 100
    max_line_share: float = 0.02
    min_line_documents: int = 5
    # A document is marked as depleted if line removal leaves it below either word threshold.
    min_words_left: int = 20
    min_share_left: float = 0.3


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules and return one result per input row, without the text.

    The columns are ``document``, ``doc_id``, the fields of :func:`text_signals`, ``base_failed``, ``removed_lines``
    (zero-based line numbers), ``n_removed_words``, ``depleted`` and ``kept``.
    """
    host = _host(rules)
    profiles = staged(
        docs.select(
            corpus.document_key(host),
            F.xxhash64(host).alias("host"),
            text_signals(corpus.text()).alias("signals"),
            _hashed_lines(corpus.text()).alias("lines"),
        )
    )
    unique_docs = profiles.select("document", "host", "lines").dropDuplicates(
        ["document"]
    )
    removals = (
        unique_docs.select("document", "host", F.inline("lines"))
        .join(
            staged(_frequent_lines(unique_docs, rules)), ["host", "line"], "left_semi"
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("n_words").alias("lost"),
        )
    )

    n_words = F.col("signals.n_words")
    n_remaining = F.col("signals.n_words") - F.col("lost")
    is_repetitive = (
        100 * F.col("signals.n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_depleted = (n_remaining < rules.min_words_left) | (
        n_remaining < rules.min_share_left * n_words
    )
    results = profiles.join(removals, "document", "left").select(
        "document",
        "document.doc_id",
        "signals.*",
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        F.coalesce("numbers", F.array()).alias("removed_lines"),
        F.zeroifnull("lost").alias("n_removed_words"),
        F.coalesce(is_depleted, F.lit(False)).alias("depleted"),
    )
    return results.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns and with boilerplate removed from ``text``."""
    changes = (
        assess_quality(docs, rules)
        .filter(~F.col("kept") | (F.size("removed_lines") > 0))
        .select(
            "document",
            "kept",
            encode_keep_runs(F.col("removed_lines")).alias("keep_runs"),
        )
        .distinct()
    )
    rows = corpus.join_decisions(
        corpus.pack_rows(docs, corpus.document_key(_host(rules))),
        staged(changes),
        "left",
    )
    text = F.when(
        F.col("kept"), filter_lines(corpus.text("row.text"), F.col("keep_runs"))
    ).otherwise(F.col("row.text"))
    return corpus.unpack_rows(rows.filter(F.coalesce("kept", F.lit(True))), text=text)


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals computed from a single text.

    ``n_words`` is the word count and ``word_chars`` the number of code points in those words. ``n_symbols`` counts
    characters in ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    non_blank_lines = F.filter(corpus.lines(text), lambda line: line.rlike(r"\S"))

    def compute_signals(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(corpus.words(text), compute_signals)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def hash_trigram(third_word: Column, start: Column) -> Column:
        return F.struct(
            F.xxhash64(words[start], words[start + 1], third_word).alias("hash"),
            start.alias("start"),
        )

    def find_repeated_starts(trigrams: Column) -> Column:
        def filter_repeated(hashes: Column) -> Column:
            def is_repeated(trigram: Column, i: Column) -> Column:
                return (trigram["hash"] == F.get(hashes, i - 1)) | (
                    trigram["hash"] == F.get(hashes, i + 1)
                )

            return F.filter(trigrams, is_repeated)

        return F.sort_array(let(trigrams["hash"], filter_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts, lambda start, i: F.least(F.lit(3), start - F.get(starts, i - 1))
            )
        )

    sorted_trigrams = F.sort_array(
        F.transform(F.slice(words, 3, F.size(words)), hash_trigram)
    )
    return let(let(sorted_trigrams, find_repeated_starts), count_covered_words)


def _host(rules: QualityRules) -> Column:
    return F.col(rules.host).cast("string")


def _hashed_lines(text: Column) -> Column:
    """Return the ``number``, normalised hash (``line``) and ``n_words`` of each non-blank line."""

    def hash_line(line: Column, line_no: Column) -> Column:
        def build_struct(normalised: Column) -> Column:
            spaces = F.octet_length(normalised) - F.octet_length(
                F.replace(normalised, F.lit(" "))
            )
            info = F.struct(
                line_no.alias("number"),
                F.xxhash64(normalised).alias("line"),
                (spaces + 1).alias("n_words"),
            )
            return F.when(normalised != "", info)

        return let(
            F.regexp_replace(
                F.lower(F.trim(corpus.collapse_whitespace(line))), r"\d+", "0"
            ),
            build_struct,
        )

    return F.array_compact(F.transform(corpus.lines(text), hash_line))


def _frequent_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``host`` and ``line`` of lines that exceed a document frequency limit.

    Both counts use map-side partial aggregation before the shuffle.
    """
    host_sizes = docs.groupBy("host").agg(F.count("*").alias("host_documents"))
    grouped_lines = docs.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    ).groupBy("host", "line")
    doc_freq = F.col("count")
    exceeds_count = doc_freq > rules.max_line_documents
    exceeds_share = doc_freq > rules.max_line_share * F.col("host_documents")
    candidates = grouped_lines.count().filter(
        exceeds_count | (doc_freq >= rules.min_line_documents)
    )
    with_host_sizes = join_lookup(candidates, host_sizes, "host", spread_by="line")
    return with_host_sizes.filter(exceeds_count | exceeds_share).select("host", "line")
