"""Parse a message into its quote levels, unquoted text and passage hashes.

A line's leading ``>`` markers set its quote level, except inside a code fence. Sentences are hashed ignoring case,
whitespace and punctuation, so partial or rewrapped quotes still match. Lines and paragraphs are also hashed whole,
with only whitespace normalized. This distinguishes their author from others who used the same sentences, and matches
quotes that contain no letters. There is no minimum passage length.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import let, record, prefix_scan

ATTRIBUTION_PATTERN = r"\b(?:wrote|writes|said):\s*$"
# ASCII punctuation ends a sentence only before whitespace or at the end of a line; full-width punctuation always does.
SENTENCE_END_PATTERN = r"[.!?。！？](?:(?<![.!?])|(?!\S))"
# A line with none of these is already single-spaced, and substring checks are cheaper than a regex.
IRREGULAR_WHITESPACE = ("  ", *corpus.WHITESPACE_CHARS.replace(" ", ""))


def parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and its ``body`` with the quote markers stripped."""

    def parse_line(line: Column, fence_count: Column) -> Column:
        def build_record(body: Column) -> Column:
            prefix = F.left(line, F.octet_length(line) - F.octet_length(body))
            level = F.octet_length(prefix) - F.octet_length(
                F.replace(prefix, F.lit(">"))
            )
            is_quote = (fence_count % 2 == 0) & prefix.contains(">")
            return F.when(is_quote, record(level=level, body=body)).otherwise(
                record(level=F.lit(0), body=line)
            )

        return let(F.ltrim(line, F.lit(" \t>")), build_record)

    def parse_all(lines: Column) -> Column:
        fences = F.transform(
            lines,
            lambda line: (line.contains("```") & line.rlike(r"^\s*```+[^`]*$")).cast(
                "int"
            ),
        )
        return F.zip_with(lines, prefix_scan(fences, operator.add), parse_line)

    def drop_attributions(lines: Column) -> Column:
        def is_content(line: Column, i: Column) -> Column:
            next_line = F.get(
                lines, F.when(F.get(lines, i + 1)["body"] == "", i + 2).otherwise(i + 1)
            )
            return ~(
                F.coalesce(next_line["level"] > line["level"], F.lit(False))
                & line["body"].rlike(ATTRIBUTION_PATTERN)
            )

        return F.filter(lines, is_content)

    return let(
        let(corpus.lines(F.replace(text, F.lit("\r\n"), F.lit("\n"))), parse_all),
        drop_attributions,
    )


def unquoted_text(lines: Column) -> Column:
    """Return the text of the parsed ``lines``, excluding quoted lines."""
    return F.btrim(
        F.array_join(F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"),
        F.lit("\n"),
    )


def hashed_passages(parsed_lines: Column) -> Column:
    """Return the distinct lines, paragraphs and their sentences as structs of ``level``, ``hash`` and ``chars``.

    ``chars`` counts letters and digits. It is 1 if there are none, so a row of dashes never outweighs actual words.
    """

    def normalize_whitespace(line: Column) -> Column:
        needs_collapse = reduce(
            operator.or_, map(line["body"].contains, IRREGULAR_WHITESPACE)
        )
        body = F.when(
            needs_collapse, corpus.collapse_whitespace(line["body"])
        ).otherwise(line["body"])
        return record(level=line["level"], body=F.trim(body))

    def encode_paragraphs(lines: Column) -> Column:
        """Encode each paragraph as its level, a tab, and its lines separated by carriage returns.

        These delimiters are safe because spaces are the only whitespace left after normalization.
        """

        def prepend_delimiter(line: Column, i: Column) -> Column:
            previous = F.get(lines, i - 1)
            is_continuation = (previous["level"] == line["level"]) & (
                previous["body"] != ""
            )
            header = F.concat(F.lit("\n"), line["level"].cast("string"), F.lit("\t"))
            return F.when(
                line["body"] != "",
                F.concat(F.when(is_continuation, "\r").otherwise(header), line["body"]),
            )

        return F.array_remove(
            corpus.lines(F.array_join(F.transform(lines, prepend_delimiter), "")), ""
        )

    def hash_paragraph(level_and_text: Column) -> Column:
        level = level_and_text[0].cast("int")
        text = level_and_text[1]

        def hash_with_sentences(passage: Column, normalized: Column) -> Column:
            sentences = F.transform(
                F.array_remove(corpus.lines(normalized), ""),
                lambda sentence: record(
                    level=level, hash=F.xxhash64(sentence), chars=F.length(sentence)
                ),
            )
            chars = F.greatest(F.length(F.replace(normalized, F.lit("\n"))), F.lit(1))
            # Salt the hash so that a single-word line does not collide with the identical normalized sentence.
            return F.array_append(
                sentences,
                record(level=level, hash=F.xxhash64(F.lit(1), passage), chars=chars),
            )

        normalized = let(
            _normalize_sentences(text),
            lambda paragraph: _lines_and_joined_paragraph(paragraph, ""),
        )
        return F.flatten(
            F.zip_with(
                _lines_and_joined_paragraph(text, " "), normalized, hash_with_sentences
            )
        )

    def deduplicate_sorted(sorted_passages: Column) -> Column:
        return F.filter(
            sorted_passages,
            lambda passage, i: ~passage.eqNullSafe(F.get(sorted_passages, i - 1)),
        )

    paragraphs = let(F.transform(parsed_lines, normalize_whitespace), encode_paragraphs)
    passages = F.flatten(
        F.transform(
            paragraphs, lambda paragraph: let(F.split(paragraph, "\t"), hash_paragraph)
        )
    )
    return let(F.sort_array(passages), deduplicate_sorted)


def _lines_and_joined_paragraph(paragraph: Column, separator: str) -> Column:
    """Return the lines of ``paragraph`` and, if there are several, their concatenation with ``separator``."""
    unwrapped = F.replace(paragraph, F.lit("\r"), F.lit(separator))
    lines_and_unwrapped = F.array_append(F.split(paragraph, "\r"), unwrapped)
    return F.when(paragraph.contains("\r"), lines_and_unwrapped).otherwise(
        F.array(paragraph)
    )


def _normalize_sentences(paragraph: Column) -> Column:
    """Return the lowercased letters and digits, one sentence per line.

    Spaces are removed first, which avoids most of the final regex's matches.
    """
    one_per_line = F.regexp_replace(F.lower(paragraph), SENTENCE_END_PATTERN, "\n")
    return F.regexp_replace(
        F.replace(one_per_line, F.lit(" ")), r"[^\p{L}\p{N}\n\r]", ""
    )
