"""Tests for quote-based reply linking. All messages are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spotrisk.llm import quotations
from tests.comparison import assert_rows_equal
from tests.llm.samples import generate_text, table

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = (
    "Which kettle should I buy? It has to be quiet and it must not be made of plastic."
)
REWRAPPED_QUOTE = "> it has to be QUIET and it must\n> not be made of plastic"
ADVICE = "Take the steel one from the corner shop."
CODE = f"Compare prices:\n```\n>>> {QUESTION}\n```"
THREAD = [
    (1, 0, "user", QUESTION),
    (1, 1, "assistant", f"On Monday, someone wrote:\n\n{REWRAPPED_QUOTE}\n\n{ADVICE}"),
    (
        1,
        2,
        "user",
        f"> > Which kettle should I buy?\r\n> {ADVICE}\r\nThank you.\r\n> Nobody wrote this.\r\nI will.",
    ),
    (1, 3, "assistant", "Glass is nicer.\n\n>Which kettle should I buy?"),
    (1, 4, "user", CODE),
    (2, 7, "user", f"> {ADVICE}\nThat was said in another thread."),
]
parametrize_thread_size = pytest.mark.parametrize("short_thread_bytes", [1 << 16, 0])


def get_reply_links(spark, rows):
    return quotations.link_replies(table(spark, rows, MESSAGE_SCHEMA)).select(
        "message.turn", "parent.turn", "evidence"
    )


def test_branches_become_conversations_with_quotes_stripped(spark):
    actual = (
        quotations.build_conversations(table(spark, THREAD, MESSAGE_SCHEMA))
        .orderBy("conv_id", "first_turn")
        .collect()
    )
    assert [[tuple(message) for message in row.messages] for row in actual] == [
        [
            (0, "user", QUESTION, None),
            (1, "assistant", ADVICE, "quote"),
            (2, "user", "Thank you.\nI will.", "quote"),
        ],
        [
            (0, "user", QUESTION, None),
            (3, "assistant", "Glass is nicer.", "quote"),
            (4, "user", CODE, "order"),
        ],
        [(7, "user", "That was said in another thread.", None)],
    ]
    assert (
        actual[2].text
        == "<|im_start|>user\nThat was said in another thread.<|im_end|>\n"
    )


def test_nested_quotes_link_trimmed_message_and_skip_deleted_message(spark):
    rows = [
        (1, 10, "a", QUESTION),
        (1, 20, "b", ADVICE),
        (1, 30, "c", f">> {QUESTION}\n> {ADVICE}\nAgreed."),
        (1, 40, "d", f">> {QUESTION}\n> This message was deleted.\nNo."),
    ]
    expected = [
        (10, None, None),
        (20, 10, "nested quote"),
        (30, 20, "quote"),
        (40, 10, "quote"),
    ]
    assert_rows_equal(get_reply_links(spark, rows), expected)


def test_common_passages_are_downweighted_and_later_messages_cannot_be_parents(spark):
    signature = "Sent from my very small telephone."
    rows = [
        (1, 10 * n, "a", f"Point number {n} is true.\n{signature}") for n in range(4)
    ]
    rows += [
        (1, 25, "b", f"> Point number 2 is true.\n> {signature}"),
        (1, 27, "b", "> Point number 3 is true."),
    ]
    assert_rows_equal(
        get_reply_links(spark, rows).filter("evidence IS NOT NULL"), [(25, 20, "quote")]
    )


def get_last_reply_links(
    spark, threads: list[list[str]], short_thread_bytes: int
) -> list[tuple]:
    """Return the parent turn and link evidence of the last message in each thread."""
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(threads)
        for turn, text in enumerate(texts)
    ]
    result = quotations.build_conversations(
        table(spark, rows, MESSAGE_SCHEMA), short_thread_bytes=short_thread_bytes
    )
    last_branches = [
        row.messages
        for row in sorted(result.collect())
        if row.messages[-1].turn == len(threads[row.conv_id]) - 1
    ]
    return [(messages[-2].turn, messages[-1].evidence) for messages in last_branches]


@parametrize_thread_size
def test_short_quotes_link_to_source_message(spark, short_thread_bytes):
    # Synthetic chat turns as (original text, quoted text) pairs.
    cases = [
        (line, line)
        for line in ("Steel.", "No. Buy it.", "k", "好。", "???", ":-/", "👍")
    ]
    cases += [(f"Steel. {ADVICE}", "steel")]
    threads = [
        [
            QUESTION,
            original,
            "Glass is nicer.",
            f"{nested_quote}> {quoted}\n\nThank you.",
        ]
        for original, quoted in cases
        for nested_quote in ("", f"> > {QUESTION}\n>\n")
    ]
    assert get_last_reply_links(spark, threads, short_thread_bytes) == [
        (1, "quote")
    ] * len(threads)


@parametrize_thread_size
def test_full_quote_match_takes_precedence_over_earlier_sentence_match(
    spark, short_thread_bytes
):
    # Synthetic chat turns.
    threads = [
        [f"Steel. {ADVICE}", "Steel.", QUESTION, "> Steel.\nWhy?"],
        [f"Steel. {ADVICE}", "steel", QUESTION, "> steel\nWhy?"],
        [
            ADVICE,
            f"{ADVICE} Now.",
            QUESTION,
            "> Take the steel one from\n>  the corner shop.\tNow.\nWhy?",
        ],
        [
            ADVICE,
            "Take the steel one\nfrom the corner shop. Now.",
            QUESTION,
            f"> {ADVICE} Now.\nWhy?",
        ],
    ]
    assert get_last_reply_links(spark, threads, short_thread_bytes) == [
        (1, "quote")
    ] * len(threads)


@parametrize_thread_size
def test_blank_quote_lines_are_ignored(spark, short_thread_bytes):
    # Synthetic chat turns.
    thread = [f"{QUESTION}\n\n \t\nHelp!", ADVICE, ">\n> \t\nThank you."]
    assert get_last_reply_links(spark, [thread], short_thread_bytes) == [(1, "order")]


def test_long_reply_chain_is_linked_and_split_into_parts(spark):
    rows = [
        (1, 2 * n, "user", f"> {generate_text(n, 8)}\n{generate_text(n + 1, 8)}")
        for n in range(40)
    ]
    actual = quotations.build_conversations(
        table(spark, rows, MESSAGE_SCHEMA), part_messages=16
    )
    expected = [
        (
            0,
            part,
            [generate_text(n + 1, 8) for n in range(40)][16 * part : 16 * part + 16],
        )
        for part in range(3)
    ]
    assert_rows_equal(actual.select("first_turn", "part", "messages.content"), expected)


@parametrize_thread_size
def test_edge_case_messages_appear_exactly_once(spark, short_thread_bytes):
    long_text = generate_text(1, 60_000)
    rows = [
        (None, None, None, None),
        (None, 0, "a", ""),
        (1, None, "a", long_text),
        (2, 0, "a", "one"),
        (2, 0, "a", "two"),
    ]
    rows += [
        (
            1,
            5,
            None,
            f"{'>' * 5000} {long_text[-200:].partition(chr(10))[2].splitlines()[0]}\nyes",
        )
    ] * 3
    conflicting_columns = {
        name: F.lit(0) for name in ("message", "content", "passages", "thread", "posts")
    }
    messages = table(spark, rows, MESSAGE_SCHEMA).withColumns(conflicting_columns)
    conversations = quotations.build_conversations(
        messages, short_thread_bytes=short_thread_bytes
    )
    actual = conversations.select("conv_id", "messages.role", "messages.content")
    singletons = [
        (None, ["unknown"], [""]),
        (None, ["a"], [""]),
        (2, ["a"], ["one"]),
        (2, ["a"], ["two"]),
    ]
    assert_rows_equal(actual, [*singletons, (1, ["a", "unknown"], [long_text, "yes"])])


def test_empty_input_returns_no_conversations(spark):
    assert quotations.build_conversations(table(spark, [], MESSAGE_SCHEMA)).isEmpty()


def random_thread(seed: int) -> dict[int, list[tuple[int, str]]]:
    """Generate (quote level, sentence) lines per turn. Turn numbers have gaps, and sentences recur across turns."""
    rng = random.Random(seed)
    sentences = [f"{generate_text(index, 3 + index % 4)}." for index in range(14)]
    turns = sorted(rng.sample(range(16), rng.randint(1, 12)))
    return {
        turn: [
            (rng.choice([0, 0, 1, 1, 2, 3]), sentence)
            for sentence in rng.sample(sentences, 4)
        ]
        for turn in turns
    }


def expected_conversations(
    thread: dict[int, list[tuple[int, str]]],
) -> list[list[tuple]]:
    candidate_links = defaultdict(list)
    for turn, lines in thread.items():
        weights = defaultdict(Counter)
        for level, sentence in lines:
            source_turns = [other for other in thread if (0, sentence) in thread[other]]
            if level and source_turns and source_turns[0] < turn:
                weights[level][source_turns[0]] += math.ceil(
                    1000 * sum(map(str.isalpha, sentence)) / len(source_turns)
                )
        ancestors = [
            max((weight, source) for source, weight in weights[level].items())[1]
            for level in sorted(weights)
        ]
        for depth, (child, parent) in enumerate(zip([turn, *ancestors], ancestors)):
            candidate_links[child] += (
                [(min(depth, 1), parent)] if parent < child else []
            )
        candidate_links[turn] += [(2, turn - 1)] if turn - 1 in thread else []

    def make_message(turn: int, evidence: str | None) -> tuple:
        return (
            turn,
            "user",
            "\n".join(sentence for level, sentence in thread[turn] if not level),
            evidence,
        )

    conversations = []
    for turn in thread:
        if not candidate_links[turn]:
            conversations.append([make_message(turn, None)])
            continue
        evidence_rank, parent = min(candidate_links[turn])
        if not any(conv[-1][0] == parent for conv in conversations):
            conversations.append([make_message(parent, None)])
        next(conv for conv in conversations if conv[-1][0] == parent).append(
            make_message(turn, quotations.EVIDENCE_TYPES[evidence_rank])
        )
    return conversations


@parametrize_thread_size
def test_random_threads_match_reference_implementation(spark, short_thread_bytes):
    threads = {seed: random_thread(seed) for seed in range(80)}
    rows = [
        (
            conv_id,
            turn,
            "user",
            "\n".join("> " * level + sentence for level, sentence in lines),
        )
        for conv_id, thread in threads.items()
        for turn, lines in thread.items()
    ]
    result = quotations.build_conversations(
        table(spark, rows * 2, MESSAGE_SCHEMA), short_thread_bytes=short_thread_bytes
    )
    actual = [
        (row.conv_id, list(map(tuple, row.messages)))
        for row in sorted(result.collect())
    ]
    assert actual == [
        (conv_id, conv)
        for conv_id, thread in threads.items()
        for conv in expected_conversations(thread)
    ]
