"""Chat formatting: convert threads with quoted replies into conversations with the quotes removed.

Messages have a ``conv_id`` (thread id), a ``turn`` (posting order), a ``role`` and a ``text``. The hashed passages
at each quote level (see :mod:`quote_levels`) are joined to the earliest message in the thread that wrote them.

Threads are first classified by size. A short thread is collected into one row with a single shuffle and processed
with array functions. A long thread is never collected: its passages are matched with distributed joins, so it can
be arbitrarily large. Both paths produce the same result.

Duplicate rows count as one message, and distinct messages with the same turn are ordered by hash. Messages with a
null ``conv_id`` form one thread, and null turns sort first within a thread. Null text is treated as empty and a null
role as ``unknown``. Texts are never truncated. Other columns are not read, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotrisk.llm import corpus
from spotrisk.llm.arrays import array_literal, let, record, total
from spotrisk.llm.quote_levels import hashed_passages, unquoted_text, parse_lines
from spotrisk.llm.sieve import bloom_filter
from spotrisk.operators.keyed import join_lookup, union_all
from spotrisk.session import staged

# Types of evidence that one message replies to another, from strongest to weakest.
EVIDENCE_TYPES = ("quote", "nested quote", "order")
ORDER_EVIDENCE_RANK = EVIDENCE_TYPES.index("order")


def build_conversations(
    messages: DataFrame, part_messages: int = 64, short_thread_bytes: int = 1 << 16
) -> DataFrame:
    """Build conversations in which each message replies to the previous one, as defined by :func:`link_replies`.

    The first reply to a message continues its conversation. Each later reply starts a new conversation, which
    repeats the parent message as context. Each row has ``conv_id``, ``first_turn`` (the first non-context turn),
    ``messages`` (``turn``, ``role``, ``content``, ``evidence``) and their ``text`` in chat markup. Long conversations
    are split across rows, with up to ``part_messages`` non-context messages per ``part``.

    A thread is short if it fits in one part and in ``short_thread_bytes``. The byte limit does not affect the output.
    """
    # Wrapping the id in a struct makes the join key null-safe.
    thread_key = F.struct("conv_id").cast("struct<conv_id: bigint>").alias("thread")
    rows = messages.select(
        thread_key, _message_key(), "conv_id", "turn", "role", "text"
    )
    is_long = (F.count("*") > part_messages) | (
        F.sum(F.octet_length(corpus.text()) + 1) > short_thread_bytes
    )
    long_threads = (
        rows.groupBy("thread").agg(is_long.alias("is_long")).filter("is_long")
    )
    rows = join_lookup(rows, long_threads, "thread", spread_by="message", how="left")

    parts = _build_short_thread_conversations(rows.filter("is_long IS NULL"))
    if not (
        long_rows := staged(
            rows.filter("is_long").select("conv_id", "turn", "role", "text")
        )
    ).isEmpty():
        parts = parts.unionByName(
            _build_long_thread_conversations(long_rows, part_messages)
        )

    def format_chatml(message: Column) -> Column:
        return F.concat(
            F.lit("<|im_start|>"),
            message["role"],
            F.lit("\n"),
            message["content"],
            F.lit("<|im_end|>\n"),
        )

    text = F.array_join(F.transform("messages", format_chatml), "").alias("text")
    return parts.select(
        "opening.conv_id",
        F.col("opening.turn").alias("first_turn"),
        "part",
        "messages",
        text,
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return one row per ``message`` with the ``parent`` it replies to and the ``evidence``, or nulls if it has none.

    The parent is the origin of the message's shallowest quote level that has one. The first fallback is the message
    that a later message quotes one level deeper than this one, and the second is the previous turn. If a level has
    several origins, the one with the most quoted characters is chosen. Passages have no minimum length, but are
    down-weighted by the number of messages that wrote them.
    """
    parsed = messages.select(
        _message_key(), hashed_passages(parse_lines(corpus.text())).alias("passages")
    )
    parsed = staged(parsed.dropDuplicates(["message"]))
    message_keys = parsed.select("message")

    candidates = _link_by_quotes(parsed).unionByName(_link_by_turn_order(message_keys))
    best = F.min(F.when(F.isnotnull("parent"), F.struct("weakness", "parent")))
    links = (
        message_keys.unionByName(candidates, allowMissingColumns=True)
        .groupBy("message")
        .agg(best.alias("best"))
    )
    return links.select(
        "message",
        "best.parent",
        _evidence_label(F.col("best.weakness")).alias("evidence"),
    )


def _message_key() -> Column:
    key = F.struct(
        "conv_id", "turn", F.xxhash64(corpus.text(), F.col("role").cast("string"))
    )
    return key.cast("struct<conv_id: bigint, turn: bigint, content: bigint>").alias(
        "message"
    )


def _role() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role")


def _evidence_label(rank: Column) -> Column:
    return array_literal(EVIDENCE_TYPES, "string")[rank]


def _match_weight(n_chars: Column, n_writers: Column) -> Column:
    return F.ceil(1000 * n_chars.cast("bigint") / n_writers)


def _infer_reply_links(message: Column, matches: Column) -> Column:
    """Infer candidate reply links from the quote ``matches`` (``level``, ``weight``, ``origin``) of ``message``.

    The highest-weighted origins of the quote levels form a chain that starts at ``message``. Each is linked as a
    reply to the origin at the next deeper level, provided that origin was posted earlier.
    """

    def select_top_origins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda match, i: ~match["level"].eqNullSafe(F.get(ordered, i + 1)["level"]),
        )["origin"]

    def link_origins(origins: Column) -> Column:
        def build_link(parent: Column, i: Column) -> Column:
            child = F.coalesce(F.get(origins, i - 1), message)
            return record(message=child, weakness=F.least(i, F.lit(1)), parent=parent)

        return F.filter(
            F.transform(origins, build_link),
            lambda link: link["parent"] < link["message"],
        )

    return let(let(F.sort_array(matches), select_top_origins), link_origins)


def _build_short_thread_conversations(rows: DataFrame) -> DataFrame:
    """Return the ``opening``, ``part`` and ``messages`` of each conversation, collecting each thread into one row.

    On this path, messages are identified by their index in ``posts``.
    """

    def parse_post(post: Column) -> Column:
        def build_post(lines: Column) -> Column:
            entry = record(
                turn=post["message"]["turn"],
                role=post["role"],
                content=unquoted_text(lines),
            )
            return record(
                message=post["message"], entry=entry, passages=hashed_passages(lines)
            )

        return let(parse_lines(post["text"]), build_post)

    def assemble_conversations(posts: Column, links: Column) -> Column:
        def build_entry(i: Column, evidence_rank: Column) -> Column:
            return posts[i]["entry"].withField(
                "evidence", _evidence_label(evidence_rank)
            )

        def build_conversation(chain: Column) -> Column:
            context = F.array_compact(
                F.array(build_entry(links[chain[0]]["parent"], F.lit(None).cast("int")))
            )
            entries = F.transform(chain, lambda i: build_entry(i, links[i]["weakness"]))
            part = F.lit(0).cast("bigint")
            return record(
                opening=posts[chain[0]]["message"],
                part=part,
                messages=F.concat(context, entries),
            )

        return F.transform(let(links["parent"], _chains_in_thread), build_conversation)

    def process_thread(posts: Column) -> Column:
        return let(
            _links_in_thread(posts), lambda links: assemble_conversations(posts, links)
        )

    posts = F.sort_array(
        F.collect_set(F.struct(_message_key(), _role(), corpus.text().alias("text")))
    )
    threads = rows.repartition("conv_id").groupBy("conv_id").agg(posts.alias("posts"))
    return threads.select(
        F.inline(let(F.transform("posts", parse_post), process_thread))
    )


def _links_in_thread(posts: Column) -> Column:
    """Return each post's strongest ``parent`` link, from :func:`_infer_reply_links` or turn order, or null."""

    def match_quotes(quotes: Column, i: Column, originals: Column) -> Column:
        def match_quote(quote: Column) -> Column:
            def build_match(writers: Column) -> Column:
                source = record(level=quote["level"], origin=writers[0])
                match = record(
                    source=source, weight=_match_weight(quote["chars"], F.size(writers))
                )
                return F.when(F.get(writers, 0) < i, match)

            return let(
                F.filter(
                    originals,
                    lambda post: F.array_contains(post["hashes"], quote["hash"]),
                )["at"],
                build_match,
            )

        def sum_by_source(matches: Column) -> Column:
            def aggregate_source(source: Column) -> Column:
                weight = total(
                    F.filter(matches, lambda match: match["source"] == source)["weight"]
                )
                return record(
                    level=source["level"], weight=weight, origin=source["origin"]
                )

            return F.transform(F.array_distinct(matches["source"]), aggregate_source)

        return let(F.array_compact(F.transform(quotes, match_quote)), sum_by_source)

    def collect_candidates(originals: Column) -> Column:
        def infer_from_post(post: Column, i: Column) -> Column:
            quotes = F.filter(post["passages"], lambda passage: passage["level"] > 0)
            prev_turn = F.try_subtract(post["message"]["turn"], F.lit(1))
            prev_idx = F.array_max(
                F.filter(originals, lambda other: other["turn"] == prev_turn)["at"]
            )
            order_link = F.when(
                prev_idx.isNotNull(),
                record(message=i, weakness=F.lit(ORDER_EVIDENCE_RANK), parent=prev_idx),
            )
            return F.array_append(
                _infer_reply_links(i, match_quotes(quotes, i, originals)), order_link
            )

        return F.flatten(F.transform(posts, infer_from_post))

    def select_best_links(candidates: Column) -> Column:
        def select_for_post(_: Column, i: Column) -> Column:
            return F.array_min(F.filter(candidates, lambda link: link["message"] == i))

        return F.transform(posts, select_for_post)

    def extract_original_passages(post: Column, i: Column) -> Column:
        hashes = F.filter(post["passages"], lambda passage: passage["level"] == 0)[
            "hash"
        ]
        return record(at=i, turn=post["message"]["turn"], hashes=hashes)

    return let(
        let(F.transform(posts, extract_original_passages), collect_candidates),
        select_best_links,
    )


def _chains_in_thread(parents: Column) -> Column:
    """Group post indices into ordered reply chains, one per conversation.

    A post extends the chain that ends with its parent, or starts a new chain if there is none.
    """

    def add_post(chains: Column, i: Column) -> Column:
        def ends_with_parent(chain: Column) -> Column:
            return F.element_at(chain, -1).eqNullSafe(parents[i])

        extended = F.transform(
            chains,
            lambda chain: F.when(
                ends_with_parent(chain), F.array_append(chain, i)
            ).otherwise(chain),
        )
        return F.when(F.exists(chains, ends_with_parent), extended).otherwise(
            F.array_append(chains, F.array(i))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.size(parents) - 1),
        array_literal([], "array<int>"),
        add_post,
    )


def _build_long_thread_conversations(
    messages: DataFrame, part_messages: int
) -> DataFrame:
    """Produce the output of :func:`_build_short_thread_conversations` without collecting or sorting a whole thread."""
    links = staged(link_replies(messages))
    chains = _resolve_chain_roots(links).join(links, "message")
    members = chains.select("message", "opening", "distance", "evidence")
    context = chains.filter("distance = 0 AND parent IS NOT NULL").select(
        F.col("parent").alias("message"), "opening", F.lit(-1).alias("distance")
    )
    contents = messages.select(
        _message_key(),
        _role(),
        unquoted_text(parse_lines(corpus.text())).alias("content"),
    )
    entry = F.struct("message.turn", "role", "content", "evidence").alias("entry")
    return (
        members.unionByName(context, allowMissingColumns=True)
        .join(contents, "message")
        .groupBy(
            "opening",
            F.floor(F.greatest("distance", F.lit(0)) / part_messages).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("distance", entry)))["entry"].alias(
                "messages"
            )
        )
    )


def _link_by_quotes(parsed: DataFrame) -> DataFrame:
    """Apply :func:`_infer_reply_links` to all messages and return one candidate link per row."""
    passages = parsed.select("message", F.inline("passages")).withColumn(
        "passage", F.struct("message.conv_id", "hash")
    )
    quotes = passages.filter("level > 0").drop("hash")
    originals = bloom_filter(passages.filter("level = 0"), quotes, "passage").groupBy(
        "passage"
    )
    origins = originals.agg(
        F.min("message").alias("origin"), F.count("*").alias("writers")
    )
    return (
        quotes.join(staged(origins), "passage")
        .filter(F.col("origin") < F.col("message"))
        .groupBy("message", "level", "origin")
        .agg(F.sum(_match_weight(F.col("chars"), F.col("writers"))).alias("weight"))
        .groupBy("message")
        .agg(F.collect_list(F.struct("level", "weight", "origin")).alias("found"))
        .select(F.inline(_infer_reply_links(F.col("message"), F.col("found"))))
    )


def _link_by_turn_order(message_keys: DataFrame) -> DataFrame:
    def build_join_key(turn: Column) -> Column:
        return F.struct("message.conv_id", turn.alias("turn")).alias("slot")

    turn = F.col("message.turn")
    with_turn = message_keys.filter(turn.isNotNull())
    parents = staged(
        with_turn.groupBy(build_join_key(turn)).agg(F.max("message").alias("parent"))
    )
    replies = with_turn.select(
        "message", build_join_key(F.try_subtract(turn, F.lit(1)))
    ).join(parents, "slot")
    return replies.select(
        "message", "parent", F.lit(ORDER_EVIDENCE_RANK).alias("weakness")
    )


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Return each ``message`` with the root of its reply chain (``opening``) and its ``distance`` from that root.

    Uses pointer jumping: each iteration doubles how far back the unresolved messages point, so a chain of n messages
    takes log2(n) iterations.
    """
    first_replies = (
        links.filter("parent IS NOT NULL")
        .groupBy("parent")
        .agg(F.min("message").alias("message"))
    )
    pointers = links.select("message").join(first_replies, "message", "left")
    pointers = staged(
        pointers.select(
            "message",
            F.coalesce("parent", "message").alias("opening"),
            F.isnotnull("parent").cast("bigint").alias("distance"),
            F.isnull("parent").alias("settled"),
        )
    )
    resolved = []
    while not (unresolved := pointers.filter("NOT settled")).isEmpty():
        next_hops = union_all([pointers, *resolved]).toDF(
            "opening", "further", "more", "arrives"
        )
        resolved.append(pointers.filter("settled"))
        jumped = unresolved.join(next_hops, "opening").select(
            "message", "further", F.expr("distance + more"), "arrives"
        )
        pointers = staged(jumped.toDF(*pointers.columns))
    return union_all([pointers, *resolved]).drop("settled")
