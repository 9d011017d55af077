"""Convert email and forum threads to chats, using quoted text to link replies. Runs entirely in the JVM.

Lines starting with ``>`` are quotes, nested one level per marker. Quoted and original passages are
normalised, hashed and joined to find the source message of each quote. The resulting reply tree is
traversed depth first, so every reply comes after its parent.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    every,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    rtrim,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from rooftree.llm.columns import or_empty
from rooftree.llm.graphs import linked_list_prefix_sums
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.ordering import with_row_number
from rooftree.sources.scratch import materialize

MESSAGES_PER_PART = 64

# Conversations with up to this many messages have their links sorted within a single row. Longer ones use
# a distributed traversal that gives the same result.
LINKS_PER_ROW = 1024

# Format string for one chat message: role, then text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

# The attribution line that an email client inserts before a quote, in English, German, French or Spanish.
_ATTRIBUTION = r"(?iU)\b(wrote|writes|said|schrieb\b.{0,120}|a écrit|escribió)\s?:\s*$"
_QUOTE_MARKS = r"^[ \t>]*"
_NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
_BEFORE_FENCE = r"\n(?=```[^`\n]*+(?!`))"
_SENTENCE_END = r"[.!?]\s"

# Chinese and Japanese sentence terminators, which are not followed by a space.
_WIDE_SENTENCE_ENDS = "。！？"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link and order the messages (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    Each row is returned with quotes and attribution lines stripped from its text, along with
    ``parent_turn``, the turn it replies to; ``quote_level``, the level of the quote that identified the parent;
    its ``depth`` in the tree; and its ``position`` in reply order. Depth and position are zero-based.

    A message's parent is the earlier message that its shallowest matched quote came from. Ties are broken by
    the length of quoted text unique to each candidate, then total quoted length, then the later turn. A passage
    written in several messages is attributed to the first. A message with no matched quote replies to the
    previous message and has a null quote level. Fenced code is never treated as a quote.

    Null text is treated as empty, null turns sort last, and rows with a null ``conv_id`` form one conversation.
    Equal turns are ordered by role and a hash of the text, and duplicate rows remain separate messages. Other
    columns are ignored.
    """
    parsed = _parse_messages(messages)
    ordered_links = _with_reply_order(
        materialize(_build_reply_links(parsed), "replies").rows
    )
    return (
        parsed.hint("merge")
        .join(ordered_links, "message")
        .select(
            "conv_id",
            "position",
            "depth",
            "turn",
            "parent_turn",
            "quote_level",
            "role",
            "text",
        )
    )


def format_conversations(
    threaded: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Aggregate the output of ``thread_messages`` into ``conv_id``, ``part``, ``turns`` and the ``chat`` text.

    Conversations are split into parts of up to ``messages_per_part`` messages, so no row or task has to hold
    a whole one. ``n_messages`` counts a part's messages, and ``n_linked`` counts those linked by a quote.
    """
    formatted = format_string(template, coalesce("role", lit(UNKNOWN_ROLE)), "text")
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", formatted.alias("written")))
    )
    parts = threaded.groupBy(
        "conv_id", floor(col("position") / messages_per_part).alias("part")
    )
    return parts.agg(
        count("*").alias("n_messages"),
        count("quote_level").alias("n_linked"),
        sorted_messages["turn"].alias("turns"),
        array_join(sorted_messages["written"], "").alias("chat"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Materialize each ``message`` id with its unquoted ``text`` and ``passages``. Quotes are kept only as hashes."""
    keys = ["conv_id", "turn", "role"]
    lines = col("lines")
    numbered = with_row_number(
        messages.select(*keys, "text", xxhash64("text").alias("tie")),
        [*keys, "tie"],
        "message",
    )
    with_lines = numbered.withColumn("lines", _parse_lines("text")).withColumn(
        "lines", _drop_attribution_lines(lines)
    )
    unquoted_lines = F.filter(lines, lambda line: line["level"] == 0)["body"]
    text = btrim(array_join(unquoted_lines, "\n"), lit("\n"))
    parsed = with_lines.select(
        *keys, "message", text.alias("text"), _extract_passages(lines).alias("passages")
    )
    return materialize(parsed, "messages").rows


def _parse_lines(text: str) -> Column:
    """Parse each line into its quote ``level`` and its ``body`` without quote markers."""

    def parse_line(line: Column, in_code_block: Column) -> Column:
        n_markers = regexp_count(regexp_extract(line, _QUOTE_MARKS, 0), lit(">"))
        quoted = struct(
            n_markers.alias("level"), ltrim(line, lit(" \t>")).alias("body")
        )
        unquoted = struct(lit(0).alias("level"), line.alias("body"))
        return when(
            ~in_code_block & ltrim(line, lit(" \t")).startswith(">"), quoted
        ).otherwise(unquoted)

    # Literal substring searches are much cheaper than a regex scan of the text.
    full_text = concat(lit("\n"), replace(or_empty(text), lit("\r\n"), lit("\n")))
    segments = when(
        col(text).contains("```"), split(full_text, _BEFORE_FENCE)
    ).otherwise(array(full_text))
    return flatten(
        transform(
            segments,
            lambda segment, index: transform(
                split(segment, "\n"), lambda line: parse_line(line, index % 2 == 1)
            ),
        )
    )


def _drop_attribution_lines(lines: Column) -> Column:
    def is_attribution(line: Column, index: Column) -> Column:
        next_line = get(lines, index + 1)
        level_after_blank = when(
            next_line["body"] == "", get(lines, index + 2)["level"]
        )
        next_level = greatest(next_line["level"], level_after_blank, lit(0))
        return (next_level > line["level"]) & line["body"].rlike(_ATTRIBUTION)

    return F.filter(lines, lambda line, index: ~is_attribution(line, index))


def _extract_passages(lines: Column) -> Column:
    """Return the quote ``level``, ``hash`` and ``length`` of each sentence in a message.

    A multi-line sentence is hashed both whole and line by line, so a quote matches whether it is a single
    line or has been rewrapped. Text is lowercased and reduced to letters and digits first.
    """

    def prefix_with_level(line: Column) -> Column:
        return concat_ws(" ", line["level"].cast("string"), line["body"])

    def unwrap_line(line: Column, index: Column) -> Column:
        previous = get(lines, index - 1)
        sentence_ended = right(rtrim(previous["body"]), lit(1)).isin("", ".", "!", "?")
        is_continuation = (previous["level"] == line["level"]) & ~sentence_ended
        return when(is_continuation, concat(lit(" "), line["body"])).otherwise(
            concat(lit("\n"), prefix_with_level(line))
        )

    def hash_sentences(segment: Column) -> Column:
        level = substring_index(segment, " ", 1).cast("int").alias("level")
        body = ltrim(segment, lit(digits))
        for terminator in _WIDE_SENTENCE_ENDS:
            body = replace(body, lit(terminator), lit("! "))
        sentences = split(body, _SENTENCE_END)
        normalised = transform(
            sentences,
            lambda sentence: regexp_replace(lower(sentence), _NOT_ALPHANUMERIC, ""),
        )
        return transform(
            array_remove(normalised, ""),
            lambda text: struct(
                level, xxhash64(text).alias("hash"), length(text).alias("length")
            ),
        )

    unwrapped = array_remove(
        split(array_join(transform(lines, unwrap_line), ""), "\n"), ""
    )
    return flatten(
        transform(
            array_union(unwrapped, transform(lines, prefix_with_level)), hash_sentences
        )
    )


def _match_quotes_to_parents(messages: DataFrame) -> DataFrame:
    """Join each quoted passage to the earlier ``parent`` it came from, flagging whether it is ``unique`` to it."""
    passages = messages.select("conversation", "message", "turn", inline("passages"))
    sources = (
        passages.where(col("level") == 0)
        .groupBy("conversation", "hash")
        .agg(
            F.min("message").alias("parent"),
            F.min("turn").alias("parent_turn"),
            (F.min("message") == F.max("message")).alias("unique"),
        )
    )
    # Materializing the sources lets Spark split the skewed partition of a heavily quoted passage.
    quotes = passages.where(col("level") > 0).hint("merge")
    matches = quotes.join(
        materialize(sources, "authors").rows, ["conversation", "hash"]
    )
    return matches.where(col("parent") < col("message")).drop("turn", "hash")


def _build_reply_links(parsed: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``conversation``, ``parent``, ``parent_turn`` and ``quote_level``.

    Two fallback candidates are added: the previous message and a null parent. Nulls rank lowest, so any
    matched quote outranks the previous message, and only the root message ends up with a null parent.
    """
    messages = parsed.withColumn("conversation", struct("conv_id"))
    sequential_links = messages.selectExpr(
        "conversation",
        "message + 1 AS message",
        "message AS parent",
        "turn AS parent_turn",
    )
    fallbacks = sequential_links.unionByName(
        messages.select("conversation", "message"), allowMissingColumns=True
    )
    candidates = (
        _match_quotes_to_parents(messages)
        .unionByName(fallbacks, allowMissingColumns=True)
        .repartition("message")
    )
    scores = candidates.groupBy(
        "conversation", "message", "level", "parent", "parent_turn"
    ).agg(
        F.sum(col("length") * col("unique").cast("int")).alias("unique_length"),
        F.sum("length").alias("length"),
    )
    best_candidates = scores.groupBy("conversation", "message").agg(
        F.max(
            struct(-col("level"), "unique_length", "length", "parent", "parent_turn")
        ).alias("best"),
        F.min("level").alias("quote_level"),
        every(isnotnull("parent")).alias("past_the_end"),
    )
    links = best_candidates.where(~col("past_the_end"))
    return links.select(
        "conversation", "message", "best.parent", "best.parent_turn", "quote_level"
    )


def _with_reply_order(links: DataFrame) -> DataFrame:
    """Add each message's depth-first ``position`` and ``depth`` in its reply tree to the materialized links."""
    sizes = links.groupBy("conversation").count()
    long_threads = materialize(
        sizes.where(col("count") > LINKS_PER_ROW).drop("count"), "long-threads"
    )
    if not long_threads.n_rows:
        return _with_reply_order_by_path(links)
    short_links, long_links = (
        join_many_to_one(links, long_threads.rows, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    ordered_long_links = _ordered_by_walk(
        materialize(long_links.drop("conversation"), "long-replies").rows
    )
    return _with_reply_order_by_path(short_links).unionByName(ordered_long_links)


def _with_reply_order_by_path(links: DataFrame) -> DataFrame:
    """Implement ``_with_reply_order`` for short conversations. Sorting paths from the root gives depth-first order."""
    link = struct("message", "parent", "parent_turn", "quote_level")
    threads = links.groupBy("conversation").agg(
        sort_array(collect_list(link)).alias("thread")
    )
    thread = col("thread")

    def append_path(paths: Column, reply: Column) -> Column:
        parent_path = get(paths, (reply["parent"] - thread[0]["message"]).cast("int"))
        return array_append(
            paths, array_append(coalesce(parent_path, array()), size(paths))
        )

    def with_position_and_depth(path: Column, position: Column) -> Column:
        reply = get(thread, element_at(path, -1))
        return reply.withField("position", position.cast("bigint")).withField(
            "depth", size(path).cast("bigint") - 1
        )

    paths = aggregate(thread, array().cast("array<array<int>>"), append_path)
    return threads.select(inline(transform(sort_array(paths), with_position_and_depth)))


def _ordered_by_walk(links: DataFrame) -> DataFrame:
    """Implement ``_with_reply_order`` for conversations of any length, using an Euler tour.

    The tour enters a message at item ``2 * message`` and exits it at item ``2 * message + 1``. Each step
    points to its predecessor, so the tour is a linked list regardless of the tree's width or depth.
    """
    message = col("message")
    replies = links.where(isnotnull("parent")).select("parent", "message")
    siblings = with_row_number(replies, ["parent", "message"], "place")
    previous_siblings = siblings.select(
        "parent", (col("place") + 1).alias("place"), message.alias("elder")
    )
    last_children = replies.groupBy(col("parent").alias("message")).agg(
        F.max("message").alias("youngest")
    )

    def build_steps(
        df: DataFrame,
        item: Column,
        previous: Column,
        position_delta: int,
        depth_delta: int,
    ) -> DataFrame:
        return df.select(item, previous, lit(position_delta), lit(depth_delta)).toDF(
            "item", "previous", "position", "depth"
        )

    roots = build_steps(
        links.where(isnull("parent")), 2 * message, lit(None).cast("bigint"), 0, 0
    )
    entry_predecessor = coalesce(2 * col("elder") + 1, 2 * col("parent"))
    entries = build_steps(
        siblings.join(previous_siblings, ["parent", "place"], "left"),
        2 * message,
        entry_predecessor,
        1,
        1,
    )
    exit_predecessor = coalesce(2 * col("youngest") + 1, 2 * message)
    exits = build_steps(
        replies.join(last_children, "message", "left"),
        2 * message + 1,
        exit_predecessor,
        0,
        -1,
    )

    prefix_sums = linked_list_prefix_sums(
        roots.unionByName(entries).unionByName(exits), ["position", "depth"]
    )
    positions = (
        prefix_sums.where(col("item") % 2 == 0)
        .withColumn("message", shiftright("item", 1))
        .drop("item")
    )
    return links.join(positions, "message")
