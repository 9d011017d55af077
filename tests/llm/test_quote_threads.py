"""Tests for linking replies by quoted text and ordering threads depth-first. All messages are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from rooftree.llm import quote_threads
from rooftree.llm.quote_threads import format_conversations, thread_messages
from tests.helpers import collect_multiset, get_physical_plan
from tests.llm.samples import prose

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIGNATURE = "Sent from a device with a very long and entirely unremarkable name."


def test_threads_messages_across_quote_styles(frame):
    code = "Like so:\n```\n>>> print(1)\n```"
    turns = [
        f"Which oven is best?\nAnd how hot\nshould it be?\n\n{SIGNATURE}",
        f"On Monday, Ada wrote:\r\n> Which oven is best?\r\nA stone one.\n\n{SIGNATURE}",
        "Ada wrote:\n\n>   and HOW\n> hot should\n> it be\nVery hot.",
        f"Bo wrote:\n> Ada wrote:\n> > Which oven is best?\n> A stone one.\n>\n> {SIGNATURE}\n\n  Agreed.",
        "> A lost message.\n>> Very hot.\nNot that hot.\n> More of the lost one.\nReally.",
        code,
        "> Written only later.\nAs my aunt wrote:\nkeep it simple > fancy.",
        "Written only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(turns)]
    rows += [(2, 0, "user", "Hi."), (2, 1, "user", "> Very hot.")]
    threaded_df = thread_messages(frame(MESSAGES_SCHEMA, rows))
    assert sorted(map(tuple, threaded_df.drop("role").collect())) == [
        (1, 0, 0, 0, None, None, turns[0]),
        (1, 1, 1, 1, 0, 1, f"A stone one.\n\n{SIGNATURE}"),
        (1, 2, 2, 3, 1, 1, "  Agreed."),
        (1, 3, 1, 2, 0, 1, "Very hot."),
        (1, 4, 2, 4, 2, 2, "Not that hot.\nReally."),
        (1, 5, 3, 5, 4, None, code),
        (1, 6, 4, 6, 5, None, "As my aunt wrote:\nkeep it simple > fancy."),
        (1, 7, 5, 7, 6, None, "Written only later."),
        (2, 0, 0, 0, None, None, "Hi."),
        (2, 1, 1, 1, 0, None, ""),
    ]
    assert "Python" not in get_physical_plan(format_conversations(threaded_df))


def test_matches_single_quoted_sentence_in_cjk_and_latin_text(frame):
    turns = [
        "窑很热。面包好了吗？",
        "Bake for 1.5 hours! Then wait.",
        "Right.",
        "> 面包好了吗\n好了。",
        "> bake for 1.5 hours\nWhy?",
    ]
    rows = [
        (1, turn, "user", text) for turn, text in enumerate([*turns, "> 5 hours\nNo."])
    ]
    threaded_df = (
        thread_messages(frame(MESSAGES_SCHEMA, rows))
        .where("turn > 2")
        .select("turn", "parent_turn", "quote_level")
    )
    assert collect_multiset(threaded_df) == Counter(
        [(3, 0, 1), (4, 1, 1), (5, 4, None)]
    )


@pytest.mark.parametrize("links_per_row", [299, 300])
def test_large_thread_is_ordered_depth_first_and_split_into_parts(
    frame, as_if_large, monkeypatch, links_per_row
):
    monkeypatch.setattr(quote_threads, "LINKS_PER_ROW", links_per_row)
    rng = Random(15)
    texts = [f"Message {turn} says {prose(rng, 6)}" for turn in range(300)]
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 300)
    }
    replies = defaultdict(list)
    for turn, parent in parents.items():
        replies[parent].append(turn)

    def traverse_preorder(turn):
        return [
            turn,
            *(
                descendant
                for reply in replies[turn]
                for descendant in traverse_preorder(reply)
            ),
        ]

    rows = [
        (9, turn, "user", f"> {texts[parents[turn]]}\n{text}" if turn else text)
        for turn, text in enumerate(texts)
    ]
    parts = (
        format_conversations(
            thread_messages(frame(MESSAGES_SCHEMA, rows)), "%s: %s\n", 128
        )
        .orderBy("part")
        .collect()
    )
    assert [(part.n_messages, part.n_linked) for part in parts] == [
        (128, 127),
        (128, 128),
        (44, 44),
    ]
    assert [turn for part in parts for turn in part.turns] == traverse_preorder(0)
    assert "".join(part.chat for part in parts) == "".join(
        f"user: {texts[turn]}\n" for turn in traverse_preorder(0)
    )


def test_orders_all_threads_depth_first_and_uses_tree_walk_only_for_long_threads(
    frame, at_either_size, monkeypatch
):
    rng, rows, expected = Random(18), [], []
    for conv_id, size in [(None, 24), (1, 1), (2, 6), (3, 7), (4, 2)]:
        paths = [[0]]
        for turn in range(1, size):
            paths.append([*rng.choice(paths), turn])
        for position, (*ancestors, turn) in enumerate(sorted(paths)):
            parent = ancestors[-1] if ancestors else None
            rows.append((conv_id, turn, "user", f"> Note {parent}.\nNote {turn}."))
            expected.append((conv_id, position, len(ancestors), turn, parent))

    original_walk = quote_threads._ordered_by_walk
    walk_row_counts = []
    monkeypatch.setattr(quote_threads, "LINKS_PER_ROW", 6)
    monkeypatch.setattr(
        quote_threads,
        "_ordered_by_walk",
        lambda links: walk_row_counts.append(links.count()) or original_walk(links),
    )
    threaded_df = thread_messages(frame(MESSAGES_SCHEMA, rows))
    assert collect_multiset(
        threaded_df.select("conv_id", "position", "depth", "turn", "parent_turn")
    ) == Counter(expected)
    assert walk_row_counts == [24 + 7]


def test_handles_nulls_duplicates_and_very_long_texts(frame):
    long_text = prose(Random(16), 100_000)
    rows = [
        (None, None, None, None),
        (None, 1, "a", "Same."),
        (None, 1, "a", "Same."),
        (None, 2, "b", "> Same.\nYes."),
        (5, 0, "a", long_text),
        (5, 1, "b", ">" * 50_000),
        (5, 2, "c", "> " + long_text.replace("\n", "\n> ") + "\nToo long."),
    ]
    messages_df = frame(MESSAGES_SCHEMA, rows).withColumns(
        {"message": lit(0), "lines": lit(0), "_range": lit(0)}
    )
    chats_df = format_conversations(thread_messages(messages_df), "[%s %s]").select(
        "conv_id", "chat"
    )
    expected = [
        (None, "[a Same.][a Same.][b Yes.][unknown ]"),
        (5, f"[a {long_text}][b ][c Too long.]"),
    ]
    assert collect_multiset(chats_df) == Counter(expected)


def test_empty_input_returns_no_rows(frame):
    assert (
        format_conversations(thread_messages(frame(MESSAGES_SCHEMA, []))).collect()
        == []
    )
