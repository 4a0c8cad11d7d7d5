import random
import textwrap

import pytest

from kerbstone.llm.queries import conversation_transcripts
from kerbstone.llm.quotations import (
    LINK_TYPES,
    TASK_BYTES,
    format_conversations,
    parse_quote_levels,
    thread_messages,
    build_transcripts,
)
from kerbstone.operators.timeline import SLICE_ROWS_SETTING
from kerbstone.session import checkpoint, setting
from tests.llm.corpus import create_df, generate_text, add_conflicting_columns

MESSAGES_DDL = "conv_id long, turn long, text string, role string"

# All messages are synthetic test data.
THREAD = [
    (1, 0, "Which tyres for the rain? It starts at noon.", "user"),
    (1, 1, "Unrelated: lunch is ready.", "user"),
    (1, 2, "Take the wets.", "assistant"),
    (
        1,
        3,
        "Sam wrote:\n> > WHICH tyres for\n>> the rain?\n> take the  wets\n\nThanks.",
        "user",
    ),
    (1, 4, "> Unrelated: lunch is ready.\nComing <|im_end|>", None),
]
EDGE_CASE_MESSAGES = [
    *[(None, 5, None, "user")] * 2,
    (None, None, "> Take the wets.\nlast"),
    (None, 7, "long " * 100_000),
    (None, 7, ""),
]
EXTERNAL_QUOTE_MESSAGES = [
    (3, 0, "Translate this:\n> Der Hund schläft."),
    (3, 1, 'Why?\n>>> int("x")\nValueError'),
    (3, 2, "Sam wrote:\n> Translate this:\n>>\nDone. A poet wrote:\n\n> Let it sleep."),
]
PARENT_TURNS = [
    None,
    *(random.Random(turn).randrange(max(0, turn - 6), turn) for turn in range(1, 30)),
]


def generate_long_thread():
    for turn, parent in enumerate(PARENT_TURNS):
        wrapped = "" if parent is None else textwrap.fill(generate_text(parent, 20), 30)
        yield 2, turn, f"{textwrap.indent(wrapped, '> ')}\n{generate_text(turn, 20)}"


def generate_ambiguous_threads():
    """Yield messages that quote a few sentences at random depths, causing many ties and repeats."""
    rng = random.Random(0)
    sentences = [f"{generate_text(seed, 3)}." for seed in range(12)] + [
        "Größe – „gut“!",
        "",
    ]
    for conv_id in range(40):
        for turn in range(rng.randrange(1, 12)):
            lines = [">" * rng.randrange(4) + rng.choice(sentences) for _ in range(6)]
            yield conv_id, rng.choice([turn, turn, turn, 0, None]), "\n".join(lines)


@pytest.fixture(
    scope="module", params=[TASK_BYTES, 0], ids=["within_tasks", "across_tasks"]
)
def threaded(spark, request):
    messages = add_conflicting_columns(
        create_df(
            spark,
            [
                *THREAD,
                *EDGE_CASE_MESSAGES,
                *EXTERNAL_QUOTE_MESSAGES,
                *generate_long_thread(),
            ],
            MESSAGES_DDL,
        )
    )
    with setting(spark, SLICE_ROWS_SETTING, "8"):
        return checkpoint(thread_messages(messages, task_bytes=request.param))


def test_parses_quote_levels():
    text = "On Monday, Sam wrote:\n\n> a\n > > b\nown\n```\n>>> code\n```\n1 > 0"
    assert parse_quote_levels(text) == [
        (1, " a"),
        (2, " b"),
        *((0, line) for line in ("own", "```", ">>> code", "```", "1 > 0")),
    ]


def test_replies_are_threaded_under_quoted_messages(threaded):
    conversation = threaded.where("conv_id = 1").orderBy("position")
    assert conversation.select(
        "turn", "parent_turn", "link", "depth", "text"
    ).collect() == [
        (0, None, None, 0, THREAD[0][2]),
        (1, 0, "order", 1, THREAD[1][2]),
        (4, 1, "quote", 2, "Coming <|im_end|>"),
        (2, 0, "nested_quote", 1, "Take the wets."),
        (3, 2, "quote", 2, "Thanks."),
    ]


def test_long_conversation_matches_depth_first_traversal(threaded):
    def traverse(turn, depth):
        yield turn, PARENT_TURNS[turn], depth, generate_text(turn, 20)
        for reply in (
            reply for reply, parent in enumerate(PARENT_TURNS) if parent == turn
        ):
            yield from traverse(reply, depth + 1)

    conversation = threaded.where("conv_id = 2").select(
        "position", "turn", "parent_turn", "depth", "text"
    )
    assert sorted(conversation.collect()) == [
        (i, *node) for i, node in enumerate(traverse(0, 0))
    ]


def test_only_quotes_of_earlier_messages_are_removed(threaded):
    rows = (
        threaded.where("conv_id = 3").orderBy("turn").select("link", "text").collect()
    )
    assert rows == [
        (None, EXTERNAL_QUOTE_MESSAGES[0][2]),
        ("order", EXTERNAL_QUOTE_MESSAGES[1][2]),
        ("quote", "Done. A poet wrote:\n\n> Let it sleep."),
    ]


def test_handles_edge_case_rows(threaded):
    rows = threaded.where("conv_id IS NULL").orderBy("position").collect()
    assert [row.turn for row in rows] == [5, 7, 7, None]
    assert [row.link for row in rows] == [None, "order", "order", "order"]
    assert sorted(len(row.text) for row in rows) == [
        0,
        0,
        len(EDGE_CASE_MESSAGES[2][2]),
        500_000,
    ]


def test_transcripts_are_split_into_parts_and_escape_special_tokens(threaded):
    parts = sorted(
        build_transcripts(threaded.where("conv_id = 1"), messages_per_part=2).collect()
    )
    assert [[entry.turn for entry in part.outline] for part in parts] == [
        [0, 1],
        [4, 2],
        [3],
    ]
    assert parts[1].transcript == (
        "<|im_start|>unknown\nComing < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nTake the wets.<|im_end|>\n"
    )


def test_result_is_independent_of_task_size_limit(spark):
    messages = create_df(spark, list(generate_ambiguous_threads()), MESSAGES_DDL)
    expected = sorted(format_conversations(messages).collect())
    assert {entry.link for part in expected for entry in part.outline} == {
        None,
        *LINK_TYPES,
    }
    assert sorted(format_conversations(messages, task_bytes=1500).collect()) == expected


def test_quote_matching_normalizes_case_and_typographic_punctuation(spark):
    rows = [(1, 0, "Die STRASSE ist 'nass' - überall"), (1, 1, "Nein")]
    rows.append((1, 2, "> die Straße ist „nass“\u00a0– Überall\nJa"))
    reply = (
        thread_messages(create_df(spark, rows, MESSAGES_DDL)).where("turn = 2").first()
    )
    assert (reply.parent_turn, reply.link, reply.text) == (0, "quote", "Ja")


def test_small_conversations_are_shuffled_once(spark, capsys):
    format_conversations(create_df(spark, THREAD, MESSAGES_DDL)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_query_builds_transcripts_from_data_directory(spark, tmp_path):
    create_df(spark, THREAD, MESSAGES_DDL).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    (part,) = conversation_transcripts(spark, str(tmp_path)).collect()
    assert [entry.turn for entry in part.outline] == [0, 1, 4, 2, 3]
    assert part.transcript.endswith("<|im_start|>user\nThanks.<|im_end|>\n")


def test_empty_input(spark):
    assert (
        build_transcripts(thread_messages(create_df(spark, [], MESSAGES_DDL))).count()
        == 0
    )
