import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from footfall.llm import jobs, reply_trees
from footfall.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    format_paths,
    format_trees,
)
from footfall.llm.reply_trees import select_best_paths, build_tree_edges
from footfall.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_colliding_columns
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
)

# All conversations in these tests are synthetic.
MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PATHS_SCHEMA = "conv_id bigint, branch int, score double, position bigint, role string, text string"


def collect_paths(df):
    rows = collect_sorted_rows(df, "conv_id", "branch", "position", "message_id")
    return {
        key: [row[3] for row in path]
        for key, path in groupby(rows, lambda row: row[:2])
    }


def reference_summary(conv_id, turns):
    turns = [(role or "", text or "") for role, text in turns]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript, len(loss_text), loss_digest


@pytest.mark.parametrize("branches", [2, None])
def test_branch_ranking_matches_brute_force(spark, as_if_large, branches):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(25):
        parents = [
            rng.choice([None, *range(max(0, node - 3), node)][node > 1 :])
            for node in range(conv_id + 1)
        ]
        scores = [float(rng.randint(-1, 2)) for _ in parents]
        rows += [
            (conv_id, node, parent, "user", "", scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(paths[:branches], 1)
        }
    assert (
        collect_paths(
            select_best_paths(
                build_tree_edges(make_df(spark, rows, MESSAGES_SCHEMA)), branches
            )
        )
        == expected
    )


def test_malformed_trees_produce_deterministic_paths(spark):
    edges = [
        (1, 1, 99, None),
        (1, 2, 1, float("nan")),
        (1, 3, 1, 1.0),
        (1, 3, 2, 0.5),
        (1, None, 1, 9.0),
    ]
    edges += [
        (2, 1, 2, 0.0),
        (2, 2, 3, 0.0),
        (2, 3, 1, 0.0),
        (2, 4, 3, 0.0),
        (2, 5, 5, 0.0),
        (2, 6, None, 0.0),
    ]
    edges += [(None, 1, None, 0.0), (None, 2, 1, 0.0), (None, 2, 1, 0.0)]
    messages_df = make_df(
        spark, [(*ids, None, None, score) for *ids, score in edges], MESSAGES_SCHEMA
    )
    actual = collect_paths(
        select_best_paths(build_tree_edges(add_colliding_columns(messages_df)), None)
    )
    assert actual == {(1, 1): [1, 3], (1, 2): [1, 2], (2, 1): [6], (None, 1): [1, 2]}


def test_formats_each_selected_branch_with_single_text_shuffle(spark):
    replies = [
        (1, node, 1, "assistant", text, score)
        for node, text, score in [(2, "a", 1), (3, "b", 3), (4, "c", 0)]
    ]
    formatted_df = format_trees(
        make_df(spark, [(1, 1, None, "user", "q", 0), *replies], MESSAGES_SCHEMA),
        branches=2,
    )
    assert collect_sorted_rows(formatted_df, "branch", "text") == [
        (1, "<s>[INST]q[/INST]b</s>"),
        (2, "<s>[INST]q[/INST]a</s>"),
    ]
    assert get_executed_plan(formatted_df).partition("Union")[0].count("Exchange") == 1


def test_template_renders_text_and_loss_mask(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "é</s>"),
        ("assistant", "[INST] 😀"),
        ("tool", "42"),
        ("assistant", None),
    ]
    (row,) = format_paths(
        make_df(
            spark,
            [(1, 1, 0.0, position, *turn) for position, turn in enumerate(turns)],
            PATHS_SCHEMA,
        )
    ).collect()
    assert (
        row.text
        == r"<s>[SYSTEM]Be brief.[/SYSTEM][INST]é<\/s>[/INST][\INST] 😀</s>[ROLE]tool[/ROLE]42[/TURN]</s>"
    )
    assert [row.text[span.start :][: span.length] for span in row.loss_spans] == [
        r"[\INST] 😀",
        "",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(begin="^bos", assistant_end="<|end|>")]
)
def test_escaping_prevents_control_string_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\\\<[]/\n$é😀",
        "/s>",
        "s>",
        "INST]",
        "user",
        "\ufeff",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "system"]
    chats = [
        [
            (rng.choice([*roles, make_adversarial_text()]), make_adversarial_text())
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, 1, 0.0, position, *turn)
        for conv_id, turns in enumerate(chats)
        for position, turn in enumerate(turns)
    ]
    formatted_df = format_paths(make_df(spark, rows, PATHS_SCHEMA), template)
    text, spans = col("text"), col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id", template.parse(text), template.loss_texts(text, spans)
    )
    for conv_id, turns, loss_texts in parsed_df.collect():
        assert list(map(tuple, turns)) == chats[conv_id]
        assert loss_texts == [
            text for role, text in chats[conv_id] if role == "assistant"
        ]


@pytest.mark.parametrize("begin", ["", "<", "<<SYS>>", "[INST", "\\s"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(begin=begin)


def test_edge_case_and_long_conversations_round_trip(spark, assert_native):
    chats = {
        1: [
            (position, "assistant", text)
            for position, text in enumerate(
                [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
            )
        ],
        2: [
            (0, "system", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (5, None, "c"),
            (None, "assistant", "d"),
        ],
        3: [
            (2 * position - 9, ("user", "assistant")[position % 2], str(position))
            for position in range(70)
        ],
        None: [(0, "user", "</s>[INST] ok [/INST]")],
    }
    turns_df = make_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, chat in chats.items()
            for turn in reversed(chat)
        ],
        TURNS_SCHEMA,
    )
    summary_df = jobs.check_formatting(add_colliding_columns(turns_df))
    expected = [
        reference_summary(conv_id, [turn[1:] for turn in chat])
        for conv_id, chat in chats.items()
    ]
    assert collect_sorted_rows(summary_df.drop("formatted_chars")) == expected
    assert_native(summary_df)


def test_splitting_large_trees_across_partitions_preserves_results(
    spark, as_if_large, monkeypatch, assert_native
):
    rows = [(1, 0, None, "user", "alone", 0.0)]
    for conv_id in (2, None):
        rows += [
            (conv_id, node, 0 if node else None, "assistant", str(node % 50), node % 7)
            for node in range(200)
        ]
    messages_df = add_colliding_columns(make_df(spark, rows, MESSAGES_SCHEMA))
    expected = collect_sorted_rows(format_trees(messages_df, None))
    monkeypatch.setattr(reply_trees, "TASK_MESSAGES", 20)
    formatted_df = format_trees(messages_df, None)
    assert collect_sorted_rows(formatted_df) == expected
    assert max(
        collect_sorted_rows(
            formatted_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .count(),
            "count",
        )
    ) < (100,)
    assert_native(formatted_df)


def test_splits_long_conversation_into_parts(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(reply_trees, "TASK_MESSAGES", 5)
    turns = [
        (None, turn, "assistant", f"{turn},") for turn in [*range(-3, 20), 19, None]
    ] + [(1, 0, "user", "q")]
    template = ChatTemplate()
    formatted_df = format_conversations(
        add_colliding_columns(make_df(spark, turns[::-1], TURNS_SCHEMA)),
        template,
        part_turns=10,
    )
    loss_texts_df = formatted_df.select(
        "conv_id", "part", template.loss_texts(col("text"), col("loss_spans"))
    )
    texts = [text for *_, text in turns[:-1]]
    assert collect_sorted_rows(loss_texts_df) == [
        (1, 0, []),
        (None, 0, texts[:10]),
        (None, 1, texts[10:20]),
        (None, 2, texts[20:]),
    ]


def test_conversations_table_round_trips(spark, shop_dir):
    rows = run_duckdb_query(
        "SELECT conv_id, role, text FROM conversations ORDER BY conv_id, turn", shop_dir
    )
    chats = groupby(rows, lambda row: row[0])
    expected = [
        reference_summary(conv_id, [row[1:] for row in turns])
        for conv_id, turns in chats
    ]
    summary_df = jobs.check_formatting(read_table(spark, shop_dir, "conversations"))
    assert collect_sorted_rows(summary_df.drop("formatted_chars")) == expected


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).collect() == []
