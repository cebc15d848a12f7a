"""Format conversations as training text with a loss mask, and parse them back, using only built-in Spark functions.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST]Hi!</s>[ROLE]tool[/ROLE]42[/TURN]

A control token inside message text or a role name is escaped by inserting a backslash after its first character, in
addition to any already there. This prevents a message from closing its turn or injecting another, and unescaping
restores the original exactly.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from footfall.frames import union_by_name
from footfall.llm.reply_trees import (
    select_best_paths,
    build_chain_edges,
    build_tree_edges,
    join_message_texts,
)
from footfall.llm.text import let, text_or_empty

TRAINED_ROLE = "assistant"
TURNS_PER_PART = 50_000


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control tokens. Assistant turns have no opening token, and roles without their own pair are written by name."""

    begin: str = "<s>"
    system: tuple[str, str] = ("[SYSTEM]", "[/SYSTEM]")
    user: tuple[str, str] = ("[INST]", "[/INST]")
    assistant_end: str = "</s>"
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")

    def __post_init__(self):
        tokens = self.controls
        reserved_chars = {token[:1] for token in tokens} | {"\\"}
        has_invalid_token = any(
            len(token) < 2 or token[0] == "\\" or reserved_chars & set(token[1:])
            for token in tokens
        )
        if has_invalid_token or any(
            sum(other.startswith(token) for other in tokens) > 1 for token in tokens
        ):
            raise ValueError(
                "Control strings may not begin one another, nor hold any of their first characters"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, *self.system, *self.user, self.assistant_end, *self.other

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._heads(backslash=""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._heads(backslash=r"\\"), "$1")

    def opener(self, role: Column) -> Column:
        role_header = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        return self._by_role(role, self.system[0], self.user[0], "").otherwise(
            role_header
        )

    def closer(self, role: Column) -> Column:
        return self._by_role(
            role, self.system[1], self.user[1], self.assistant_end
        ).otherwise(self.other[2])

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with ``role`` and unescaped ``text``."""

        def parse_turn(segment: Column) -> Column:
            def strip_prefix(prefix: str) -> Column:
                return substr(segment, lit(len(prefix) + 1))

            def build_turn(role: Column, text: Column) -> Column:
                return struct(role.alias("role"), self.unescape(text).alias("text"))

            role_name, text = (
                substring_index(strip_prefix(self.other[0]), self.other[1], side)
                for side in (1, -1)
            )
            return (
                when(
                    segment.startswith(self.user[0]),
                    build_turn(lit("user"), strip_prefix(self.user[0])),
                )
                .when(
                    segment.startswith(self.system[0]),
                    build_turn(lit("system"), strip_prefix(self.system[0])),
                )
                .when(
                    segment.startswith(self.other[0]),
                    build_turn(self.unescape(role_name), text),
                )
                .otherwise(build_turn(lit(TRAINED_ROLE), segment))
            )

        turn_end_pattern = "|".join(
            map(
                re.escape,
                (self.system[1], self.user[1], self.assistant_end, self.other[2]),
            )
        )
        segments = split(substr(formatted, lit(len(self.begin) + 1)), turn_end_pattern)
        return let(
            segments, lambda arr: transform(F.slice(arr, 1, size(arr) - 1), parse_turn)
        )

    def loss_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def extract_spans(data: Column) -> Column:
            return transform(
                spans,
                lambda span: data.substr(span.start_byte + 1, span.n_bytes).cast(
                    "string"
                ),
            )

        return transform(
            let(formatted.cast("binary"), extract_spans),
            lambda text: self.unescape(text),
        )

    def _heads(self, backslash: str) -> str:
        """Build a regex that captures a control token's first character, however many backslashes follow it."""
        first_chars = "".join(sorted({re.escape(token[0]) for token in self.controls}))
        token_pattern = "|".join(
            rf"{re.escape(token[0])}\\*+{re.escape(token[1:])}"
            for token in self.controls
        )
        return f"(?=[{first_chars}])(?={token_pattern})([{first_chars}]){backslash}"

    @staticmethod
    def _by_role(role: Column, system: str, user: str, assistant: str) -> Column:
        return (
            when(role == "system", system)
            .when(role == "user", user)
            .when(role == TRAINED_ROLE, assistant)
        )


def format_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``format_paths`` to the paths that ``select_best_paths`` returns for each reply tree."""
    path_dfs = join_message_texts(
        select_best_paths(build_tree_edges(messages), branches), messages
    )
    return union_by_name(
        format_paths(paths, template, part_turns) for paths in path_dfs
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``format_paths`` to flat conversations, treating each as a tree with a single branch."""
    path_dfs = join_message_texts(select_best_paths(build_chain_edges(turns)), turns)
    return union_by_name(
        format_paths(paths, template, part_turns) for paths in path_dfs
    )


def format_paths(
    paths: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Render each path from ``join_message_texts`` as a row of training text.

    The output columns are ``conv_id``, ``branch``, ``part``, ``score``, ``text`` and ``loss_spans``. Each span covers
    one assistant message, with zero-based offsets in both code points (``start``, ``length``) and UTF-8 bytes
    (``start_byte``, ``n_bytes``). Null roles and texts are rendered as empty strings.

    A path with more than ``part_turns`` turns is split into several rows, with ``part`` numbered from 0. If
    ``part_turns`` is None, each path becomes a single string and must fit in a task's memory.
    """
    if part_turns is not None and part_turns < 1:
        raise ValueError(f"A part holds at least one turn, not {part_turns}")
    role = text_or_empty("role")
    text = text_or_empty()
    turns = paths.select(
        "conv_id",
        "branch",
        expr(f"position DIV {part_turns or sys.maxsize}").alias("part"),
        "score",
        "position",
        (role == TRAINED_ROLE).alias("trained"),
        template.opener(role).alias("opener"),
        template.escape(text).alias("body"),
        template.closer(role).alias("closer"),
    )
    part_keys = "conv_id", "branch", "part"
    preceding_window = (
        Window.partitionBy(*part_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rendered_turn = concat("opener", "body", "closer")

    def compute_body_offset(length_fn: Callable[[Column | str], Column]) -> Column:
        preceding_length = coalesce(
            F.sum(length_fn(rendered_turn)).over(preceding_window), lit(0)
        )
        return (
            length_fn(lit(template.begin)) + preceding_length + length_fn("opener")
        ).cast("int")

    span = struct(
        compute_body_offset(length).alias("start"),
        length("body").alias("length"),
        compute_body_offset(octet_length).alias("start_byte"),
        octet_length("body").alias("n_bytes"),
    )
    ordered_turns = sort_array(
        collect_list(struct("position", rendered_turn.alias("written")))
    ).written
    return (
        turns.withColumn("span", when(col("trained"), span))
        .groupBy(*part_keys, "score")
        .agg(
            concat(lit(template.begin), array_join(ordered_turns, "")).alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
