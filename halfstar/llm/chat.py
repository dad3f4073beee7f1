"""Chat formatting for training in pure Spark SQL, with a state machine to validate role order."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, REJECTED = "start", "rejected"

# An optional system turn, then alternating user and assistant turns: state -> role -> next state.
ALTERNATING_TRANSITIONS = {
    START: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the valid role sequences, the turn format and the loss mask.

    A turn is rendered as `opening`, role, `separator`, text, `closing`. The loss covers the text of
    `trained_roles`, plus their `closing` if `train_closing` is set. Within roles and texts, the
    `escape` character is doubled, and is inserted after the first character of any control token
    in `controls`.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    accepting: tuple[str, ...] = ("answered",)
    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape: str = "␛"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = False

    def __post_init__(self):
        markers = self.opening, self.closing
        if len(self.escape) != 1 or len(self.separator) != 1:
            raise ValueError("the escape and the separator must be single characters")
        if any(
            self.escape in text for text in (*markers, self.separator, *self.controls)
        ):
            raise ValueError("the escape character must not be part of a marker")
        if not all(marker.startswith(self.controls) for marker in markers):
            raise ValueError(
                "the opening and the closing must begin with control strings"
            )
        if min(map(len, self.controls)) < 2:
            raise ValueError("a control string needs two characters or more")

    def advance(self, state: Column, roles: Column) -> Column:
        """Return the state after `roles`. Invalid transitions lead to the terminal `REJECTED`."""

        def apply_transition(current_state: Column, role: Column) -> Column:
            next_state = F.lit(REJECTED)
            for source, targets_by_role in self.transitions.items():
                for role_name, target in targets_by_role.items():
                    is_match = (current_state == source) & (role == role_name)
                    next_state = F.when(is_match, target).otherwise(next_state)
            return next_state

        return F.aggregate(roles, state, apply_transition)

    def segments(self, turn: Column) -> Column:
        """Return a turn's header, content and closing segments, each with `text` and `loss`."""
        role = F.replace(
            self.escaped(turn["role"]),
            F.lit(self.separator),
            F.lit(self.escape + self.separator),
        )
        is_trained_role = turn["role"].isin(*self.trained_roles)
        segments = (
            (F.concat(F.lit(self.opening), role, F.lit(self.separator)), F.lit(False)),
            (self.escaped(turn["text"]), is_trained_role),
            (F.lit(self.closing), is_trained_role & self.train_closing),
        )
        return F.array(
            *[
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            ]
        )

    def escaped(self, text: Column) -> Column:
        """Escape `text` so that it contains no control tokens."""
        control_patterns = [
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        ]
        pattern = "|".join([re.escape(self.escape), *control_patterns])
        return F.regexp_replace(text, pattern, rf"$0\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the `role` and `text` of each turn."""
        escape = re.escape(self.escape)
        separator = re.escape(self.separator)
        turn_pattern = f"(?s)^((?:[^{escape}{separator}]++|{escape}.)*+){separator}(.*)"

        def parse_turn(formatted_turn: Column) -> Column:
            body = F.left(formatted_turn, F.length(formatted_turn) - len(self.closing))
            role, text = (
                self.unescaped(F.regexp_extract(body, turn_pattern, i)) for i in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.opening)), ""), parse_turn
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Apply `template` to rows of `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Returns one row per `conv_id` and `part` (a range of `turns_per_part` turn numbers), so that no
    task holds the full text of a very long conversation. Each of the `segments` has a `text` and a
    `loss` flag, and `formatted` is their concatenation. The other columns describe the whole
    conversation: `state` (the final state), `in_order` (all role transitions were valid) and
    `complete` (it ended in an accepting state). Invalid conversations are still formatted.

    A null text or role is treated as empty, and an empty role is out of order. Null turn numbers
    sort last, in a null part. Rows with duplicate turn numbers are preserved, ordered by role and
    then text. Rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    part = F.expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    normalized_turns = turns.select("conv_id", part.alias("part"), "turn", role, text)
    # Union the final states into this aggregation instead of joining, to shuffle the text once.
    turn_structs = normalized_turns.select(
        "conv_id", "part", F.struct("turn", "role", "text").alias("turn")
    )
    parts = (
        turn_structs.unionByName(
            _final_states(normalized_turns, template), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("state").alias("state"),
        )
        .withColumn("segments", F.flatten(F.transform("turns", template.segments)))
    )
    return parts.select(
        "conv_id",
        "part",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
        "state",
        (F.col("state") != REJECTED).alias("in_order"),
        F.col("state").isin(*template.accepting).alias("complete"),
    )


def _final_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each part's end state for every start state, then compose the results in order."""
    roles = F.sort_array(F.collect_list(F.struct("turn", "role")))["role"]
    parts = turns.groupBy("conv_id", "part").agg(roles.alias("roles"))
    states = F.lit(list(template.transitions))
    end_states = F.transform(
        states, lambda state: template.advance(state, F.col("roles"))
    )
    summary = F.struct(F.isnull("part"), "part", end_states.alias("exits"))
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(summary)).alias("parts")
    )

    def apply_part(state: Column, part: Column) -> Column:
        return F.coalesce(
            F.map_from_arrays(states, part["exits"])[state], F.lit(REJECTED)
        )

    final_states = conversations.withColumn(
        "state", F.aggregate("parts", F.lit(START), apply_part)
    )
    return final_states.select(
        "conv_id", "state", F.explode("parts.part").alias("part")
    )
