"""Format conversations for supervised training using only native Spark expressions.

A chat template defines the turn delimiters, the roles to train on, and a finite-state machine
over roles. The state is the previous turn's role, so each turn is validated against its
predecessor without collecting the whole conversation in one task.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import literal, named, is_in
from lanewise.operators.sequence import (
    next_row,
    previous_row,
    sum_before,
    with_window_columns_no_checkpoint,
)


@dataclass(frozen=True)
class TurnOrder:
    """State machine of valid first roles (``open``), transitions (``follows``) and last roles (``close``)."""

    open: tuple[str, ...] = ("system", "user")
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    close: tuple[str, ...] = ("assistant",)

    def allows(self, previous_role: str, role: str) -> str:
        """Return a SQL predicate for a valid transition. A null ``previous_role`` is the start state."""
        transition_cases = " ".join(
            f"WHEN {previous_role} = {literal(from_role)} THEN {is_in(role, to_roles)}"
            for from_role, to_roles in self.follows.items()
        )
        return f"CASE WHEN {previous_role} IS NULL THEN {is_in(role, self.open)} {transition_cases} ELSE false END"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    In roles and texts, the ``escape`` character, the delimiters and the ``reserved`` strings are
    each replaced by the escape character and a digit. This prevents text from injecting a turn,
    and ``unescaped`` restores the original exactly.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    order: TurnOrder = field(default_factory=TurnOrder)

    def __post_init__(self):
        control_tokens = self._controls[1:]
        if len(self.escape) != 1 or self.escape.isdigit() or len(control_tokens) > 9:
            raise ValueError(
                "Escapes are one character and one digit, so at most nine strings fit."
            )
        if any(
            not token or self.escape in token or token[0].isdigit()
            for token in control_tokens
        ):
            raise ValueError(
                "A control string cannot be empty, hold the escape or start with a digit."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (
            self.escape,
            self.turn_start,
            self.text_start,
            self.turn_end,
            *self.reserved,
        )

    def escaped(self, text: Column) -> Column:
        """Replace each control token in ``text`` with its escape sequence."""
        for code, token in enumerate(self._controls):
            text = F.replace(text, F.lit(token), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the control tokens replaced by ``escaped``."""
        for code, token in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(token))
        return text

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = F.left(turn, F.length(turn) - len(self.turn_end + self.separator))
            role, text = (
                F.split_part(body, F.lit(self.text_start), F.lit(part))
                for part in (1, 2)
            )
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        turn_start_pattern = "".join(
            f"\\x{{{ord(char):x}}}" for char in self.turn_start
        )
        return F.transform(
            F.filter(F.split(formatted, turn_start_pattern), lambda _, i: i > 0),
            parse_turn,
        )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and validate each turn, returning one row per input row.

    The output has ``conv_id``, ``place`` (turn position), ``offset`` (in characters), ``segments``
    and ``fault``. Each segment has ``text`` and a ``loss`` flag. ``fault`` is null or a validation
    error: ``unknown_role``, ``unnumbered_turn``, ``repeated_turn``, ``out_of_order`` or
    ``unfinished``. Invalid turns are still formatted. Large conversations are split across tasks
    to handle skew.

    Rows are ordered by ``turn`` with nulls last, then by role and text; duplicates are kept.
    A null role or text is treated as empty, and long texts are not truncated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    turns = conversations.selectExpr(
        "conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).withColumns(
        {
            "header": F.concat(
                F.lit(template.turn_start),
                template.escaped(F.col("role")),
                F.lit(template.text_start),
            ),
            "text": template.escaped(F.col("text")),
        }
    )
    suffix_length = len(template.turn_end + template.separator)
    windowed_turns = with_window_columns_no_checkpoint(
        turns,
        ["conv_id"],
        [F.asc_nulls_last("turn"), "role", "text"],
        last=previous_row("role", "turn"),
        following=next_row("role"),
        place=sum_before("1"),
        offset=sum_before(f"length(header) + length(text) + {suffix_length}"),
    )
    order = template.order
    fault_sql = f"""CASE
        WHEN NOT {is_in("role", order.follows)} THEN 'unknown_role'
        WHEN turn IS NULL THEN 'unnumbered_turn'
        WHEN turn = last.turn THEN 'repeated_turn'
        WHEN NOT {order.allows("last.role", "role")} THEN 'out_of_order'
        WHEN following IS NULL AND NOT {is_in("role", order.close)} THEN 'unfinished'
    END"""
    is_trained_role = is_in("role", template.trained_roles)
    segments_sql = ", ".join(
        f"struct({text} AS text, {loss} AS loss)"
        for text, loss in (
            ("header", "false"),
            ("text", is_trained_role),
            (
                literal(template.turn_end),
                is_trained_role if template.train_on_turn_end else "false",
            ),
            (literal(template.separator), "false"),
        )
    )
    return windowed_turns.select(
        "conv_id",
        "place",
        "offset",
        *named(segments=f"array({segments_sql})", fault=fault_sql),
    )


def build_training_examples(turns: DataFrame, part_chars: int = 1_000_000) -> DataFrame:
    """Concatenate formatted turns into training examples.

    The output has ``conv_id``, ``part``, ``text``, ``segments`` and the first ``fault``.
    A conversation produces a single part, numbered 0, unless it exceeds ``part_chars``. Longer
    conversations are split at turn boundaries to keep row size bounded.
    """
    return (
        turns.groupBy("conv_id", F.expr(f"offset DIV {part_chars} AS part"))
        .agg(
            *named(
                segments="flatten(sort_array(collect_list(struct(place, segments))).segments)",
                fault="min_by(fault, IF(fault IS NULL, NULL, place))",
            )
        )
        .selectExpr(
            "conv_id",
            "part",
            "array_join(segments.text, '') AS text",
            "segments",
            "fault",
        )
    )
