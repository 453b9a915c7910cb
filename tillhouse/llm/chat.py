"""Chat formatting using a finite-state machine over roles.

A template defines the transitions and the markup. The state is the previous turn's role, so each turn is
validated against its predecessor only. This is computed as a running aggregate, which allows a very long
conversation to be split across tasks.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.columns import evaluate_once
from tillhouse.llm.corpus import null_safe_key, null_to_empty
from tillhouse.operators.running import (
    CHUNK_COLUMN,
    highest,
    add_running_aggregates,
    summed,
)

ESCAPE = "\\"
CHUNK_BITS = 12
LAST_TURN = 2**63 - 1
TURN_ORDER = ["turn", "role", "text"]


@dataclass(frozen=True)
class Role:
    """A chat role: its turn markers, the roles allowed next, and whether it can start or end a conversation.

    ``loss`` includes the role's text in the training loss, and ``loss_on_closing`` includes its closing marker.
    """

    opening: str
    closing: str
    then: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: roles by name, the conversation start marker, and the markers for an unknown role and its text."""

    roles: Mapping[str, Role]
    beginning: str = "<s>"
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        if len({role.opening for role in self.roles.values()}) < len(self.roles):
            raise ValueError("Each role needs an opening marker of its own")
        for marker, other in product(self.markers, repeat=2):
            overlaps = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if (
                len(marker) < 2
                or ESCAPE in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"The markers {marker!r} and {other!r} couldn't be told from text or from each other"
                )

    @property
    def markers(self) -> list[str]:
        """All control markers, which must be escaped wherever they appear in text."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.beginning, *self.unknown, *role_markers})

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control marker."""
        return regexp_replace(
            text, f"(?s)(?={_regex_alternation([ESCAPE, *self.markers])}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def of_role(
        self, role: Column, getter: Callable[[Role], object], default: object
    ) -> Column:
        """Look up a template setting for each row's role, returning ``default`` for unknown roles."""
        result = lit(default)
        for name, role_spec in self.roles.items():
            result = when(role == name, getter(role_spec)).otherwise(result)
        return result


INSTRUCT = ChatTemplate(
    {
        "system": Role("<<SYS>>", "<</SYS>>", then=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", then=("assistant",), may_start=True),
        "assistant": Role(
            "[REPLY]", "</s>", then=("user", "tool"), may_end=True, loss=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", then=("assistant", "tool")),
    }
)


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format and validate turns, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with its ``conv_id``, zero-based ``position``, ``segments`` of ``text`` and ``loss``,
    and turn-order ``violation``, if any. Out-of-order turns are still formatted.

    Null turn numbers sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Null text is treated as empty, and a null role as an unknown role with an empty name. Rows with a null id
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    chunked = _fill_null_sort_keys(turns).withColumns(
        {"key": null_safe_key("conv_id"), CHUNK_COLUMN: shiftright("turn", CHUNK_BITS)}
    )
    position = col("position")
    count = summed(lit(1))
    running_aggs = {"position": count, "previous": highest(struct("turn", "role"))}
    indexed = add_running_aggregates(
        chunked, ["key"], TURN_ORDER, running_aggs, overall={"turns": count}
    )
    step = _apply_transition(
        template,
        col("previous.role"),
        struct("role", "text"),
        position == col("turns") - 1,
    )
    return indexed.select("conv_id", position, step.alias("step")).select(
        "conv_id", position, "step.*"
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Build one training example per conversation, with ``segments``, ``text``, ``valid`` and the first ``violation``.

    Each example is one row and must fit in a task. ``format_turns`` has no such limit and documents the edge cases.
    """
    sorted_turns = col("said")

    def format_turn(turn: Column, position: Column) -> Column:
        return _apply_transition(
            template,
            get(sorted_turns, position - 1)["role"],
            turn,
            position == size(sorted_turns) - 1,
        )

    conversations = (
        _fill_null_sort_keys(turns)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct(TURN_ORDER))).alias("said"))
    )
    examples = conversations.select(
        "conv_id", evaluate_once(transform(sorted_turns, format_turn)).alias("steps")
    ).select(
        "conv_id",
        flatten("steps.segments").alias("segments"),
        get(array_compact("steps.violation"), 0).alias("violation"),
    )
    return examples.withColumns(
        {"text": concat_ws("", "segments.text"), "valid": col("violation").isNull()}
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation back into the ``role`` and original ``text`` of each turn."""
    before_name, after_name, after_text = template.unknown
    openings = _regex_alternation(
        [before_name, *(role.opening for role in template.roles.values())]
    )
    closings = _regex_alternation(
        [after_text, *(role.closing for role in template.roles.values())]
    )
    pattern = f"(?s)(?:{re.escape(before_name)}(.*?){re.escape(after_name)}|{openings})(.*?)(?:{closings})"

    def parse_turn(turn: Column) -> Column:
        role = template.unescape(regexp_extract(turn, pattern, 1))
        for name, role_spec in template.roles.items():
            role = when(turn.startswith(role_spec.opening), name).otherwise(role)
        return struct(
            role.alias("role"),
            template.unescape(regexp_extract(turn, pattern, 2)).alias("text"),
        )

    return transform(regexp_extract_all(text, lit(pattern), 0), parse_turn)


def _fill_null_sort_keys(turns: DataFrame) -> DataFrame:
    """Fill nulls in the columns used to sort turns."""
    turn = coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("turn")
    return turns.select(
        "conv_id",
        turn,
        null_to_empty("role").alias("role"),
        null_to_empty().alias("text"),
    )


def _apply_transition(
    template: ChatTemplate, prev_role: Column, turn: Column, is_last: Column
) -> Column:
    """Return a turn's formatted ``segments`` and any ``violation``. ``prev_role`` is null for the first turn."""
    role, is_first = turn["role"], prev_role.isNull()

    def get_role_field(field: str, default: object = False) -> Column:
        return template.of_role(
            role, lambda role_spec: getattr(role_spec, field), default
        )

    def make_segment(text: Column, loss: Column | bool) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    is_valid_transition = template.of_role(
        prev_role, lambda role_spec: role.isin(list(role_spec.then)), False
    )
    violation = (
        when(~role.isin(list(template.roles)), format_string("unknown role '%s'", role))
        .when(
            is_first & ~get_role_field("may_start"),
            format_string("starts with %s", role),
        )
        .when(
            ~is_first & ~is_valid_transition,
            format_string("%s after %s", role, prev_role),
        )
        .when(is_last & ~get_role_field("may_end"), format_string("ends with %s", role))
    )
    before_name, after_name, after_text = template.unknown
    opening = get_role_field(
        "opening", concat(lit(before_name), template.escape(role), lit(after_name))
    )
    segments = array(
        make_segment(
            concat(when(is_first, template.beginning).otherwise(""), opening), False
        ),
        make_segment(template.escape(turn["text"]), get_role_field("loss")),
        make_segment(
            get_role_field("closing", after_text), get_role_field("loss_on_closing")
        ),
    )
    return struct(segments.alias("segments"), violation.alias("violation"))


def _regex_alternation(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))
