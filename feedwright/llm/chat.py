"""Render conversations as training text that provably parses back, with built-in functions only.

    conversation = begin turn*
    turn         = open body close | other_open body separator body other_close
    body         = any characters, but no control string

Each turn is rendered, parsed again and compared with its source. While the two differ, it is rendered with stronger
escapes. Text that conflicts with nothing therefore stays exactly as it was written.
"""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.expressions import bind, extract_spans, array_scan, array_sum
from feedwright.operators.ordered import OrderedGroups, sum_preceding

UNESCAPED, CONTROLS_ESCAPED, FULLY_ESCAPED = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: `marks` holds (role, open, close), and `other` frames any other role's name and text."""

    begin: str = "<s>"
    marks: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[RESP]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(re.match(r"[^&#;0-9]", control) for control in self.controls):
            raise ValueError(
                "a control string may neither be empty nor start with a character that escapes use"
            )

    @property
    def controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *self.other,
                *(mark for _, *pair in self.marks for mark in pair),
            }
        )

    @property
    def initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def escape(self, text: Column, level: int) -> Column:
        """Write conflicting characters as numeric references, so that no tokenizer finds a control string in them."""
        if level == FULLY_ESCAPED:
            for character in ("&", *self.initials):
                text = F.replace(text, F.lit(character), _char_reference(character))
        elif level == CONTROLS_ESCAPED:
            for character in self.initials:
                starting = f"(?={_regex_alternation(self.controls)}){_regex_alternation([character])}"
                text = F.regexp_replace(
                    text, F.lit(starting), _char_reference(character)
                )
        return text

    def unescape(self, text: Column) -> Column:
        for character in (*self.initials, "&"):
            text = F.replace(text, _char_reference(character), F.lit(character))
        return text


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row for each `conv_id` of `turns`: its `formatted` text, `loss_spans`, and how many turns needed escapes.

    `loss_spans` holds the (`start`, `end`) code points of each text of the trained role. Turns follow `turn`, nulls
    last; ties follow role and then text, and repeated rows are repeated turns. A null role or text is empty, and rows
    with a null `conv_id` form one conversation. Other columns are ignored, and an empty table gives an empty result.
    A conversation is one output value and must fit in a task. `format_in_parts` has no such limit.
    """
    return _assemble_turns(render_turns(turns, template), ["conv_id"], template)


def format_in_parts(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 20
) -> DataFrame:
    """`format_conversations` for conversations of any length: one row for each `part`, which parses on its own.

    A part holds the whole turns that start within the same `part_chars` code points of their conversation, so part
    numbers rise from 0 and skip after a longer turn. No task gathers more than a part, even if one conversation holds
    most rows. Nulls, ties, repeated rows, other columns and empty tables count as in `format_conversations`.
    """
    rendered = render_turns(turns, template).withColumn("unnumbered", F.isnull("turn"))
    ordered = OrderedGroups.of(
        rendered, ["conv_id"], ["unnumbered", "turn", "role", "rendered"]
    )
    placed = ordered.scan(start=sum_preceding("length(rendered)")).rows
    return _assemble_turns(
        placed.withColumn("part", F.expr(f"start DIV {part_chars}")),
        ["conv_id", "part"],
        template,
    )


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Each row's `conv_id`, `turn` and `role`, and its text `rendered` at the lowest faithful `escape_level`."""
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))

    def attempt(level: int) -> Column:
        def if_faithful(rendered: Column) -> Column:
            result = F.struct(
                rendered.alias("rendered"), F.lit(level).alias("escape_level")
            )
            return F.when(_parse_turns(rendered, template) == source, result)

        return bind(_render(role, text, level, template), if_faithful)

    attempts = map(attempt, (UNESCAPED, CONTROLS_ESCAPED, FULLY_ESCAPED))
    faithful = F.coalesce(
        *attempts,
        F.raise_error("the chat template is ambiguous: a turn does not parse back"),
    )
    chosen = turns.select(
        "conv_id", "turn", role.alias("role"), faithful.alias("faithful")
    )
    return chosen.select("conv_id", "turn", "role", "faithful.*")


def parse_conversation(
    formatted: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The array of (`role`, `text`) that `formatted` stands for, or null if it does not follow the grammar."""
    turns = F.substr(formatted, F.lit(len(template.begin) + 1))
    return F.when(
        formatted.startswith(template.begin),
        bind(turns, lambda text: _parse_turns(text, template)),
    )


def loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(
        extract_spans(formatted, loss_spans), lambda text: template.unescape(text)
    )


def _assemble_turns(
    rendered: DataFrame, keys: list[str], template: ChatTemplate
) -> DataFrame:
    entry = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", "rendered", "escape_level"
    )
    grouped = rendered.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("turns")
    )
    return grouped.select(
        *keys,
        F.concat(F.lit(template.begin), F.array_join("turns.rendered", "")).alias(
            "formatted"
        ),
        bind(F.col("turns"), lambda ordered: _loss_spans(ordered, template)).alias(
            "loss_spans"
        ),
        F.size(F.array_remove("turns.escape_level", UNESCAPED))
        .cast("long")
        .alias("n_escaped"),
    )


def _render(role: Column, text: Column, level: int, template: ChatTemplate) -> Column:
    def frame(body: Column) -> Column:
        opening, separator, closing = map(F.lit, template.other)
        known = [
            F.when(role == name, F.concat(F.lit(left), body, F.lit(right)))
            for name, left, right in template.marks
        ]
        return F.coalesce(
            *known,
            F.concat(opening, template.escape(role, level), separator, body, closing),
        )

    return bind(template.escape(text, level), frame)


def _parse_turns(text: Column, template: ChatTemplate) -> Column:
    """Each turn must start where the last one ended, and together they must use up the text."""
    initials = "".join(map(_regex_literal, template.initials))
    body = (
        f"(?:[^{initials}]++|(?!{_regex_alternation(template.controls)})[{initials}])*+"
    )
    forms = [pair for _, *pair in template.marks] + [template.other]
    turn = "|".join(body.join(map(_regex_literal, form)) for form in forms)

    def decode_all(found: Column) -> Column:
        complete = array_sum(
            F.transform(found, lambda one: F.octet_length(one))
        ) == F.octet_length(text)
        return F.when(
            complete, F.transform(found, lambda one: _decode_turn(one, template))
        )

    return bind(F.regexp_extract_all(text, F.lit(rf"\G(?:{turn})"), 0), decode_all)


def _decode_turn(turn: Column, template: ChatTemplate) -> Column:
    def inside(opening: str, closing: str) -> Column:
        return F.substring(
            turn, len(opening) + 1, F.length(turn) - len(opening) - len(closing)
        )

    def decoded(role: Column, body: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(body).alias("text"))

    opening, separator, closing = template.other
    other = bind(
        F.split(inside(opening, closing), _regex_literal(separator)),
        lambda parts: decoded(template.unescape(parts[0]), parts[1]),
    )
    known = [
        F.when(turn.startswith(left), decoded(F.lit(name), inside(left, right)))
        for name, left, right in template.marks
    ]
    return F.coalesce(*known, other)


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    opening, closing = {name: pair for name, *pair in template.marks}[
        template.trained_role
    ]

    def span(turn: Column, length_so_far: Column) -> Column:
        end = length_so_far + len(template.begin)
        start = end - F.length(turn["rendered"])
        inside = F.struct(
            (start + len(opening)).alias("start"), (end - len(closing)).alias("end")
        )
        return F.when(turn["role"] == template.trained_role, inside)

    lengths = array_scan(
        F.transform(turns, lambda turn: F.length(turn["rendered"])), operator.add
    )
    return F.array_compact(F.zip_with(turns, lengths, span))


def _char_reference(character: str) -> Column:
    return F.lit(f"&#{ord(character)};")


def _regex_literal(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _regex_alternation(texts: list[str]) -> str:
    return f"(?:{'|'.join(map(_regex_literal, texts))})"
