"""Chat formatting: one training text per conversation, with the parts to learn from.

A template says how turns are marked, which role may follow which, and whose texts
count towards the loss. A finite-state machine walks each conversation's roles; its
end state tells whether the order is right. Control characters inside texts are
escaped, so a formatted conversation can be read back exactly, whatever its users
wrote.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, the roles that are learned, and the order of roles.

    A turn reads ``### role: text </turn>``. Every ``#``, ``<``, ``:`` and backslash of
    a role and every ``#``, ``<`` and backslash of a text has a backslash before it, so
    no text holds a mark.
    """

    opening: str = "### "
    named: str = ": "
    closing: str = " </turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: For each state, named after the last role, the roles that may come next.
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    #: States in which a conversation may end.
    ends: tuple[str, ...] = ("assistant",)


def escaped(text: Column, characters: str) -> Column:
    return F.regexp_replace(text, rf"([\\{characters}])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def final_state(roles: Column, template: Template) -> Column:
    """The state after the last role; ``invalid`` once a role came out of turn."""
    steps = [F.lit(x) for state, after in template.order.items() for role in after for x in (f"{state}>{role}", role)]
    step = F.create_map(*steps)
    return F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(step[F.concat(state, F.lit(">"), role)], F.lit("invalid")))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, its ``segments`` and whether it is ``valid``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by number, equal numbers by role and text. A null role or text is empty;
    repeated rows are turns of their own; rows without a conv_id form one conversation.
    ``segments`` hold text and loss flag and together make up ``formatted``. A
    conversation whose roles come out of order is formatted like any other and marked.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opening), escaped(t["role"], "#<:"), F.lit(template.named)), F.lit(False)),
                segment(escaped(t["text"], "#<"), t["role"].isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False)),
            ),
        )
    )
    state = final_state(F.transform("turns", lambda t: t["role"]), template)
    return rows.select("conv_id", segments.alias("segments"), state.isin(*template.ends).alias("valid")).select(
        "conv_id", joined(F.transform("segments", lambda s: s["text"])).alias("formatted"), "segments", "valid"
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    pieces = F.split(formatted, rf"\Q{template.closing}\E")
    pattern = rf"(?s)^\Q{template.opening}\E((?:[^\\:]|\\.)*+)\Q{template.named}\E(.*)$"
    part = lambda piece, i: unescaped(F.regexp_extract(piece, pattern, i))
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(part(p, 1).alias("role"), part(p, 2).alias("text"))
    )


def learned_text(segments: Column) -> Column:
    """All text that counts towards the loss, as its authors wrote it."""
    return joined(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as digests and lengths."""
    rows = format_conversations(turns).select(
        "conv_id", "formatted", "valid", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    line = F.lit("\n")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
