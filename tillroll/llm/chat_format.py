"""Rebuild conversations from their event logs and render them for training.

A conversation's log holds events in order of ``seq``, each about one turn:

* ``message`` sets the turn's text, ``delta`` appends to it (a streamed answer),
* ``edit`` replaces it and takes back every later turn,
* ``regenerate`` empties it, and takes back every later turn, for a new answer.

The template writes each turn as ``### Role: text</turn>`` on its own line.
Inside roles and texts a backslash is put before ``#``, ``<`` and backslashes,
so no text can imitate a mark and ``parse`` gives the exact turns back.

A turn has the last role that one of its events names. NULL texts are empty. Events without a turn are
about the turn numbered by their seq. A repeated row (same conversation, seq and
all else) counts once. Rows without a conversation form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPED = r"([\\#<])"
TURN = re.compile(r"### ((?:[^\\#<:]++|\\.)*+): ((?:[^\\#<]++|\\.)*+)</turn>\n", re.DOTALL)
ROLE_ESCAPED = r"([\\#<:])"


def final_turns(events: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of the turns that are left when all events are applied.

    ``events`` has conv_id, seq, turn, kind, role and text. Only events about one
    turn are gathered; what takes back later turns is found by running maxima.
    """
    one = events.select(
        "conv_id",
        "seq",
        F.coalesce("turn", "seq").alias("turn"),
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    ).distinct()
    restart = F.col("kind").isin("edit", "regenerate")
    turns = one.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("kind") != "delta", F.struct("seq", "text"))).alias("base"),
        F.max(F.when(restart, F.col("seq"))).alias("restarted"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "delta", F.struct("seq", "text")))).alias("deltas"),
        F.max(F.struct(F.col("role") != "", "seq", "role")).alias("speaker"),
        F.max("seq").alias("last"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    cut = turns.withColumn("cut", F.max("restarted").over(earlier))
    since = F.greatest(F.coalesce("base.seq", F.lit(-(1 << 62))), F.coalesce("cut", F.lit(-(1 << 62))))
    new = F.filter("deltas", lambda delta: delta["seq"] > since)
    base = F.when(F.col("cut").isNull() | (F.col("base.seq") > F.col("cut")), F.col("base.text"))
    return cut.where("cut is null or last > cut").select(
        "conv_id",
        "turn",
        F.col("speaker.role").alias("role"),
        F.concat(F.coalesce(base, F.lit("")), F.array_join(F.transform(new, lambda d: d["text"]), "")).alias("text"),
    )


def _escape(text: Column, marks: str) -> Column:
    return F.regexp_replace(text, marks, r"\\$1")


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and formatted, its turns in order."""
    role, text = _escape(F.col("role"), ROLE_ESCAPED), _escape(F.col("text"), ESCAPED)
    lines = turns.select(
        "conv_id", "turn", F.concat(F.lit("### "), role, F.lit(": "), text, F.lit("</turn>\n")).alias("line")
    )
    return lines.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("turn", "line"))), lambda t: t["line"]), ""
        ).alias("formatted")
    )


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(_plain(m[1]), _plain(m[2])) for m in TURN.finditer(formatted)]


def loss_mask(formatted: str, roles: Iterable[str] = ("assistant",)) -> list[tuple[int, int]]:
    """Start and end of the texts that a model should learn to write."""
    return [m.span(2) for m in TURN.finditer(formatted) if _plain(m[1]) in roles]


def unmasked_text(formatted: str, spans: Iterable[tuple[int, int]]) -> str:
    """The text under a loss mask, as its authors wrote it."""
    return "".join(_plain(formatted[a:b]) for a, b in spans)
