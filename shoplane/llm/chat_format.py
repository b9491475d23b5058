"""Chat formatting that can always be read back, with built-in functions only.

A conversation becomes one text.  Each turn is written as::

    ### <role>: <text> </turn>

followed by a line feed.  A turn is first written as it is and parsed again.
Only when the parser does not return the same role and text, control strings
inside it are escaped with a backslash, which the parser removes.  A turn that
still reads back differently stops the job.

Null roles and texts count as empty.  Turns are ordered by ``turn`` (nulls
first), equal ones by role and text; repeated rows stay repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "### "
AFTER_ROLE = ": "
END = " </turn>\n"

_TURN = r"(?s)\A### ((?:[^\\:]|\\.|:(?! ))*+): (.*)\z"


def escape(text: Column) -> Column:
    """Put a backslash before every backslash, start of a turn marker and role mark."""
    return F.regexp_replace(text, r"\\|###|</turn>|:", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(AFTER_ROLE), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of structs ``role`` and ``text``.

    Text after the last end mark, or a turn without a start, gives a turn of null role.
    """

    def turn(piece: Column) -> Column:
        role = F.when(piece.rlike(_TURN), unescape(F.regexp_extract(piece, _TURN, 1)))
        return F.struct(role.alias("role"), F.when(role.isNotNull(), unescape(F.regexp_extract(piece, _TURN, 2))).otherwise(piece).alias("text"))

    pieces = F.split(formatted, END)
    whole = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return F.transform(whole, turn)


def format_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` is the loss mask: for each turn of ``learned_role`` the start
    (from 0) and the length, in characters, of its text within ``formatted``.
    """
    source = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    same = F.array(F.struct("role", "text"))
    plain = parse_turns(render_turn(F.col("role"), F.col("text"))) == same
    written = source.withColumns(
        {
            "as_role": F.when(plain, F.col("role")).otherwise(escape(F.col("role"))),
            "as_text": F.when(plain, F.col("text")).otherwise(escape(F.col("text"))),
        }
    ).withColumn("piece", render_turn(F.col("as_role"), F.col("as_text")))
    checked = F.when(parse_turns(F.col("piece")) == same, F.col("piece")).otherwise(
        F.raise_error(F.concat(F.lit("turn cannot be read back, conversation "), F.coalesce(F.col("conv").cast("string"), F.lit("null"))))
    )
    before = Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = written.select("conv", "turn", "role", "text", "as_role", "as_text", checked.alias("piece")).select(
        "conv",
        "piece",
        (F.sum(F.length("piece")).over(before) - F.length("piece")).alias("at"),
        F.when(F.col("role") == learned_role, F.length("as_text")).alias("learned"),
        (F.length("as_role") + len(START) + len(AFTER_ROLE)).alias("lead"),
    )
    rows = F.sort_array(F.collect_list(F.struct("at", "piece", "learned", "lead")))
    spans = F.transform(F.filter("rows", lambda r: r["learned"].isNotNull()), lambda r: F.struct((r["at"] + r["lead"]).cast("int").alias("start"), r["learned"].alias("length")))
    return placed.groupBy("conv").agg(rows.alias("rows")).select(
        F.col("conv").alias(conv_col), F.array_join(F.transform("rows", lambda r: r["piece"]), "").alias("formatted"), spans.alias("loss_spans")
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The original text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
