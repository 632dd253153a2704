r"""Renders canonical turns as training text with a loss mask, with built-in functions only.

A turn is written as ``<turn>role<text>what was said</turn>`` and a line feed. Where a role or a
text holds one of the three markers, a backslash goes after its ``<``. Markers that already have
backslashes there get one more, so ``</turn>`` and ``<\/turn>`` stay apart and nothing is lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(\\*(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """A text in which no marker of the template occurs."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def format_conversations(
    turns: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    records_per_part: int = 128,
) -> DataFrame:
    """Render the rows of ``chat_layouts.canonical_turns``, in order of ``record_no`` and ``turn``.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the ``start`` (from 0) and
    ``length``, in code points, of each text of a trained role. A part covers ``records_per_part``
    record numbers, so an endless conversation is spread over many rows and tasks. Joined in order,
    the parts give the whole.

    A null role or text is empty, and null numbers come last. Turns that tie are ordered by role
    and text, and repeated rows are repeated turns. Rows without ``conv_id`` form one conversation.
    Other columns are ignored, and no turns give no rows.
    """
    rows = turns.select(
        "conv_id",
        "record_no",
        "turn",
        F.floor(F.col("record_no") / records_per_part).alias("part"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).withColumns(
        {
            "head": F.concat(
                F.lit(TURN_START), escape(F.col("role")), F.lit(TEXT_START)
            ),
            "body": escape(F.col("text")),
        }
    )
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy(
            F.asc_nulls_last("record_no"), F.asc_nulls_last("turn"), "role", "body"
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tail = F.length("body") + len(TURN_END)
    placed = rows.withColumn(
        "start", F.sum(F.length("head") + tail).over(so_far) - tail
    )
    rendered = F.struct(
        "start", F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    span = F.struct("start", F.length("body").cast("long").alias("length"))
    trained_span = F.when(F.col("role").isin(*trained_roles), span)
    return placed.groupBy("conv_id", "part").agg(
        F.array_join(F.sort_array(F.collect_list(rendered))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(trained_span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted text, unescaped."""

    def parse(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(turn, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each span of a loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
