r"""Chat formatting with a grammar round trip.

A turn is written between the marks of its role::

    [SYS] text [/SYS]    [INST] text [/INST]    <s> text </s>
    [ROLE] name [SAY] text [/SAY]               any other role

The parser is deterministic: after an opening mark, the text runs to the next
mark that has no backslash before it, and each run of backslashes before a mark
in the text stands for one less.  Every turn is first written as it is and
parsed again; if the parser does not return the same role and text, the
marks inside are escaped with one more backslash and the turn is parsed again.
The finished conversation is parsed as a whole and must give back all turns.

The loss mask holds the spans of assistant texts, as code points of the
formatted string.  Only built-in functions are used.

Defined results: null texts and roles count as empty; turns are ordered by
``turn``, then role and text, nulls first; repeated rows are repeated turns; a
null conversation id is a conversation of its own; an empty table gives an
empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerkit.llm.spans import starts

ROLE_MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}

_OPEN = r"\[SYS\]|\[INST\]|<s>|\[SAY\]"
_MARK = r"\[/?SYS\]|\[/?INST\]|</?s>|\[ROLE\]|\[/?SAY\]"
# Groups: the name of another role, the opening mark, the text; each with the space that follows it.
_TURN = rf"(?s)\G(?:\[ROLE\] (.*?)(?<!\\)(?={_MARK}))?({_OPEN}) (.*?)(?<!\\)(?:{_MARK})"


# A match begins only where a run of backslashes does, which keeps long runs linear.
def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)(\\*+(?:{_MARK}))", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+(?:{_MARK}))", "$1")


def _write(role: Column, text: Column) -> Column:
    written = F.concat(F.lit("[ROLE] "), role, F.lit(" [SAY] "), text, F.lit(" [/SAY]"))
    for name, (opening, closing) in ROLE_MARKS.items():
        written = F.when(role == name, F.concat(F.lit(f"{opening} "), text, F.lit(f" {closing}"))).otherwise(written)
    return written


def _without_last(text: Column) -> Column:
    return F.substring(text, F.lit(1), F.greatest(F.length(text) - 1, F.lit(0)))


def _read(written: Column) -> Column:
    """(role, text) of one written turn."""
    part = lambda group: F.regexp_extract(written, _TURN, group)
    role = unescape(_without_last(part(1)))
    for name, (opening, _) in ROLE_MARKS.items():
        role = F.when(part(2) == opening, F.lit(name)).otherwise(role)
    return F.struct(role.alias("role"), unescape(_without_last(part(3))).alias("text"))


def split_turns(formatted: Column) -> Column:
    """The written turns of a formatted conversation."""
    return F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into its (role, text) turns."""
    return F.transform(split_turns(formatted), _read)


def format_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans`` (start, end exclusive)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.struct(role.alias("role"), text.alias("text"))
    faithful = lambda written: F.when(read_turns(written) == F.array(source), written)
    written = F.coalesce(
        faithful(_write(role, text)),
        faithful(_write(escape(role), escape(text))),
        F.raise_error(F.lit("a turn could not be written reversibly")),
    )
    whole = (
        turns.select(F.col(conversation), F.struct("turn", source.alias("source"), written.alias("written")).alias("row"))
        .groupBy(conversation)
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .select(conversation, F.col("rows.source").alias("source"), F.array_join(F.col("rows.written"), "").alias("formatted"))
    )
    checked = whole.select(
        conversation,
        F.when(read_turns(F.col("formatted")) == F.col("source"), F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a conversation does not parse back to its turns")))
        .alias("formatted"),
    )
    pieces = checked.withColumn("pieces", split_turns(F.col("formatted")))
    placed = pieces.withColumn("starts", starts(F.transform("pieces", lambda piece: F.length(piece))))
    opening, closing = (len(mark) + 1 for mark in ROLE_MARKS["assistant"])
    spans = F.filter(
        F.transform(
            F.arrays_zip("pieces", "starts"),
            lambda p: F.when(
                F.startswith(p["pieces"], F.lit(ROLE_MARKS["assistant"][0])),
                F.struct((p["starts"] + opening).alias("start"), (p["starts"] + F.length(p["pieces"]) - closing).alias("end")),
            ),
        ),
        lambda span: span.isNotNull(),
    )
    return placed.select(conversation, "formatted", spans.alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the output."""
    read = format_conversations(turns).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), ""
        ).alias("loss"),
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
