"""Chat formatting with column expressions only.

A conversation becomes one string of turns::

    <|turn|>role<|text|>first text<|more|>next text of the same role<|end|>

Control strings inside roles and texts, those of this template and of other common ones,
get a backslash after their first character; runs of backslashes there grow by one, so
the step can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """Break control strings apart, reversibly."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + f"(?={_CONTROL})", r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + f"(?={_CONTROL})", "$1$2")


def _merged(turns: Column) -> Column:
    """Join neighbouring turns of one role: (role, texts) in order."""
    empty = F.array().cast("array<struct<role:string,texts:array<string>>>")

    def add(done: Column, turn: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        grown = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(done) > 0) & (last["role"] == turn["role"])
        return F.when(same, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(grown))).otherwise(
            F.concat(done, F.array(new))
        )

    return F.aggregate(turns, empty, add)


def format_conversations(rows: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format each conversation as one string, with the places a model learns from.

    ``rows`` needs conv_id, turn, role and text, a row for each turn; other columns are
    ignored. Turns are sorted by turn (nulls first), then role and text. Null roles and
    texts are empty strings. Returns (conv_id, formatted, loss_spans): spans are
    (start, length) in code points from 0, one for each text of the role ``learn``.
    """
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))
    merged = chats.select("conv_id", _merged(F.col("turns")).alias("turns"))

    def piece(text: Column | str, loss: Column | bool) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        loss = F.lit(loss) if isinstance(loss, bool) else loss
        return F.struct(text.alias("text"), loss.alias("loss"))

    def laid_out(turn: Column) -> Column:
        texts = F.transform(
            turn["texts"],
            lambda t, i: F.array(
                piece(F.when(i == 0, F.lit("")).otherwise(F.lit(MORE)), False), piece(escaped(t), turn["role"] == learn)
            ),
        )
        head = piece(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)), False)
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(END, False)))

    pieces = merged.select("conv_id", F.flatten(F.transform("turns", laid_out)).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def measure(done: Column, p: Column) -> Column:
        length = F.char_length(p["text"])
        span = F.array(F.struct(done["at"].alias("start"), length.alias("length")))
        return F.struct(
            (done["at"] + length).alias("at"),
            F.when(p["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.aggregate("pieces", start, measure, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before merging: (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.transform(
            F.split(halves[1], r"<\|more\|>"),
            lambda t: F.struct(unescaped(halves[0]).alias("role"), unescaped(t).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and learned texts.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    Comparing the digests with those of the source rows proves that nothing was lost.
    """
    done = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    cut = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    done = done.withColumn("learned", F.array_join(cut, ""))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
