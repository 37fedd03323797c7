r"""Chat formatting: conversations of typed content parts as one training string each.

A visitor walks the parts of every turn in order. Text is escaped and written
out; images, audio clips and documents become numbered placeholders, and each
leaves an attachment record with its reference and the number of tokens that a
model will expand it to. Everything is column expressions.

Template of a turn: ``<|turn|>`` role ``<|text|>`` content ``<|end|>``. Inside
texts and roles, a backslash is written after the first character of any control
string and every backslash is doubled, so a text can never open or close a turn
and reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings begin with "<|", or are one of <s>, </s>, [INST], [/INST].
_CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
#: Tokens that one 336 x 336 image tile, one second of audio and one document page expand to.
TILE, TILE_TOKENS, SECOND_TOKENS, PAGE_TOKENS = 336, 144, 25, 512


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, "$0\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expanded_tokens(part: Column) -> Column:
    """Tokens of an attachment; unknown measures count as one tile, second or page, text as none."""
    tiles = [F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / TILE) for side in ("width", "height")]
    return (F.when(part["type"] == "image", tiles[0] * tiles[1] * TILE_TOKENS)
            .when(part["type"] == "audio", F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(1.0)), F.lit(0.0)) * SECOND_TOKENS))
            .when(part["type"] == "document", F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * PAGE_TOKENS)
            .otherwise(0).cast("bigint"))


def visit_parts(parts: Column) -> tuple[Column, Column]:
    """(content, attachments) of one turn's parts, in order.

    A part of another type than image, audio or document is text. Placeholders
    carry the part's place in its turn.
    """
    is_file = lambda p: F.coalesce(p["type"].isin("image", "audio", "document"), F.lit(False))
    placeholder = lambda p, i: F.concat(F.lit("<|"), p["type"], F.lit(":"), i.cast("string"), F.lit("|>"))
    content = F.transform(parts, lambda p, i: F.when(is_file(p), placeholder(p, i))
                          .otherwise(escape(F.coalesce(p["text"], F.lit("")))))
    files = F.transform(parts, lambda p, i: F.struct(i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"),
                                                     expanded_tokens(p).alias("tokens")))
    return F.array_join(content, ""), F.filter(files, lambda f: F.coalesce(f["type"].isin("image", "audio", "document"), F.lit(False)))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, parts)``.

    Returns conv_id, formatted, loss_spans (start and length, in code points, of
    every assistant content, where a model is trained) and attachments (turn,
    part, type, ref, tokens). Turns are in order of turn, then role, then
    content; a null turn comes first, null roles and texts are empty, and
    repeated rows count each time. Other columns are ignored. A conversation is
    one training string, so its turns meet in one row.
    """
    content, files = visit_parts(F.coalesce("parts", F.array().cast(PARTS)))
    role = escape(F.coalesce("role", F.lit("")))
    pieces = turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), files.alias("files"))
    pieces = pieces.select("conv_id", F.struct("turn", "role", "content", "files").alias("t"))
    chats = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    frame = len(TURN) + len(TEXT)
    line = lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["content"], F.lit(END))
    ends = F.aggregate(
        "turns", F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + frame + len(END) + F.length(t["role"]) + F.length(t["content"])).alias("at"),
            F.when(t["role"] == "assistant", F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + frame + F.length(t["role"])).alias("start"), F.length(t["content"]).cast("bigint").alias("length")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(t["files"], lambda f: F.struct(
        t["turn"].alias("turn"), f["part"].alias("part"), f["type"].alias("type"), f["ref"].alias("ref"), f["tokens"].alias("tokens")))))
    return chats.select("conv_id", F.array_join(F.transform("turns", line), "").alias("formatted"),
                        ends.alias("loss_spans"), attachments.alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, unescaped; placeholders stay as they are."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")
    pair = lambda b: F.split(F.substr(b, F.lit(len(TURN) + 1)), r"<\|text\|>")
    return F.transform(blocks, lambda b: F.struct(unescape(pair(b)[0]).alias("role"), unescape(pair(b)[1]).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and report what the formatted strings hold.

    Per conversation, all read back from its string: the number of turns, a
    SHA-256 over role and text of each turn, length and SHA-256 of the text
    under the loss mask, and the string's length in code points.
    """
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).alias("ref"), F.lit(None).alias("width"),
                    F.lit(None).alias("height"), F.lit(None).alias("seconds"), F.lit(None).alias("pages"))
    chats = format_chats(turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts")))
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
