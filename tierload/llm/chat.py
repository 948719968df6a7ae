"""Chat formatting: conversations of typed content parts as one training text.

A turn's content is a list of parts: text, image, audio or document. Each kind
has its own rule (`_visit`) that gives what the part leaves in the text, the
attachment it refers to, and how many tokens its placeholder stands for once a
model expands it. All of it is built from Spark SQL functions.

The text of a turn is `<|turn|>role<|body|>content<|end|>`. Control strings
inside roles and texts, this template's and those of other common templates,
get a backslash after their first character; `unescape` takes it out again, so
any text comes back as it was, also one that was escaped before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
# What follows the first character of a control string, of this and of other common chat templates.
CONTROL_TAILS = r"(?=\||/?s>|</?SYS>>|/?INST\]|/?start_of_turn>|/?end_of_turn>)"
PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PATCH = 28              # pixels of image side per token
AUDIO_RATE = 25         # tokens per second
PAGE_TOKENS = 1024      # tokens per document page


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + CONTROL_TAILS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + CONTROL_TAILS, "$1$2")


def text_part(text: Column) -> Column:
    """A content list of one text part."""
    empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            *[F.lit(None).cast(t).alias(c) for c, t in empty.items()]))


def _tokens(part: Column) -> Column:
    side = lambda c: F.ceil(F.greatest(F.coalesce(part[c], F.lit(1)), F.lit(1)) / PATCH)
    return (F.when(part["kind"] == "image", side("width") * side("height"))
             .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_RATE))
             .when(part["kind"] == "document", F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)
             .otherwise(F.lit(0))).cast("long")


def _body(parts: Column) -> Column:
    """What the parts leave in the text: escaped text, and a placeholder for each file.

    Neighbouring texts are joined before they are escaped, so no control string can arise where they meet.
    """
    state = lambda done, text: F.struct(done.alias("done"), text.alias("text"))

    def visit(so_far: Column, part: Column) -> Column:
        file = F.concat(so_far["done"], escape(so_far["text"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"].isin("image", "audio", "document"), state(file, F.lit(""))) \
                .otherwise(state(so_far["done"], F.concat(so_far["text"], F.coalesce(part["text"], F.lit("")))))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda end: F.concat(end["done"], escape(end["text"])))


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation, from rows of turns with a content list of `PART_TYPE`.

    Returns conv_id; formatted; loss_spans, the places (start from 1, n_chars)
    of the bodies spoken by the roles in `learn`, whose tokens a model is
    trained on; attachments (kind, ref, n_tokens) in the order of their
    placeholders; and n_tokens, their sum. Turns are ordered by their number,
    nulls first, then role and content. A null role, text or list is empty; a
    part of unknown kind counts as text; repeated rows are repeated turns; rows
    with a null conversation id form one conversation. Other columns are ignored.
    """
    none = F.array().cast(f"array<{PART_TYPE}>")
    rows = turns.select(F.col(conv).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(parts).cast(f"array<{PART_TYPE}>"), none).alias("parts"))
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))) \
               .withColumn("body", _body(F.col("parts"))) \
               .withColumn("files", F.transform(F.filter("parts", lambda p: p["kind"].isin("image", "audio", "document")),
                                                lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                                                   _tokens(p).alias("n_tokens"))))
    n_chars = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("files"))
    rows = rows.withColumn("place", F.row_number().over(order)) \
               .withColumn("past", F.sum(n_chars).over(order.rowsBetween(Window.unboundedPreceding, 0)) - n_chars)
    span = F.struct((F.col("past") + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("n_chars"))
    each = F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"), "files",
                    F.when(F.col("role").isin(*learn), span).alias("span"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(each)).alias("turns"))
    return talks.select(
        "conv_id",
        F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten(F.col("turns.files")).alias("attachments"),
    ).withColumn("n_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts recovered from the output of `format_conversations` alone.

    Adds turns, an array of (role, text), and learned, the text under the loss
    spans with nothing between. Placeholders stay in the texts.
    """
    pieces = F.slice(F.split("formatted", r"<\|turn\|>"), 2, F.length("formatted") + 1)

    def parse(piece: Column) -> Column:
        halves = F.split(piece, r"<\|body\|>", 2)
        body = F.element_at(halves, 2)
        return F.struct(unescape(F.element_at(halves, 1)).alias("role"),
                        unescape(F.substring(body, F.lit(1), F.length(body) - len(END))).alias("text"))

    under = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["n_chars"])))
    return formatted.withColumn("turns", F.transform(pieces, parse)).withColumn("learned", F.array_join(under, ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations (conv_id, turn, role, text) and digest what the output gives back.

    Returns conv_id, n_turns, turns_sha256 (of role and text, each followed by
    a line break, turn by turn), loss_chars and loss_sha256 (of the texts a
    model learns from) and formatted_chars: equal digests before and after
    formatting show that nothing was lost or moved.
    """
    out = read_back(format_conversations(turns.withColumn("parts", text_part(F.col("text")))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                      F.sha2(lines, 256).alias("turns_sha256"),
                      F.length("learned").cast("long").alias("loss_chars"),
                      F.sha2("learned", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
