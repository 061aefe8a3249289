r"""Chat formatting with typed content parts.

A turn is a list of parts: text, image, audio or document.  Formatting visits
the parts in order, writes text as it is and every other part as a
placeholder, and records which attachment each placeholder stands for and how
many tokens it expands to.  A turn reads ``[INST]role[/INST]text</s>``.

Control strings inside a text get a backslash after their first character
(``<\/s>``); one that already has backslashes there gets one more, so reading
back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, BODY, END = "[INST]", "[/INST]", "</s>"
# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}
LOSS_ROLE = "assistant"

_CONTROL_REST = r"(?=/?s>|/?INST\]|\|(?:" + "|".join(UNIT_TOKENS) + r")\|>)"

PART_TYPE = "array<struct<type: string, text: string, ref: string, units: int>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL_REST, "$1$2")


def text_parts(text: str = "text") -> Column:
    """The parts of a turn that is only text; NULL counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))
                   ).cast(PART_TYPE)


def _visited(part: Column) -> Column:
    """What a part looks like in the formatted text; unknown types count as text."""
    kind = F.coalesce(part["type"], F.lit("text"))
    return F.when(kind.isin(*UNIT_TOKENS), F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise(
        escaped(F.coalesce(part["text"], F.lit(""))))


def _merged(parts: Column) -> Column:
    """Neighbouring text parts as one, since together they may spell a control string that neither holds."""
    def is_text(part: Column) -> Column:
        return ~F.coalesce(part["type"], F.lit("text")).isin(*UNIT_TOKENS)

    def added(so_far: Column, part: Column) -> Column:
        last = F.try_element_at(so_far, F.lit(-1))
        joint = last.withField("text", F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))))
        joins = (F.size(so_far) > 0) & is_text(last) & is_text(part)
        return F.when(joins, F.concat(F.slice(so_far, F.lit(1), F.greatest(F.size(so_far) - 1, F.lit(0))), F.array(joint))).otherwise(
            F.concat(so_far, F.array(part)))

    # Most turns are one text, which needs no merging.
    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(PART_TYPE), added))


def _tokens(part: Column) -> Column:
    per_unit = F.element_at(F.create_map(*(F.lit(x) for item in UNIT_TOKENS.items() for x in item)), part["type"])
    return (per_unit * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))).cast("long")


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the whole conversation, ``loss`` the places (start from 1,
    length, in characters) of the assistant's texts in it, ``attachments`` the
    type, reference and token count of each placeholder in order, and
    ``attachment_tokens`` their sum.  Turns without a number come last, those with equal
    numbers are ordered by role and text; a NULL role or part list counts as empty.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce("parts", F.array().cast(PART_TYPE))
    body = F.array_join(F.transform(_merged(parts), _visited), "")
    attached = F.transform(F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")).isin(*UNIT_TOKENS)),
                           lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                              _tokens(p).alias("tokens")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "body")
    head = F.concat(F.lit(HEAD), escaped(role), F.lit(BODY))
    # Only narrow rows are built before the window, so each text is moved once.
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), body.alias("body"),
                        attached.alias("attached"))
    size = F.length("head") + F.length("body") + len(END)
    placed = (rows.withColumn("place", F.row_number().over(order))
              .withColumn("upto", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    span = F.struct((F.col("upto") - len(END) - F.length("body") + 1).cast("int").alias("start"),
                    F.length("body").alias("size"))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("text"),
                    F.when(F.col("role") == LOSS_ROLE, span).alias("loss"), "attached")
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return whole.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.array_compact(F.transform("turns", lambda t: t["loss"])).alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def read_back(conversations: DataFrame) -> DataFrame:
    """``turns`` (role, text) and ``loss_text`` of each conversation, read from its formatted text alone."""
    pieces = F.slice(F.split("formatted", END), F.lit(1), F.greatest(F.size(F.split("formatted", END)) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, BODY, 1)
        rest = F.substring(piece, F.length(head) + len(BODY) + 1, F.length(piece))
        return F.struct(unescaped(F.substring(head, F.lit(len(HEAD) + 1), F.length(head))).alias("role"),
                        unescaped(rest).alias("text"))

    masked = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"], s["size"])))
    return conversations.withColumn("turns", F.transform(pieces, turn)).withColumn(
        "loss_text", F.array_join(masked, ""))


def digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and sum up what reading the result gives back.

    Per conversation: n_turns, turns_sha256 (role, line break, text, line
    break per turn), loss_chars and loss_sha256 of the text that counts
    towards the loss, formatted_chars.
    """
    back = read_back(formatted(turns.select("conv_id", "turn", "role", text_parts().alias("parts"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
