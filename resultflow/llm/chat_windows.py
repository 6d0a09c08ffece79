"""Format conversations for training in windows of limited length; DataFrame functions only.

A window begins with the conversation's system turn and the last few turns before it, and goes on with new
turns as long as they fit.  Only assistant texts that are new in a window are learned, so each counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import with_running_totals

OPEN, BETWEEN, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates, each after its first character.
CONTROL = r"([<\[])(\x{2060}*)%s(?=\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
SYSTEM, LEARNED = "system", "assistant"
BLOCK_WINDOWS = 16  # windows' worth of turns that are cut together; longer conversations take several blocks


def escaped(text: Column) -> Column:
    """The text without control strings: each gets a word joiner (U+2060) after its first character, or one more."""
    return F.regexp_replace(text, CONTROL % "", "$1$2⁠")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL % r"\x{2060}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """A token for four bytes of text, and four more for the marks of a turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _placed_turns(conversations: DataFrame) -> DataFrame:
    """All turns with the tokens of their conversation before them (``at``) and the blocks in which they are needed."""
    turns = conversations.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = turns.withColumns({"tokens": estimated_tokens(F.col("text")).cast("long"), "tie": F.xxhash64("role", "text")})
    placed = with_running_totals(turns, ["conv_id", "turn", "tie"], {"before": "tokens"})
    spans = placed.groupBy(F.col("conv_id").alias("conv")).agg(F.min("before").alias("first"), F.sum("tokens").alias("total"))
    return placed.join(spans, F.col("conv_id").eqNullSafe(F.col("conv"))).withColumn("at", F.col("before") - F.col("first"))


def chat_windows(conversations: DataFrame, length: int = 1024, history: int = 128) -> DataFrame:
    """Windows of at most ``length`` estimated tokens, of which up to ``history`` repeat earlier turns.

    Turns are never cut: one that doesn't fit beside the system turn and the history gets a longer window of its own.
    Rows belong together by ``conv_id`` (null: one conversation) and follow each other by ``turn``, equal or missing
    numbers in a fixed order.  A null role or text is empty; repeated rows are turns like any other; an empty table
    gives no rows.

    Returns ``conv_id, window`` (tokens of the conversation before it), ``text``, ``new_from`` (characters of repeated
    turns at its start) and ``loss``, the places (``start`` from 0, ``length``, in characters) of what is to be learned.
    """
    block = F.floor(F.col("at") / (BLOCK_WINDOWS * length))
    near_end = F.col("at") >= (block + 1) * BLOCK_WINDOWS * length - history
    leading = (F.col("at") == 0) & (F.col("role") == SYSTEM)
    last = F.floor((F.col("total") - 1) / (BLOCK_WINDOWS * length))
    blocks = (F.when(leading, F.sequence(F.lit(0).cast("long"), last))
              .when(near_end & (block < last), F.array(block, block + 1)).otherwise(F.array(block)))
    turn = F.struct("at", "tokens", "role", "text", leading.alias("leading"))
    grouped = (_placed_turns(conversations).select("conv_id", F.explode(blocks).alias("block"), turn.alias("turn"))
               .groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns")))

    # Where windows begin: a turn starts a new one if it would end beyond the room that the current one has.
    begin = F.col("block") * BLOCK_WINDOWS * length
    own = F.filter("turns", lambda t: t["at"] >= begin)
    system = F.filter("turns", lambda t: t["leading"])
    taken = F.coalesce(F.get(system, F.lit(0))["tokens"], F.lit(0)) + history
    grouped = grouped.withColumns({"own": own, "system": system, "room": length - taken})
    starts = F.reduce("own", F.array().cast("array<bigint>"), lambda found, t: F.when(
        (F.size(found) == 0) | (t["at"] + t["tokens"] - F.element_at(found, -1) > F.col("room")),
        F.concat(found, F.array(t["at"]))).otherwise(found))
    cut = grouped.withColumn("starts", starts).select("*", F.posexplode("starts").alias("number", "window"))
    cut = cut.withColumn("until", F.get("starts", F.col("number") + 1))

    is_new = lambda t: (t["at"] >= F.col("window")) & (F.col("until").isNull() | (t["at"] < F.col("until")))
    recent = lambda t: ~t["leading"] & (t["at"] < F.col("window")) & (t["at"] >= F.col("window") - history)
    shown = lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(BETWEEN), escaped(t["text"]), F.lit(CLOSE + "\n"))
    part = lambda t: F.struct(shown(t).alias("shown"), F.char_length(escaped(t["text"])).alias("size"), (t["role"] == LEARNED).alias("learn"))
    again = F.when(F.col("window") > 0, F.col("system")).otherwise(F.array().cast(grouped.schema["system"].dataType))
    parts = cut.select("conv_id", "window", F.transform(F.concat(again, F.filter("turns", recent)), part).alias("old"),
                       F.transform(F.filter("own", is_new), part).alias("new"))

    joined = lambda name: F.array_join(F.transform(name, lambda p: p["shown"]), "")
    texts = parts.select("conv_id", "window", "new", joined("old").alias("old"), joined("new").alias("added"))
    none = F.array().cast("array<struct<start:int,length:int>>")
    walk = F.reduce("new", F.struct(F.char_length("old").alias("at"), none.alias("loss")), lambda state, p: F.struct(
        (state["at"] + F.char_length(p["shown"])).alias("at"),
        F.when(p["learn"], F.concat(state["loss"], F.array(F.struct(
            (state["at"] + F.char_length(p["shown"]) - len(CLOSE) - 1 - p["size"]).alias("start"), p["size"].alias("length")))))
        .otherwise(state["loss"]).alias("loss")))
    return texts.select("conv_id", "window", F.concat("old", "added").alias("text"), F.char_length("old").alias("new_from"),
                        walk["loss"].alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """What :func:`chat_windows` holds of each conversation, taken from the formatted texts alone.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line end, text, line end for each turn), ``loss_chars``,
    ``loss_sha256`` (of what is learned) and ``formatted_chars``.  A digest needs a conversation's text in one place.
    """
    new = F.substring("text", F.col("new_from") + 1, F.char_length("text"))
    turns = F.filter(F.split(new, r"\Q" + OPEN + r"\E", -1), lambda _, i: i > 0)

    def content(turn: Column) -> Column:
        role = F.substring_index(turn, BETWEEN, 1)
        text = F.substring_index(F.substring(turn, F.char_length(role) + len(BETWEEN) + 1, F.char_length(turn)), CLOSE, 1)
        return F.concat(unescaped(role), F.lit("\n"), unescaped(text), F.lit("\n"))

    learned = F.transform("loss", lambda span: unescaped(F.substring("text", span["start"] + 1, span["length"])))
    read = windows.select("conv_id", "window", F.char_length("text").alias("chars"), F.transform(turns, content).alias("turns"),
                          F.array_join(learned, "").alias("learned"))
    read = read.select("conv_id", "window", "chars", F.size("turns").alias("n"), F.array_join("turns", "").alias("turns"), "learned")
    whole = read.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"),
                                        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("windows"))
    digest = lambda name: F.sha2(F.array_join(F.transform("windows", lambda w: w[name]), ""), 256)
    chars = F.reduce("windows", F.lit(0).cast("long"), lambda total, w: total + F.char_length(w["learned"]))
    return whole.select("conv_id", "n_turns", digest("turns").alias("turns_sha256"), chars.alias("loss_chars"),
                        digest("learned").alias("loss_sha256"), "formatted_chars")
