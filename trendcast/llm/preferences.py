"""Format preference pairs: a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rendered(role: Column, text: Column) -> tuple[Column, Column]:
    """Head and body of a turn between markers; text can't hold a marker of its own."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(role), F.lit("\n")), F.concat(plain(text), F.lit("<|im_end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render chosen and rejected conversations as prompts with masked completions.

    ``turns`` holds ``pair_id``, ``chosen`` (true or false), ``turn``, ``role`` and
    ``text``. The longest run of first turns in which both conversations agree
    is their prompt, and is rendered once. What follows are the completions: lists
    of pieces (``text``, ``train``), where ``train`` is true for what the assistant
    says and false for all that the model shouldn't learn.

    Returns one row per pair: ``pair_id``, ``prompt``, ``chosen`` and ``rejected``. So
    both conversations of a pair must fit in a row of Spark's (2 GB).

    Turn numbers order the turns and may have gaps. Messages with the same
    number form one turn, sorted by role and text; repeated rows count once, and
    a missing role or text is empty. If a side is missing, the prompt is empty.
    Rows without pair, side or turn number are left out. Other columns are ignored.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = turns.where("pair_id is not null and chosen is not null and turn is not null")
    said = lambda side: F.sort_array(F.collect_set(F.when(F.col("chosen") == side, message)))
    both = source.groupBy("pair_id", "turn").agg(said(True).alias("yes"), said(False).alias("no"))
    pairs = both.groupBy("pair_id").agg(F.sort_array(F.collect_list(F.struct("turn", "yes", "no"))).alias("turns"))
    # Place of the first turn that differs; 0 if none does.
    split = F.array_position(F.transform("turns", lambda t: t["yes"] != t["no"]), True)
    placed = pairs.withColumn("shared", F.when(split == 0, F.size("turns")).otherwise(split - 1).cast("int"))

    def rendered(part: Column, side: str, piece) -> Column:
        """Every message of a side's turns, as ``piece`` makes it of its head, body and role."""
        return F.transform(F.flatten(F.transform(part, lambda t: t[side])), lambda m: piece(*_rendered(m["role"], m["text"]), m["role"]))

    def masked(head: Column, body: Column, role: Column) -> Column:
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("train")), F.struct(body.alias("text"), (role == "assistant").alias("train")))

    prompt, rest = F.slice("turns", F.lit(1), F.col("shared")), F.slice("turns", F.col("shared") + 1, F.size("turns"))
    return placed.select(
        "pair_id",
        F.array_join(rendered(prompt, "yes", lambda head, body, role: F.concat(head, body)), "").alias("prompt"),
        *[F.flatten(rendered(rest, side, masked)).alias(name) for side, name in (("yes", "chosen"), ("no", "rejected"))],
    )
