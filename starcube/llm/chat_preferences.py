"""Formatting of preference pairs: two conversations, of which one was preferred.

Both conversations usually share their first turns. These are rendered once, as
the prompt. What follows is rendered for each side as a list of pieces, each
with a mark that says whether a model should learn it: assistants' turns are
learnt, all others only read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.columns import let

BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many first turns the two conversations share."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    differs = F.transform(F.slice(chosen, F.lit(1), shorter), lambda turn, i: ~turn.eqNullSafe(F.get(rejected, i)))
    return let(F.array_position(differs, F.lit(True)).cast("int"), lambda at: F.when(at > 0, at - 1).otherwise(shorter))


def plain(text: Column) -> Column:
    """A text that can't pass for the markers between turns."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def opening(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), plain(turn.role), F.lit("\n"))


def closing(turn: Column) -> Column:
    return F.concat(plain(turn.text), F.lit(END))


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """Replace two conversations (arrays of role and text) by ``prompt``, ``chosen`` and ``rejected``.

    The prompt is one string. A completion is an array of (text, learnt); its
    texts put together, after the prompt, give the whole conversation. Only
    turns of the role ``assistant`` are learnt, without their opening marker.

    All other columns stay. A null conversation counts as one without turns, a
    null role or text as an empty one. Equal conversations have empty
    completions.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    turns = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))), none)
    others = [c for c in pairs.columns if c not in (chosen_col, rejected_col, "prompt")]
    both = pairs.select(*(F.col(f"`{c}`") for c in others), turns(F.col(chosen_col)).alias("__c"), turns(F.col(rejected_col)).alias("__r"))
    counted = both.withColumn("__n", shared_turns(F.col("__c"), F.col("__r")))

    def completion(side: str) -> Column:
        rest = F.slice(side, F.col("__n") + 1, F.size(side))
        learnt = lambda t: F.coalesce(t.role == "assistant", F.lit(False))
        return F.flatten(F.transform(rest, lambda t: F.array(
            F.struct(opening(t).alias("text"), F.lit(False).alias("learnt")), F.struct(closing(t).alias("text"), learnt(t).alias("learnt"))
        )))

    prompt = F.array_join(F.transform(F.slice("__c", F.lit(1), F.col("__n")), lambda t: F.concat(opening(t), closing(t))), "")
    return counted.select(*(F.col(f"`{c}`") for c in others), prompt.alias("prompt"), completion("__c").alias("chosen"), completion("__r").alias("rejected"))
