"""Neighbouring words and how much more often they meet than chance predicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvspark.functions.text import tokenize
from kvspark.workspace import stage


def neighbour_pairs(phrases: DataFrame, text: str = "value") -> DataFrame:
    """``first, second, n``: how often each token is followed by another one in the same text."""
    tokens = phrases.select(tokenize(text).alias("_tokens")).where(F.size("_tokens") > 1)
    rest = F.slice("_tokens", 2, F.size("_tokens") - 1)
    # The shorter list ends first, so the last token gives a pair without a second word.
    pairs = tokens.select(F.inline(F.arrays_zip(F.col("_tokens").alias("first"), rest.alias("second")))).where("second is not null")
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def collocations(phrases: DataFrame, text: str = "value") -> DataFrame:
    """``first, second, n, first_n, second_n, lift`` of every pair of neighbouring tokens.

    ``first_n`` and ``second_n`` count all pairs with the same first or second
    token, and ``lift`` is the pair's count over the one expected if both
    were independent.  Pairs are counted once and staged.  The totals per token
    are joined to them, not computed in windows, so a token that is in a large
    share of all pairs never gathers them in one task.
    """
    pairs = stage(neighbour_pairs(phrases, text), "pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    with_totals = pairs
    for side in ("first", "second"):
        with_totals = with_totals.join(pairs.groupBy(side).agg(F.sum("n").alias(f"{side}_n")), side)
    expected = F.col("first_n").cast("double") * F.col("second_n")
    return with_totals.select("first", "second", "n", "first_n", "second_n", (F.col("n") * F.lit(float(total)) / expected).alias("lift"))
