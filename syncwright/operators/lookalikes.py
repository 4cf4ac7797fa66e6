"""Rows whose texts are equal or one typing error apart.

Two texts of the same length that differ in one character leave the same rest
once the character at that place is taken out. A text with one character more
leaves the shorter text. So all neighbours of a text are found by counting rests, and no
pair is ever formed, however many rows share a text or a rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.session import shared_dir


def plain(text: Column) -> Column:
    """Without spaces at both ends, A-Z as a-z."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(text), capitals, capitals.lower())


def _others(forms: DataFrame) -> DataFrame:
    """Per form that is one error away from others: the rows behind those, and their smallest first id."""
    # Every form as a whole (place 0) and without the character at each place: alike forms meet at a rest.
    rests = forms.select("form", "n", "first", F.explode(F.expr("sequence(0, char_length(form))")).alias("place")).select(
        F.expr("concat(substring(form, 1, place - 1), substring(form, place + 1))").alias("rest"),
        "place",
        F.expr("if(place = 0, '', substring(form, place, 1))").alias("taken"),
        "n",
        "first",
    )
    # Both windows below find their groups in the partitions of this one shuffle.
    rests = rests.repartition("rest")

    # The same length and the same rest at the same place: one character was replaced.
    same_place = Window.partitionBy("rest", "place").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    smallest, second = F.first("first").over(same_place), F.nth_value("first", 2).over(same_place)
    rests = rests.select(
        "*", (F.sum("n").over(same_place) - F.col("n")).alias("replaced_n"), F.coalesce(smallest, second).alias("g_first"), second.alias("g_second")
    )
    # The rest is another form as a whole: that one lacks a character. Of equal characters side by side only the first counts.
    whole = F.col("place") == 0
    longer = F.expr("place = 1 or place > 1 and substring(rest, place - 1, 1) <> taken")
    group = Window.partitionBy("rest")
    found = rests.select(
        F.expr("concat(substring(rest, 1, place - 1), taken, substring(rest, place))").alias("form"),
        "replaced_n",
        F.when(F.col("replaced_n") > 0, F.when(F.col("g_first") == F.col("first"), F.col("g_second")).otherwise(F.col("g_first"))).alias("replaced_first"),
        F.when(whole, F.sum(F.when(longer, F.col("n"))).over(group)).alias("longer_n"),
        F.when(whole, F.min(F.when(longer, F.col("first"))).over(group)).alias("longer_first"),
        F.when(longer, F.max(F.when(whole, F.col("n"))).over(group)).alias("shorter_n"),
        F.when(longer, F.max(F.when(whole, F.col("first"))).over(group)).alias("shorter_first"),
    )
    n = F.col("replaced_n") + F.coalesce("longer_n", "shorter_n", F.lit(0))
    first = F.least("replaced_first", "longer_first", "shorter_first")
    return found.where(n > 0).groupBy("form").agg(F.sum(n).alias("o_n"), F.min(first).alias("o_first"))


def lookalikes(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of ``rows`` that are alike another one: (key, text, lookalikes, first_lookalike).

    Texts are alike when their plain forms are equal or one inserted, deleted or replaced character
    (a Unicode code point) apart. Rows with an empty form or a null text are like nobody.
    """
    shared_dir(rows.sparkSession)
    users = rows.select(F.col(key).alias("id"), F.col(text).alias("text"), plain(F.col(text)).alias("form")).where("form <> ''")
    order = Window.partitionBy("form").orderBy("id")
    two = users.withColumn("_place", F.row_number().over(order)).where("_place <= 2").groupBy("form").agg(
        F.min("id").alias("first"), F.max(F.when(F.col("_place") == 2, F.col("id"))).alias("second")
    )
    forms = users.groupBy("form").agg(F.count("id").alias("n")).join(two, "form").checkpoint()

    found = users.join(forms.join(_others(forms), "form", "left"), "form").withColumn(
        "same", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    )
    return found.select(
        F.col("id").alias(key),
        F.col("text").alias(text),
        (F.col("n") - 1 + F.coalesce("o_n", F.lit(0))).alias("lookalikes"),
        F.least("same", "o_first").alias("first_lookalike"),
    ).where("lookalikes > 0")
