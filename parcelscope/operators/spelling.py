"""Matching addresses whose street is spelled or ordered differently in the register.

Streets meet by equi-joins only. Those with the same words share their sorted
words. Those with one typing error share all other words and a form of the odd
word with one letter left out; what meets there is then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.columns import clean_street, normalize_street, split_geo_point

#: Shorter words, and those with a digit, have no typing errors: one letter makes another street.
LEAST_LETTERS = 5


def street_words(street: Column) -> Column:
    """The words of a cleaned street in order of the alphabet."""
    return F.array_sort(F.array_remove(F.split(street, " "), ""))


def typo_keys(words: str) -> Column:
    """For each word that may hold an error: the ``word``, the ``others`` and its ``forms``."""
    def key(word: Column) -> Column:
        place = F.array_position(words, word).cast("int")
        others = F.concat(F.slice(words, 1, place - 1), F.slice(words, place + 1, F.size(words)))
        left_out = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
            F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
        return F.struct(word.alias("word"), others.alias("others"),
                        F.array_distinct(F.array_append(left_out, word)).alias("forms"))

    able = F.filter(F.array_distinct(words), lambda w: (F.length(w) >= LEAST_LETTERS)
                    & ~w.rlike("[0-9]"))
    return F.transform(able, key)


def one_error_apart(a: Column, b: Column) -> Column:
    """One character added, dropped or replaced, or two neighbours swapped."""
    swapped = F.transform(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))))
    return (F.levenshtein(a, b) == 1) | ((a != b) & F.array_contains(swapped, b))


def place_misspelt(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Place ``rows`` at register ``points`` of the same number and nearly the same street.

    ``rows`` has ``pid``, ``civic_number`` and ``street_name``; those without a
    number (NULL or 0) or street are left out. Both sides' streets are compared
    in clean form and in any order of words. The sites with the fewest
    ``errors``, 0 or 1, are a row's candidates, and the least position among them
    is returned; rows whose candidates name different streets are not placed.
    """
    lat, lon = split_geo_point("geo_point_2d")
    sites = points.select("civic_number", F.struct(lat.alias("lat"), lon.alias("lon")).alias("at"),
                          street_words(normalize_street(clean_street("std_street"))).alias("found"))
    # One row per address of the register, and each address is looked up once.
    sites = sites.where("civic_number is not null and found is not null and at.lat is not null"
                        " and at.lon is not null").groupBy("civic_number", "found").agg(F.min("at").alias("at"))
    rows = rows.where("civic_number <> 0 and street_name is not null").withColumn(
        "words", street_words(clean_street("street_name")))
    asked = rows.select("civic_number", "words").distinct()
    # Forms outnumber their sites many times, more than the planner allows for, so no side
    # of these joins may be broadcast, however small it looks.
    same = asked.join(sites.withColumn("words", F.col("found")).hint("merge"), ["civic_number", "words"]).select(
        "civic_number", "words", F.lit(0).alias("errors"), "found", "at")

    def keyed(side: DataFrame, words: str, name: str) -> DataFrame:
        return side.withColumn("key", F.explode(typo_keys(words))).select(
            *side.columns, F.col("key.word").alias(name), F.col("key.others").alias("others"),
            F.explode("key.forms").alias("form"))

    close = (
        keyed(asked, "words", "word").join(keyed(sites, "found", "other").hint("merge"), ["civic_number", "others", "form"])
        .where(one_error_apart(F.col("word"), F.col("other")))
        .select("civic_number", "words", F.lit(1).alias("errors"), "found", "at"))
    fewest = same.unionByName(close).groupBy("civic_number", "words", "errors").agg(
        F.min("at").alias("at"), F.min("found").alias("one"), F.max("found").alias("other"))
    placed = fewest.groupBy("civic_number", "words").agg(
        F.min(F.struct("errors", "at", (F.col("one") == F.col("other")).alias("sure"))).alias("best")
    ).where("best.sure")
    return rows.join(placed, ["civic_number", "words"]).select(
        "pid", "civic_number", "street_name", "best.errors", "best.at.lat", "best.at.lon")
