"""Built-in stop word lists, and custom lists loaded from a file or table."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfkin.functions.text import tokenize, remove_stop_words
from shelfkin.operators.joins import skew_aware_join
from shelfkin.runtime import Setting, SizedFrame, create_local_dataframe, materialize

# Stop lists of up to this many words are inlined in the query plan. Longer lists are applied with a join.
MAX_INLINE_WORDS = Setting("spark.shelfkin.inlineWords", 20_000)

StopList = Iterable[str] | SizedFrame
"""An in-memory collection of words, or a table with a ``stopword`` column."""

# Standard English stop words.
COMMON_ENGLISH_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under
    again further then once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now
""".split()

DEFAULT_STOP_WORDS = frozenset(COMMON_ENGLISH_WORDS) | frozenset(string.ascii_lowercase)


@cache
def spark_stop_words() -> frozenset[str]:
    """Return MLlib's default English stop words. Requires an active SparkSession."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless file with one ``stopword`` per line. Blank lines are dropped; the rest stay unchanged."""
    return (
        spark.read.text(path)
        .where(F.trim("value") != "")
        .select(F.col("value").alias("stopword"))
    )


def build_stop_list(df: DataFrame, extra_words: Iterable[str] = ()) -> StopList:
    """Build a stop list from the ``stopword`` column of ``df`` plus ``extra_words``."""
    spark = df.sparkSession
    words = df.select("stopword").dropna()
    rows = words.take(MAX_INLINE_WORDS.of(spark) + 1)
    if len(rows) <= MAX_INLINE_WORDS.of(spark):
        return frozenset(row.stopword for row in rows).union(extra_words)
    return materialize(
        words.union(
            create_local_dataframe(spark, zip(extra_words), "stopword string")
        ).distinct()
    )


def tokenized(
    df: DataFrame, output_col: str, text: Column | str, stop_words: StopList
) -> DataFrame:
    """Tokenize ``text`` into ``output_col`` and remove stop words, preserving order and duplicates."""
    return without_stop_words(df, output_col, tokenize(text), stop_words)


def without_stop_words(
    df: DataFrame, output_col: str, tokens: Column, stop_words: StopList
) -> DataFrame:
    """Add ``output_col`` containing ``tokens`` with stop words removed."""
    if not isinstance(stop_words, SizedFrame):
        return df.withColumn(output_col, remove_stop_words(tokens, stop_words))
    # Hash collisions are harmless: colliding token lists share their matches, all of which are stop words.
    keyed = df.withColumn(output_col, tokens).withColumn(
        "_list", F.xxhash64(output_col)
    )
    exploded = keyed.select("_list", F.explode_outer(output_col).alias("stopword"))
    matches = skew_aware_join(exploded, stop_words, ["stopword"], "left_semi").groupBy(
        "_list"
    )
    joined = skew_aware_join(
        keyed, matches.agg(F.collect_set("stopword").alias("_hits")), ["_list"], "left"
    )
    filtered_tokens = F.filter(
        output_col, lambda token: ~F.array_contains("_hits", token).eqNullSafe(True)
    )
    return joined.withColumn(output_col, filtered_tokens).drop("_list", "_hits")
