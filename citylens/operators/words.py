"""Random words of romanised Japanese syllables, one per requested length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.functions.hashing import uniform_index

#: The 46 romanised Japanese syllables words are drawn from, row by row.
SYLLABLES = (
    "a", "i", "u", "e", "o",
    "ka", "ki", "ku", "ke", "ko",
    "sa", "shi", "su", "se", "so",
    "ta", "chi", "tsu", "te", "to",
    "na", "ni", "nu", "ne", "no",
    "ha", "hi", "hu", "he", "ho",
    "ma", "mi", "mu", "me", "mo",
    "ya", "yu", "yo",
    "ra", "ri", "ru", "re", "ro",
    "wa", "wo",
    "n",
)

DEFAULT_SEED = 42


def random_word(n: Column, key: Column, seed: int = DEFAULT_SEED) -> Column:
    """``n`` syllables drawn uniformly with replacement and concatenated.

    Draw i of a row uses a hash of (seed, key, i), so a word depends only on its key and
    seed, never on partitioning.  n <= 0 gives '' and NULL gives NULL.
    """
    table = F.array(*[F.lit(s) for s in SYLLABLES])
    draws = F.transform(F.sequence(F.lit(1), n),
                        lambda i: F.element_at(
                            table, (uniform_index(len(SYLLABLES), F.lit(seed), key, i) + 1).cast("int")))
    return (F.when(n.isNull(), F.lit(None).cast("string"))
             .when(n <= 0, F.lit(""))
             .otherwise(F.array_join(draws, "")))


def random_words(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One word per request_id; retried (identical) request rows count once."""
    once = requests.groupBy("request_id").agg(F.first("n_syllables", ignorenulls=False).alias("n_syllables"))
    return once.select("request_id", "n_syllables",
                       random_word(F.col("n_syllables"), F.col("request_id"), seed).alias("word"))
