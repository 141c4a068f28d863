"""Word segmentation of concatenated names, such as ``bestcasino``, using a unigram model."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import skew_aware_join, materialize

MAX_WORD_LENGTH = 24

# Length penalty: each letter makes an out-of-vocabulary (OOV) word ten times less likely.
_UNSEEN_LETTER_COST = math.log(10)


def count_words(texts: DataFrame) -> DataFrame:
    """Return ``word`` and ``count`` for each distinct lowercased run of letters in ``text``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    return texts.select(F.explode(words).alias("word")).groupBy("word").count()


def _candidate_starts(end: Column) -> Column:
    return F.sequence(F.greatest(end - MAX_WORD_LENGTH, F.lit(0)), end - 1)


def _viterbi(name: Column, costs: Column, oov_base_cost: float) -> Column:
    """Find the minimum-cost segmentation prefix by prefix, breaking ties lexicographically."""

    def make_path(cost: Column, words: Column) -> Column:
        return F.struct(cost.alias("cost"), words.alias("words"))

    def append_best_path(paths: Column, end: Column) -> Column:
        def extend_path(start: Column) -> Column:
            word = name.substr(start + 1, end - start)
            oov_cost = oov_base_cost + _UNSEEN_LETTER_COST * (end - start)
            cost = F.coalesce(F.try_element_at(costs, word), oov_cost)
            return make_path(
                paths[start]["cost"] + cost, F.array_append(paths[start]["words"], word)
            )

        return F.array_append(
            paths, F.array_min(F.transform(_candidate_starts(end), extend_path))
        )

    path_type = "struct<cost: double, words: array<string>>"
    initial_paths = F.array(make_path(F.lit(0.0), F.array())).cast(
        f"array<{path_type}>"
    )
    ends = F.sequence(F.lit(1), F.length(name))
    return F.aggregate(
        ends,
        initial_paths,
        append_best_path,
        lambda paths: F.element_at(paths, -1)["words"],
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into ``words`` using a unigram model.

    The model stays distributed, so it can be any size: each name is joined only to the words it
    contains. Counts for the same word are summed, and null or non-positive counts are ignored.
    """
    valid_counts = word_counts.where(F.col("word").isNotNull() & (F.col("count") > 0))
    valid_counts = materialize(valid_counts.select("word", "count"))
    log_total = math.log(2 + (valid_counts.agg(F.sum("count")).first()[0] or 0))
    costs = valid_counts.groupBy("word").agg(
        (log_total - F.log(F.sum("count"))).alias("cost")
    )
    name = F.col("name")
    start = F.col("start")
    end = F.col("end")
    substrings = (
        names.where(name != "")
        .select(name)
        .distinct()
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length(name))))
        .withColumn("start", F.explode(_candidate_starts(end)))
        .select(name, name.substr(start + 1, end - start).alias("word"))
    )
    known_word_costs = F.collect_set(
        F.when(F.col("cost").isNotNull(), F.struct("word", "cost"))
    )
    lattices = skew_aware_join(substrings, costs, "word", "left").groupBy(name)
    lattices = lattices.agg(F.map_from_entries(known_word_costs).alias("costs"))
    return lattices.select(
        name, _viterbi(name, F.col("costs"), log_total).alias("words")
    )
