"""Collocation mining: find phrases whose parts rarely occur separately and rank them per language.

Texts are read in full, with A-Z lowercased. They are split into segments at ``.,;:!?`` and line breaks, then into
words at spaces and tabs. Every occurrence of a phrase within a segment is counted, including overlaps;
``phrase_counts`` computes the exact counts.

Only ``text`` and ``lang`` are read, so other columns may have any names and ids may be null. Null text is treated as
empty, invalid UTF-8 as U+FFFD, and a null language as ``und``. Duplicate rows are each counted. The result is empty
if the input is empty or has no frequent phrases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from fraudsieve.errors import InputError
from fraudsieve.frames import join_on_groups
from fraudsieve.llm.corpus import as_lookup, shuffle_partitions
from fraudsieve.llm.phrase_counts import (
    SHARD_KEYS,
    TERM_BYTES,
    PhraseCounts,
    count_phrases,
)
from fraudsieve.storage.scratch import stage, staged_result


@dataclass(frozen=True)
class CollocationConfig:
    """Candidates have 2 to ``max_words`` words and at least ``min_count`` occurrences; ``top`` are kept per language.

    A candidate is dropped as a fragment if a longer one containing it has at least ``nested_percent``% of its count.
    """

    min_count: int = 30
    max_words: int = 4
    nested_percent: int = 80
    top: int = 2_000

    def __post_init__(self) -> None:
        if min(self.min_count, self.top) < 1 or self.max_words < 2:
            raise InputError(
                f"{self} needs counts of at least 1 and phrases of at least 2 words."
            )


@staged_result
def mine_collocations(
    docs: DataFrame,
    rule: CollocationConfig = CollocationConfig(),
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Return the top collocations: lang, rank (1-based), phrase, a (its count), l and r (part counts), n and score.

    The score is the Dice coefficient 2a / (l + r) in integer millionths, at the phrase's lowest-scoring split; ties
    go to the first split. n is the language's total word count. Phrases with equal scores are ordered by count, then
    by the bytes of the phrase.
    """
    counts = count_phrases(docs, rule.min_count, rule.max_words, shard_keys)
    scored = _decode_phrases(
        _find_weakest_splits(_drop_phrase_fragments(counts.phrases, rule), counts),
        counts.words,
    )
    scored = _prune_by_score_histogram(stage(scored), rule.top)
    # Any number of phrases may still tie, so take the top k per salted partition before ranking per language.
    salt = pmod(xxhash64("phrase"), lit(shuffle_partitions(docs)))
    for partition_cols in (["lang", salt], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= rule.top
        )
    ranked = scored.join(as_lookup(counts.totals, "octet_length(lang)"), "lang")
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _prune_by_score_histogram(scored: DataFrame, top_k: int) -> DataFrame:
    """Use a score histogram to drop phrases that can't reach their language's top k, reducing skew by language."""
    bin_expr = "score DIV 1000"
    histogram = scored.groupBy("lang", expr(f"{bin_expr} AS band")).count()
    cumulative = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY lang ORDER BY band DESC) - count AS n_better",
    )
    cutoffs = stage(
        cumulative.filter(f"n_better < {top_k}")
        .groupBy("lang")
        .agg(F.min("band").alias("cutoff"))
    )
    return join_on_groups(
        scored, as_lookup(cutoffs, "octet_length(lang)"), ["lang"]
    ).filter(f"{bin_expr} >= cutoff")


def _drop_phrase_fragments(phrases: DataFrame, rule: CollocationConfig) -> DataFrame:
    subphrases = (
        phrases.filter("size(ids) > 2")
        .selectExpr("*", "explode(sequence(2, size(ids) - 1)) AS n_words")
        .selectExpr("*", "explode(sequence(1, size(ids) - n_words + 1)) AS first")
    )
    parent_counts = subphrases.groupBy(expr("slice(ids, first, n_words) AS ids")).agg(
        F.max("count").alias("longer")
    )
    is_fragment = f"100 * CAST(longer AS DECIMAL(20)) >= {rule.nested_percent} * CAST(count AS DECIMAL(20))"
    return (
        phrases.join(parent_counts, "ids", "left")
        .filter(f"({is_fragment}) IS NOT TRUE")
        .selectExpr("ids", "count AS a")
    )


def _find_weakest_splits(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Find each phrase's lowest-scoring split. Parts of a frequent phrase are also frequent, so all have counts."""
    part_counts = as_lookup(
        counts.phrases.union(counts.words.selectExpr("array(word_id)", "count")).toDF(
            "part", "count"
        )
    )
    splits = candidates.selectExpr("*", "explode(sequence(1, size(ids) - 1)) AS k")
    for name, part in (
        ("l", "slice(ids, 1, k)"),
        ("r", "slice(ids, k + 1, size(ids))"),
    ):
        splits = join_on_groups(
            splits.withColumn("part", expr(part)), part_counts, ["part"]
        ).withColumnRenamed("count", name)
    score = "2000000 * CAST(a AS DECIMAL(20)) DIV (CAST(l AS DECIMAL(20)) + r)"
    weakest_splits = splits.groupBy("ids", "a").agg(
        expr(f"min(struct({score} AS score, k, l, r)) AS cut")
    )
    return weakest_splits.select("ids", "a", "cut.l", "cut.r", "cut.score")


def _decode_phrases(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    exploded = phrases.selectExpr("*", "posexplode(ids) AS (place, word_id)")
    grouped = join_on_groups(
        exploded, as_lookup(vocabulary, TERM_BYTES), ["word_id"]
    ).groupBy("lang", *phrases.columns)
    return grouped.agg(
        expr(
            "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS phrase"
        )
    )
