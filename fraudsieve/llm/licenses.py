"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Hashed word n-grams from each document are joined to an index of template n-grams. Each match votes for a
diagonal: the word offset in the document at which the template would start. An inserted or deleted word shifts
later votes to an adjacent diagonal, so adjacent diagonals are merged. Each resulting candidate span is then
verified by its word-level edit distance to the template.

Votes carry their context words, so the full text is never shuffled or re-read. A word more than ``GRAM_WORDS``
away from every vote counts as an edit. See ``corpus`` for input edge cases.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    col,
    collect_set,
    decode,
    expr,
    inline,
    levenshtein,
    lit,
    lpad,
    struct,
    transform,
    unhex,
)

from fraudsieve.errors import InputError
from fraudsieve.llm.corpus import Corpus, as_lookup, extract_words
from fraudsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from fraudsieve.storage.scratch import stage

GRAM_WORDS = 4
# Maximum gap between adjacent diagonals, i.e. the most words that can be inserted or deleted at one position.
MAX_DRIFT = 2 * GRAM_WORDS
# Size limits: templates are broadcast, and each template word is encoded as a character within one Unicode plane.
MAX_TEMPLATE_WORDS = 50_000
MAX_TOTAL_WORDS = 500_000

# Equivalent of ``corpus.WORD`` for text that has not been lower-cased.
_WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and possibly overlapping ``matches`` in text order.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template`` index, its
    ``label`` and a ``similarity`` of ``1 - edit distance / template length``, both measured in words.
    """
    gram_sizes = _get_ngram_sizes(templates)
    templates_df = _build_template_table(docs.sparkSession, templates, gram_sizes)
    votes_df = stage(
        _compute_template_votes(
            Corpus(docs).texts, templates_df, sorted(set(gram_sizes))
        )
    )
    verified_df = _verify_spans(
        _merge_adjacent_diagonals(
            _group_votes_by_diagonal(votes_df.filter("template IS NOT NULL"))
        ),
        templates_df,
    )
    match_expr = "struct(start, end, template, label, similarity)"
    matches_df = stage(
        verified_df.groupBy("doc").agg(
            expr(f"sort_array(collect_list({match_expr})) AS matches")
        )
    )

    joined_df = votes_df.filter("template IS NULL").join(
        as_lookup(matches_df, "80L * size(matches)"), "doc", "left"
    )
    return joined_df.selectExpr(
        "doc.doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _get_ngram_sizes(templates: Sequence[LicenseTemplate]) -> list[int]:
    """Validate template lengths and return the n-gram size for each template.

    Templates shorter than ``GRAM_WORDS`` share one smaller size, so documents are hashed at most twice.
    """
    lengths = [
        len(re.findall(_WORD_IN_ANY_CASE, template.text)) for template in templates
    ]
    if (
        min(lengths, default=0) == 0
        or max(lengths) > MAX_TEMPLATE_WORDS
        or sum(lengths) > MAX_TOTAL_WORDS
    ):
        raise InputError(
            f"Give templates of 1 to {MAX_TEMPLATE_WORDS:,} words, {MAX_TOTAL_WORDS:,} in all at most."
        )
    return [GRAM_WORDS if length >= GRAM_WORDS else min(lengths) for length in lengths]


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_sizes: Sequence[int]
) -> DataFrame:
    rows = (
        struct(
            *map(
                lit,
                (
                    template_idx,
                    template.label,
                    template.text,
                    template.edit_percent,
                    size,
                ),
            )
        )
        for template_idx, (template, size) in enumerate(zip(templates, gram_sizes))
    )
    inlined_df = spark.range(0, 1, numPartitions=1).select(inline(array(*rows)))
    templates_df = inlined_df.toDF("template", "label", "text", "edit_percent", "size")
    return templates_df.withColumn("words", extract_words(col("text"))).selectExpr(
        "template",
        "label",
        "size",
        "words",
        "size(words) AS length",
        "int(length * edit_percent DIV 100) AS max_edits",
    )


def _explode_ngrams(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per valid ``position`` and ``gram_size``, with the n-gram hash in ``gram``.

    Every input row, even one without words, also emits a sentinel row at position -1 with a null hash.
    """
    hash_args = {
        size: ", ".join(f"get(words, position + {offset})" for offset in range(size))
        for size in sizes
    }
    gram_exprs = (
        f"struct({size} gram_size, if(position < 0, NULL, xxhash64({args})) gram)"
        for size, args in hash_args.items()
    )
    positions_df = rows.selectExpr(
        "*", "explode(sequence(-1, size(words) - 1)) AS position"
    )
    is_valid = (
        f"if(position < 0, gram_size = {sizes[0]}, position + gram_size <= size(words))"
    )
    return positions_df.selectExpr(
        "*", f"inline(array({', '.join(gram_exprs)}))"
    ).filter(is_valid)


def _compute_template_votes(
    texts_df: DataFrame, templates: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return one vote per n-gram match, plus one sentinel row with a null template per document.

    ``nearby`` holds the vote's context words, starting at word offset ``first``.
    """
    index_df = _explode_ngrams(templates, sizes).filter("gram_size = size")
    index_df = index_df.selectExpr(
        "gram", "position AS place", "template", "length", "max_edits"
    )
    ngrams_df = _explode_ngrams(
        texts_df.select("doc", extract_words(col("text")).alias("words")), sizes
    )
    matched_df = ngrams_df.join(broadcast(index_df), "gram", "left").filter(
        "template IS NOT NULL OR position < 0"
    )
    context_size = f"if(max_edits = 0, 0, {GRAM_WORDS})"
    return matched_df.selectExpr(
        *("doc", "template", "length", "max_edits", "place"),
        "bigint(size(words)) AS n_words",
        "position - place AS diagonal",
        f"greatest(position - {context_size}, 0) AS first",
        f"if(position < 0, NULL, slice(words, first + 1, position - first + gram_size + {context_size})) AS nearby",
    )


def _group_votes_by_diagonal(votes_df: DataFrame) -> DataFrame:
    """Collect matched template offsets (``places``) and context words (``seen``) per document, template and diagonal."""
    return (
        votes_df.selectExpr("*", "posexplode(nearby) AS (step, word)")
        .groupBy("doc", "template", "length", "max_edits", "diagonal")
        .agg(
            collect_set("place").alias("places"),
            expr("collect_set(struct(first + step AS at, word)) AS seen"),
        )
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame) -> DataFrame:
    """Merge each chain of adjacent diagonals into a span, keeping those within ``max_edits`` of the top-voted one."""
    over_clause = "OVER (PARTITION BY doc, template ORDER BY diagonal)"
    top_diagonal_expr = "max_by(diagonal, (size(places), -diagonal)) OVER (PARTITION BY doc, template, chain)"
    return (
        diagonals_df.repartition("doc")
        .selectExpr(
            "*",
            f"diagonal - lag(diagonal) {over_clause} > least(max_edits, {MAX_DRIFT}) AS apart",
        )
        .selectExpr("*", f"count_if(apart) {over_clause} AS chain")
        .selectExpr("*", f"{top_diagonal_expr} AS strongest")
        .filter("abs(diagonal - strongest) <= max_edits")
        .groupBy("doc", "template", "chain")
        .agg(
            expr("min_by(diagonal, (array_min(places), diagonal)) AS start"),
            expr("max_by(diagonal + length, (array_max(places), diagonal)) AS end"),
            expr("sort_array(flatten(collect_list(seen))) AS seen"),
        )
    )


def _verify_spans(spans_df: DataFrame, templates: DataFrame) -> DataFrame:
    span_words = "filter(seen, (entry, i) -> entry.at >= start AND entry.at < end AND NOT entry <=> get(seen, i - 1))"
    candidates_df = spans_df.selectExpr(
        "doc", "template", f"{span_words} AS seen"
    ).join(broadcast(templates), "template")
    edit_distance = levenshtein(
        _encode_words_as_chars(col("seen.word")), _encode_words_as_chars(col("words"))
    )
    scored_df = candidates_df.filter(
        "size(seen) >= greatest(length - max_edits, 1)"
    ).withColumn("edits", edit_distance)
    return scored_df.filter("edits <= max_edits").selectExpr(
        "doc",
        "bigint(seen[0].at) AS start",
        "element_at(seen, -1).at + 1L AS end",
        "template",
        "label",
        "1 - edits / length AS similarity",
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character, so that ``levenshtein`` computes a word-level edit distance.

    Words that are not in the template all map to the same character.
    """
    codes = transform(
        words, lambda word: lpad(F.hex(array_position("words", word) + 0x100), 4, "0")
    )
    return decode(unhex(array_join(codes, "")), "UTF-16BE")
