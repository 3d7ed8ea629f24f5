"""Jobs that each run one operator on the input tables and return a row-level report.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding, label) and optionally ``labels`` (doc_id, toxic), each as ``<name>.parquet``. Reports
contain digests instead of texts and lists, so that two runs can be compared cheaply. Call the operators directly to
get the texts, spans and token ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.errors import InputError
from fraudsieve.llm import (
    collocations,
    decontamination,
    exact_dedup,
    hard_negatives,
    language_id,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    top_k,
    warc,
)
from fraudsieve.llm.corpus import select_columns
from fraudsieve.llm.license_templates import BASE_PHRASES
from fraudsieve.sources.tables import table_path
from fraudsieve.storage import files
from fraudsieve.storage.releases import publish

TOKENIZER_NAME = "byte_bpe_50k.json"
# Default predicates that select the anchor and query rows for vector search. Every row is a candidate.
ANCHOR_PREDICATE = "vec_id % 100 = 0"
QUERY_PREDICATE = "vec_id % 50 = 0"

_BASE_PII_KINDS = ("email", "ip", "card", "phone")
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_flags(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return (
        read(spark, data_dir, "labels")
        if files.exists(spark, table_path(data_dir, "labels"))
        else None
    )


def default_tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII, secrets and sensitive terms in each document as kind:start:end spans.

    The counts and ``base_sha256`` cover e-mail and IP addresses and card and phone numbers.
    """

    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return pii.find_personal_data(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in _BASE_PII_KINDS
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {_BASE_PII_KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and score them all. ``score`` measures well-formedness as prose."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_flags(spark, data_dir))
    return quality.score_quality(docs, model).withColumnRenamed("form", "score")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained without the 25% ``held_out`` split."""
    docs = select_columns(read(spark, data_dir, "documents"), "doc_id", "text", "lang")
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(f"NOT {_HOLDOUT_PREDICATE}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents. The smallest id is the cluster id, and that document is kept."""
    return near_dedup.find_near_duplicates(read(spark, data_dir, "documents")).drop(
        "doc"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag it as contaminated at 5% or more."""
    overlaps = decontamination.find_overlaps(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The largest id in each group is kept."""
    results = exact_dedup.deduplicate(read(spark, data_dir, "documents"))
    return results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    The ``base`` columns cover only the three license family phrases. ``score`` is the best match's similarity, or 0.
    """
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", f"filter(matches, m -> m.template < {len(BASE_PHRASES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0) AS score",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and list their records."""
    records = warc.deduplicate_payloads(
        warc.responses_from_pages(read(spark, data_dir, "pages"))
    )
    with publish(spark, output) as release:
        warc.write_archives(records, release.path("archives"))
    return warc.resolve_revisits(
        warc.read_archives(spark, release.path("archives"))
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in at least ten documents, and report the number dropped per document."""
    deduplicated = line_dedup.deduplicate_lines(read(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, and report the placement of each chunk."""
    chunks = packing.tokenize_and_split(
        read(spark, data_dir, "documents"), tokenizer_file or default_tokenizer_file()
    )
    return packing.pack(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def training_triplets(
    spark: SparkSession, data_dir: str, *, anchors: str = ANCHOR_PREDICATE
) -> DataFrame:
    """Pair each anchor's top five positives with up to ten hard negatives each that score 30% to 90% as high."""
    return hard_negatives.mine_hard_negatives(
        read(spark, data_dir, "embeddings"), anchors
    )


def best_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    queries: str = QUERY_PREDICATE,
    n_results: int = 5,
) -> DataFrame:
    """Run an exact top-k inner product search for each query, excluding self-matches."""
    return top_k.top_k(read(spark, data_dir, "embeddings"), n_results, queries)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's top 2,000 collocations of two to four words, among those occurring at least 30 times."""
    return collocations.mine_collocations(read(spark, data_dir, "documents"))


JOBS = (
    personal_data,
    benchmark_overlap,
    quality_scores,
    exact_duplicates,
    license_labels,
    predicted_languages,
    archive_pages,
    repeated_lines,
    packed_pieces,
    near_duplicates,
    training_triplets,
    best_matches,
    phrase_collocations,
)
