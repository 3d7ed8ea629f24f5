"""Redact PII and the correlated terms that could re-identify it (based on Sanchez and Batet, JASIST 67, 2016).

Protected entities are e-mail and IP addresses, card and phone numbers, secrets, and any words listed in the policy.
Masking an entity is not enough if a surname or postcode nearly always co-occurs with it, so disclosure is measured
over the whole corpus: an entity c has information content -log p(c), of which a term t discloses their pointwise
mutual information (PMI), log(p(c, t) / (p(c) p(t))). A term that discloses too large a fraction is generalised to its
first few characters, or removed if that prefix also discloses too much.

Raw text is never shuffled. A recurring entity is paired only with terms rare enough to reveal it, and entities that
always co-occur, as in a copied address list, share one representative. A text with many rare entities and many rare
terms still produces their cross product, which is distributed across tasks. See ``corpus`` for edge-case handling.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    bit_xor,
    col,
    explode,
    expr,
    lit,
    min_by,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from fraudsieve.frames import join_on_groups
from fraudsieve.llm.bloom import BroadcastBloomFilter, build_bloom_filter
from fraudsieve.llm.corpus import (
    Corpus,
    as_lookup,
    shuffle_partitions,
    stage_with_row_ids,
)
from fraudsieve.llm.kernels.arrays import (
    sizes_to_bounds,
    distinct_per_segment,
    list_array,
    split_batches,
)
from fraudsieve.llm.kernels.identifiers import PII_KINDS, find_identifiers
from fraudsieve.llm.kernels.order_minhash import compute_sketch
from fraudsieve.llm.kernels.words import WordBatch
from fraudsieve.storage.scratch import stage, staged_result

_TERM_COUNT_BATCH_BYTES = 8 * 2**20
_PAIRS_PER_PART = 1_000_000
# Length of a text's MinHash signature over word bigrams. Near-duplicates share at least half of the values.
_SIGNATURE_SIZE = 32
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "kind": pa.int32(),
            "end": pa.int64(),
            "replacement": pa.string(),
        }
    )
)
_CANDIDATE_TERMS_TYPE = (
    "array<struct<term long, stem long, start long, end long, stem_text string>>"
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The words to protect and the thresholds at which a term reveals an entity.

    Every occurrence of a term is redacted if it discloses at least the fraction ``max_disclosure`` of any entity's
    information content. At 1 the entity must appear in every document containing the term, so one unrelated mention
    exempts the term. To rule out coincidences and duplicates, the pair must co-occur in ``min_texts`` texts that are
    not near-duplicates of each other, and its PMI summed over all distinct texts containing both must reach
    ``min_evidence_bits``. A generalised term keeps its stem: the characters starting in its first ``stem_bytes`` bytes.
    """

    protected_words: tuple[str, ...] = ()
    max_disclosure: float = 0.9
    min_texts: int = 3
    min_evidence_bits: float = 20.0
    stem_bytes: int = 3


@staged_result
def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each document's ``doc_id``, its PII ``spans`` sorted by start and kind, and its ``doc`` key.

    A span has a ``kind`` from ``PII_KINDS``, ``start`` and ``end`` in code points (end exclusive) and a
    ``replacement``. Spans of different kinds may overlap.
    """
    texts = Corpus(docs).texts
    revealing = revealing_terms(docs, policy)
    find_candidates = partial(
        _find_redaction_candidates,
        policy=policy,
        revealing=build_bloom_filter(revealing, "term"),
    )
    schema = f"{texts.select('doc').schema.toDDL()}, entities {from_arrow_type(_SPANS_TYPE).simpleString()}"
    candidates = stage_with_row_ids(
        texts.mapInArrow(find_candidates, f"{schema}, suspects {_CANDIDATE_TERMS_TYPE}")
    )

    lookup = as_lookup(revealing.select("term"))
    terms = join_on_groups(
        candidates.selectExpr("row_no", "inline(suspects)"), lookup, ["term"]
    )
    terms = join_on_groups(
        terms, lookup.selectExpr("term AS stem", "'' AS nothing"), ["stem"], "left"
    )
    span_expr = f"struct(start, {PII_KINDS.index('term')} AS kind, end, coalesce(nothing, stem_text || '*') AS replacement)"
    terms_by_row = stage(
        terms.groupBy("row_no").agg(expr(f"collect_list({span_expr}) AS terms"))
    )

    kind_names = array(*map(lit, PII_KINDS))
    sorted_spans = expr("sort_array(entities || coalesce(terms, array()))")
    spans = transform(
        sorted_spans, lambda span: span.withField("kind", kind_names[span.kind])
    )
    joined = candidates.join(
        as_lookup(terms_by_row, "64L * size(terms)"), "row_no", "left"
    )
    return joined.select("doc.doc_id", spans.alias("spans"), "doc")


def redact_pii(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace every PII span, preserving all rows and columns. Overlapping spans use the first span's replacement."""
    corpus = Corpus(docs)
    doc_spans = (
        find_personal_data(docs, policy)
        .where("size(spans) > 0")
        .select("doc", "spans")
        .dropDuplicates(["doc"])
    )
    rows = corpus.rows.join(
        as_lookup(stage(doc_spans), "80L * size(spans)"), "doc", "left"
    )
    return corpus.restore(
        rows, text=arrow_udf(_replace_spans, "string")("text", "spans")
    )


@staged_result
def revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the hash (``term``) and maximum ``disclosure`` of each word or stem that reveals an entity."""
    texts, n_docs = Corpus(docs).texts, docs.count()
    mentions = _get_distinct_mentions(texts, policy)
    entities = _find_recurring_entities(mentions, n_docs, policy)
    if entities.isEmpty():
        return entities.selectExpr("entity AS term", "1D AS disclosure")
    pairs = _meetings(
        mentions, entities, _compute_document_frequencies(texts, n_docs, policy)
    )
    pair_counts = pairs.groupBy("entity", "n_entity", "term", "n_term").agg(
        expr("count(*) AS n_texts"), expr("sum(n_docs) AS n_both")
    )
    scored_pairs = pair_counts.where(col("n_texts") >= policy.min_texts).selectExpr(
        "*",
        f"log2(n_both / n_entity * {n_docs} / n_term) AS bits",
        f"try_divide(bits, log2({n_docs} / n_entity)) AS disclosure",
    )
    is_revealing = f"disclosure >= {policy.max_disclosure} - 1e-9 AND n_texts * bits >= {policy.min_evidence_bits}"
    revealing = stage(
        scored_pairs.where(is_revealing).select("entity", "term", "disclosure")
    )
    if not revealing.isEmpty():
        revealing = _filter_independent_cooccurrences(
            join_on_groups(pairs, as_lookup(revealing), ["entity", "term"]),
            mentions,
            policy,
        )
    return revealing.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _get_distinct_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``text_hash``, ``n_docs``, ``entities``, ``terms`` and ``signature`` per distinct text with an entity."""
    schema = (
        "text_hash long, entities array<long>, terms array<long>, signature array<int>"
    )
    mentions = texts.select("doc.text_hash", "text").mapInArrow(
        partial(_extract_mentions, policy=policy), schema
    )
    any_values = (
        any_value(name).alias(name) for name in ("entities", "terms", "signature")
    )
    return stage(
        mentions.groupBy("text_hash").agg(expr("count(*) AS n_docs"), *any_values)
    )


@staged_result
def _find_recurring_entities(
    mentions: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per text and ``entity`` that could be revealed.

    ``n_entity`` is the entity's document frequency, and ``max_n_term`` is the highest a revealing term can have.
    """
    occurrences = mentions.selectExpr(
        "text_hash", "n_docs", "explode(entities) AS entity"
    )
    entities = occurrences.groupBy("entity").agg(
        expr("count(*) AS n_texts"),
        F.sum("n_docs").alias("n_entity"),
        bit_xor("text_hash").alias("footprint"),
    )
    recurring = entities.where(
        _evidence_bound_predicate("n_texts", "n_entity", n_docs, policy)
    )
    representatives = stage(
        recurring.groupBy("footprint", "n_entity").agg(F.min("entity").alias("entity"))
    )
    max_n_term_expr = f"ceil({n_docs} * pow(n_entity / {n_docs}, {policy.max_disclosure} - 1e-9)) AS max_n_term"
    return join_on_groups(
        occurrences, as_lookup(representatives), ["entity"]
    ).selectExpr("text_hash", "entity", "n_entity", max_n_term_expr)


def _compute_document_frequencies(
    texts: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_terms, policy=policy), "term long, n long"
    )
    counts = partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    return stage(
        counts.where(_evidence_bound_predicate("n_term", "n_term", n_docs, policy))
    )


def _evidence_bound_predicate(
    text_count_col: str, doc_freq_col: str, n_docs: int, policy: RedactionPolicy
) -> str:
    """Build a SQL predicate that prunes entities or terms that cannot reach the evidence thresholds.

    A pair cannot co-occur more often than either side occurs, and its PMI cannot exceed either's information content.
    """
    max_bits = f"{text_count_col} * log2({n_docs} / {doc_freq_col})"
    return f"{text_count_col} >= {policy.min_texts} AND {max_bits} >= {policy.min_evidence_bits} - 1e-9"


def _meetings(mentions: DataFrame, entities: DataFrame, counts: DataFrame) -> DataFrame:
    """Return co-occurrences: one row per text, entity and term rare enough to reveal that entity.

    The join key includes the term's frequency bucket ``level``, so common terms are never paired with rare entities,
    and the salt ``part``, so one text's pairs can be spread across tasks.
    """
    text_stats = entities.groupBy("text_hash").agg(
        expr("count(*) AS n_entities"), F.max("max_n_term").alias("widest")
    )
    n_parts = expr(f"1 + n_entities * size(terms) DIV {_PAIRS_PER_PART}")
    sized_texts = stage(
        mentions.drop("entities", "signature")
        .join(text_stats, "text_hash")
        .withColumn("n_parts", n_parts)
    )
    terms = join_on_groups(
        sized_texts.withColumn("term", explode("terms")), counts, ["term"]
    ).where("n_term <= widest")
    terms = terms.selectExpr(
        "text_hash",
        "n_docs",
        "term",
        "n_term",
        "pmod(term, n_parts) AS part",
        "floor(log2(n_term)) AS level",
    )
    entity_rows = entities.join(sized_texts.select("text_hash", "n_parts"), "text_hash")
    entity_rows = entity_rows.withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    entity_rows = entity_rows.withColumn(
        "level", expr("explode(sequence(0, floor(log2(max_n_term))))")
    )
    join_keys = ["text_hash", "part", "level"]
    entity_rows, terms = (
        side.repartition(shuffle_partitions(side), *join_keys)
        for side in (entity_rows, stage(terms))
    )
    return entity_rows.join(terms.hint("merge"), join_keys).where(
        "n_term <= max_n_term"
    )


def _filter_independent_cooccurrences(
    cooccurrences: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Keep the pairs that co-occur in at least ``min_texts`` texts that are not near-duplicates.

    Each of ``min_texts`` - 1 rounds drops one text and its near-duplicates per pair. The remaining rows are returned.
    """
    with_signatures = cooccurrences.join(
        mentions.select("text_hash", "signature"), "text_hash"
    )
    remaining = with_signatures.select(
        "entity", "term", "disclosure", "text_hash", "signature"
    )
    n_shared_hashes = "size(array_intersect(signature, first))"
    for _ in range(policy.min_texts - 1):
        remaining = stage(remaining)
        first_signatures = remaining.groupBy("entity", "term").agg(
            min_by("signature", "text_hash").alias("first")
        )
        joined = join_on_groups(
            remaining,
            as_lookup(stage(first_signatures), f"4 * {_SIGNATURE_SIZE}"),
            ["entity", "term"],
        )
        remaining = joined.where(f"2 * {n_shared_hashes} < {_SIGNATURE_SIZE}").drop(
            "first"
        )
    return remaining


class _ParsedBatch:
    """A batch of texts parsed into entity spans, non-entity words and their stems.

    ``free`` holds the indices of the non-entity words, and ``terms`` and ``stems`` hold their hashes. The entries for
    text t start at offset ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, policy: RedactionPolicy):
        self.entities = [_find_entities(text, policy) for text in texts.to_pylist()]
        self.words = words = WordBatch(texts)
        continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
        self.characters_before = lambda byte_offsets: byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )

        is_non_entity = np.ones(len(words.hashes), bool)
        for row in (row for row, spans in enumerate(self.entities) if spans):
            word_indices = np.arange(words.bounds[row], words.bounds[row + 1])
            starts, ends = self.code_point_spans(word_indices)
            for _, start, end in self.entities[row]:
                is_non_entity[
                    word_indices[
                        np.searchsorted(ends, start, "right") : np.searchsorted(
                            starts, end
                        )
                    ]
                ] = False
        self.free = np.flatnonzero(is_non_entity)
        self.bounds = np.searchsorted(self.free, words.bounds)
        self.terms = words.hashes[self.free]

        starts = words.starts[self.free]
        self.stem_ends = np.minimum(starts + policy.stem_bytes, words.ends[self.free])
        for _ in range(3):
            self.stem_ends += (words.data[self.stem_ends] & 0xC0) == 0x80
        self.stems = ~words.hash_ranges(starts, self.stem_ends)

    def code_point_spans(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = self.words
        to_char_offsets = self.characters_before
        text_offsets = to_char_offsets(words.text_starts[words.text_of(word_indices)])
        return (
            to_char_offsets(words.starts[word_indices]) - text_offsets,
            to_char_offsets(words.ends[word_indices]) - text_offsets,
        )

    def distinct_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word and stem hashes of each text, and each text's offsets into them."""
        return distinct_per_segment(
            np.column_stack((self.terms, self.stems)).ravel(), 2 * self.bounds
        )


def _find_entities(text: str, policy: RedactionPolicy) -> list[tuple[str, int, int]]:
    entities = list(find_identifiers(text))
    if policy.protected_words:
        pattern = "|".join(
            map(re.escape, sorted(policy.protected_words, key=len, reverse=True))
        )
        entities += (
            ("protected", *match.span())
            for match in re.finditer(rf"(?i)(?<!\w)(?:{pattern})(?!\w)", text)
        )
    return entities


def _hash_entity(kind: str, value: str) -> int:
    """Hash an entity's normalised value, so that differently formatted mentions get the same hash."""
    value = re.sub(r"\D", "", value) if kind in ("card", "phone") else value.lower()
    return int.from_bytes(
        hashlib.blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), signed=True
    )


def _extract_mentions(
    batches: Iterable[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        entities = [
            sorted(
                {
                    _hash_entity(kind, text[start:end])
                    for kind, start, end in _find_entities(text, policy)
                }
            )
            for text in batch["text"].to_pylist()
        ]
        rows = batch.append_column("entities", pa.array(entities, pa.list_(pa.int64())))
        rows = rows.filter(pa.array(map(bool, entities), pa.bool_()))
        parsed = _ParsedBatch(rows["text"], policy)
        terms, bounds = parsed.distinct_terms()
        rows = rows.drop_columns("text").append_column(
            "terms", list_array(terms.view(np.int64), bounds)
        )
        yield rows.append_column("signature", _compute_signatures(parsed.words))


def _compute_signatures(words: WordBatch) -> pa.Array:
    bigrams, bounds = words.shingles(2)
    hashes = (
        compute_sketch(bigrams, np.unique(bounds), _SIGNATURE_SIZE, 1)
        .ravel()
        .astype(np.int32)
    )
    return list_array(hashes, sizes_to_bounds((np.diff(bounds) > 0) * _SIGNATURE_SIZE))


def _count_terms(
    batches: Iterable[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, pre-aggregated over large chunks before the shuffle."""
    for chunk in split_batches(batches, _TERM_COUNT_BATCH_BYTES):
        term_arrays = [
            _ParsedBatch(batch["text"], policy).distinct_terms()[0]
            for batch in split_batches([chunk])
        ]
        terms, counts = np.unique(np.concatenate(term_arrays), return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "n": counts})


def _find_redaction_candidates(
    batches: Iterable[pa.RecordBatch],
    policy: RedactionPolicy,
    revealing: BroadcastBloomFilter,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's entity spans and the words that match the Bloom filter of revealing terms."""
    for batch in split_batches(batches):
        parsed = _ParsedBatch(batch["text"], policy)
        entities = [
            [
                (start, PII_KINDS.index(kind), end, f"[{kind.upper()}]")
                for kind, start, end in spans
            ]
            for spans in parsed.entities
        ]
        hit_indices = np.flatnonzero(revealing.contains(parsed.terms))
        fields = [
            parsed.terms[hit_indices].view(np.int64),
            parsed.stems[hit_indices].view(np.int64),
            *parsed.code_point_spans(parsed.free[hit_indices]),
            parsed.words.strings(
                parsed.words.starts[parsed.free[hit_indices]],
                parsed.stem_ends[hit_indices],
            ),
        ]
        candidates = pa.StructArray.from_arrays(
            fields, ["term", "stem", "start", "end", "stem_text"]
        )
        candidate_lists = list_array(
            candidates, np.searchsorted(hit_indices, parsed.bounds)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "entities": pa.array(entities, _SPANS_TYPE),
                "suspects": candidate_lists,
            }
        )


def _replace_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Apply the span replacements to each text, returning null for texts without spans."""

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += text[cursor : span["start"]], span["replacement"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    rows = zip(texts, span_lists.to_pylist())
    return pa.array(
        [redact_text(text.as_py(), spans) if spans else None for text, spans in rows],
        pa.string(),
    )
