"""Cluster near-duplicate documents using Order MinHash, verified by banded alignment.

Two texts are candidates if they share an Order MinHash key of their five-word shingles, and are linked if their
word-level edit similarity is at least 0.8 (see ``NearDedupConfig``). Clusters are the connected components of these
links. Bucket sizes are not capped, and candidate pairs are never materialised:

1. Texts with identical word sequences are collapsed into one node.
2. Each candidate is aligned with a single leader, the most central node in its buckets, and joins the leader's cluster
   (the ``party`` column) if they are linked. This resolves a near-duplicate group of any size with one alignment each.
3. If a small bucket still spans several clusters, nodes outside the largest cluster (outsiders) are compared with all
   bucket members, in tiles of bounded size, and linked clusters are merged.
4. Large buckets that still span several clusters mostly contain pages sharing a template. Their shingles are counted,
   and pages with too much text found in no other cluster are pruned, since they cannot gain a link. The rest are
   compared as in step 3. This is the only superlinear step, costing O(outsiders * members).

Words are defined by ``corpus.extract_words``. A text shorter than a shingle is only grouped with texts of the same
words, and one without words only with identical texts; null is treated as empty. Each cluster keeps its smallest
``doc_id``, null ids sort last, and exactly one copy of a duplicate row is kept. See ``corpus`` for other edge cases.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, collect_list, expr, struct

from fraudsieve.errors import InputError
from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, join_on_groups
from fraudsieve.llm.components import connected_components
from fraudsieve.llm.corpus import (
    Corpus,
    as_lookup,
    in_small_batches,
    stage_with_row_ids,
)
from fraudsieve.llm.kernels.alignment import (
    count_rewritten_words,
    is_within_edit_distance,
)
from fraudsieve.llm.kernels.arrays import (
    binary_array,
    sizes_to_bounds,
    list_array,
    flatten_lists,
    mix64,
    split_batches,
    slice_by_text_bytes,
)
from fraudsieve.llm.kernels.order_minhash import label_occurrences, compute_sketch
from fraudsieve.llm.kernels.words import WordBatch, rolling_hashes
from fraudsieve.storage.scratch import stage, staged_result

_WORD_TYPE = np.dtype("<u4")
# Fixed per-row overhead in a tile, measured in words.
_ROW_WORDS = 128
# Split a neighbourhood into up to this many blocks before they reach full size, to keep all cores busy.
_EARLY_BLOCKS = 12
# Buckets with at most this many nodes are cheaper to compare directly than to prune. Does not affect the clusters.
_SMALL_BUCKET = 16


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate settings. Linked texts pass two checks, each tolerating a fraction 1 - ``similarity`` of words.

    * Edit distance: limits the word-level edits between the texts, relative to the longer one.
    * Coverage: limits each text's words in unmatched passages, i.e. runs of at least ``passage_words`` not covered by
      the other's shingles. Matches there are coincidental and must not link two pages that only share a template.

    A pair shares a given key with probability about J ** kmers_per_key, where J is the Jaccard similarity of its
    shingles. With the defaults, candidate recall is 99% for pairs in which a random 10% of the words differ, and
    87% when 15% differ. ``block_words`` caps each side of a tile and does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    passage_words: int = 8
    n_keys: int = 24
    kmers_per_key: int = 2
    block_words: int = 500_000

    def __post_init__(self):
        counts = (
            self.shingle_words,
            self.passage_words,
            self.n_keys,
            self.kmers_per_key,
            self.block_words,
        )
        if not 0 < self.similarity <= 1 or min(counts) < 1:
            raise InputError(
                "Similarity must be above 0 and at most 1, and all counts at least 1."
            )

    def max_edits(self, length: int | np.ndarray) -> np.ndarray:
        return np.floor((1 - self.similarity) * length + 1e-6).astype(np.int64)

    def is_covered(self, is_common: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return whether each text passes the coverage check, given a mask of its shingles that occur elsewhere."""
        n_rewritten = count_rewritten_words(
            is_common, bounds, self.shingle_words, self.passage_words
        )
        return n_rewritten <= self.max_edits(np.diff(bounds) + self.shingle_words - 1)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two texts, given as word hashes, pass the edit distance and coverage checks."""
        max_edits = int(self.max_edits(max(len(left), len(right))))
        if abs(len(left) - len(right)) > max_edits:
            return False
        left_shingles = self.shingles(left)
        right_shingles = self.shingles(right)
        is_common = np.concatenate(
            (
                _isin_sorted(left_shingles, right_shingles),
                _isin_sorted(right_shingles, left_shingles),
            )
        )
        covered = self.is_covered(
            is_common, np.array([0, len(left_shingles), len(is_common)])
        )
        return bool(covered.all()) and is_within_edit_distance(left, right, max_edits)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        return rolling_hashes(words, self.shingle_words)


@in_small_batches
@staged_result
def find_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the retained id), ``class_size``, ``kept`` and ``doc`` key."""
    texts = Corpus(docs).texts
    schema = texts.select("doc").schema.toDDL() + ", digest binary, keys array<long>"
    sketches = stage_with_row_ids(
        texts.mapInArrow(partial(_compute_sketches, rule=rule), schema)
    )
    distinct_sketches = sketches.groupBy("digest").agg(
        expr("min(struct(doc.doc_id IS NULL AS lacks_id, doc, row_no)) AS first"),
        expr("count(*) AS n_docs"),
        any_value("keys").alias("keys"),
    )
    nodes = stage(distinct_sketches.withColumn("node", col("first.row_no")))

    clustered_nodes = nodes.join(
        as_lookup(_find_cluster_roots(texts, nodes, rule)), "node", "left"
    ).selectExpr("digest", "first", "n_docs", "coalesce(root, node) AS root")
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n_docs").alias("size")
    )
    duplicate_nodes = join_on_groups(
        clustered_nodes, as_lookup(stage(clusters.filter("size > 1"))), ["root"]
    )
    membership = as_lookup(stage(duplicate_nodes.select("digest", "keeper", "size")))
    return join_on_groups(sketches, membership, ["digest"], "left").selectExpr(
        "doc.doc_id",
        "if(keeper IS NULL, doc.doc_id, keeper.doc.doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "keeper IS NULL OR keeper.row_no = row_no AS kept",
        "doc",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    corpus = Corpus(docs)
    duplicates = find_near_duplicates(docs, rule).filter("class_size > 1")
    docs_to_drop = stage(
        duplicates.groupBy("doc")
        .agg(expr("any(kept) AS stays"), expr("any(NOT kept) AS goes"))
        .filter("goes")
    )
    remaining = corpus.without(docs_to_drop)
    docs_to_restore = docs_to_drop.filter("stays").select("doc")
    if docs_to_restore.isEmpty():
        return remaining
    # Rows with the same id and text share a join key and are dropped together, so restore one copy of each.
    duplicate_rows = corpus.rows.join(
        as_lookup(docs_to_restore), "doc", "semi"
    ).selectExpr("doc", "struct(*) AS row")
    representatives = duplicate_rows.groupBy("doc").agg(
        expr("min_by(row, string(row)) AS row")
    )
    return remaining.union(corpus.restore(representatives.select("row.*")))


@staged_result
def _find_cluster_roots(
    texts: DataFrame, nodes: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Map each candidate ``node`` to the ``root`` node that identifies its cluster."""
    postings = _build_shared_postings(nodes)
    candidates = _with_word_hashes(
        texts, nodes.join(as_lookup(postings.select("node")), "node", "semi"), rule
    )
    clusters = _assign_initial_clusters(postings, candidates, rule)
    clusters = _merge_linked_clusters(
        clusters, postings.filter(f"size <= {_SMALL_BUCKET}"), candidates, rule
    )
    unresolved_postings = _prune_postings(
        postings.filter(f"size > {_SMALL_BUCKET}"), clusters, candidates, rule
    )
    if not unresolved_postings.isEmpty():
        clusters = _merge_linked_clusters(
            clusters, unresolved_postings, candidates, rule
        )
    return clusters.selectExpr("node", "party AS root")


@staged_result
def _merge_linked_clusters(
    parties: DataFrame,
    postings: DataFrame,
    candidates: DataFrame,
    rule: NearDedupConfig,
) -> DataFrame:
    """Merge clusters that are linked within the buckets of ``postings`` and return the updated assignments."""
    tiles = _tiles(_neighbourhoods(postings, parties), candidates, rule)
    links = tiles.groupBy("home", "tile").applyInArrow(
        lambda tile: _find_links_in_tile(tile, rule), "a long, b long"
    )
    # A leader assigned to another leader links their two clusters.
    leader_links = parties.filter("leads").selectExpr("node AS a", "party AS b")
    components = connected_components(links.union(leader_links)).withColumnRenamed(
        "node", "party"
    )
    joined = join_on_groups(parties, as_lookup(components), ["party"], "left")
    return joined.selectExpr(
        "node", "coalesce(root, party) AS party", "false AS leads", "weight"
    )


@staged_result
def _prune_postings(
    postings: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    rule: NearDedupConfig,
) -> DataFrame:
    """Return the postings of multi-cluster buckets, excluding nodes not covered by all other clusters combined.

    No single text in another cluster can cover those nodes either, so no link is lost. Cost is linear in word count.
    Positions are collected only for shingles unique to one cluster, so even a widely shared template adds none.
    """
    mixed_postings = stage(
        _filter_multi_cluster_buckets(postings, parties).select("node", "key", "party")
    )
    if mixed_postings.isEmpty():
        return mixed_postings.drop("party")
    members = candidates.join(
        _broadcast_summary_if_small(
            mixed_postings.select("node", "party").distinct(), mixed_postings
        ),
        "node",
    )
    shingle_lists = members.select("node", "party", "words").mapInArrow(
        partial(_list_shingles, rule=rule),
        "node long, party long, shingles array<long>",
    )
    shingles = shingle_lists.selectExpr(
        "node",
        "party",
        "size(shingles) AS length",
        "posexplode(shingles) AS (place, shingle)",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(party) != max(party) AS is_common")
    )
    common_shingles = as_lookup(
        stage(shingle_flags.filter("is_common").select("shingle"))
    )
    unmatched_shingles = join_on_groups(shingles, common_shingles, ["shingle"], "anti")
    unmatched_positions = unmatched_shingles.groupBy("node", "length").agg(
        collect_list("place").alias("places")
    )
    uncovered_nodes = unmatched_positions.mapInArrow(
        partial(_find_uncovered_nodes, rule=rule), "node long"
    )
    return mixed_postings.drop("party").join(
        as_lookup(stage(uncovered_nodes)), "node", "anti"
    )


@staged_result
def _build_shared_postings(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``key``, with the ``size`` of that key's bucket."""
    postings = nodes.selectExpr("node", "explode(keys) AS key")
    bucket_sizes = stage(
        postings.groupBy("key").agg(expr("count(*) AS size")).filter("size > 1")
    )
    return join_on_groups(postings, as_lookup(bucket_sizes), ["key"])


@staged_result
def _with_word_hashes(
    texts: DataFrame, nodes: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Fetch the ``words`` of the given nodes as 4-byte hashes. No other text is shuffled."""
    node_docs = stage(nodes.select("first.doc", "node", "keys"))
    node_texts = texts.join(as_lookup(node_docs, f"8L * {rule.n_keys}"), "doc").select(
        "node", "keys", "text"
    )
    return node_texts.mapInArrow(
        _hash_words, "node long, keys array<long>, words binary"
    ).dropDuplicates(["node"])


@staged_result
def _assign_initial_clusters(
    postings: DataFrame, candidates: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return each candidate's cluster id ``party`` (its leader if linked, else itself), ``leads`` and ``weight``."""
    centrality = expr("sum(size) OVER (PARTITION BY node)")
    ranked = stage(
        postings.select(
            "node", "key", struct(centrality.alias("centrality"), "node").alias("rank")
        )
    )
    pivots = stage(ranked.groupBy("key").agg(F.max("rank").alias("pivot")))
    leader_candidates = join_on_groups(ranked, as_lookup(pivots), ["key"])
    leaders = leader_candidates.groupBy("node").agg(expr("max(pivot).node AS leader"))

    followers = candidates.join(leaders.filter("leader != node"), "node")
    pairs = join_on_groups(
        followers,
        candidates.selectExpr("node AS leader", "words AS leader_words"),
        ["leader"],
    )
    verify_pairs = partial(_filter_linked_pairs, rule=rule)
    links = stage(
        pairs.select("node", "leader", "words", "leader_words").mapInArrow(
            verify_pairs, "node long, leader long"
        )
    )

    linked_leaders = _broadcast_summary_if_small(
        links.selectExpr("leader AS node", "true AS leads").distinct(), links
    )
    joined = candidates.join(as_lookup(links), "node", "left").join(
        linked_leaders, "node", "left"
    )
    weight_expr = f"length(words) DIV {_WORD_TYPE.itemsize} + {_ROW_WORDS} AS weight"
    return joined.selectExpr(
        "node",
        "coalesce(leader, node) AS party",
        "leads IS NOT NULL AS leads",
        weight_expr,
    )


@staged_result
def _neighbourhoods(postings: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the nodes of multi-cluster buckets, deduplicated per ``home`` (the bucket's largest cluster)."""
    return (
        _filter_multi_cluster_buckets(postings, parties)
        .select("home", "node", "party", "weight")
        .distinct()
    )


def _filter_multi_cluster_buckets(postings: DataFrame, parties: DataFrame) -> DataFrame:
    members = postings.join(as_lookup(parties), "node")
    member_counts = members.groupBy("key", "party").count()
    buckets = member_counts.groupBy("key").agg(
        expr("max((count, party)).party AS home"), expr("count(*) AS n_parties")
    )
    mixed_buckets = as_lookup(
        stage(buckets.filter("n_parties > 1").select("key", "home"))
    )
    return join_on_groups(members, mixed_buckets, ["key"])


def _tiles(
    neighbours: DataFrame, candidates: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Hash-partition each neighbourhood's outsiders and members into blocks. A tile pairs one block of each."""

    def build_block_count_expr(weight_expr: str) -> str:
        full_blocks = f"{weight_expr} / {rule.block_words}"
        return f"greatest(ceil({full_blocks}), least(ceil({_EARLY_BLOCKS} * {full_blocks}), {_EARLY_BLOCKS}))"

    grids = neighbours.groupBy("home").agg(
        expr(
            f"{build_block_count_expr('sum(weight) FILTER (WHERE party != home)')} AS n_rows"
        ),
        expr(f"{build_block_count_expr('sum(weight)')} AS n_columns"),
    )
    assignments = join_on_groups(
        neighbours, _broadcast_summary_if_small(grids, neighbours), ["home"]
    ).selectExpr(
        "*",
        "if(party != home, pmod(xxhash64(node), n_rows), NULL) AS own_row",
        "pmod(hash(node), n_columns) AS own_column",
    )
    member_tiles = "sequence(own_column, n_rows * n_columns - 1, n_columns)"
    outsider_tiles = "coalesce(sequence(own_row * n_columns, (own_row + 1) * n_columns - 1), array())"
    tiled = assignments.join(candidates, "node").selectExpr(
        "*", f"explode(array_union({member_tiles}, {outsider_tiles})) AS tile"
    )
    return tiled.selectExpr(
        *("home", "tile", "party", "keys", "words"),
        "tile DIV n_columns <=> own_row AS is_outsider",
        "tile % n_columns = own_column AS is_member",
    )


def _broadcast_summary_if_small(summary: DataFrame, staged: DataFrame) -> DataFrame:
    """Broadcast a narrow summary if small. Its staged source bounds its row count, so it need not be materialised."""
    return broadcast_if_small(summary, staged.count() * NARROW_ROW_BYTES)


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        contents = (
            words.hashes[start:end].tobytes() if end > start else text.as_py().encode()
            for text, start, end in zip(
                batch["text"], words.bounds[:-1], words.bounds[1:]
            )
        )
        digests = pa.array(
            [hashlib.blake2b(content, digest_size=16).digest() for content in contents],
            pa.binary(),
        )
        shingles, bounds = words.shingles(rule.shingle_words)
        keys = compute_sketch(
            shingles, np.unique(bounds), rule.n_keys, rule.kmers_per_key
        )
        key_lists = list_array(
            keys.ravel().view(np.int64),
            sizes_to_bounds((np.diff(bounds) > 0) * rule.n_keys),
        )
        yield pa.record_batch(
            {"doc": batch["doc"], "digest": digests, "keys": key_lists}
        )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch(batch["text"])
        packed = binary_array(
            words.hashes.astype(_WORD_TYPE), words.bounds * _WORD_TYPE.itemsize
        )
        yield batch.drop_columns("text").append_column(
            "words", packed.cast(pa.binary())
        )


def _unpack_word_hashes(words: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(packed.as_py(), _WORD_TYPE) for packed in words)


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return (
        lookup_values.take(np.searchsorted(lookup_values, values), mode="clip")
        == values
    )


def _list_shingles(
    batches: Iterable[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[rows] for batch in batches for rows in slice_by_text_bytes(batch["words"])
    ):
        shingles = [
            rule.shingles(words).view(np.int64)
            for words in _unpack_word_hashes(batch["words"])
        ]
        yield batch.drop_columns("words").append_column(
            "shingles", pa.array(shingles, pa.list_(pa.int64()))
        )


def _find_uncovered_nodes(
    batches: Iterable[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (positions, position_bounds), bounds = flatten_lists(
            batch["places"]
        ), sizes_to_bounds(batch["length"].to_numpy())
        is_common = np.ones(bounds[-1], bool)
        is_common[positions + np.repeat(bounds[:-1], np.diff(position_bounds))] = False
        yield batch.select(["node"]).filter(
            pa.array(~rule.is_covered(is_common, bounds))
        )


def _filter_linked_pairs(
    batches: Iterable[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_linked = map(
            rule.links,
            _unpack_word_hashes(batch["words"]),
            _unpack_word_hashes(batch["leader_words"]),
        )
        yield batch.select(["node", "leader"]).filter(pa.array(is_linked, pa.bool_()))


class _TileTokenIndex:
    """Dictionary-encoded words or shingles of a tile, for comparing one text against all texts in a single pass."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        _, self._ids, self._counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        self._bounds = bounds

    def repeated(self) -> np.ndarray:
        return self._counts[self._ids] > 1

    def shared_with(self, row: int) -> np.ndarray:
        is_in_row = np.zeros(len(self._counts), bool)
        is_in_row[self._ids[self._bounds[row] : self._bounds[row + 1]]] = True
        return is_in_row[self._ids]


def _find_links_in_tile(tile: pa.Table, rule: NearDedupConfig) -> pa.Table:
    """Return enough cluster links to connect each outsider to every linked member that shares a key with it.

    Prefiltering on word and shingle overlap eliminates nearly all non-matching pairs before alignment.
    """
    sequences = list(_unpack_word_hashes(tile["words"]))
    lengths = np.array([len(sequence) for sequence in sequences])
    min_overlap = lengths - rule.max_edits(lengths)
    word_bounds = sizes_to_bounds(lengths)
    shingle_bounds = sizes_to_bounds(lengths - rule.shingle_words + 1)
    word_index = _TileTokenIndex(
        label_occurrences(
            mix64(np.concatenate(sequences, dtype=np.uint64)), word_bounds
        ),
        word_bounds,
    )
    shingle_index = _TileTokenIndex(
        np.concatenate([rule.shingles(sequence) for sequence in sequences]),
        shingle_bounds,
    )
    can_link = rule.is_covered(shingle_index.repeated(), shingle_bounds)
    keys = flatten_lists(tile["keys"])[0].reshape(len(tile), -1)
    is_member = tile["is_member"].to_numpy() & can_link
    cluster_ids = tile["party"].to_numpy().copy()

    links = {"a": [], "b": []}
    for row in np.flatnonzero(tile["is_outsider"].to_numpy() & can_link):
        is_candidate = (
            is_member
            & (cluster_ids != cluster_ids[row])
            & (keys == keys[row]).any(axis=1)
        )
        if is_candidate.any():
            n_common = np.add.reduceat(
                word_index.shared_with(row), word_bounds[:-1], dtype=np.int32
            )
            is_candidate &= n_common >= np.maximum(min_overlap, min_overlap[row])
        if is_candidate.any():
            is_candidate &= rule.is_covered(
                shingle_index.shared_with(row), shingle_bounds
            )
        for other_row in np.flatnonzero(is_candidate):
            if cluster_ids[other_row] != cluster_ids[row] and rule.links(
                sequences[row], sequences[other_row]
            ):
                links["a"].append(cluster_ids[row])
                links["b"].append(cluster_ids[other_row])
                cluster_ids[cluster_ids == cluster_ids[row]] = cluster_ids[other_row]
    return pa.table(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))
