"""Hard negative mining for contrastive training: rows with other labels that score close to an anchor's positives.

Every vector is stored with a rotated one-bit code and the code's alignment with it. For each anchor, popcounts and
the Cauchy-Schwarz inequality give guaranteed bounds on a candidate's score. Candidates whose bounds don't overlap
the target score range are pruned and the rest are scored exactly, so the result matches a brute-force search.

Anchors are compared with all rows in tiles of bounded size, partitioned independently of label; nothing is
broadcast. See ``vectors`` for the handling of nulls, duplicates and empty tables. Labels are compared as strings,
and unlabelled rows are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fraudsieve.errors import InputError
from fraudsieve.llm import vectors
from fraudsieve.llm.kernels.bit_codes import Codebook, ScoreRangeSearch
from fraudsieve.llm.kernels.scores import MIN_SCORE
from fraudsieve.schema import DEFAULT_SEED
from fraudsieve.storage.scratch import stage


@dataclass(frozen=True)
class NegativeMiningConfig:
    """Mining settings. A negative must score from ``min_percent`` to ``max_percent`` of its positive's score.

    Lower-scoring candidates are too easy to be useful for training; higher-scoring ones are likely mislabelled positives.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise InputError(
                f"{self} needs counts of at least 1 and ascending percentages from 0 to 100."
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: str = "true",
    rule: NegativeMiningConfig = NegativeMiningConfig(),
    scale: float = vectors.DEFAULT_SCALE,
    tiling: vectors.Tiling = vectors.Tiling(),
) -> DataFrame:
    """Mine triplets for each row matching ``anchors``, a SQL predicate on ``vec_id`` and ``label``.

    An anchor's positives are the top-scoring other rows with the same label. Each is paired with up to
    ``rule.negatives`` top-scoring rows with other labels in the configured score range; a positive with a score
    below 0 gets none. Ties are broken by the smaller id.

    Returns anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.
    """
    quantised = vectors.quantise(embeddings, scale, anchors, "label").withColumn(
        "label", col("label").cast("string")
    )
    n_rows, n_anchors, n_dims, max_length = quantised.selectExpr(
        "count(*)",
        "count_if(is_query)",
        "greatest(max(size(vector)), 1)",
        "coalesce(max(length), 0)",
    ).first()
    vectors.check_score_overflow(max_length)
    codebook = Codebook(n_dims, DEFAULT_SEED)
    n_blocks = tiling.n_blocks(n_rows, n_dims)
    encoded_schema = quantised.selectExpr(
        "*", "binary(NULL) AS code", "double(NULL) AS alignment"
    ).schema
    encoded = stage(
        quantised.mapInArrow(
            lambda batches: map(codebook.encode, batches), encoded_schema
        )
    )
    candidates = encoded.withColumn(
        "block", vectors.assign_block(n_blocks, "candidates")
    )
    anchor_vectors = quantised.filter("is_query").selectExpr(
        "row_no", "vec_id AS anchor_id", "label", "vector", "length"
    )

    def search(
        queries: DataFrame, key_columns: list[str], k: int, same_label: bool
    ) -> DataFrame:
        tile_matches = vectors.search_tiles(
            queries.withColumn(
                "block", expr(f"explode(sequence(0L, {n_blocks - 1}L))")
            ),
            candidates,
            tiling.n_blocks(n_anchors * (1 if same_label else rule.positives), n_dims),
            lambda query_block, candidate_block: ScoreRangeSearch(
                query_block, candidate_block, codebook, k, same_label
            ).finds(),
            key_columns,
        )
        return vectors.top_k_matches(tile_matches, key_columns, k)

    unbounded_queries = anchor_vectors.withColumns(
        {"floor": lit(MIN_SCORE), "cap": lit(-(MIN_SCORE + 1))}
    )
    positives = search(
        unbounded_queries, ["row_no"], rule.positives, same_label=True
    ).filter("score >= 0")
    score_ranges = positives.selectExpr(
        "row_no",
        "rank AS positive_rank",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"(CAST(score AS DECIMAL(20)) * {rule.min_percent} + 99) DIV 100 AS floor",
        f"CAST(score AS DECIMAL(20)) * {rule.max_percent} DIV 100 AS cap",
    )
    pair_columns = [
        "row_no",
        "positive_rank",
        "anchor_id",
        "positive_id",
        "positive_score",
    ]
    return search(
        score_ranges.join(anchor_vectors, "row_no"),
        pair_columns,
        rule.negatives,
        same_label=False,
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
