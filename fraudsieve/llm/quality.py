"""A weakly supervised quality classifier, trained on the votes of heuristic rules instead of manual labels.

Overlapping labellers vote on every document. Expectation-maximisation over the vote pattern counts estimates each
labeller's accuracy, and from that the probability that each document is good. These soft labels train a linear
scorer on hashed features of a bounded sample. The scorer is then applied to every full text, without a shuffle.

Two aspects are modelled this way: form (whether a text looks like prose) and civility. The civility labellers check
insult density, insult variety, name-calling and threats; a listed word alone triggers none of them. They only support
English, so civility accepts a table of moderator flags as an additional labeller. The scorer then also learns abusive
words in other languages and, through their stems, inflections that appear in no flagged text. A document is kept if
both scores are at least 0.5.

A null text or one without words scores 0 for form. If no labeller ever votes bad, all other texts are kept. Null flags
abstain, and an id with several flags counts as flagged if any is set. See ``corpus`` for other edge cases.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    element_at,
    expr,
    least,
    lit,
    octet_length,
    when,
)

from fraudsieve.frames import create_small_dataframe
from fraudsieve.llm.corpus import (
    Corpus,
    as_lookup,
    in_small_batches,
    select_columns,
    deterministic_uniform,
)
from fraudsieve.llm.kernels.arrays import (
    binary_array,
    list_array,
    split_batches,
    slice_by_text_bytes,
)
from fraudsieve.llm.kernels.text_signals import (
    extract_hashed_features,
    compute_text_signals,
)
from fraudsieve.llm.kernels.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    LinearScorer,
)
from fraudsieve.llm.kernels.words import WordBatch
from fraudsieve.schema import DEFAULT_SEED
from fraudsieve.storage.scratch import stage, temporary_tables

QUALITY_THRESHOLD = 0.5

# Regularisation strength: a feature gets a non-zero weight once it corrects about this many sampled documents.
_PENALTY = 2.0
_ANY_WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"


@dataclass(frozen=True)
class ThresholdLabeller:
    """A labelling function that thresholds one signal from ``text_signals.compute_text_signals``.

    Votes good at or below ``good_up_to``, bad at or above ``bad_from``, and abstains otherwise.
    """

    signal: str
    good_up_to: float
    bad_from: float

    def vote(self, signals: Mapping[str, np.ndarray]) -> np.ndarray:
        values = signals[self.signal]
        return np.select(
            [values >= self.bad_from, values <= self.good_up_to], [BAD, GOOD], ABSTAIN
        )


def apply_labellers(
    labellers: Sequence[ThresholdLabeller], signals: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return one row of votes per text. Good votes become abstentions when at least two labellers vote bad.

    Each labeller checks for one defect, and its absence says nothing about the others. If those good votes counted,
    the most common kind of low-quality text would cause all rarer kinds to be labelled good.
    """
    votes = np.column_stack([labeller.vote(signals) for labeller in labellers])
    return np.where(
        (votes == GOOD) & ((votes == BAD).sum(axis=1, keepdims=True) >= 2),
        ABSTAIN,
        votes,
    )


FORM_LABELLERS = (
    ThresholdLabeller("symbols", good_up_to=0.02, bad_from=0.05),
    ThresholdLabeller("symbol_runs", good_up_to=0.15, bad_from=0.4),
    ThresholdLabeller("capitals", good_up_to=0.15, bad_from=0.5),
    ThresholdLabeller("digits", good_up_to=0.15, bad_from=0.4),
    ThresholdLabeller("echoes", good_up_to=0.1, bad_from=0.3),
    ThresholdLabeller("repeated_phrases", good_up_to=0.2, bad_from=0.5),
    ThresholdLabeller("long_words", good_up_to=0.75, bad_from=0.88),
)
CIVILITY_LABELLERS = (
    ThresholdLabeller("insult_rate", good_up_to=0, bad_from=0.003),
    ThresholdLabeller("insult_variety", good_up_to=0, bad_from=0.2),
    ThresholdLabeller("name_calling", good_up_to=0, bad_from=0.1),
    ThresholdLabeller("threats", good_up_to=0, bad_from=0.1),
)

# Each aspect's slice of a document's vote vector. The moderator flag comes last.
_FORM_VOTES = slice(len(FORM_LABELLERS))
_CIVILITY_VOTES = slice(len(FORM_LABELLERS), None)
_N_VOTES = len(FORM_LABELLERS) + len(CIVILITY_LABELLERS) + 1
# The prior trusts moderator flags unless the rules contradict them, which cannot happen in unsupported languages.
_PRIOR_CORRECT_VOTES = np.append(np.zeros(_N_VOTES - 1), 200.0)


@dataclass(frozen=True)
class AspectModel:
    """The fitted label model for one aspect, and the scorer trained on its soft labels."""

    labels: LabelModel
    scorer: LinearScorer


@dataclass(frozen=True)
class QualityModel:
    form: AspectModel
    civility: AspectModel

    def scores(self, text: Column) -> Column:
        """Return a struct column with the ``form`` and ``civility`` scores."""
        return arrow_udf(self._score, "struct<form double, civility double>")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        scores = np.empty((2, len(texts)))
        for rows in slice_by_text_bytes(texts):
            features = extract_hashed_features(texts[rows])
            scores[:, rows] = self.form.scorer.predict(
                *features
            ), self.civility.scorer.predict(*features)
        return pa.StructArray.from_arrays(list(scores), ["form", "civility"])


@in_small_batches
def fit_quality_model(
    docs: DataFrame,
    flags: DataFrame | None = None,
    max_sample_rows: int = 20_000,
    max_sample_bytes: int = 48 * 2**20,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Estimate labeller accuracies on all documents, and train the scorers on a sample limited by rows and bytes.

    ``flags`` has ``doc_id`` and ``toxic`` (0 or 1) for any subset of the documents. That subset may make up half of
    the sample, however small a fraction of the corpus it is.
    """
    texts = Corpus(docs).texts
    with temporary_tables():
        doc_votes = stage(_append_flag_vote(_compute_votes(texts), flags))
        patterns = doc_votes.groupBy("votes").count().orderBy("votes").collect()
        sample_rows = _select_training_sample(
            doc_votes, patterns, max_sample_rows, max_sample_bytes, seed
        )
        sample_features = _collect_features(texts, sample_rows)

    def fit_aspect(vote_slice: slice) -> AspectModel:
        counts = np.array([row["count"] for row in patterns])
        label_model = LabelModel.fit(
            _to_vote_matrix(patterns)[:, vote_slice],
            counts,
            _PRIOR_CORRECT_VOTES[vote_slice],
        )
        votes = _to_vote_matrix(sample_rows)[:, vote_slice]
        covered = (votes != ABSTAIN).any(axis=1)
        scorer = LinearScorer.fit(
            list(compress(sample_features, covered)),
            label_model.posterior(votes[covered]),
            _PENALTY,
        )
        return AspectModel(label_model, scorer)

    return QualityModel(
        form=fit_aspect(_FORM_VOTES), civility=fit_aspect(_CIVILITY_VOTES)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``form`` and ``civility`` probabilities, and ``kept`` flag."""
    return _score_corpus(Corpus(docs), model).select(
        "doc.doc_id", "form", "civility", "kept"
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents that meet the quality threshold, preserving all columns."""
    corpus = Corpus(docs)
    return corpus.restore(_score_corpus(corpus, model).filter("kept"))


def _score_corpus(corpus: Corpus, model: QualityModel) -> DataFrame:
    rows = corpus.rows.withColumn("scores", model.scores(col("text")))
    form = when(col("text").rlike(_ANY_WORD), col("scores.form")).otherwise(0.0)
    rows = rows.withColumns({"form": form, "civility": col("scores.civility")})
    return rows.withColumn("kept", least("form", "civility") >= QUALITY_THRESHOLD)


def _compute_votes(texts: DataFrame) -> DataFrame:
    def label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signals = compute_text_signals(batch["text"], WordBatch(batch["text"]))
            votes = np.hstack(
                [
                    apply_labellers(labellers, signals)
                    for labellers in (FORM_LABELLERS, CIVILITY_LABELLERS)
                ]
            )
            vote_lists = list_array(
                votes.ravel().astype(np.int8),
                np.arange(len(batch) + 1) * votes.shape[1],
            )
            yield batch.drop_columns("text").append_column("votes", vote_lists)

    sized_texts = texts.withColumn("n_bytes", octet_length("text"))
    return sized_texts.mapInArrow(
        label_batches,
        f"{sized_texts.drop('text').schema.toDDL()}, votes array<tinyint>",
    )


def _append_flag_vote(doc_votes: DataFrame, flags: DataFrame | None) -> DataFrame:
    flag_vote = lit(ABSTAIN)
    if flags is not None:
        typed_flags = select_columns(flags, "doc_id", "toxic").selectExpr(
            "bigint(doc_id) AS flagged_id", "boolean(toxic) AS toxic"
        )
        flags_by_id = stage(
            typed_flags.dropna()
            .groupBy("flagged_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        doc_votes = doc_votes.join(
            as_lookup(flags_by_id), expr("doc.doc_id = flagged_id"), "left"
        )
        flag_vote = when(col("toxic"), BAD).when(~col("toxic"), GOOD).otherwise(ABSTAIN)
    return doc_votes.select(
        "doc",
        "n_bytes",
        array_append("votes", flag_vote.cast("tinyint")).alias("votes"),
    )


def _select_training_sample(
    doc_votes: DataFrame,
    patterns: Sequence[Row],
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> list[Row]:
    """Sample document keys and votes in deterministic random order, skipping any that exceed the remaining bytes.

    Sampling is stratified to interleave moderated and unmoderated documents, since a uniform sample of a large corpus
    would miss the moderated ones.
    """
    n_moderated = sum(row["count"] for row in patterns if row.votes[-1] != ABSTAIN)
    n_unmoderated = sum(row["count"] for row in patterns) - n_moderated
    stratum_size = when(element_at("votes", -1) != ABSTAIN, n_moderated).otherwise(
        n_unmoderated
    )
    with_sort_key = doc_votes.withColumn(
        "turn", deterministic_uniform("doc", lit(seed)) * stratum_size
    )
    candidates = with_sort_key.filter(col("turn") < 2 * max_rows).distinct()
    sample_rows = []
    for row in (
        candidates.orderBy("turn")
        .limit(max_rows)
        .select("doc.*", "n_bytes", "votes")
        .collect()
    ):
        if row.n_bytes <= max_bytes:
            max_bytes -= row.n_bytes
            sample_rows.append(row)
    return sample_rows


def _collect_features(texts: DataFrame, sample_rows: Sequence[Row]) -> list[np.ndarray]:
    """Collect the hashed features of the sampled documents, in sample order."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features, bounds = extract_hashed_features(batch["text"])
            packed = binary_array(features, bounds * features.itemsize).cast(
                pa.binary()
            )
            yield pa.record_batch({"place": batch["place"], "features": packed})

    keys = (
        (index, (row.doc_id, row.text_hash)) for index, row in enumerate(sample_rows)
    )
    keys_df = create_small_dataframe(
        texts.sparkSession, keys, "place long, doc struct<doc_id long, text_hash long>"
    )
    features_df = texts.join(broadcast(keys_df), "doc").mapInArrow(
        extract_features, "place long, features binary"
    )
    return [
        np.frombuffer(features, np.int32)
        for _, features in sorted(features_df.distinct().collect())
    ]


def _to_vote_matrix(rows: Sequence[Row]) -> np.ndarray:
    return np.array([row.votes for row in rows], np.int8).reshape(-1, _N_VOTES)
