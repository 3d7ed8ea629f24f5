"""Four separate abuse signals for English text. A single keyword match never triggers any of them."""

import numpy as np

from fraudsieve.llm.kernels.arrays import count_per_segment
from fraudsieve.llm.kernels.words import WordBatch

# Common English insults.
INSULTS = """
    asshole bastard bitch coward cretin disgusting dumbass idiot idiots imbecile loser losers moron morons pathetic
    scumbag stupid worthless
"""
# Insults that more often have a harmless meaning.
AMBIGUOUS_INSULTS = "clown dumb fool garbage jerk scum trash vermin"
# Words allowed between "you" and an insult, as in "you're such a ...".
LINKING_WORDS = "a all an are complete just little of piece re so such total utter"
# Violent verbs, and second- and first-person pronouns, for threat detection.
VIOLENT_VERBS = "behead kill lynch murder rape shoot stab strangle torture"
SECOND_PERSON_WORDS = "you your"
FIRST_PERSON_WORDS = "i we"
# Words that express intent, as in "I'll" and "we are going to".
INTENT_WORDS = "going gonna ll shall want will"

# Maximum distance in words from an intent word to the violent verb that follows it.
_THREAT_WINDOW_WORDS = 10


def compute_abuse_signals(
    words: WordBatch, is_english: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute abuse signals in [0, 1] for each text. Counts are divided by 10 and capped at 1.

    A signal is 0 only for an English text that triggers no signal at all. Otherwise an untriggered signal is NaN,
    because its absence is uninformative: a threat, for example, need not contain an insult.
    """
    is_insult = words.are_among(INSULTS)
    is_term = is_insult | words.are_among(AMBIGUOUS_INSULTS)
    term_positions = np.flatnonzero(is_term)
    distinct_terms = np.unique(
        np.column_stack(
            [words.text_of(term_positions), words.hashes[term_positions].view(np.int64)]
        ),
        axis=0,
    )
    has_insult = count_per_segment(is_insult, words.bounds) > 0
    signals = {
        "insult_rate": has_insult
        * (count_per_segment(is_term, words.bounds) - 1)
        / np.maximum(words.counts, 1),
        "insult_variety": has_insult
        * (np.bincount(distinct_terms[:, 0], minlength=len(words.counts)) - 1)
        / 10,
        "name_calling": _count_per_text(
            words, _find_directed_insults(words, term_positions)
        )
        / 10,
        "threats": _count_per_text(words, _find_threats(words)) / 10,
    }
    fill_values = np.where(
        is_english & ~np.any(list(signals.values()), axis=0), 0, np.nan
    )
    return {
        name: np.where(values > 0, np.minimum(values, 1), fill_values)
        for name, values in signals.items()
    }


def _find_directed_insults(words: WordBatch, term_positions: np.ndarray) -> np.ndarray:
    """Return the positions of insult terms that follow "you" with only linking words in between."""
    if not len(term_positions):
        return term_positions
    non_linking_positions = np.flatnonzero(~words.are_among(LINKING_WORDS))
    prev_positions = non_linking_positions[
        np.maximum(np.searchsorted(non_linking_positions, term_positions) - 1, 0)
    ]
    return term_positions[
        words.are_among("you")[prev_positions]
        & (words.text_of(prev_positions) == words.text_of(term_positions))
    ]


def _find_threats(words: WordBatch) -> np.ndarray:
    """Return the positions of violent verbs directed at the reader shortly after a first-person statement of intent."""
    verb_positions = np.flatnonzero(words.are_among(VIOLENT_VERBS))
    if not len(verb_positions):
        return verb_positions
    directed_positions = _filter_by_nearby_word(
        words, verb_positions, words.are_among(SECOND_PERSON_WORDS), range(1, 2)
    )
    intent_positions = _filter_by_nearby_word(
        words,
        np.flatnonzero(words.are_among(INTENT_WORDS)),
        words.are_among(FIRST_PERSON_WORDS),
        range(-2, 0),
    )
    return _filter_by_nearby_word(
        words,
        directed_positions,
        np.bincount(intent_positions, minlength=len(words.hashes)) > 0,
        range(-_THREAT_WINDOW_WORDS, 0),
    )


def _filter_by_nearby_word(
    words: WordBatch, positions: np.ndarray, is_target: np.ndarray, offsets: range
) -> np.ndarray:
    """Return the positions that have a target word at one of ``offsets`` within the same text."""
    nearby_positions = positions[:, None] + np.array(offsets)
    in_same_text = words.text_of(nearby_positions) == words.text_of(positions)[:, None]
    return positions[
        (in_same_text & is_target.take(nearby_positions, mode="clip")).any(axis=1)
    ]


def _count_per_text(words: WordBatch, positions: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, words.bounds))
