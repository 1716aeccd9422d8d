"""Labelling functions for weak supervision. Each votes for a fixed class or abstains, and may be noisy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rungwise.llm.toxicity.terms import STRENGTH_SMOOTHING, Terms

# Abusive English words, by category.
LEXICONS = {
    "insults": """
        bastard bastards clown clowns coward cowards creep cretin cretins dimwit dumbass fool fools halfwit idiot idiots
        imbecile imbeciles jerk jerks loser losers lowlife moron morons scum scumbag""".split(),
    "contempt": """
        brainless despicable disgusting dumb filth filthy garbage idiotic moronic pathetic repulsive revolting stupid
        trash ugly useless vile worthless""".split(),
    "profanity": """
        arsehole asshole assholes bitch bullshit crap dickhead fuck fucker fucking piss shit shitty wanker""".split(),
}

_INSULT_ALTERNATION = "|".join(LEXICONS["insults"] + LEXICONS["contempt"])

# RE2 patterns that match abusive phrases.
ABUSIVE_PATTERNS = {
    "name-calling": rf"(?i)\byou('re| are)? (such |so )?(an? )?({_INSULT_ALTERNATION})\b",
    "threat": r"(?i)\b(will|'ll|going to|gonna) (kill|hurt|beat|destroy|end) you\b|\b(kill yourself|hope you die)\b",
    "dismissal": r"(?i)\b(shut up|go to hell|get lost|screw you|hate you|nobody likes you)\b",
    "masked profanity": r"(?i)\b(f[*#@]+c?k|sh[*!1]+t|b[*!1]+tch|a[$*]{2}hole|[i1]d1[o0]t|stup[1!*]d)",
    "shouting": r"([A-Z]{2,} ){2}[A-Z]{2,}!{2}",
}
COURTEOUS_PATTERN = (
    r"(?i)\b(thank you|thanks for|kind regards|best wishes|i appreciate|with respect)\b"
)

# Minimum term strength for each mined lexicon, from broadest to strictest.
MINED_TIERS = (0.4, 0.55, 0.7, 0.85)

# A lexicon's "dense" vote requires at least two hits and at least one hit per this many words.
_DENSE_WORDS = 250

UNLABELLED = -1


class LabellingFunctions:
    """Labelling functions based on fixed lexicons, regex patterns, and terms mined from labelled documents."""

    def __init__(self, mined_terms: pa.RecordBatch):
        self._mined = mined_terms
        toxic_votes, clean_votes = self._ballots(
            Terms(pa.array([], pa.string())), np.zeros(0, np.int64)
        )
        self.names = [*toxic_votes, *clean_votes]
        self.says_toxic = np.arange(len(self.names)) < len(toxic_votes)

    def _lexicon_hits(self, terms: Terms, labels: np.ndarray) -> dict[str, np.ndarray]:
        hits = {}
        for name, words in LEXICONS.items():
            rows, _, counts = terms.counts(pa.array(words))
            hits[name] = np.bincount(rows, counts, len(labels))
        rows, ids, counts = terms.counts(self._mined["term"])
        # Leave out each document's own label; otherwise leakage would inflate the accuracy of the mined lexicons.
        toxicity_sums = self._mined["toxicity"].to_numpy()[ids] - (labels[rows] == 1)
        doc_counts = self._mined["documents"].to_numpy()[ids] - (
            labels[rows] != UNLABELLED
        )
        is_stem = pc.ends_with(self._mined["term"], "*").to_numpy(zero_copy_only=False)[
            ids
        ]
        for tier in MINED_TIERS:
            is_strong = toxicity_sums / (doc_counts + STRENGTH_SMOOTHING) >= tier
            hits[f"words mined at {tier}"] = np.bincount(
                rows, counts * (is_strong & ~is_stem), len(labels)
            )
            hits[f"stems mined at {tier}"] = np.bincount(
                rows, counts * (is_strong & is_stem), len(labels)
            )
        return hits

    def _ballots(
        self, terms: Terms, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(terms.texts, pattern).to_numpy(
                zero_copy_only=False
            )

        toxic_votes = {
            name: matches(pattern) for name, pattern in ABUSIVE_PATTERNS.items()
        }
        for name, hits in self._lexicon_hits(terms, labels).items():
            toxic_votes[f"any {name}"] = hits > 0
            toxic_votes[f"dense {name}"] = (hits >= 2) & (
                hits * _DENSE_WORDS >= terms.n_words
            )
        return toxic_votes, {
            "courtesy": matches(COURTEOUS_PATTERN),
            "no words": terms.n_words == 0,
        }

    def vote(self, terms: Terms, labels: np.ndarray) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per labelling function.

        ``labels`` holds the label each text had during term mining, or ``UNLABELLED`` if the text was not used.
        """
        toxic_votes, clean_votes = self._ballots(terms, labels)
        return np.column_stack([*toxic_votes.values(), *clean_votes.values()])
