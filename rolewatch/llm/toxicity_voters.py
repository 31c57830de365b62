"""Lexicon and regex labeling functions (voters) that label a text as toxic or clean, or abstain."""

import re
from collections import Counter
from dataclasses import dataclass

TOXIC, CLEAN = 1, 0
STEM_LENGTHS = (4, 6)

# Abusive words by category and language. A trailing asterisk marks a stem.
SEED_LEXICONS = {
    "stupidity": "cretin dimwit dumb fool fools idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown clowns coward creep freak jerk loser losers pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage parasite repulsive scum scumbag trash vermin vile",
    "profanity": "asshole assholes bastard bitch bullshit crap dickhead fuck* prick shit* wanker",
    "german": "abschaum arschloch depp drecksau dummkopf scheiße schwachkopf trottel vollidiot widerlich",
    "french": "abruti connard connasse crétin débile imbécile merde ordure putain salaud",
    "spanish": "asqueroso cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}
COURTEOUS_WORDS = (
    "appreciate grateful kindly please thank thanks welcome bitte danke merci gracias"
)


class TokenizedText:
    """Lowercased text with counts of its *terms* (words and their prefix stems)."""

    def __init__(self, text: bytes):
        self.text = text.decode(errors="replace").lower()
        self.words = re.findall(r"\w+", self.text)
        self.terms = Counter(self.words)
        for length in STEM_LENGTHS:
            self.terms.update(
                [word[:length] + "*" for word in self.words if len(word) >= length]
            )


@dataclass(frozen=True)
class LexiconVoter:
    """Votes for ``side`` if its terms occur at least ``min_hits`` times and at least once per ``words_per_hit`` words.

    Setting ``on_absence`` inverts the condition.
    """

    name: str
    terms: frozenset[str]
    min_hits: int = 1
    words_per_hit: int = 500
    side: int = TOXIC
    on_absence: bool = False

    def fires(self, tokenized: TokenizedText, matched_terms: frozenset[str]) -> bool:
        """Return whether this voter votes. ``matched_terms`` must include all its terms that occur in the text."""
        hits = sum(tokenized.terms[term] for term in matched_terms & self.terms)
        return (
            hits >= self.min_hits and hits * self.words_per_hit >= len(tokenized.words)
        ) != self.on_absence


@dataclass(frozen=True)
class PatternVoter:
    """Votes for ``side`` if its regex matches. If ``terms`` is set, only texts containing one of them are searched."""

    name: str
    pattern: str
    terms: frozenset[str] = frozenset()
    side: int = TOXIC

    def fires(self, tokenized: TokenizedText, matched_terms: frozenset[str]) -> bool:
        """Return whether this voter votes. ``matched_terms`` must include all its terms that occur in the text."""
        return bool(
            (not self.terms or matched_terms & self.terms)
            and re.search(self.pattern, tokenized.text)
        )


Voter = LexiconVoter | PatternVoter


def _parse_terms(lexicon: str) -> frozenset[str]:
    return frozenset(lexicon.split())


def standard_voters(mined_terms: frozenset[str] = frozenset()) -> list[Voter]:
    """Return the built-in voters, plus a lenient and a strict voter for each term type in ``mined_terms``."""
    seeds = _parse_terms(" ".join(SEED_LEXICONS.values()))
    seed_pattern = "|".join(sorted(seeds)).replace("*", r"\w*")
    terms_by_kind = {
        "seeds": seeds,
        "mined_words": frozenset(
            term for term in mined_terms if not term.endswith("*")
        ),
    }
    for length in STEM_LENGTHS:
        terms_by_kind[f"mined_stems_{length}"] = frozenset(
            term for term in mined_terms if term[length:] == "*"
        )
    return [
        *(
            LexiconVoter(name, _parse_terms(lexicon))
            for name, lexicon in SEED_LEXICONS.items()
        ),
        *(
            LexiconVoter(f"some_{kind}", terms, 2, 250)
            for kind, terms in terms_by_kind.items()
        ),
        *(
            LexiconVoter(f"many_{kind}", terms, 3, 100)
            for kind, terms in terms_by_kind.items()
        ),
        PatternVoter(
            "personal_attack",
            rf"\b(?:you|du|tu|eres)\W+(?:\w+\W+){{0,3}}(?:{seed_pattern})\b",
            seeds,
        ),
        PatternVoter("outburst", rf"\b(?:{seed_pattern})\s?!", seeds),
        PatternVoter(
            "threat",
            r"\b(?:kill|hurt|destroy|hate) (?:you|yourself)\b",
            _parse_terms("you yourself"),
        ),
        PatternVoter(
            "dismissal",
            r"\b(?:shut up|go to hell|drop dead|get lost)\b",
            _parse_terms("shut hell dead lost"),
        ),
        PatternVoter(
            "masked_word",
            r"\*(?<=\b[abcdfs]\*)\**[a-z]|\*(?<=\b(?:sh|fu|bi)\*)\**[a-z]",
        ),
        LexiconVoter("courtesy", _parse_terms(COURTEOUS_WORDS), side=CLEAN),
        LexiconVoter(
            "no_abusive_word",
            seeds | terms_by_kind["mined_words"],
            1,
            1000,
            CLEAN,
            on_absence=True,
        ),
        LexiconVoter(
            "few_abusive_terms", seeds | mined_terms, 2, 250, CLEAN, on_absence=True
        ),
    ]
