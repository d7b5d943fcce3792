"""Toxicity by a weighted lexicon that is matched in one pass.

Text is folded first: look-alike letters of other scripts and digits that stand for letters
become the plain ones.  An Aho-Corasick automaton then finds all terms at once.  Terms
inside an exception phrase don't count.  The weights found are set against the length
of the text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolink.llm.frames import whole_text
from chronolink.llm.labelled import labelled_sample

#: Cyrillic and Greek letters that look like Latin ones, and those Latin ones.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһкмтвαεορνικτυ", "aeopcyxijsdhkmtbaeopviktu")
#: Digits and signs written for letters, and those letters.
SUBSTITUTES = str.maketrans("0134579@$", "oieastgas")
#: Harmless phrases that hold a word which is abusive elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "take out the trash", "stupid mistake", "worthless check")

#: Whole texts of each class that the lexicon is learned from, and the terms it may have.
MOST_EXAMPLES, MOST_TERMS = 2500, 5000
#: A term must follow this many different words in toxic texts: copied passages repeat one.
FEWEST_CONTEXTS = 3
#: The natural logarithm of how unlikely a term's toxic places are by chance.
LEAST_SURPRISE = 9.0
#: A term must be this many times as frequent in toxic texts (natural logarithm).
LEAST_WEIGHT = 3.0
#: Lengths of the word beginnings that may stand for all words that start with them.
STEMS = (4, 5, 6)
#: Evidence for each ``SHORT_TEXT`` characters at which a text scores one half.
ALLOWANCE = 8.0
#: Texts with fewer characters count as this long, so that one word in a brief remark isn't overrated.
SHORT_TEXT = 1000

_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case with look-alike letters and substituted digits replaced; keeps the length for most texts."""
    return text.lower().translate(LOOKALIKES).translate(SUBSTITUTES)


class Lexicon(NamedTuple):
    """Weights of folded terms; one that ends in ``*`` fits every word that begins so."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS


def learn_lexicon(examples: Iterable[tuple[str, int]], most_terms: int = MOST_TERMS,
                  fewest_contexts: int = FEWEST_CONTEXTS) -> Lexicon:
    """Terms that tell toxic texts from others, weighted by their log ratio of frequencies."""
    folded: dict[int, list[list[str]]] = {0: [], 1: []}
    for text, label in examples:
        folded[label].append(_WORD.findall(fold(text)))
    contexts, toxic, clean = defaultdict(set), defaultdict(int), defaultdict(int)

    def terms(word: str) -> list[str]:
        return [word, *[f"{word[:n]}*" for n in STEMS if len(word) > n]]

    for words in folded[1]:
        for before, word in zip(["", *words], words):
            if len(word) > 2:
                for term in terms(word):
                    contexts[term].add(before)
        for term in {t for w in set(words) for t in terms(w)}:
            toxic[term] += 1
    for words in folded[0]:
        for term in {t for w in set(words) for t in terms(w) if t in toxic}:
            clean[term] += 1
    share = (len(folded[1]) + 1) / (len(folded[0]) + len(folded[1]) + 2)
    weights = {}
    for term, before in contexts.items():
        places = min(len(before), toxic[term])
        weight = math.log((places + 0.5) / (clean[term] + 0.5) * (1 - share) / share)
        if places >= fewest_contexts and weight >= LEAST_WEIGHT and -places * math.log(share) >= LEAST_SURPRISE:
            weights[term] = weight
    best = sorted(weights, key=lambda t: (-weights[t], t))[:most_terms]
    return Lexicon({t: weights[t] for t in best})


class Matcher:
    """The lexicon as an automaton."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        entries = defaultdict(dict)
        for term, weight in lexicon.weights.items():
            entries[term.rstrip("*")]["stem" if term.endswith("*") else "word"] = weight
        for phrase in lexicon.exceptions:
            entries[fold(phrase)]["phrase"] = 0.0
        for text, kinds in entries.items():
            self.automaton.add_word(text, (len(text), kinds))
        if entries:
            self.automaton.make_automaton()

    def evidence(self, text: str) -> float:
        """Sum of the weights found; each word counts once, by its heaviest term."""
        if not len(self.automaton):
            return 0.0
        text = fold(text)
        found, excepted = {}, []
        for last, (length, kinds) in self.automaton.iter(text):
            start, end = last - length + 1, last + 1
            if start and (text[start - 1].isalnum() or text[start - 1] == "_"):
                continue
            whole = end == len(text) or not (text[end].isalnum() or text[end] == "_")
            if whole and "phrase" in kinds:
                excepted.append((start, end))
            weight = max(kinds.get("stem", 0.0), kinds.get("word", 0.0) if whole else 0.0)
            if weight:
                found[start] = max(weight, found.get(start, 0.0))
        return sum(w for at, w in found.items() if not any(a <= at < b for a, b in excepted))

    def score(self, text: str) -> float:
        """From 0 (nothing found, or empty) towards 1, by the evidence for the length of the text."""
        found = self.evidence(text) / max(1.0, len(text) / SHORT_TEXT)
        return found / (found + ALLOWANCE)


def learn_from(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
               text_col: str = "text") -> Lexicon:
    """A lexicon from a sample of at most ``MOST_EXAMPLES`` labelled texts of each class."""
    return learn_lexicon(labelled_sample(docs, labels, label, MOST_EXAMPLES, id_col, text_col))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a number from 0 to 1 (replaced if the column is there already).

    The whole text counts.  Null and empty texts score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(sent.value)
        for batch in texts:
            yield batch.map(matcher.score)

    return docs.withColumn("toxicity", score(whole_text(text_col)))
