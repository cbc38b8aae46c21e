"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look Latin, accented
letters and digits standing in for letters all become one plain skeleton, so
that disguised words match as well.  The lexicon holds beginnings of words,
which also catch inflected forms.  It is learned from labelled documents: a
beginning enters when it is common in toxic documents and close to absent in
others, weighted by its log odds.  A match inside an exception phrase, such as
a harmless compound, does not count.  The summed weights are normalised by the
text's length and turned into a probability.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.common import identified_texts, in_slices, map_rows, stored
from urbanlens.llm.logistic import Logistic, fit_logistic

# Letters and digits that pass for Latin letters: each character of the first line reads as the one below it.
LOOKALIKES = (
    "абвгеһіјкмнорсѕтухԁԛԝαβεικνορτυχγωɑɡıℓøđłþ0134578@$£€",
    "abbrehijkmhopcstyxdqwabeiknoptuxywagiloditoieastbasle",
)
# l, i and 1 stand in for each other; all read as i.
ALIKE = str.maketrans("l", "i")

# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "pond scum", "clown fish", "idiot proof")

SHORTEST, LONGEST = 4, 12


def _folding() -> dict[int, str]:
    table = {}
    for code in (*range(0x250), *range(0x1E00, 0x1F00), *range(0xFF00, 0xFF5F)):
        plain = unicodedata.normalize("NFKD", chr(code)).lower()
        letters = "".join(c for c in plain if "a" <= c <= "z")
        table[code] = letters if letters else " " if code < 0x300 or code >= 0xFF00 else chr(code)
    table |= {ord(c): "" for c in "­​‌‍⁠﻿"} | {code: "" for code in range(0x300, 0x370)}
    for seen, read in zip(*LOOKALIKES):
        table[ord(seen)] = read
        if len(seen.upper()) == 1:
            table[ord(seen.upper())] = read
    table[ord("ß")] = "ss"
    return {code: text.translate(ALIKE) for code, text in table.items()}


FOLDING = str.maketrans(_folding())


def fold(text: str) -> str:
    """The skeleton of a text: folded words, each after one space."""
    return " " + " ".join(text.translate(FOLDING).split())


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted word beginnings, exception phrases and the calibration of the summed weights."""

    lexicon: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    calibration: Logistic | None = None

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.lexicon.items():
            found.add_word(" " + word, (len(word), weight))
        for phrase in self.exceptions:
            phrase = fold(phrase)
            found.add_word(phrase + " ", (len(phrase), 0.0))
        found.make_automaton()
        return found

    def features(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Summed weight of a text's matches, and that weight per word, both on a log scale."""
        text = fold(text) + " "
        total, spared = 0.0, -1
        for end, (size, weight) in sorted(automaton.iter(text), key=lambda m: m[0] - m[1][0] - (not m[1][1])) if len(automaton) else ():
            if not weight:
                spared = max(spared, end)
            elif end - size >= spared:
                total += weight
        return np.log1p(total), np.log1p(1000 * total / text.count(" "))


def _beginnings(text: str) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def learn(spark: SparkSession, documents: DataFrame, labels: DataFrame, most_rows: int = 20_000,
          least_documents: int = 5, odds: float = 8.0, sure_odds: float = 4.0) -> ToxicityModel:
    """Fit lexicon and calibration on up to ``most_rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are left out).  A
    word beginning enters the lexicon by the evidence for it, however rare it
    is: it needs ``least_documents`` toxic documents, and must be ``odds``
    times as frequent there as elsewhere, and ``sure_odds`` times even two
    standard errors below what was counted.  Equal texts count once.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    sample = stored(spark, identified_texts(documents).join(F.broadcast(chosen), "doc_id")  # bounded by most_rows
                    .select("text", "toxic"), "labelled-texts").dropDuplicates(["text"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(_beginnings(text))
                seen[toxic][""] += 1
            if seen[1]:
                words = seen[0].keys() | seen[1].keys()
                yield pd.DataFrame([(w, seen[0][w], seen[1][w]) for w in words], columns=["word", "clean", "toxic"])
            else:
                yield pd.DataFrame(seen[0].items(), columns=["word", "clean"]).assign(toxic=0)

    counts = stored(spark, sample.mapInPandas(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word-beginnings")
    n_clean, n_toxic = (counts.where("word = ''").select("clean", "toxic").first() or (0, 0))
    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) - 1 / (n_toxic + 1) + 1 / (F.col("clean") + 0.5) - 1 / (n_clean + 1))
    evident = (ratio >= odds) & (F.log(ratio) - 2 * error >= np.log(sure_odds))
    telling = counts.where((F.col("word") != "") & (F.col("toxic") >= least_documents) & evident)
    # A toxic document in the sample can support only so many words, so this is bounded by most_rows too.
    found = {r["word"]: (r["toxic"], float(np.log(r["ratio"]))) for r in telling.withColumn("ratio", ratio).collect()}
    model = ToxicityModel(_widest(found))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in in_slices(batches):
            yield pd.DataFrame([(*model.features(text, automaton), toxic) for text, toxic in zip(batch["text"], batch["toxic"])])

    rows = np.array(sample.mapInPandas(measure, "total double, density double, toxic int").collect(), float).reshape(-1, 3)
    return ToxicityModel(model.lexicon, model.exceptions, fit_logistic(rows[:, :2], rows[:, 2], penalty=0.1))


def _widest(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """One entry per family of words: its shortest telling beginning, drawn out while that loses no documents."""
    lexicon = {}
    for word in sorted(found, key=lambda w: (len(w), w)):
        if any(word[:n] in found for n in range(SHORTEST, len(word))):
            continue
        longer = [w for w in found if w.startswith(word) and found[w][0] >= 0.98 * found[word][0]]
        lexicon[max(longer, key=lambda w: (len(w), w))] = found[word][1]
    return lexicon


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the probability of being toxic.

    Null counts as empty; a text without matches, empty ones included, gets
    the lowest score.  Columns besides id and text are not read.
    """
    texts = identified_texts(documents, id_col, text_col)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in in_slices(batches):
            features = np.array([model.features(text, automaton) for text in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.calibration(features)})

    return map_rows(texts, run, "score double")
