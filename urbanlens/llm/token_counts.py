"""Exact token counts at every prefix of a text, by dynamic programming over its prefixes.

How many tokens the first i characters give cannot be read off the tokens of
the whole text: a cut changes the merges before it.  But the tokens of a
prefix are those of some shorter prefix and one last token, and which last
token it is depends only on the token before it.  So one pass from left to
right finds the last token of every prefix, and with it the count:
``count[i] = count[i - len(last[i])] + 1``.

The counts are stored beside the document.  Questions about truncation and
token budgets are then array look-ups (:func:`tokens_of`,
:func:`longest_prefix`) and never encode a text again.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.common import identified_texts, record_slices, worker_state

SPACE = "▁"  # how the vocabulary writes a space
# Ways to cut a text into parts, the finest first; one serves if no token reaches over its cuts.
CUTS = (rf"{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}]+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")
# Parts and pairs of tokens that a worker remembers, and the longest such part; beyond it the store starts afresh.
KEPT_PARTS = 300_000
LONGEST_KEPT = 40
KEPT_PAIRS = 500_000


class PrefixCounter:
    """Token counts of all prefixes by a sentencepiece BPE model that leaves the text's characters as they are."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE * 2}x{SPACE}":
            raise ValueError("the model changes characters before it splits, so prefixes of texts and tokens do not match")
        usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.tokens = [model.id_to_piece(i) for i in usual]
        self.scores = dict(zip(self.tokens, map(model.get_score, usual)))
        cuts = (regex.compile(cut).findall for cut in CUTS)
        self.parts = next(cut for cut in cuts if all(len(cut(token)) == 1 for token in self.tokens))
        self.search = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens):
            self.search.add_word(token, (len(token) - 1, number))
        self.search.make_automaton()
        self.kept: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text: the best-scored pair merges first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            options = [(-self.scores[parts[i] + parts[i + 1]], i) for i in range(len(parts) - 1)
                       if parts[i] + parts[i + 1] in self.scores]
            if not options:
                return parts
            at = min(options)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def can_follow(self, pair: int) -> bool:
        """Whether the text of a token and its successor, numbered together, splits into just these two."""
        if len(self.follows) >= KEPT_PAIRS:
            self.follows.clear()
        before, token = divmod(pair, len(self.tokens))
        both = [self.tokens[before - 1]] * (before > 0) + [self.tokens[token]]
        self.follows[pair] = self.merge("".join(both)) == both
        return self.follows[pair]

    def steps(self, part: str) -> bytes:
        """By how much each character of a part raises or lowers the count, as 16-bit integers."""
        follows, many = self.follows, len(self.tokens)
        counts, last = [0], [0]  # per prefix: its tokens, and the last one's number plus 1, or 0 for none
        steps, done = array("h"), 0
        for at, (before, token) in self.search.iter(part):  # all tokens ending at each character, longest first
            if at < done:
                continue
            if at > done:
                self._spell(part[done:at], counts, last, steps)
                done = at
            pair = last[at - before] * many + token
            if follows[pair] if pair in follows else self.can_follow(pair):
                count = counts[at - before] + 1
                steps.append(count - counts[at])
                counts.append(count)
                last.append(token + 1)
                done = at + 1
        self._spell(part[done:], counts, last, steps)
        if len(part) <= LONGEST_KEPT:
            if len(self.kept) >= KEPT_PARTS:
                self.kept.clear()
            self.kept[part] = steps.tobytes()
        return steps.tobytes()

    @staticmethod
    def _spell(characters: str, counts: list[int], last: list[int], steps: array) -> None:
        """Count characters that the vocabulary lacks: they merge with nothing and are spelled out in bytes."""
        for character in characters:
            steps.append(len(character.encode()))
            counts.append(counts[-1] + steps[-1])
            last.append(0)

    def counts(self, text: str) -> np.ndarray:
        """Token counts of the first 0, 1, 2, ... characters of a text."""
        if not text:
            return np.zeros(1, np.int32)
        spaced = SPACE + text.replace(" ", SPACE)
        known, steps = self.kept.get, self.steps
        found = np.frombuffer(b"".join([known(part) or steps(part) for part in self.parts(spaced)]), np.int16)
        found = found.cumsum(dtype=np.int32)
        found[0] = 0  # nothing of the text yet, only the space that the model puts before it
        return found


def prefix_counts(spark: SparkSession, documents: DataFrame, model_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), counts (array of int).

    Element i of ``counts`` is the number of tokens that the first i
    characters give, so the last one counts the whole text.  A null or empty
    text has the one count 0.  Repeated rows and null ids are returned like
    any others; columns besides id and text are not read.  ``model_file`` is
    read on the driver's machine and sent to the executors once.
    """
    spark.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        counter = worker_state((PrefixCounter, path), lambda: PrefixCounter(path))
        for batch in record_slices(batches):
            found = [counter.counts(text) for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            size = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch([batch["doc_id"], size, counts], ["doc_id", "n_bytes", "counts"])

    texts = identified_texts(documents, id_col, text_col)
    return texts.mapInArrow(count, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, counts array<int>")


def tokens_of(counts: str | Column, characters: int | None = None) -> Column:
    """The number of tokens of the first ``characters``, or of the whole text, from its stored counts."""
    if characters is None:
        return F.element_at(counts, -1).cast("long")
    return F.element_at(counts, F.least(F.size(counts), F.lit(characters + 1))).cast("long")


def longest_prefix(counts: str | Column, budget: int) -> Column:
    """The most characters from the start of a text that give at most ``budget`` tokens, from its stored counts."""
    return F.array_max(F.transform(counts, lambda count, at: F.when(count <= budget, at))).cast("long")
