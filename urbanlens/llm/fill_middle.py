"""Fill-in-the-middle examples, cut at word boundaries found from memoised chunk counts.

A document is cut into prefix, middle and suffix at two of its units (a run of
Latin letters, or any other character).  To find the k-th unit without
scanning every text anew, a rolling hash parts texts into chunks at places
that depend only on the characters around them, so copied passages give the
same chunks wherever they stand.  A worker remembers each chunk by its whole
content with a boundary summary: its units, and whether it begins and ends
inside a run of letters.  Sums of these summaries give a document's units and
the chunk that holds a cut; only that chunk is looked at closely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import identified_texts, record_slices, worker_state

UNITS = regex.compile("[A-Za-z]+|[^A-Za-z]")
LETTER = regex.compile("[A-Za-z]").match
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Of a hundred documents so many become examples, and of a hundred examples so many put the suffix first.
CHANGED, SUFFIX_FIRST_SHARE = 90, 20

# A chunk ends where the hash of the last 16 characters has these bits unset: every 64th place on average.
WINDOW = 16
TRIGGER = np.uint32(0b111111 << 26)
MIXER = np.uint32(2654435761)  # spreads character codes over 32 bits
# Characters that a worker keeps in remembered chunks, and the longest such chunk.
KEPT_CHARACTERS = 20_000_000
LONGEST_KEPT = 1000


class Chunk(NamedTuple):
    """The boundary summary of a chunk."""
    units: int
    begins_in_word: bool
    ends_in_word: bool


class UnitFinder:
    """Counts a text's units and finds where the k-th one starts."""

    def __init__(self):
        self.kept: dict[str, Chunk] = {}
        self.characters = 0

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The text in pieces that end where the rolling hash says so."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashes, width = (codes + np.uint32(1)) * MIXER, 1
        while width < WINDOW:  # the hash of twice as many characters, from those of both halves
            wider = hashes.copy()
            wider[width:] += hashes[:-width] << np.uint32(width)
            hashes, width = wider, 2 * width
        ends = np.flatnonzero((hashes & TRIGGER) == 0) + 1
        places = [0, *ends.tolist()]
        if places[-1] != len(text):
            places.append(len(text))
        return [text[start:end] for start, end in zip(places, places[1:])]

    def summary(self, chunk: str) -> Chunk:
        """What is known about a chunk of this very content."""
        found = self.kept.get(chunk)
        if found is None:
            found = Chunk(len(UNITS.findall(chunk)), bool(LETTER(chunk)), bool(LETTER(chunk[-1])))
            if len(chunk) <= LONGEST_KEPT:
                self.characters += len(chunk)
                if self.characters > KEPT_CHARACTERS:
                    self.kept.clear()
                    self.characters = len(chunk)
                self.kept[chunk] = found
        return found

    def find(self, text: str, pick) -> tuple[int, list[int]]:
        """The number of units n, and for each unit number in ``pick(n)`` the characters before that unit.

        Unit n itself is the end of the text.
        """
        chunks = self.chunks(text) if text else []
        starting, in_word = [], False  # units that start in each chunk; a word may go on from the one before
        for units, begins, ends in map(self.summary, chunks):
            starting.append(units - (in_word and begins))
            in_word = ends
        total = sum(starting)
        wanted = pick(total)
        places = {total: len(text)}
        units = characters = 0
        last = ""
        for chunk, here in zip(chunks, starting):
            for k in wanted:
                if units <= k < units + here:
                    goes_on = bool(last and LETTER(last) and LETTER(chunk))
                    places[k] = characters + next(islice(UNITS.finditer(chunk), k - units + goes_on, None)).start()
            units, characters, last = units + here, characters + len(chunk), chunk[-1]
        return total, [places[k] for k in wanted]


def transform(finder: UnitFinder, doc_id: int | None, text: str, seed: int) -> tuple:
    """Units, form, characters of prefix and middle, and the example made of one text."""
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, change, order = (int(draws[at:at + 8], 16) for at in (0, 8, 16, 24))
    n, (start, end) = finder.find(text, lambda n: sorted((one % (n + 1), two % (n + 1))))
    if not text or change % 100 >= CHANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        return n, SUFFIX_FIRST, start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, PREFIX_FIRST, start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_middle(documents: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    ``form`` is ``psm`` or ``spm`` by the order of the parts, or ``plain`` for
    texts that stay as they are: one in ten, empty and null ones (as empty
    text), and those that hold one of the marks already.  Cuts depend on
    ``seed`` and the id only; rows without an id share theirs.  Repeated rows
    give equal examples; columns besides id and text are not read.
    """
    fields = "n long, form string, prefix_chars long, middle_chars long, output string"
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = worker_state((UnitFinder,), UnitFinder)
        for batch in record_slices(batches):
            rows = [transform(finder, doc_id, text, seed)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.record_batch([batch["doc_id"], *columns],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = identified_texts(documents, id_col, text_col)
    return texts.mapInArrow(examples, f"doc_id {dict(texts.dtypes)['doc_id']}, {fields}")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an example was made of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second = F.when(form == PREFIX_FIRST, parts[1]).otherwise(parts[2]), F.when(
        form == PREFIX_FIRST, parts[2]).otherwise(parts[1])
    return F.when(form == PLAIN, output).otherwise(F.concat(first, parts[3], second))
