"""URL allow and block rules, matched by a bit-parallel wildcard automaton.

Rules are written as ``host/path``.  Each becomes two wildcard patterns over
the canonical URL (lower-case host, then path): the host itself and any
subdomain of it.  All patterns are packed side by side into one row of 64-bit
words, a bit per pattern position, and a Shift-And step per character moves
all of them at once.  A batch of URLs advances together, so the Python work
per batch is one small numpy step per character of the longest URL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.common import map_rows

WORD = 64
# URLs advanced together; bounds a step's memory for very long URLs.
BLOCK = 4096


class GlobAutomaton:
    """Finds, for many byte strings at once, which wildcard patterns match them whole.

    ``*`` stands for any bytes, ``+.`` at the start of a pattern for one or
    more leading host labels with their dot; all else stands for itself.
    """

    def __init__(self, patterns: Sequence[str]):
        steps: list[tuple[int, int | None, str]] = []  # position, byte it reads, bytes it may stay on
        starts, ends, position = [], [], 0
        for pattern in patterns:
            rest = pattern
            stay = ""
            starts.append(position)
            if pattern.startswith("+."):
                stay, rest = "host", pattern[1:]
            steps.append((position, None, stay))  # before the first byte
            for byte in rest.encode():
                if byte == ord("*"):
                    steps[-1] = (*steps[-1][:2], "any")
                    continue
                position += 1
                steps.append((position, byte, ""))
            ends.append(position)
            position += 1
        self.words = max(1, -(-position // WORD))
        self.start, self.ends = self._bits(starts), ends
        self.reads = np.zeros((256, self.words), np.uint64)
        self.stays = np.zeros((256, self.words), np.uint64)
        host = [b for b in range(256) if b != ord("/")]
        for at, byte, stay in steps:
            word, bit = divmod(at, WORD)
            if byte is not None:
                self.reads[byte, word] |= np.uint64(1 << bit)
            if stay:
                self.stays[host if stay == "host" else slice(None), word] |= np.uint64(1 << bit)

    def _bits(self, positions: Sequence[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for at in positions:
            out[at // WORD] |= np.uint64(1 << (at % WORD))
        return out

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A boolean per text and pattern."""
        found = [self._block(texts[at:at + BLOCK]) for at in range(0, len(texts), BLOCK)]
        return np.concatenate(found) if found else np.zeros((0, len(self.ends)), bool)

    def _block(self, texts: Sequence[bytes]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum(lengths) - lengths
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            live = order[:np.searchsorted(-lengths[order], -at, side="left")]  # texts longer than at
            byte, now = data[offsets[live] + at], state[live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(WORD - 1)
            state[live] = (moved & self.reads[byte]) | (now & self.stays[byte])
        ends = np.array(self.ends, np.int64)
        return (state[:, ends // WORD] >> (ends % WORD).astype(np.uint64)) & np.uint64(1) != 0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    has_scheme = F.instr(url, "://") > 0
    rest = F.when(has_scheme, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    before_query = F.regexp_extract(rest, r"(?s)\A([^?#]*)", 1)
    host = F.regexp_extract(before_query, r"(?s)\A([^/]*)", 1)
    path = F.substring(before_query, F.length(host) + 1, F.length(before_query))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` are (verdict, ``host/path``) pairs.  A rule fits its host and all
    subdomains when the path starts with the rule's path; the longest fitting
    rule decides, the first of equally long ones.  Pages that no rule fits get
    a null rule and the ``default`` verdict; so do null URLs and those without
    ``://``.  Columns besides id and URL are not read.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    names = np.array([rule for _, rule in ranked] + [None], object)
    verdicts = np.array([verdict for verdict, _ in ranked] + [default], object)
    patterns = [p + rule + "*" for p in ("", "+.") for _, rule in ranked]
    host, path = url_parts(F.col(url_col))
    canonical = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton(patterns)
        for batch in batches:
            fits = automaton.matches([(h + p).encode() for h, p in zip(batch["host"], batch["path"])])
            fits = fits[:, :len(ranked)] | fits[:, len(ranked):]
            first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(batch), int)
            yield batch.assign(rule=names[first], verdict=verdicts[first])

    return map_rows(canonical, judge, "host string, path string, rule string, verdict string", "page_id")
