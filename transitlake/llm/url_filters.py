"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

Rules are globs over the canonical URL ``.host/path``: ``*`` stands for any
characters but ``/``, ``**`` for any at all.  Each glob takes one bit for every
place in it, and the bits of all globs lie side by side in 64-bit words.  One
character of a URL moves every glob's places one on (Shift-And) or keeps them
in a wildcard, by a few operations on whole words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.text_arrays import buffers

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.text}**"


class GlobAutomaton:
    """Finds which of ``globs`` match a whole text."""

    def __init__(self, globs: Sequence[str]):
        steps, loops, self.first, self.last = [], [], [], []
        for glob in globs:
            self.first.append(len(steps))
            steps.append(None)  # the place before the first character
            loops.append("")
            for part in glob.encode().replace(b"**", b"\0"):
                if part in b"*\0":
                    loops[-1] = "any" if part == 0 or loops[-1] == "any" else "name"
                else:
                    steps.append(part)
                    loops.append("")
            self.last.append(len(steps) - 1)
        self.words = -(-len(steps) // 64)
        self.step, self.loop = np.zeros((2, 256, self.words), np.uint64)
        for i, (byte, loop) in enumerate(zip(steps, loops)):
            word, bit = i // 64, np.uint64(1 << i % 64)
            if byte is not None:
                self.step[byte, word] |= bit
            if loop:
                self.loop[:, word] |= bit
            if loop == "name":
                self.loop[ord("/"), word] &= ~bit
        self.start = np.zeros(self.words, np.uint64)
        for i in self.first:
            self.start[i // 64] |= np.uint64(1 << i % 64)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each glob."""
        data, places = buffers(texts)
        sizes = np.diff(places)
        order = np.argsort(-sizes, kind="stable")
        begins, left = places[:-1][order], -sizes[order]
        state = np.tile(self.start, (len(texts), 1))
        for at in range(int(sizes.max(initial=0))):
            n = np.searchsorted(left, -at)  # longer texts come first
            byte, now = data[begins[:n] + at], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[byte] | now & self.loop[byte]
        last = np.array(self.last, np.int64)
        found = np.empty((len(texts), len(last)), bool)
        found[order] = state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1) != 0
        return found


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` (null if none) and its ``verdict``.

    The earlier of equally long rules wins.  URLs that no rule fits, null and
    malformed ones among them, get the ``default``.  Columns of these four names
    are replaced; all rows stay.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = GlobAutomaton([r.glob for r in ranked])

    def best(urls: pa.Array) -> pa.Array:
        found = automaton.matches(urls)
        return pa.array(np.where(found.any(1), found.argmax(1), len(ranked)).astype(np.int32))

    host, path = url_host(url), url_path(url)
    number = F.arrow_udf(best, "int")(F.concat(F.lit("."), host, path))
    rule = F.array(*(F.lit(r.text) for r in ranked), F.lit(None).cast("string"))
    verdict = F.array(*(F.lit(r.verdict) for r in ranked), F.lit(default))
    judged = pages.withColumns({"host": host, "path": path, "rule": number})
    return judged.withColumns({"rule": rule[F.col("rule")], "verdict": verdict[F.col("rule")]})


#: The site rules of the crawl.
CRAWL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the crawl's site rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
