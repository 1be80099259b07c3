"""Quality rules for documents, run as a cascade that stops at the first rule a document fails.

How much each rule costs and how many documents it rejects is measured on a sample. The rules are
then ordered by rejections per second, counting only what the rules before would let through. The
order changes the time taken, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.texts import Numbers, text_function

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and b not in WHITE_SPACE)
WINDOW = 8  # words; a power of two

SAMPLE = 2000


class Measures:
    """What the rules read from one text; each measure is taken when first asked for.

    Words end at ASCII white space. Lines count if they hold a word.
    """

    def __init__(self, text: str):
        self.text = text
        self.data = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - len(self.data) + len(self.data.translate(None, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_letter_words(self) -> int:
        """Words with a letter; every character beyond ASCII passes for one."""
        return len(self.data.translate(None, NO_LETTERS).split())

    @cached_property
    def n_capital_words(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_numbers(self) -> np.ndarray:
        return Numbers().of([self.words])

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the one before."""
        return int(np.count_nonzero(self.word_numbers[1:] == self.word_numbers[:-1]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside runs of 8 words that the text has twice or more, the first included."""
        names, step = self.word_numbers, 1
        if len(names) <= WINDOW:
            return 0
        while step < WINDOW:
            # Names of runs twice as long: equal runs, and only they, share a number.
            pairs = names[:-step] * (int(names.max()) + 1) + names[step:]
            _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            if len(counts) == len(names):
                return 0
            step *= 2
        starts = np.flatnonzero(counts[names] > 1)
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


# Shares are of words, or of lines for repeated ones. They are those of published web corpora
# where these have such a rule, and hold for languages that part words by spaces.
RULES = (
    Rule("few words", lambda m: m.n_words < 20),
    Rule("repeated passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("repeated lines", lambda m: 100 * m.n_dup_lines > 30 * len(m.lines)),
    Rule("repeated words", lambda m: 100 * m.n_stutters > 20 * m.n_words),
    Rule("symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule("no letters", lambda m: 100 * m.n_letter_words < 80 * m.n_words),
    Rule("capitals", lambda m: 100 * m.n_capital_words > 30 * m.n_words),
    Rule("word length", lambda m: not 3 * m.n_words <= m.word_chars <= 10 * m.n_words),
)


def cascade_order(seconds: np.ndarray, rejected: np.ndarray) -> list[int]:
    """Orders rules by rejections per second among the texts that the rules before let through.

    ``rejected`` has a row for each sampled text and a column for each rule. Ties, such as rules
    that reject nothing more, go to the cheaper rule.
    """
    left, order = np.ones(len(rejected), bool), []
    rest = list(range(len(seconds)))
    while rest:
        best = max(rest, key=lambda r: (rejected[left, r].sum() / max(seconds[r], 1e-12), -seconds[r]))
        order.append(best)
        rest.remove(best)
        left &= ~rejected[:, best]
    return order


class QualityCascade:
    """Quality rules in the order in which they run."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)

    @classmethod
    def fit(cls, docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> QualityCascade:
        """Orders the rules by what they cost and reject on about ``sample`` documents.

        An empty table leaves them in the given order.
        """
        rules = tuple(rules)

        def trial(texts: list[str]) -> pd.Series:
            tried = []
            for text in texts:
                row = []
                for rule in rules:
                    start = time.perf_counter()
                    rejects = rule.rejects(Measures(text))
                    row += [time.perf_counter() - start, float(rejects)]
                tried.append(row)
            return pd.Series(tried)

        share = min(1.0, sample / max(1, docs.count()))
        tried = docs.select("text").sample(share, seed=1).select(text_function("array<double>", trial)("text")).collect()
        if not tried:
            return cls(rules)
        table = np.array([row[0] for row in tried]).reshape(len(tried), len(rules), 2)
        return cls([rules[i] for i in cascade_order(table[:, :, 0].mean(axis=0), table[:, :, 1] > 0)])

    def judge(self, text: Column | str, measures: Sequence[str] = ()) -> Column:
        """Whether a text is kept and the first rule that rejected it (null if kept).

        The struct also holds the ``measures`` asked for, which are taken of every text.
        A null text counts as empty.
        """
        rules, names = self.rules, list(measures)

        def run(texts: list[str]) -> pd.DataFrame:
            judged = []
            for text in texts:
                taken = Measures(text)
                failed = next((rule.name for rule in rules if rule.rejects(taken)), None)
                judged.append((failed is None, failed, *(getattr(taken, name) for name in names)))
            return pd.DataFrame(judged, columns=["kept", "failed", *names])

        fields = "".join(f", {name}: long" for name in names)
        return text_function(f"struct<kept: boolean, failed: string{fields}>", run)(text)


def keep_good(docs: DataFrame, cascade: QualityCascade) -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    return docs.where(cascade.judge(F.col("text"))["kept"])
