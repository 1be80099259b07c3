"""Language identification, word by word, for texts that may switch between languages.

A linear-chain conditional random field labels each word by its affixes, n-grams and the word
itself, with learned transitions. It is trained on passages of labelled documents strung
together in random order, so that it sees switches as well as long runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.crf import WordTagger
from cirrus.llm.texts import text_function

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"


def train_language_tagger(labelled: DataFrame, label: str = "lang", passages: int = 1200, words: int = 30, seed: int = 7) -> WordTagger | None:
    """Learns from one passage each of about ``passages`` documents per language.

    ``labelled`` has ``doc_id``, ``text`` and the label column; rows without text or label are
    skipped. This sample (at most twice ``passages`` rows per language, each of up to ``words``
    words and 4,000 characters) is all that reaches the driver, however many rows there are.
    Returns None if nothing is labelled.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1_000_000)) / 1e6
    rate = F.element_at(F.create_map(*[F.lit(v) for l, n in counts.items() for v in (l, passages / n)]), F.col(label))
    cuts = F.regexp_extract_all("text", F.lit(r"(?:\S+\s*){1,%d}" % words), F.lit(0))
    sampled = rows.where(draw < rate).select(F.col(label).alias("label"), cuts.alias("cuts"), F.xxhash64("text", "doc_id").alias("draw"))
    one = F.get("cuts", F.pmod("draw", F.size("cuts")).cast("int"))
    chosen = sampled.where(F.size("cuts") > 0).select("label", F.substring(one, 1, 4000).alias("passage"), "draw")
    found = chosen.orderBy("draw", "passage").limit(2 * passages * len(counts)).collect()
    parts = [(WORD.findall(r["passage"].lower()), r["label"]) for r in found]
    order = np.random.default_rng(seed).permutation(len(parts))
    chains = []
    for start in range(0, len(order), 8):
        group = [parts[i] for i in order[start : start + 8]]
        chains.append(([w for ws, _ in group for w in ws], [l for ws, l in group for _ in ws]))
    chains = [c for c in chains if c[0]]
    return WordTagger.fit(chains) if chains else None


def language_of(tagger: WordTagger | None, text: Column | str) -> Column:
    """A struct for each whole text: its main language and where it switches.

    ``lang``: the language with most words expected, ``und`` if the text is null or has no
    letters; ``score``: its share of the words, 0 for ``und``. ``run_langs`` and ``run_starts``:
    each run of words of one language and its first word, counted from 0.
    """

    def label(texts: list[str]) -> pd.DataFrame:
        rows = []
        for likely in tagger.tag([WORD.findall(t.lower()) for t in texts]) if tagger else [()] * len(texts):
            if not len(likely):
                rows.append((UNKNOWN, 0.0, [], []))
                continue
            shares, best = likely.mean(axis=0), likely.argmax(axis=1)
            starts = np.flatnonzero(np.diff(best, prepend=-1))
            top = int(shares.argmax())
            rows.append((tagger.labels[top], min(1.0, float(shares[top])), [tagger.labels[i] for i in best[starts]], starts.tolist()))
        return pd.DataFrame(rows, columns=["lang", "score", "run_langs", "run_starts"])

    return text_function("struct<lang: string, score: double, run_langs: array<string>, run_starts: array<int>>", label)(text)
