"""Language identification by words, then by ever shorter character n-grams.

A word that the model knows counts with the logarithm of its frequency in each
language. For any other word the longest character n-grams that the model
knows decide, from five characters down to one. The model knows the ``WORDS``
most frequent words and ``GRAMS`` n-grams of each length of every language, and
how often each of them occurs in all languages, counted over a sample of about
``SAMPLE_CHARS`` characters a language.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import Memo, bounded_sample, score_texts, stage

SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 6_000_000
WORDS, GRAMS, LONGEST = 20_000, 10_000, 5
#: A word: letters with their marks, which some scripts write vowels with.
WORD = r"\p{L}[\p{L}\p{M}]*"
#: Words that a text's certainty rests on; more say nothing new.
_CERTAIN = 30


class LanguageModel:
    """Log frequencies for each language of words and of character n-grams.

    They are the rows of one table; ``words`` and ``grams`` say which row is whose.
    Row 0 favours no language.
    """

    def __init__(self, languages: list[str], words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]]):
        self.languages = languages
        self.words = {x: i for i, x in enumerate(words, 1)}
        parts, self.grams = [np.zeros((1, len(languages))), self._logs(words)], {}
        for n in range(1, LONGEST + 1):
            own = {g: c for g, c in grams.items() if len(g) == n}
            self.grams |= {g: i for i, g in enumerate(own, 1 + len(self.words) + len(self.grams))}
            parts.append(self._logs(own))
        self.table = np.concatenate(parts)

    def _logs(self, counts: dict[str, dict[str, int]]) -> np.ndarray:
        if not counts:
            return np.zeros((0, len(self.languages)))
        table = np.array([[c.get(x, 0) for x in self.languages] for c in counts.values()], float) + 0.5
        logs = np.log(table / table.sum(0))
        return logs - np.log(np.exp(logs).sum(1, keepdims=True))  # how likely each language is, given the word

    def rows_of(self, word: str) -> list[int]:
        """The table's rows that decide on a word: its own, or those of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        marked = f" {word} "
        for n in range(LONGEST, 0, -1):
            found = list(filter(None, map(self.grams.get, [marked[i : i + n] for i in range(len(marked) - n + 1)])))
            if found:
                return found
        return [0]

    def scorer(self):
        memo, find_words = Memo(self.rows_of), regex.compile(WORD).findall

        def score_words(words: list[str]) -> np.ndarray:
            rows = [memo[w] for w in words]
            sizes = np.array([len(r) for r in rows])
            sums = np.add.reduceat(self.table[np.fromiter(chain.from_iterable(rows), int)], np.cumsum(sizes) - sizes, axis=0)
            return sums / sizes[:, None]

        def score(texts: list[str]) -> list[list]:
            words = [find_words(t.lower()) for t in texts]
            sizes = np.array([len(w) for w in words])
            found, certain = ["und"] * len(texts), [0.0] * len(texts)
            some = np.flatnonzero(sizes)
            if not len(some) or not self.languages:
                return [found, certain]
            # Every word of the batch is scored once, then summed by text.
            coded = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
            values = score_words(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            totals = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[some], axis=0)
            totals *= np.minimum(1.0, _CERTAIN / sizes[some])[:, None]
            likely = np.exp(totals - totals.max(1, keepdims=True))
            for i, best, share in zip(some, totals.argmax(1), likely.max(1) / likely.sum(1), strict=True):
                found[i], certain[i] = self.languages[best], float(share)
            return [found, certain]

        return score


def fit_languages(texts: DataFrame) -> LanguageModel:
    """A model of the languages in (text, lang); rows without text or lang teach nothing."""
    sample = bounded_sample(texts.where("text is not null"), "lang", "text", SAMPLE_ROWS, SAMPLE_CHARS)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("item"))
    words = stage(words.groupBy("lang", "item").agg(F.count("*").alias("n")), "words")
    marked = F.concat(F.lit(" "), "item", F.lit(" "))

    def cut(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))

    cuts = F.concat(*[cut(n) for n in range(1, LONGEST + 1)])
    grams = words.select("lang", "n", F.explode(cuts).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))

    def most(counts: DataFrame, by: list[str], limit: int) -> dict[str, dict[str, int]]:
        order = Window.partitionBy("lang", *by).orderBy(F.desc("n"), "item")
        sized = counts.withColumn("size", F.length("item"))
        chosen = sized.where("n > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
        kept: dict[str, dict[str, int]] = {}
        for r in counts.join(chosen.select("item").distinct(), "item", "left_semi").orderBy("item", "lang").toLocalIterator():
            kept.setdefault(r["item"], {})[r["lang"]] = r["n"]
        return kept

    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    return LanguageModel(languages, most(words, [], WORDS), most(grams, ["size"], GRAMS))


def identify_languages(documents: DataFrame, train: Column) -> DataFrame:
    """``documents`` without text, with ``lang_pred`` and its probability ``score``.

    The model learns from ``text`` and ``lang`` of the rows where ``train``
    holds. A text that is null or has no letter is ``und`` with score 0; so is
    every text if there is nothing to learn from.
    """
    model = fit_languages(documents.where(train).select("text", "lang"))
    return score_texts(documents, "text", "lang_pred string, score double", model.scorer)
