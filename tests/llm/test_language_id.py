"""Languages of texts by known words, and by n-grams for words never seen.

All texts are made up for the test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from visitflow.llm import language_id
from visitflow.llm.language_id import LanguageModel, fit_languages, identify_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred string"
TAUGHT = [
    (1, "the river and the house and the garden", "en", "x"),
    (2, "the house and the river", "en", None),
    (3, "der fluss und das haus und der garten", "de", "x"),
    (4, "das haus und der fluss und das haus", "de", None),
    (5, None, "en", None),
    (6, "the der", None, None),
]


def test_words_ngrams_and_odd_texts(spark):
    asked = [(10, "the garden", None, "old"), (11, "DAS HAUS", "en", "old"), (12, "hausen", None, None),
             (13, None, "de", None), (14, "", None, None), (15, "12 _ 34 !", None, None), (15, "the " * 50_000, None, None)]
    rows = spark.createDataFrame(TAUGHT + asked, SCHEMA)
    found = identify_languages(rows, F.col("doc_id") < 10)
    assert found.columns == ["doc_id", "lang", "lang_pred", "score"]
    got = sorted((r["doc_id"], r["lang_pred"]) for r in found.where("doc_id >= 10").collect())
    assert got == [(10, "en"), (11, "de"), (12, "de"), (13, "und"), (14, "und"), (15, "en"), (15, "und")]
    assert all(0 <= r["score"] <= 1 for r in found.collect())


def test_a_batch_scores_like_its_texts_alone():
    model = LanguageModel(["de", "en"], {"haus": {"de": 5}, "the": {"en": 9}}, {"ch": {"de": 4, "en": 1}, "t": {"en": 3, "de": 2}})
    texts = ["the haus the", "", "ich t", "7", "the", "zzz"]
    together = list(zip(*model.scorer()(texts), strict=True))
    assert together == [tuple(x[0] for x in model.scorer()([t])) for t in texts]
    assert [x[0] for x in together] == ["en", "und", "de", "und", "en", "de"]


def test_words_with_vowel_signs_are_one_word_and_numerals_none(spark):
    # Made-up sentences in Hindi and English.
    rows = [("यह हिन्दी भाषा है", "hi"), ("हिन्दी में लिखा है", "hi"), ("this is a text", "en"), ("a text in english is this", "en")] * 3
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert "हिन्दी" in model.words
    found = model.scorer()(["हिन्दी", "½ ²", "\u0301 12", "text"])
    assert found[0] == ["hi", "und", "und", "en"] and found[1][1:3] == [0.0, 0.0]


def test_a_known_word_is_counted_in_every_language(spark, monkeypatch):
    # Made-up words: "both" is the most frequent word of one language and the third of the other.
    monkeypatch.setattr(language_id, "WORDS", 1)
    rows = [("both both both both one", "a"), ("two two two two two both both both x x x x", "b")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.words) == {"both", "two"}
    counts = np.exp(model.table[model.words["both"]])
    assert 0.3 < counts[1] < 0.7
