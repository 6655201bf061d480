"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike if they share subsequences of three characters, also with
gaps: each counts less the more characters lie between. So a word still
resembles an insult with a letter put in or left out, and spelled-out words
("i d i o t") are joined before. Runs of one or two neighbouring words in a
sentence are alike as far as their words are. A sentence is as toxic as its
worst run, a text as its worst sentence.

Kernel values against landmark runs (Nyström's method) are the features of a
linear machine, trained on the runs of labelled sentences. A toxic text hides
which of its runs is to blame: at first it is the one that toxic texts have
most often, less ``CLEAN_WEIGHT`` times the share of clean texts that have it,
later the one that the machine finds worst. So insults that some clean texts
quote are still learned, and so are insults made of ordinary words.
As the machine is linear in the landmarks' subsequences, all of it folds into
one table with a weight for each subsequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from visitflow.llm.common import labelled_sample, score_texts

SAMPLE, LANDMARKS, CLEAN_RUNS, HARD_RUNS, VARIANTS, ROUNDS = 2_500, 256, 6_000, 2_000, 2_000, 3
#: Toxic texts that must have a run before it is taken for an insult.
SUPPORT = 3
#: How much worse it is to call the share of clean texts toxic than to miss that share of toxic ones.
CLEAN_WEIGHT = 3
DECAY, REACH, ALPHABET = 0.6, 5, 64
_SPELLED = re.compile(r"(?<!\w)\w(?:[\W_]\w){2,}(?!\w)")
_CUT = re.compile(r"[.!?\n]+")
_STEPS = [(i, j) for i in range(1, REACH) for j in range(1, REACH + 1 - i)]
_START, _END = 62, 63


def words_of(text: str) -> list[str]:
    """The text's words in order, without marks around or inside them; "" ends a sentence.

    Spelled-out words follow, joined, each as a sentence of its own.
    """
    found = []
    for sentence in _CUT.split(text.lower()):
        found += [w for w in (x if x.isalpha() else "".join(filter(str.isalnum, x)) for x in sentence.split()) if w]
        found.append("")
    for m in _SPELLED.finditer(text.lower()):
        found += ["".join(filter(str.isalnum, m[0])), ""]
    return found


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words as numbers below ALPHABET, with marks for start and end, and whose they are."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    points = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((points >= 97) & (points <= 122), points - 97, 26 + points % 36)
    return np.where(points == 2, _START, np.where(points == 3, _END, codes)).astype(np.int64), np.repeat(np.arange(len(words)), sizes)


def _subsequences(words: list[str]):
    """Arrays (word, subsequence, weight) for each distance between the three characters."""
    codes, owner = _codes(words)
    for i, j in _STEPS:
        n = len(codes) - i - j
        if n > 0:
            same = np.flatnonzero(owner[:n] == owner[i + j :])
            yield owner[same], (codes[same] * ALPHABET + codes[same + i]) * ALPHABET + codes[same + i + j], DECAY ** (i + j - 2)


def weigh(words: list[str], tables: Iterable[np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word and table the sum of its subsequences' weights, and each word's squared size."""
    parts, size = list(_subsequences(words)), np.zeros(len(words))
    for owner, _, weight in parts:
        size += weight**2 * np.bincount(owner, minlength=len(words))
    out = np.zeros((count, len(words)))
    for row, table in zip(out, tables, strict=True):
        for owner, code, weight in parts:
            row += weight * np.bincount(owner, table[code], len(words))
    return out.T, np.maximum(size, 1e-9)


def weigh_all(words: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for one table and any number of words."""
    parts = [weigh(words[i : i + 20_000], [table], 1) for i in range(0, len(words), 20_000)]
    return np.concatenate([p[0][:, 0] for p in parts] or [np.empty(0)]), np.concatenate([p[1] for p in parts] or [np.empty(0)])


def _own_table(run: tuple[str, ...]) -> np.ndarray:
    table, size = np.zeros(ALPHABET**3, np.float32), 0.0
    for _, code, weight in _subsequences(list(run)):
        np.add.at(table, code, weight)
        size += weight**2 * len(code)
    return table / np.float32(np.sqrt(max(size, 1e-9)))


def _runs(ids: np.ndarray, count: int) -> np.ndarray:
    """Distinct runs of one or two words in a text's word numbers; 0 ends a sentence.

    A run is the first word's number times ``count``, plus the second's or 0.
    """
    first, second = ids[:-1], ids[1:]
    return np.unique(np.concatenate([ids[ids > 0] * count, (first * count + second)[(first > 0) & (second > 0)]]))


def _with_a_letter_more(word: str, rng: np.random.Generator) -> str:
    at = rng.integers(1, len(word))
    return word[:at] + chr(97 + rng.integers(26)) + word[at:]


def _separate(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights, the last for a constant, that minimise the balanced squared hinge loss (Newton's method)."""
    x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
    y = np.where(labels > 0, 1.0, -1.0)
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels == 0).sum()))
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ weights) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + penalty * np.eye(x.shape[1]) / 10, a.T @ y[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


class ToxicityModel:
    """One weight for each subsequence of three characters, and how scores map to probabilities."""

    def __init__(self, texts: list[str], labels: list[int]):
        self.table, self.middle, self.steep, self.learned = np.zeros(ALPHABET**3, np.float32), 0.0, 1.0, len(set(labels)) == 2
        if not self.learned:
            self.share = float(np.mean(labels)) if labels else 0.0
            return
        numbers, y = {"": 0, "-": 1}, np.array(labels)
        ids = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(t)]) for t in texts]
        words = list(numbers)
        # Texts without words have the run "-".
        bags = [r if len(r) else np.array([len(words)]) for r in (_runs(i, len(words)) for i in ids)]
        runs, flat = np.unique(np.concatenate(bags), return_inverse=True)
        bags = np.split(flat, np.cumsum([len(b) for b in bags])[:-1])
        pairs = np.stack([runs // len(words), runs % len(words)], axis=1)
        # One text in four only helps to choose the limit between clean and toxic.
        aside = np.arange(len(y)) % 4 == 3
        toxic, clean = ([b for b, z in zip(bags, np.where(aside, -1, y), strict=True) if z == want] or [np.array([0])] for want in (1, 0))
        in_toxic, in_clean = (np.bincount(np.concatenate(x), minlength=len(runs)) for x in (toxic, clean))
        evidence = in_toxic / len(toxic) - CLEAN_WEIGHT * in_clean / len(clean)
        quoted = (evidence > 0) & (in_toxic >= SUPPORT)
        known = np.flatnonzero((in_clean > 0) & ~quoted)
        suspicion, least = np.where(in_toxic >= SUPPORT, evidence, 0), 0.0
        rng = np.random.default_rng(5)
        rest = rng.permutation(known)[:CLEAN_RUNS]

        def text(i: int) -> tuple[str, ...]:
            return tuple(words[w] for w in pairs[i] if w)

        for _ in range(ROUNDS):
            worst = np.unique([b[suspicion[b].argmax()] for b in toxic])
            worst = worst[suspicion[worst] > least] if (suspicion[worst] > least).any() else worst
            self._fit([text(i) for i in worst], [text(i) for i in rest], rng)
            suspicion = self._scores(*weigh_all(words, self.table), pairs)
            # From now on, it has to look worse than nearly all runs of clean texts.
            least = np.quantile(suspicion[known], 0.9999) if len(known) else -np.inf
            rest = np.union1d(rest, known[np.argsort(-suspicion[known])[:HARD_RUNS]])
        top = np.array([suspicion[b].max() for b in bags])
        judged = aside if len(set(y[aside])) == 2 else ~aside
        bad, good = np.sort(top[judged & (y == 1)]), np.sort(top[judged & (y == 0)])
        cuts = np.unique(np.concatenate([bad, good, [good[-1] + 1e-3]]))
        wrong = np.searchsorted(bad, cuts) / len(bad) + CLEAN_WEIGHT * (1 - np.searchsorted(good, cuts) / len(good))
        best = np.flatnonzero(wrong <= wrong.min() + 1e-12)[-1]
        below = good[good < cuts[best]]
        self.middle = float((cuts[best] + (below[-1] if len(below) else cuts[best])) / 2)
        self.steep = float(4 / max(np.median(bad) - self.middle, 1e-3))

    @staticmethod
    def _scores(weights: np.ndarray, sizes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Weights of runs relative to their sizes; the second word may be missing (0)."""
        first, second = pairs[:, 0], pairs[:, 1]
        both = second > 0
        return (weights[first] + weights[second] * both) / np.sqrt(sizes[first] + sizes[second] * both)

    def _fit(self, worst: list[tuple[str, ...]], rest: list[tuple[str, ...]], rng: np.random.Generator) -> None:
        """Sets the table from the worst runs of toxic sentences and runs of clean ones.

        Toxic words also count with a letter more, as people write them to get past filters.
        """
        again = max(1, VARIANTS // len(worst))
        worst = worst + [tuple(_with_a_letter_more(w, rng) if len(w) > 3 else w for w in r) for r in worst for _ in range(again) if max(map(len, r)) > 3]
        landmarks = [runs[i] for runs in (worst, rest) for i in rng.permutation(len(runs))[: LANDMARKS // 2]]
        landmarks = list(dict.fromkeys(landmarks))
        runs = worst + rest + landmarks
        words, owner = [w for r in runs for w in r], np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        sums, sizes = weigh(words, map(_own_table, landmarks), len(landmarks))
        both = np.add.reduceat(sums, begins, axis=0) / np.sqrt(np.add.reduceat(sizes, begins))[:, None]
        kernel, among = both[: -len(landmarks)], both[-len(landmarks) :]
        values, directions = np.linalg.eigh((among + among.T) / 2)
        kept = values > 1e-6 * values.max()
        root = directions[:, kept] / np.sqrt(values[kept])
        weights = _separate(kernel @ root, np.arange(len(kernel)) < len(worst))
        self.table = sum(np.float32(a) * _own_table(r) for a, r in zip(root @ weights[:-1], landmarks, strict=True))

    def scorer(self):
        numbers, weights, sizes = {"": 0}, np.zeros(1), np.ones(1)

        def worst(text: str) -> float:
            ids = np.fromiter(map(numbers.__getitem__, words_of(text)), np.int64)
            runs = np.concatenate([np.stack([ids, np.zeros_like(ids)], axis=1), np.stack([ids[:-1], ids[1:]], axis=1)])
            return self._scores(weights, sizes, runs[runs[:, 0] > 0]).max(initial=-np.inf)

        def score(texts: list[str]) -> list[list]:
            nonlocal weights, sizes
            if not self.learned:
                return [[self.share] * len(texts)]
            if len(numbers) > 500_000:
                numbers.clear()
                numbers[""], weights, sizes = 0, weights[:1], sizes[:1]
            new = [w for w in dict.fromkeys(w for t in texts for w in words_of(t)) if w not in numbers]
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new)), strict=True))
            found = weigh_all(new, self.table)
            weights, sizes = np.concatenate([weights, found[0]]), np.concatenate([sizes, found[1]])
            top = np.array([worst(t) for t in texts])
            return [(1 / (1 + np.exp(np.clip(self.steep * (self.middle - top), -50, 50)))).tolist()]

        return score


def fit_toxicity(labelled: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from the texts of (doc_id, text) and (doc_id, toxic), without the held-out fold."""
    return ToxicityModel(*labelled_sample(labelled, labels, "toxic", SAMPLE))


def score_toxicity(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without text, with ``score``: how likely the toxicity label 1 is, from 0 to 1.

    Learns from the texts of ``labelled`` (doc_id, text) and their ``labels``
    (doc_id, toxic), without the held-out fold. Null and empty texts get
    nearly 0. Without both labels to learn from, all texts get the known one
    (0 if there is none).
    """
    model = fit_toxicity(labelled, labels)
    return score_texts(documents, "text", "score double", model.scorer)
