"""Token counts with a word-piece vocabulary, without building the pieces.

Greedy word pieces take the longest known prefix again and again. A trie of
the vocabulary with failure links finds them in one pass over the characters:
where a word leaves the trie, the link leads to the state that the rest of the
match is in, and a number stored with it says how many pieces that completes
(Song et al., "Fast WordPiece Tokenization", 2021, here with counts only).
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import sentencepiece
from pyspark.sql import DataFrame

from visitflow.llm.common import Memo, score_texts

_WORD = re.compile(r"\w+|[^\w\s]")
_FIRST, _LATER = 0, 1


class PieceCounter:
    """An automaton over pieces that begin words and pieces that go on in them."""

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((_FIRST, first), (_LATER, later)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                    node = self.next[node][c]
                if piece:
                    ends.add(node)
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = _LATER, 1
                    continue
                state, count = self.link[parent], self.popped[parent]
                while state is not None and c not in self.next[state]:
                    count += self.popped[state]
                    state = self.link[state]
                if state is not None:
                    self.link[node], self.popped[node] = self.next[state][c], count

    def count(self, word: str) -> int:
        """Pieces of one word; 1, the unknown token, if no pieces make it up."""
        node, total = _FIRST, 0
        for c in word:
            while c not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node is None:
                    return 1
            node = self.next[node][c]
        while node != _LATER:
            total += self.popped[node]
            node = self.link[node]
            if node is None:
                return 1
        return total


def piece_vocabulary(model_file: str) -> tuple[list[str], list[str]]:
    """Pieces that begin a word and pieces within words of a sentencepiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p.startswith("▁") and len(p) > 1], [p for p in pieces if "▁" not in p]


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` without text, with ``n_words`` and ``n_tokens``.

    Words are runs of letters, digits and underscores; any other character but
    white space is a word of its own. Null and empty texts have none.
    """
    counter = PieceCounter(*piece_vocabulary(model_file))

    def scorer():
        memo = Memo(counter.count)

        def score(texts: list[str]) -> list[list]:
            words = [_WORD.findall(t) for t in texts]
            return [[len(w) for w in words], [sum(map(memo.__getitem__, w)) for w in words]]

        return score

    return score_texts(documents, "text", "n_words long, n_tokens long", scorer)
