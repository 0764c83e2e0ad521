"""Count the tokens of texts under a unigram model, by a trie of words.

The best segmentation of a prefix does not depend on what follows it. Distinct
words are inserted in a trie, whose nodes hold the best score of their prefix
and its number of tokens; a word shares the nodes of all words before it and
only its new end is computed. The last node of a word has its count.
"""

from __future__ import annotations

import math
import os
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotewise.llm import text as words

MAX_NODES = 1_000_000
VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"


def piece_scores(path: str) -> tuple[dict[str, float], float]:
    """Log-probabilities of the pieces, and that of one byte of other text.

    The file ranks its pieces by use but has no probabilities; Zipf's law over
    the ranks gives them. Bytes are as likely as the rarest piece.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda p: -model.get_score(model.piece_to_id(p)))
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    scores = {p: -math.log(rank) - total for rank, p in enumerate(pieces, 1)}
    return scores, min(scores.values())


class WordTrie(dict):
    """Best score and number of tokens by word; a word that is looked up is inserted.

    Nodes of the trie are numbered: ``edges`` leads from a node and a character
    to the next node, ``values`` has the score and tokens of each node's prefix.
    """

    def __init__(self, scores: dict[str, float], byte_score: float):
        self.scores, self.byte_score = scores, byte_score
        self.longest = max(map(len, scores), default=1)
        self.longest_by_end: dict[str, int] = {}  # by the last two characters of a piece
        for piece in scores:
            self.longest_by_end[piece[-2:]] = max(len(piece), self.longest_by_end.get(piece[-2:], 1))
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.edges: dict[tuple[int, str], int] = {}
        self.values = [(0.0, 0)]

    def __missing__(self, word: bytes) -> tuple[float, int]:
        found = self[word] = self.insert(WORD_START + word.decode(errors="replace"))
        return found

    def insert(self, word: str) -> tuple[float, int]:
        """Fewest tokens win among segmentations of equal score.

        Once the trie is full, the rest of a word is computed without nodes.
        """
        edges, values, path = self.edges, self.values, [0]
        for character in word:
            following = edges.get((path[-1], character))
            if following is None:
                break
            path.append(following)
        known, node = len(path), path[-1]
        # Values of the prefixes that a last piece can follow.
        recent = deque([values[n] for n in path[-self.longest :]], maxlen=self.longest)
        for end in range(known, len(word) + 1):
            value = self.extend(word, end, recent)
            recent.append(value)
            if len(values) < MAX_NODES:
                edges[node, word[end - 1]] = len(values)
                node = len(values)
                values.append(value)
        return recent[-1]

    def extend(self, word: str, end: int, recent: deque[tuple[float, int]]) -> tuple[float, int]:
        """Value of the prefix up to ``end``, from those of the prefixes before it."""
        character, piece_score = word[end - 1], self.scores.get
        n_bytes = 1 if character.isascii() else len(character.encode(errors="replace"))
        score, tokens = recent[-1]
        best, fewest = score + n_bytes * self.byte_score, tokens + n_bytes
        for size in range(1, min(len(recent), self.longest_by_end.get(word[max(0, end - 2) : end], 1)) + 1):
            found = piece_score(word[end - size : end])
            if found is not None:
                score, tokens = recent[-size]
                score += found
                if score > best or (score == best and tokens + 1 < fewest):
                    best, fewest = score, tokens + 1
        return best, fewest

    def count(self, text: bytes | None) -> tuple[int, int, float]:
        """Words, tokens and log-probability of a text."""
        if len(self.values) >= MAX_NODES:
            self.clear()
        found = list(map(self.__getitem__, (text or b"").split()))
        return len(found), sum(c[1] for c in found), math.fsum(c[0] for c in found)


_tries: dict[str, WordTrie] = {}


def count_tokens(docs: DataFrame, *, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per document: ``key``, n_words, n_tokens and log_probability.

    Words lie between ASCII white space. Null and empty texts have no tokens;
    repeated documents get a row each; other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    def count(texts: list[bytes | None]) -> dict[str, pa.Array]:
        if path not in _tries:
            _tries[path] = WordTrie(*piece_scores(path))
        n_words, n_tokens, score = zip(*map(_tries[path].count, texts), strict=True)
        return {"n_words": pa.array(n_words, pa.int64()), "n_tokens": pa.array(n_tokens, pa.int64()), "log_probability": pa.array(score, pa.float64())}

    counted = words.map_texts(
        words.numbered(docs, key, text=text), count, "n_words bigint, n_tokens bigint, log_probability double"
    )
    return counted.drop(words.ROW)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document under the unigram model."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
