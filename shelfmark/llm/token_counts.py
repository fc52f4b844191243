"""Token counts under a unigram vocabulary.

A text is cut into pre-tokens, each a run of blanks with the word after it.
The distinct pre-tokens of a batch are walked in sorted order, which is a
depth-first walk of their trie: the forward scores of a shared prefix are
computed once and stay on a stack, and every pre-token ends at a node that
stores its number of tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
PRE_TOKEN = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+$")
KEPT_COUNTS = 1_000_000  # pre-tokens that a worker remembers
ROWS = 500


class UnigramCounter(dict):
    """Number of tokens of each pre-token on its best-scored path. Characters
    outside the vocabulary fall back to their UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0

    def learn(self, pre_tokens: Iterable[str]) -> None:
        pieces, longest = self.pieces, self.longest
        scores, counts, before = [0.0], [0], ""
        for word in sorted(pre_tokens):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, count = None, 0
                for start in range(max(0, end - longest), end):
                    score = pieces.get(word[start:end])
                    if score is not None and (best is None or scores[start] + score > best):
                        best, count = scores[start] + score, counts[start] + 1
                if word[end - 1] not in pieces:
                    score = scores[end - 1] + self.unknown
                    if best is None or score > best:
                        best, count = score, counts[end - 1] + len(word[end - 1].encode())
                scores.append(best)
                counts.append(count)
            self[word] = counts[-1]
            before = word


def vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece model and their unigram log-probabilities,
    without control and byte pieces.

    A merge vocabulary scores a piece by minus its rank; by Zipf's law its
    probability is then close to 1 / (rank + 1), divided by the sum of all.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


def pre_tokens(text: str) -> list[str]:
    return PRE_TOKEN.findall(BLANK + text.replace(" ", BLANK)) if text else []


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pre_tokens and n_tokens of every whole text, one row per row of
    ``docs``. NULL and empty texts have none; repeated rows count alike."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = UnigramCounter(vocabulary(model_file))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                cut = [pre_tokens(text) for text in part["text"].tolist()]
                if len(counter) > KEPT_COUNTS:
                    counter.clear()
                counter.learn(w for w in set().union(*cut) if w not in counter)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64"), "n_pre_tokens": list(map(len, cut)),
                    "n_tokens": [sum(map(counter.__getitem__, words)) for words in cut]})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        count, "doc_id long, n_pre_tokens long, n_tokens long")
