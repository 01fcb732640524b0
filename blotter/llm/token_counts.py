"""Token counts of documents under a unigram tokenizer, without writing out the tokens."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"

# Texts that are counted at a time; the more, the more prefixes their words share.
COUNTED_TEXTS = 500

# Distinct words whose counts a Python worker remembers.
CACHED_WORDS = 700_000

_counters: dict[str, UnigramCounter] = {}


class UnigramCounter:
    """Number of pieces in the likeliest split of a word into pieces of a vocabulary.

    ``scores`` has the log-chance of each piece.  A character that no piece
    covers costs ``unknown`` and counts as one piece for each of its bytes.
    Of equally likely splits the one with the longer last piece counts.
    """

    def __init__(self, scores: dict[str, float], unknown: float = -100.0):
        self.unknown = unknown
        self.counts: dict[str, int] = {}
        # Every end of a piece, so that a search to the left knows when to stop.
        self.endings = {piece[k:]: -math.inf for piece in scores for k in range(len(piece))} | scores

    @classmethod
    def of_worker(cls, path: str) -> UnigramCounter:
        """The counter that all tasks of this Python process share."""
        if path not in _counters:
            _counters[path] = cls(ranked_vocabulary(path))
        return _counters[path]

    def learn(self, words: Iterable[str]) -> None:
        """Count the pieces of new words.

        Visited in sorted order, words are the paths of a trie from left to
        right.  The lists hold the best score and its piece count for each
        prefix of the word before; those that the next word shares are kept,
        so every node of the trie is computed once.
        """
        before, scores, counts, endings = "", [0.0], [0], self.endings
        for plain in sorted(words):
            word = WORD_START + plain
            shared = len(os.path.commonprefix((before, word)))
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best = scores[-1] + self.unknown
                pieces = counts[-1] + len(word[end - 1].encode())
                for start in range(end - 1, -1, -1):
                    chance = endings.get(word[start:end])
                    if chance is None:
                        break
                    if scores[start] + chance >= best:
                        best, pieces = scores[start] + chance, counts[start] + 1
                scores.append(best)
                counts.append(pieces)
            self.counts[plain] = counts[-1]
            before = word

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Words and pieces of each text."""
        split = [(text or "").split() for text in texts]
        if len(self.counts) > CACHED_WORDS:
            self.counts.clear()
        self.learn(set(itertools.chain.from_iterable(split)).difference(self.counts))
        return [(len(words), sum(map(self.counts.__getitem__, words))) for words in split]


def ranked_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with log-chances that fall with their rank by Zipf's law.

    Merge vocabularies store an order, not chances; the most useful pieces come first.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [k for k in range(model.get_piece_size())
           if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ids))))
    return {model.id_to_piece(k): -math.log(rank + 1) - total for rank, k in enumerate(ids)}


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``documents``.

    Words are separated by white space, and each begins with the word-start
    mark of the vocabulary.  Null and empty texts have no tokens.  Repeated
    rows are counted alike.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter.of_worker(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, COUNTED_TEXTS):
                some = batch.slice(start, COUNTED_TEXTS)
                counts = counter.count(some.column("text").to_pylist())
                yield pa.record_batch(
                    [some.column("doc_id").cast(pa.int64()), pa.array([n for n, _ in counts], pa.int64()),
                     pa.array([n for _, n in counts], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(of_batches, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a folder."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
