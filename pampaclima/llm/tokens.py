"""Exact token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; a running table keeps the best score and how many pieces reach it.
Ties go to the longer last piece, as the tokenizer does.  Pieces never cross a
space, so a text's count is the sum over its words, and each task keeps the
counts of the words it has met.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
# Words whose counts a task remembers before it starts afresh.
MEMORY_WORDS = 800_000
MEMORY_CHARS = 100


class UnigramCounter:
    """Counts pieces for a vocabulary of (piece, score), one of them unknown.

    Characters that no piece covers are unknown: with ``byte_fallback`` each
    of their UTF-8 bytes is a token, otherwise a run of them is one.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of one word, its leading space mark included."""
        best, count, unknown = [0.0], [0], [False]
        score, pieces, single = None, 0, False

        def settle() -> None:
            """Close the next position, by an unknown character if none else is better."""
            nonlocal score, pieces, single
            missing = not single and (score is None or self.unknown + best[-1] > score)
            if missing:
                score = self.unknown + best[-1]
                if self.byte_fallback:
                    pieces = count[-1] + len(word[len(best) - 1].encode("utf-8", "surrogatepass"))
                else:
                    pieces = count[-1] + (not unknown[-1])
            best.append(score)
            count.append(pieces)
            unknown.append(missing)
            score, single = None, False

        # The automaton gives the longest piece first, so only a better score replaces it.
        for last, (length, value) in self.pieces.iter(word):
            while len(best) <= last:
                settle()
            candidate = value + best[last + 1 - length]
            if score is None or candidate > score:
                score, pieces = candidate, count[last + 1 - length] + 1
            if length == 1:
                single = True
        while len(best) <= len(word):
            settle()
        return count[-1]

    def text(self, text: str) -> int:
        """Tokens of a text; spaces become marks, and one is put in front."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        parts = (marked if marked[0] == SPACE else SPACE + marked).split(SPACE)[1:]
        total = 0
        for part in parts:
            n = self.known.get(part)
            if n is None:
                n = self.word(SPACE + part)
                if len(part) <= MEMORY_CHARS:
                    if len(self.known) >= MEMORY_WORDS:
                        self.known.clear()
                    self.known[part] = n
            total += n
        return total


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, control pieces left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], byte_fallback: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of the whole ``text``.

    Null and empty texts have none.  A column named ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop("n_tokens")
    at = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value, byte_fallback)
        for batch in batches:
            counts = [counter.text(t.as_py() or "") for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "n_tokens"]
            )

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("n_tokens", T.LongType())]))
