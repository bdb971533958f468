"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a dynamic
program over its ends keeps only the best score and the number of pieces.  Of
equally good ways to an end, the one whose last piece starts first (the longest)
wins, as in unigram tokenizers.  No piece of the vocabulary continues past a
space or a line feed, so words are counted one by one and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import documents

_SPACE = "▁"
_CHUNK = re.compile(r"\n| *[^ \n]+| +")
#: Chunks that a task remembers, and characters of the longest such chunk.
_KEPT, _LONGEST = 500_000, 64
#: What a character outside the vocabulary costs beyond its rarest piece.
UNKNOWN_PENALTY = 10.0


def load_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with unigram scores.

    A file of merge ranks has no probabilities; pieces are then as likely as
    Zipf's law says for their rank.  Scores are multiples of 2**-20, so their
    sums are exact and ties do not depend on the order of adding.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [(model.id_to_piece(i), -round(log(rank) * 2**20) / 2**20) for rank, i in enumerate(ids, 2)]
    if any(_SPACE in p.lstrip(_SPACE) or "\n" in p[1:] for p, _ in pieces):
        raise ValueError("a piece continues past a space or line feed; words cannot be counted one by one")
    return pieces


class PieceCounter(dict):
    """Number of pieces of each chunk of text, worked out when first asked for."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, chunk: str) -> int:
        spelled = chunk.replace(" ", _SPACE)
        scores, counts = [0.0], [0]
        found = self.automaton.iter(spelled)
        end, (size, score) = next(found, (-1, (0, 0.0)))
        for at, letter in enumerate(spelled):
            best, count, single = None, 0, False
            while end == at:  # longest piece first
                total = scores[at + 1 - size] + score
                if best is None or total > best:
                    best, count = total, counts[at + 1 - size] + 1
                single |= size == 1
                end, (size, score) = next(found, (-1, (0, 0.0)))
            if not single:
                total = scores[at] + self.unknown
                if best is None or total > best:  # a character outside the vocabulary is one piece per byte
                    best, count = total, counts[at] + len(letter.encode())
            scores.append(best)
            counts.append(count)
        if len(chunk) <= _LONGEST:
            if len(self) >= _KEPT:
                self.clear()
            self[chunk] = counts[-1]
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text, which starts with a space as every word does."""
        return sum(map(self.__getitem__, _CHUNK.findall(f" {text}"))) if text else 0


def count_tokens(
    docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``id_col`` and ``n_tokens`` for every row; null and empty texts have 0 tokens.

    Other columns are ignored and repeated rows are counted again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = pa.array([counter.count(text) for text in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], [id_col, "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
    return rows.mapInArrow(run, rows.select(id_col, F.lit(0).cast("long").alias("n_tokens")).schema)


def default_pieces(tokenizer_dir: str | None = None) -> list[tuple[str, float]]:
    """The vocabulary in ``tokenizer_dir`` or else in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_pieces(f"{folder}/piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary lies in ``tokenizer_dir`` or else in TOKENIZER_DIR."""
    return count_tokens(documents(spark, data_dir), default_pieces(tokenizer_dir))
