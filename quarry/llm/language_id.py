"""Language identification: known words first, character n-grams for the rest.

The model holds the frequency of the most used words in every language.  A word
it knows scores by those log frequencies alone.  Any other word is read from
left to right by the longest character n-gram the model knows at each letter,
falling back from four letters to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.class_words import class_word_counts, most_frequent, piece_counts, words_of
from quarry.llm.staging import documents

#: Longest n-gram of the backoff.
ORDER = 4
#: Prediction for a text without a letter.
UNDETERMINED = "und"
#: Tokens whose scores a task keeps at a time, and tokens of one text handled at a time.
_KEPT, _SLICE = 400_000, 50_000


@dataclass
class LanguageModel:
    """Log frequencies per language (a column each) of words and of n-grams, and their row numbers."""

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray

    def backoff(self, word: str) -> list[int]:
        """Rows of the n-grams that spell an unknown word: the longest known one from each letter on."""
        marked, row = f" {word} ", self.grams.get
        found = [row(marked[at : at + ORDER]) for at in range(max(1, len(marked) - ORDER + 1))]
        if None in found:
            for at in [i for i, known in enumerate(found) if known is None]:
                shorter = (row(marked[at : at + n]) for n in range(ORDER - 1, 0, -1))
                found[at] = next((r for r in shorter if r is not None), None)
            found = [r for r in found if r is not None]
        return found


def _cut(word: str) -> list[str]:
    marked = f" {word} "
    return [marked[a : a + n] for n in range(1, ORDER + 1) for a in range(len(marked) - n + 1)]


def _logs(table: dict[str, dict], languages: list[str]) -> np.ndarray:
    """Smoothed logarithm of each entry's share in its language."""
    counts = np.array([[by.get(x, 0) for x in languages] for by in table.values()], dtype=float)
    counts = counts.reshape(len(table), len(languages)) + 0.5
    return np.log(counts / (counts.sum(axis=0) + 1))


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 150_000,
    max_grams: int = 75_000,
) -> LanguageModel:
    """Learn from every labelled text.

    ``max_words`` and ``max_grams`` bound what the model holds of each language, not the
    texts read.  Rarer words are scored like unseen ones, by their n-grams.
    """
    counts = class_word_counts(labelled.select(F.col(lang_col).alias("class"), F.col(text_col).alias("text")))
    languages = sorted(r[0] for r in counts.select("class").distinct().collect())
    words, grams = most_frequent(counts, max_words), most_frequent(piece_counts(counts, _cut), max_grams)
    gram_logs = np.zeros((len(grams), len(languages)))
    for order in range(1, ORDER + 1):
        same = {g: by for g, by in grams.items() if len(g) == order}
        gram_logs[[len(g) == order for g in grams]] = _logs(same, languages)
    word_rows, gram_rows = ({key: row for row, key in enumerate(table)} for table in (words, grams))
    return LanguageModel(languages, word_rows, _logs(words, languages), gram_rows, gram_logs)


class _Scores:
    """Scores of the tokens a task has met; the last column counts the words in a token."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.rows = model, {}
        self.table = np.zeros((_KEPT + _SLICE, len(model.languages) + 1))

    def _add(self, tokens: set[str]) -> None:
        model, first, found = self.model, len(self.rows), [words_of(token) for token in tokens]
        self.rows.update(zip(tokens, range(first, first + len(tokens)), strict=True))
        table = self.table[first : first + len(tokens)]
        table[:, :-1] = 0
        table[:, -1] = [len(words) for words in found]
        words = [(row, word, model.words.get(word)) for row, some in enumerate(found) for word in some]
        known = np.array([(row, at) for row, _, at in words if at is not None], dtype=np.int64).reshape(-1, 2)
        np.add.at(table[:, :-1], known[:, 0], model.word_logs[known[:, 1]])
        spelled = [(row, model.backoff(word)) for row, word, at in words if at is None]
        spelled = [(row, grams) for row, grams in spelled if grams]
        if spelled:
            sizes = np.array([len(grams) for _, grams in spelled])
            logs = model.gram_logs[[gram for _, grams in spelled for gram in grams]]
            means = np.add.reduceat(logs, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            np.add.at(table[:, :-1], [row for row, _ in spelled], means)

    def sums(self, text: str) -> np.ndarray:
        """Log-likelihood of the text in each language, and its number of words."""
        total, tokens = np.zeros(self.table.shape[1]), text.split()
        for at in range(0, len(tokens), _SLICE):
            part = tokens[at : at + _SLICE]
            if len(self.rows) > _KEPT:
                self.rows.clear()
            if fresh := set(part).difference(self.rows):
                self._add(fresh)
            total += self.table[np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return total


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (the language's posterior probability, 0 to 1) to every row.

    A text that is null or has no letter, or any text when nothing was learned,
    gets ``und`` with score 0.  Equal probabilities go to the first language in
    alphabetical order.  All other columns pass through, but for earlier ones of
    the two new names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores_of = _Scores(shared.value)
        names = shared.value.languages
        for batch in batches:
            best, scores = [], []
            for text in batch.column(at).to_pylist():
                *sums, words = scores_of.sums(text or "")
                if not words or not names:
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                odds = np.exp(np.array(sums) - max(sums))
                best.append(names[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out, "text"), model).drop("text")
