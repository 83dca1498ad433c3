"""Language identification by known words, then by shorter and shorter n-grams."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.sources.tables import read_table

#: Texts of a language that are learned from, about; its most frequent words
#: and n-grams that the model keeps; the longest n-gram.
SAMPLE_TEXTS = 1_000
KEPT = 20_000
LONGEST = 4
#: Unseen words whose scores a task remembers before it starts afresh.
REMEMBERED = 300_000
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies of words and n-grams in each language.

    ``counts`` holds (language, term, count); n-grams are written with a
    leading ``#`` and stand in words that begin and end with a space.
    """

    def __init__(self, counts: list[tuple[str, str, int]]) -> None:
        self.languages = sorted({language for language, _, _ in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        self.index: dict[str, int] = {}
        for _, term, _ in counts:
            self.index.setdefault(term, len(self.index))
        seen = np.zeros((len(self.index), len(column)))
        for language, term, n in counts:
            seen[self.index[term], column[language]] += n
        kind = np.array([len(term) if term[0] == "#" else 0 for term in self.index], dtype=np.int64)
        self.scores = np.zeros_like(seen)
        for k in np.unique(kind):
            own = seen[kind == k] + 0.5
            self.scores[kind == k] = np.log(own / own.sum(axis=0))


class _Words:
    """The scores of all words met so far."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.place: dict[str, int] = {}
        self.table = np.zeros((1 << 16, len(model.languages)))

    def places(self, words: list[str]) -> np.ndarray:
        """Rows of ``table`` that hold the scores of the given words."""
        new = [word for word in dict.fromkeys(words) if word not in self.place]
        if new:
            first = len(self.place)
            self.place.update(zip(new, range(first, first + len(new))))
            while len(self.place) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self._score(new, first)
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def _score(self, words: list[str], first: int) -> None:
        index, scores = self.model.index, self.model.scores
        known = [(first + i, index[word]) for i, word in enumerate(words) if word in index]
        if known:
            rows, terms = np.array(known).T
            self.table[rows] = scores[terms]
        left = [(first + i, f" {word} ") for i, word in enumerate(words) if word not in index]
        for size in range(LONGEST, 0, -1):
            rows, sizes, grams, rest = [], [], [], []
            for row, word in left:
                found = [index[gram] for i in range(len(word) - size + 1) if (gram := "#" + word[i:i + size]) in index]
                if found:
                    rows.append(row)
                    sizes.append(len(found))
                    grams += found
                else:
                    rest.append((row, word))
            if rows:
                starts = np.cumsum([0, *sizes[:-1]])
                self.table[rows] = np.add.reduceat(scores[grams], starts, axis=0) / np.array(sizes)[:, None]
            left = rest


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; null texts and languages are left out.

    About ``SAMPLE_TEXTS`` texts of each language are read, chosen by a hash
    of their id.  The model keeps the ``KEPT`` most frequent words and n-grams
    of each length per language, so its size does not grow with the data.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < SAMPLE_TEXTS)
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
        .groupBy("lang", "term").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "term", F.lit(" "))

    def grams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(padded) - size + 1))
        return F.transform(starts, lambda i: F.concat(F.lit("#"), F.substring(padded, i, F.lit(size))))

    pieces = words.select("lang", F.explode(F.concat(*(grams(size) for size in range(1, LONGEST + 1)))).alias("term"), "n")
    terms = words.unionByName(pieces.groupBy("lang", "term").agg(F.sum("n").alias("n")))
    kind = F.when(F.col("term").startswith("#"), F.length("term")).otherwise(0)
    best = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "term")
    kept = terms.withColumn("kind", kind).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= KEPT)
    return LanguageModel([tuple(row) for row in kept.select("lang", "term", "n").collect()])


def language_of(text: Column, spark: SparkSession, model: LanguageModel) -> Column:
    """The language of a text as a struct of ``lang_pred`` and ``score`` (0 to 1).

    Each word adds its log frequency in every language.  A word that was never
    seen adds the mean of its known 4-grams, else of its 3-grams, and so on.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when nothing was learned.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _Words(sent.value)
        for batch in texts:
            if len(words.place) > REMEMBERED:
                words = _Words(sent.value)
            yield _predict(batch, words)

    return predict(text)


_WORD = re.compile(r"[^\W\d_]+")


def _predict(texts: pd.Series, words: _Words) -> pd.DataFrame:
    languages, out = words.model.languages, []
    for text in texts:
        found = _WORD.findall(text.lower()) if text else []
        if not languages or not any(map(str.isalpha, chain.from_iterable(found))):
            out.append((UNKNOWN, 0.0))
            continue
        places = words.places(found)  # may replace the table
        total = words.table[places].sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        out.append((languages[best], float(share[best] / share.sum())))
    return pd.DataFrame(out, columns=["lang_pred", "score"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of the ``documents`` table.

    A quarter of the rows, chosen by a checksum of their id, is held out from
    learning, so that accuracy can be measured on them.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(docs["text"], spark, model).alias("found")).select(
        "doc_id", "held_out", "found.*")
