"""Exact token counts of whole texts and of all their prefixes."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyflow.sources.tables import read_table

#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000
#: A character that no piece contains; pieces never join across it.
_WALL = ""


class PrefixCounter:
    """Token counts for the prefixes of texts under a SentencePiece BPE model.

    The model must leave texts as they are, and no piece may go on after a
    word with the mark of the next space.  Then a text's tokens are those of
    its words, one word after the other, and counts add up.  Both conditions
    are checked.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces) or self.model.normalize(" ﬁ  ²") != "▁▁ﬁ▁▁²":
            raise ValueError("the model joins or rewrites words; their token counts do not add up")
        self.pieces = set(pieces)
        self.longest = max(map(len, pieces))
        self.walls = len(self.model.encode(_WALL))
        self.known: dict[str, int] = {"": 1}
        self.pairs: dict[tuple[str, str], bool] = {}

    def words(self, text: str) -> list[str]:
        """The text in words; each begins with one space that is left out here."""
        if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
            return [word[1:] for word in re.findall("[ ▁]+[^ ▁]*", " " + text)]
        return text.split(" ") if text else []

    def totals(self, text: str) -> tuple[list[str], np.ndarray]:
        """The words, and the token count of the text up to the end of each."""
        words = self.words(text)
        if len(self.known) > REMEMBERED:
            self.known = {"": 1}
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        if new:
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return words, np.cumsum(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))

    def inside(self, word: str) -> list[int]:
        """Token counts of a word's prefixes, from the bare space to the whole word.

        The last token of a prefix is the one that the model keeps apart from
        the last token of what stands before it; there is exactly one.
        """
        text = "▁" + word.replace(" ", "▁")
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.pieces and self._apart(last[start], piece):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character without a piece becomes one token for each byte
                counts.append(counts[-1] + len(self.model.encode(_WALL + text[end - 1])) - self.walls)
                last.append("")
        return counts[1:]

    def _apart(self, before: str, piece: str) -> bool:
        pair = before, piece
        if pair not in self.pairs:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            tokens = self.model.encode(_WALL + before + piece, out_type=str)[self.walls:]
            self.pairs[pair] = tokens == [x for x in pair if x]
        return self.pairs[pair]

    def fitting(self, words: list[str], totals: np.ndarray, limit: int) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens."""
        whole = int(np.searchsorted(totals, limit, side="right"))
        length = sum(map(len, words[:whole])) + max(0, whole - 1)
        if whole < len(words):
            before = int(totals[whole - 1]) if whole else 0
            fits = [i for i, n in enumerate(self.inside(words[whole])) if before + n <= limit]
            length += max(fits, default=-1) + (whole > 0) if fits else 0
        return length


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, prefixes: bool = False) -> DataFrame:
    """Token counts of every whole text, as the model's own library gives them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null
    counts as empty; an empty text has no tokens.  No begin or end tokens are
    added.  ``model_path`` is a SentencePiece BPE model that the driver can
    read; its bytes are sent to the executors.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``fit_chars`` (characters of the longest prefix
    within the limit).  With ``prefixes``, also ``word_ends`` and
    ``word_tokens``: the token count of the text up to the end of each word,
    which answers other limits without another pass.
    """
    with open(model_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    extra = ", word_ends array<long>, word_tokens array<long>" if prefixes else ""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _count(batches, sent.value, limit, prefixes),
        "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long" + extra)


def _count(batches: Iterator[pa.RecordBatch], model: bytes, limit: int, prefixes: bool) -> Iterator[pa.RecordBatch]:
    counter = PrefixCounter(model)
    for batch in batches:
        out: list[list] = [[] for _ in range(6)]
        for value in batch.column(1):
            text = value.as_py() or ""
            words, totals = counter.totals(text)
            n_tokens = int(totals[-1]) if words else 0
            over = n_tokens > limit
            row = len(text.encode()), n_tokens, over, counter.fitting(words, totals, limit) if over else len(text)
            ends = (np.cumsum([len(word) + 1 for word in words]) - 1, totals) if prefixes else ()
            for column, x in zip(out, (*row, *ends)):
                column.append(x)
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())][:6 if prefixes else 4]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, out, kinds)],
            names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars", "word_ends", "word_tokens"][:1 + len(kinds)])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every row of the ``documents`` table, against a context of 4,096.

    The model is ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
