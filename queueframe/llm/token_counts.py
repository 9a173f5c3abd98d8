"""Token counts of texts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and
dynamic programming carries the best score and its number of pieces.  Of equal scores the
piece that starts earlier wins, and a character that is no piece itself costs ten below
the lowest score and counts one token per UTF-8 byte, as in the Unigram model of ``tokenizers``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from queueframe.llm.common import map_batches, text_documents
from queueframe.plans.tables import table

SPACE = "▁"
KNOWN_WORDS = 500_000
_counters: dict[str, UnigramCounter] = {}


class UnigramCounter:
    """Counts tokens by the pieces and scores of a SentencePiece model file with byte pieces.

    White space stays as it is, and a text gets one space in front.
    """

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.unknown = min(pieces.values()) - 10
        self.single = {p for p in pieces if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # No piece goes on past a word's end into white space or holds a line feed, so words
        # are counted apart; a vocabulary with such pieces takes the text as one word.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s).+")
        self.known: dict[str, int] = {}

    def pieces_of(self, word: str) -> int:
        """Number of tokens of the best-scoring way to cut one word."""
        n = len(word)
        best: list[float | None] = [0.0] + [None] * n
        count = [0] * (n + 1)

        def unknown(end: int) -> None:
            """The character before ``end`` as bytes, if it is no piece."""
            char = word[end - 1]
            if char not in self.single:
                score = best[end - 1] + self.unknown
                if best[end] is None or score > best[end]:
                    best[end], count[end] = score, count[end - 1] + len(char.encode("utf-8", "replace"))

        done = 0
        for last, (length, score) in self.automaton.iter(word):  # by end, longest first
            while done < last:
                done += 1
                unknown(done)
            start, end = last + 1 - length, last + 1
            score += best[start]
            if best[end] is None or score > best[end]:
                best[end], count[end] = score, count[start] + 1
        while done < n:
            done += 1
            unknown(done)
        return count[n]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total, known = 0, self.known
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(word)
            if n is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                n = known[word] = self.pieces_of(word)
            total += n
        return total


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``documents``; a null or empty text has 0 tokens.

    ``model_file`` must exist on every executor.  Other columns are ignored.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(model_file) or _counters.setdefault(model_file, UnigramCounter(model_file))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([counter.count(t.as_py()) for t in batch.column(1)],
                                                                        pa.int64())], ["doc_id", "n_tokens"])

    return map_batches(text_documents(documents), task, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the pieces of ``piece_bpe_32k.model``."""
    return token_counts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
