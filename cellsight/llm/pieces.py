"""SentencePiece ids of whole texts, and texts from ids.

A text is cut into marked words: a run of spaces, each written as a mark, and what
follows up to the next space. No piece of the vocabulary reaches across such a cut. The
distinct marked words of many texts, sorted, are a trie walked depth first: every word
keeps the forward state of the prefix it shares with the word before, and only the rest
is worked out.

The forward state of a prefix is the last piece of its segmentation. For a vocabulary of
merges, a piece can follow another exactly if merging the two from single characters
leaves both as they are, and only one piece does so at each end. The ids are therefore
those that merging the whole word would give. Characters without a piece become bytes; so
does the mark itself where a text contains it, because it would read as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

MARK = "▁"
IDS = ArrayType(IntegerType())
MODEL = "piece_bpe_32k.model"
WORD_CUT = re.compile(r" *[^ \n]+| +|\n")
BYTES_AT_ONCE = 1 << 20  # of texts whose words are walked together
KEPT_WORDS = 200_000
_STAND_IN = "\ufdd0"  # a code point that is never a character stands for a mark inside a text


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Pieces:
    """A merge vocabulary read from a SentencePiece model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.endings = {piece[k:]: False for piece in self.ids for k in range(len(piece))}
        self.endings.update(dict.fromkeys(self.ids, True))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            raise ValueError("a piece of this vocabulary reaches across words")
        self.spelled = [b""] * model.get_piece_size()
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(MARK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        self.fits: dict[str, dict[str, bool]] = {"": {}}  # by left piece, then by right piece
        self.forget_words()

    def forget_words(self) -> None:
        self.numbers = Numbers()
        self.word_ids, self.begins = np.empty(0, "i4"), np.zeros(1, "i8")  # of the words in order of their numbers

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first, until no two make a piece."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, left: str, right: str) -> bool:
        """Whether merging keeps the two pieces apart; the answer is remembered."""
        fit = self.fits[left][right] = self.merged(left + right) == ([left, right] if left else [right])
        return fit

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in (MARK if piece == _STAND_IN else piece).encode()]

    def segmented(self, words: list[str]) -> list[list[int]]:
        """Ids of each marked word; the words' trie is walked depth first."""
        last, after, before = [""], [self.fits[""]], ""  # last[i]: last piece of the first i characters; after[i]: what may follow it
        endings, fits, ids, can_follow = self.endings, self.fits, self.ids, self.can_follow
        out: list[list[int]] = [[]] * len(words)
        for number in sorted(range(len(words)), key=words.__getitem__):
            word = words[number]
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], after[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                piece = word[start]
                whole = True  # a single character stands for itself or its bytes
                while True:
                    if whole:
                        fit = after[start].get(piece)
                        if fit or fit is None and can_follow(last[start], piece):
                            break
                    start -= 1
                    piece = word[start:end]
                    whole = endings[piece]
                last.append(piece)
                after.append(fits.setdefault(piece, {}))
            before, end, found = word, len(word), []
            while end:
                found.append(last[end])
                end -= len(last[end])
            found.reverse()
            own = [ids.get(piece) for piece in found]
            out[number] = list(chain.from_iterable(map(self._piece_ids, found))) if None in own else own
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin."""
        if len(self.numbers) > KEPT_WORDS:
            self.forget_words()
        if len(self.fits) > KEPT_WORDS:
            self.fits = {"": {}}
        cut = [WORD_CUT.findall(" " + text.replace(MARK, _STAND_IN)) if text else [] for text in texts]
        ends, known = np.cumsum([0, *map(len, cut)]), len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), "i8", ends[-1])
        if len(self.numbers) > known:
            fresh = self.segmented([word.replace(" ", MARK) for word in islice(self.numbers, known, None)])
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([*map(len, fresh)])])
            self.word_ids = np.concatenate([self.word_ids, np.fromiter(chain.from_iterable(fresh), "i4")])
        begins = self.begins[numbers]
        placed = np.concatenate([[0], np.cumsum(self.begins[numbers + 1] - begins)])
        found = self.word_ids[np.repeat(begins - placed[:-1], np.diff(placed)) + np.arange(placed[-1])]
        return found, placed[ends]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BYTES_AT_ONCE of text."""
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False).astype("i8")
        part = np.cumsum(sizes) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        yield from (batch.slice(first, after - first) for first, after in zip(cuts, cuts[1:]))


def _encoded(batches: Iterator[pa.RecordBatch], text: str, model_file: str) -> Iterator[pa.RecordBatch]:
    """The rows with their ids as last column."""
    model = pieces(model_file)
    for batch in _parts(batches, text):
        ids, begins = model.encode(batch[text].to_pylist())
        yield batch.append_column("ids", pa.ListArray.from_arrays(
            pa.array(begins.astype("i4")), pa.array(ids), mask=batch[text].is_null()))


def _spelled(batches: Iterator[pa.RecordBatch], out: str, model_file: str) -> Iterator[pa.RecordBatch]:
    """The rows with the text of their ids as last column."""
    model = pieces(model_file)
    for batch in batches:
        ids = batch["ids"]
        flat, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        yield batch.append_column(out, pa.array([
            model.decode(flat[a:b]) if known else None
            for a, b, known in zip(offsets, offsets[1:], ids.is_valid().to_pylist())], pa.string()))


def with_ids(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Every row with ``ids``, the SentencePiece ids of its whole text.

    An empty text has no ids, a null text null. Repeated rows get equal ids; an empty table
    gives an empty result; a column named ``ids`` is replaced. The model file must lie under
    the same path on every executor.
    """
    model_file, rows = model_path(tokenizer_dir), docs.drop("ids")
    return rows.mapInArrow(lambda batches: _encoded(batches, text, model_file),
                           StructType([*rows.schema, StructField("ids", IDS)]))


def with_text(encoded: DataFrame, out: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Every row with the text that its ``ids`` spell; null ids give null. A column named ``out`` is replaced."""
    model_file, rows = model_path(tokenizer_dir), encoded.drop(out)
    return rows.mapInArrow(lambda batches: _spelled(batches, out, model_file),
                           StructType([*rows.schema, StructField(out, StringType())]))


def with_round_trip(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Every row with ``ids`` and ``decoded``, the text that they spell, both made in one pass."""
    model_file, rows = model_path(tokenizer_dir), docs.drop("ids", "decoded")
    return rows.mapInArrow(lambda batches: _spelled(_encoded(batches, text, model_file), "decoded", model_file),
                           StructType([*rows.schema, StructField("ids", IDS), StructField("decoded", StringType())]))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids, and whether they spell its text again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_round_trip(docs).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
