"""Phrases of two to four words whose words belong together, per language.

A phrase's score compares how often it stands in the texts with how often its two parts do, at
the cut where that is lowest. Counting all phrases only to keep the best would shuffle most of
the corpus, so phrases are grown best first. No phrase scores more than its own beginning
allows: it is at most as frequent as that, while its first word stays as frequent as it is. The
same holds for its end and last word. These bounds make the frontier:

1. Words, and pairs of frequent words, are counted in all texts. Pairs get their exact scores.
2. A floor is set per language, at the score of a pair some places below the last place wanted.
3. Only phrases whose beginning or end can reach the floor are counted further, and those that
   could cover a contender.
4. If enough phrases at or above the floor survive, the language is settled: nothing below
   the floor can enter. Otherwise the floor is lowered and step 3 repeated.

What tasks are told about the frontier is a bit map of fixed size. Another phrase that falls on a
set bit is counted too, which costs time but changes no result. Words are compared by 64-bit
hashes; phrases by those of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight.llm.stage import drop_staged, staged
from cellsight.llm.words import byte_values, hashes_at, text_bytes, word_starts

BREAKS = b".,;:!?\n\v\f\r"  # no phrase reaches over these
LEAST = 30                  # occurrences from which a phrase is looked at
TOP = 2000                  # places per language
COVERED = 80                # percent of its occurrences inside one longer phrase that drop a phrase
SCALE = 1_000_000           # score of a phrase whose parts never stand without each other
SLOT_BITS = 25
SLICE_BYTES = 1 << 20
ROWS_OUT = 1 << 16
_VALUES = byte_values(BREAKS)
_SEPARATORS = b" \t" + BREAKS
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], dtype="u1")

# Two maps that a phrase's beginning and end must be in; None stands for any.
Ways = Sequence[tuple[np.ndarray | None, np.ndarray | None]]


def _slot(words: Sequence[np.ndarray]) -> np.ndarray:
    """Place of a phrase in a bit map. ``_slot_column`` computes the same."""
    mixed = words[0].copy()
    for i, w in enumerate(words[1:], 1):
        mixed ^= w >> np.uint64(19 * i)
    return mixed & np.uint64((1 << SLOT_BITS) - 1)


def _slot_column(n: int) -> Column:
    mixed = F.col("w1")
    for i in range(1, n):
        mixed = mixed.bitwiseXOR(F.shiftrightunsigned(f"w{i + 1}", 19 * i))
    return mixed.bitwiseAND(F.lit((1 << SLOT_BITS) - 1))


def bit_maps(phrases: DataFrame, n: int, *marks: Column) -> list[np.ndarray]:
    """A bit map of the phrases (w1, ..., wn) for each mark, of 2 ** SLOT_BITS bits."""
    slot = _slot_column(n) + 1
    segments = phrases.groupBy(F.bitmap_bucket_number(slot).alias("segment")).agg(
        *[F.bitmap_construct_agg(F.when(mark, F.bitmap_bit_position(slot))).alias(f"m{i}") for i, mark in enumerate(marks)])
    maps = [np.zeros(1 << (SLOT_BITS - 3), "u1") for _ in marks]
    for segment, *parts in segments.collect():
        for whole, part in zip(maps, parts):
            whole[(segment - 1) * len(part):segment * len(part)] = np.frombuffer(part, "u1")
    return maps


def _is_set(bits: np.ndarray | None, words: Sequence[np.ndarray]) -> np.ndarray | bool:
    if bits is None:
        return True
    slot = _slot(words)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1")) & 1 == 1


def word_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """A bounded part of the texts at a time: (hashes, rows, pieces, starts, data) of its words.

    Words of one row and piece form phrases; ``starts`` are their first bytes in ``data``.
    """
    all_data, all_offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(all_offsets, all_offsets[row] + SLICE_BYTES, side="right")) - 1)
        offsets = all_offsets[row:upto + 1] - all_offsets[row]
        data = all_data[all_offsets[row]:all_offsets[upto]]
        starts = word_starts(data, offsets, _VALUES)
        yield (hashes_at(data, starts, _VALUES), row + np.searchsorted(offsets, starts, side="right") - 1,
               np.searchsorted(np.flatnonzero(_IS_BREAK[data]), starts), starts, data)
        row = upto


def phrase_counts(batch: pa.RecordBatch, n: int, ways: Ways = ()) -> Iterator[pa.RecordBatch]:
    """(lang, w1, ..., wn, a) of a batch (lang, text), a part of its texts at a time; for ``ways`` see ``count_phrases``."""
    names = [f"w{i + 1}" for i in range(n)]
    langs = batch["lang"].dictionary_encode()
    codes = langs.indices.to_numpy()
    for words, rows, pieces, *_ in word_slices(batch["text"]):
        joined = (rows[1:] == rows[:-1]) & (pieces[1:] == pieces[:-1])
        whole = np.ones(max(0, len(words) - n + 1), dtype=bool)
        for i in range(n - 1):
            whole &= joined[i:i + len(whole)]
        at = np.flatnonzero(whole)
        if ways:
            phrase, kept = [words[at + i] for i in range(n)], np.zeros(len(at), dtype=bool)
            for first, last in ways:
                kept |= _is_set(first, phrase[:-1]) & _is_set(last, phrase[1:])
            at = at[kept]
        found = pa.table([pa.array(codes[rows[at]]), *(pa.array(words[at + i].view("i8")) for i in range(n))], ["lang", *names])
        counted = found.group_by(["lang", *names], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        yield from counted.select(["lang", *names, "count_all"]).set_column(
            0, "lang", langs.dictionary.take(counted["lang"])).rename_columns(["lang", *names, "a"]).to_batches(ROWS_OUT)


def count_phrases(docs: DataFrame, n: int, ways: Ways = (), least: int = LEAST) -> DataFrame:
    """(lang, w1, ..., wn, a): phrases of ``n`` words in ``docs`` (lang, text) with at least ``least`` occurrences.

    With ``ways``, only phrases are looked at whose first and last n - 1 words are in the maps of
    one of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from phrase_counts(batch, n, ways)

    names = [f"w{i + 1}" for i in range(n)]
    return (docs.mapInArrow(count, ", ".join(["lang string", *(f"{w} long" for w in names), "a long"]))
            .groupBy("lang", *names).agg(F.sum("a").alias("a")).filter(F.col("a") >= least))


def spelled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(w1, word): the words whose hashes are in ``wanted`` (w1), in lower case."""
    bits, = bit_maps(wanted, 1, F.lit(True))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()  # the same few words return all the time
        for batch in batches:
            for words, _, _, starts, data in word_slices(batch["text"]):
                at = np.flatnonzero(_is_set(bits, [words]))
                own, first = np.unique(words[at], return_index=True)
                after = np.append(starts[1:], len(data))  # what follows a word up to the next are separators
                new = [(w, starts[at[i]], after[at[i]]) for w, i in zip(own.tolist(), first) if w not in known]
                known.update(w for w, *_ in new)
                texts = [_LOWER[data[a:b]].tobytes().translate(None, _SEPARATORS) for _, a, b in new]
                yield pa.RecordBatch.from_arrays([pa.array(np.array([w for w, *_ in new], "u8").view("i8")),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], ["w1", "word"])

    return docs.select("text").mapInArrow(spell, "w1 long, word string").join(wanted, "w1", "left_semi").distinct()


def _with_count(phrases: DataFrame, parts: DataFrame, *places: int, how: str = "inner") -> DataFrame:
    """Add how often the part made of the words at ``places`` stands in the texts: f1 for w1, f23 for w2 and w3."""
    keys = [F.col(f"w{i + 1}").alias(f"w{p}") for i, p in enumerate(places)]
    return phrases.join(parts.select("lang", *keys, F.col("a").alias("f" + "".join(map(str, places)))),
                        ["lang", *(f"w{p}" for p in places)], how)


def _wide(number: Column | str) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(24,0)")


def _scored(phrases: DataFrame, *cuts: tuple[str, str]) -> DataFrame:
    """Add l, r and score of the lowest-scoring cut; of equal ones the first counts."""
    quotient = "cast(a as decimal(24,0)) * {scale} div (cast({l} as decimal(24,0)) + {r})"
    each = [F.struct(F.expr(quotient.format(scale=2 * SCALE, l=left, r=right)).alias("score"), F.lit(k).alias("k"),
                     F.col(left).alias("l"), F.col(right).alias("r")) for k, (left, right) in enumerate(cuts)]
    lowest = F.array_min(F.array(*each))
    return phrases.withColumn("_cut", lowest).select(*phrases.columns, "_cut.score", "_cut.l", "_cut.r")


def _can_reach(outer_word: str) -> Column:
    """Whether a phrase with this part may score ``floor``: it is at most as frequent as the part."""
    return _wide("a") * (2 * SCALE) >= _wide("floor") * (_wide("a") + F.col(outer_word))


def _uncovered(phrases: DataFrame, longer: DataFrame, n: int, covered: int) -> DataFrame:
    """The phrases of ``n`` words that no phrase of one word more contains in most places."""
    names = [f"w{i + 1}" for i in range(n)]
    inner = longer.select("lang", *names, F.col("a").alias("of_longer")).unionByName(
        longer.select("lang", *[F.col(f"w{i + 2}").alias(w) for i, w in enumerate(names)], F.col("a").alias("of_longer")))
    most = inner.groupBy("lang", *names).agg(F.max("of_longer").alias("of_longer"))
    return phrases.join(most, ["lang", *names], "left").filter(
        F.coalesce(F.col("of_longer") * 100 < F.col("a") * covered, F.lit(True))).drop("of_longer")


def _floors(pairs: DataFrame, langs: DataFrame, place: int) -> DataFrame:
    """(lang, floor): score of the pair at ``place`` of each language, 0 where there are fewer."""
    by_score = pairs.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = by_score.withColumn("above", running).filter(F.col("above") >= place).groupBy("lang").agg(F.max("score").alias("floor"))
    return langs.join(reached, "lang", "left").select("lang", F.coalesce("floor", F.lit(0)).cast("long").alias("floor"))


def _grown(docs: DataFrame, words: DataFrame, pairs: DataFrame, floors: DataFrame, least: int, covered: int) -> tuple[DataFrame, str]:
    """Surviving phrases (lang, w1, ..., w4, a, l, r, score) that score at least their language's floor; and their path."""
    spark = docs.sparkSession
    two = pairs.join(floors, "lang")
    begins, ends, frequent = bit_maps(two, 2, _can_reach("f1"), _can_reach("f2"), F.lit(True))
    three, three_path = staged(count_phrases(docs, 3, [(begins, frequent), (frequent, ends)], least))
    three_scored, scored_path = staged(_scored(
        _with_count(_with_count(_with_count(_with_count(three, words, 1), words, 3), pairs, 1, 2), pairs, 2, 3),
        ("f1", "f23"), ("f12", "f3")).join(floors, "lang"))
    begins, ends, contending = bit_maps(three_scored, 3, _can_reach("f1"), _can_reach("f3"), F.col("score") >= F.col("floor"))
    four, four_path = staged(count_phrases(docs, 4, [(begins, ends), (contending, None), (None, contending)], least))
    # a phrase of four whose parts of three were not counted can't reach the floor
    four_scored = _scored(
        _with_count(_with_count(_with_count(_with_count(_with_count(_with_count(
            four, words, 1), words, 4), pairs, 1, 2), pairs, 3, 4), three, 1, 2, 3), three, 2, 3, 4),
        ("f1", "f234"), ("f12", "f34"), ("f123", "f4")).join(floors, "lang")
    high = "score >= floor"
    found = [_uncovered(two.filter(high), three, 2, covered), _uncovered(three_scored.filter(high), four, 3, covered),
             four_scored.filter(high)]
    columns = ["lang", "w1", "w2", "w3", "w4", "a", "l", "r", "score"]
    grown = [f.withColumns({w: F.lit(None).cast("long") for w in ("w3", "w4") if w not in f.columns}).select(*columns) for f in found]
    survivors = staged(grown[0].unionByName(grown[1]).unionByName(grown[2]))
    for path in (three_path, scored_path, four_path):
        drop_staged(spark, path)
    return survivors


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP, least: int = LEAST,
                 covered: int = COVERED) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two to four words.

    a counts the phrase, l and r its parts at the cut with the lowest score, n all words of the
    language; the score is 2 * a / (l + r) in millionths. Phrases with fewer than ``least``
    occurrences are left out, and those that stand inside one longer phrase in at least
    ``covered`` percent of their places. Equal scores rank by a, then by phrase.

    A-Z count as a-z, and a phrase does not reach over punctuation or line ends. A null text has no words; a null
    language is ``und``. Repeated rows count again, other columns are ignored, and an empty
    table gives an empty result.
    """
    given = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    all_words, words_path = staged(count_phrases(given, 1, least=1))
    words = all_words.filter(F.col("a") >= least)
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent, = bit_maps(words, 1, F.lit(True))
    pairs, pairs_path = staged(_scored(_with_count(_with_count(
        count_phrases(given, 2, [(frequent, frequent)], least), words, 1), words, 2), ("f1", "f2")))

    spent, settled, open_langs, place = [words_path, pairs_path], [], pairs.select("lang").distinct(), 2 * top
    while True:
        floors, floors_path = staged(_floors(pairs, open_langs, place))
        survivors, survivors_path = _grown(given.join(floors.select("lang"), "lang", "left_semi"), words, pairs, floors, least, covered)
        enough = survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        judged, judged_path = staged(floors.join(enough, "lang", "left").select(
            "lang", ((F.col("floor") == 0) | (F.coalesce("found", F.lit(0)) >= top)).alias("done")))
        spent += [floors_path, survivors_path, judged_path]
        settled.append(survivors.join(judged.filter("done"), "lang", "left_semi"))
        open_langs, place = judged.filter("not done").select("lang"), 8 * place
        if open_langs.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)

    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    placed, placed_path = staged(found.withColumn("place", F.rank().over(best_first)).filter(F.col("place") <= top))
    parts = [f"w{i}" for i in range(1, 5)]
    wanted = placed.select(F.explode(F.array(*parts)).alias("w1")).filter("w1 is not null").distinct()
    names, names_path = staged(spelled(given, wanted))
    phrases = placed
    for w in parts:
        phrases = phrases.join(names.select(F.col("w1").alias(w), F.col("word").alias(f"{w}_word")), w, "left")
    phrases = phrases.withColumn("phrase", F.concat_ws(" ", *(f"{w}_word" for w in parts)))
    ranked = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "phrase")))
    result, _ = staged(ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
    for path in (*spent, placed_path, names_path):
        drop_staged(docs.sparkSession, path)
    return result


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2000 phrases of every language over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
