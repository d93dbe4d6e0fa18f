"""Find licence notices in long texts through their rare words.

Every notice template has an anchor: the word of its key phrase that is rarest in the
whole corpus. Each place of an anchor in a text says where the template would have to
begin; there, the template's key phrase must stand word for word. The share of the
template's words in their places scores the match. Four plain phrases are reported at
every place, whatever the templates say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.quality import once

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Plain phrases and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Usual wording of licence notices: label, notice, key phrase that must stand in it.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", "apache license version"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "under cc by"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
]


def words_of(text: str | Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR), lambda w: w != "")


def strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def notice_anchors(words: DataFrame) -> list[str]:
    """For each template, the word of its key phrase that stands in the fewest rows of ``words`` (one array each).

    However common that word is, every place of the key phrase has it.
    """
    vocabulary = sorted({w for _, _, key in TEMPLATES for w in key.split()})
    counted = words.select(F.explode(F.array_intersect(strings(vocabulary), "words")).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}
    return [min(key.split(), key=lambda w: (counts.get(w, 0), w)) for _, _, key in TEMPLATES]


def _phrase_places(words: Column) -> Column:
    """(start, label) of every place where a plain phrase stands."""
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    none = F.lit(None).cast("array<struct<start:int,label:string>>")

    def place_of(phrase: str, label: str):
        parts = phrase.split()
        return lambda w, i: F.when((w == parts[0]) & (F.slice(words, i + 1, len(parts)) == strings(parts)),
                                   F.struct(i.alias("start"), F.lit(label).alias("label")))

    return F.flatten(F.array_compact(F.array(*[
        F.when(F.contains(joined, F.lit(f" {phrase} ")), F.filter(
            F.transform(words, place_of(phrase, label)), lambda place: place.isNotNull())).otherwise(none)
        for phrase, label in PHRASES.items()])))


def _key_at(notice: str, key: str) -> int:
    """Words of ``notice`` before its key phrase."""
    return notice[:notice.index(key)].count(" ")


def _notice_matches(words: Column, anchors: list[str]) -> Column:
    """(label, score) of every template whose key phrase stands where its anchor word says it should."""
    notices = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(_key_at(notice, key)).alias("key_at"),
                 strings(key.split()).alias("key"), strings(notice.split()).alias("words"))
        for label, notice, key in TEMPLATES])
    places = {t: notice.split().index(anchors[t], _key_at(notice, key)) for t, (_, notice, key) in enumerate(TEMPLATES)}
    postings = F.array(*[F.struct(F.lit(anchors[t]).alias("word"), F.lit(t).alias("notice"), F.lit(at).alias("at"))
                         for t, at in places.items()])
    looked_up = F.array_intersect(strings(sorted(set(anchors))), words)
    hits = once(looked_up, lambda top: F.when(F.size(top) > 0, F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda x: F.array_contains(top, x["word"]))))
    begins = F.flatten(F.transform(hits, lambda hit: F.transform(
        F.filter(postings, lambda p: p["word"] == hit["word"]),
        lambda p: F.struct(p["notice"].alias("notice"), (hit["at"] - p["at"]).alias("start")))))

    def verified(begin: Column) -> Column:
        return once(F.get(notices, begin["notice"]), lambda notice: F.when(
            (begin["start"] + notice["key_at"] >= 0) & (F.slice(
                words, F.greatest(F.lit(1), begin["start"] + notice["key_at"] + 1), F.size(notice["key"])) == notice["key"]),
            F.struct(notice["label"].alias("label"), (F.size(F.filter(
                notice["words"], lambda w, j: F.get(words, begin["start"] + j) == w)) / F.size(notice["words"])).alias("score"))))

    return F.filter(F.transform(begins, verified), lambda match: match.isNotNull())


def _label_text(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def with_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with what its text says about licences.

    Adds n_words, n_base (places of plain phrases), first_word and last_word (start of
    the first and the last of them, null without any), base_labels, labels (with those
    of notice templates) and score: the best share of a template's words found in
    place, at least a half where a plain phrase stands. Null and empty texts have no
    words; repeated rows get equal results; an empty table gives an empty result;
    columns named like the added ones are replaced.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    rows = docs.drop(*added)
    anchors = notice_anchors(docs.select(words_of(text).alias("words")))
    found = once(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _phrase_places(w).alias("places"),
        F.coalesce(_notice_matches(w, anchors), F.array().cast("array<struct<label:string,score:double>>")).alias("notices")))
    places, notices = F.col("_found.places"), F.col("_found.notices")
    best = F.coalesce(F.array_max(F.transform(notices, lambda m: m["score"])), F.lit(0.0))
    return rows.select("*", F.explode(F.array(found)).alias("_found")).select(
        *rows.columns, F.col("_found.n_words").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places["start"]).cast("long").alias("first_word"),
        F.array_max(places["start"]).cast("long").alias("last_word"),
        _label_text(places["label"]).alias("base_labels"),
        _label_text(F.concat(places["label"], notices["label"])).alias("labels"),
        F.greatest(best, F.when(F.size(places) > 0, 0.5).otherwise(0.0)).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_licences(docs)
