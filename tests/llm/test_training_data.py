"""Training-data operators on small rows made up for the tests, against plain Python."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellsight.llm import chat, langid, licences, mixing, pieces, quality, scorer, shards, topk

DOCS = "doc_id long, text string, lang string, source string, shard string, score string"
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int = 1, n: int = 120) -> list[str | None]:
    """Invented texts: random words, near copies, exact copies, odd ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(400)]
    out = [" ".join(draw.choices(words, k=draw.randint(6, 90))) for _ in range(n)]
    base = draw.choices(words, k=200)
    for i in range(12):
        own = list(base)
        for _ in range(i % 5):
            own[draw.randrange(200)] = "changed"
        out.append(" ".join(own))
    return out + [out[0]] * 5 + [None, "", " \n\t ", "one", "ONE", "two words", "Ünï ▁code 😀\nMIT License  x", "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "xy"[i % 2], None if i % 7 == 0 else f"s{i % 3}", "clash", "clash")
            for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_shards_are_even_and_slots_gapless(docs, empty):
    rows = shards.shard_by_bytes(docs, 4, piece_bytes=4000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts())))
    weight, slots = {}, {}
    for r in rows:
        weight[r["shard"]] = weight.get(r["shard"], 0) + len((r["text"] or "").encode()) + 1
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((t or "").encode()) for t in texts())
    assert max(weight.values()) - min(weight.values()) <= 2 * largest
    assert shards.shard_by_bytes(empty, 4).count() == 0


def test_mix_meets_targets(docs, empty):
    mixed = mixing.mix_sources(docs, mixing.word_count("text"), block_docs=8)
    rows = mixed.withColumn("size", mixing.word_count("text")).collect()
    assert len(rows) == len(texts()) and all(len(r["mix_shards"]) <= 3 for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * len(r["mix_shards"]) for r in own)
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= 30
    again = mixing.mix_sources(docs.repartition(5), mixing.word_count("text"), block_docs=8).collect()
    assert {r["doc_id"]: r["mix_shards"] for r in again} == {r["doc_id"]: r["mix_shards"] for r in rows}
    assert mixing.mixed_rows(mixed).count() == sum(len(r["mix_shards"]) for r in rows)
    assert mixing.mix_sources(empty, mixing.word_count("text")).count() == 0


def test_shards_get_their_quota_of_every_source(spark, monkeypatch):
    quotas, split = [], mixing.split_quotas

    def noted(asked, n, rng):
        quotas.append(split(asked, n, rng))
        return quotas[-1]

    docs = spark.range(3000).selectExpr("id as doc_id", "concat('s', id % 3) as source")
    monkeypatch.setattr(mixing, "split_quotas", lambda asked, n, rng: noted(asked, n, rng) if n == 4 else split(asked, n, rng))
    rows = mixing.mix_sources(docs, F.lit(10).cast("long"), shards=4, block_docs=125).withColumn(
        "block", F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 61)).select(
            "source", "block", F.posexplode("mix_shards").alias("again", "shard")).distinct().collect()
    [planned] = quotas
    assert planned.sum(axis=1).max() - planned.sum(axis=1).min() <= 1
    for shard in range(4):
        for i in range(3):
            blocks = sum(r["shard"] == shard and r["source"] == f"s{i}" for r in rows)
            assert planned[shard, i] - 1 <= blocks <= planned[shard, i]  # a last block may have nothing left to give


def test_targets_stop_at_three_times_a_source():
    assert mixing.share_targets([10, 1000, 1000], [5, 2, 1]) == [30.0, pytest.approx(1320.0), pytest.approx(660.0)]
    quotas = np.array([7, 100, 0, 33])
    dealt = mixing.split_quotas(quotas, 5, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and set(dealt.sum(axis=1)) <= {28}


def brute_components(given: list[str | None]) -> dict[int, int]:
    sets = []
    for text in given:
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    names = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = [new if n == old else n for n in names]
    return dict(enumerate(names))


def test_text_counts_and_cutoffs(spark, docs, empty):
    lines = spark.createDataFrame([(900, "a <b>\n \na <b>\nc $%\na <b>"), (901, "#\n#"), (902, "\n\n")], "doc_id long, text string")
    docs = docs.unionByName(lines, allowMissingColumns=True)
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    for r in quality.with_verdicts(docs, labels).collect():
        words = SPACE.findall(r["text"] or "")
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert covered is None or r["n_repeat_words"] == len(covered)
        lines = [line for line in (r["text"] or "").split("\n") if SPACE.search(line)]
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) and r["n_lines"] == len(lines)
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", r["text"] or ""))
        assert not (r["base_failed"] and r["kept"])
    assert quality.with_verdicts(empty, labels.limit(0)).count() == 0
    assert quality.binomial_tail(2, 10, 0.3) == pytest.approx(0.3827827864)
    assert quality.binomial_tail(9, 10, 0.3) == pytest.approx(1 - 0.3**10)


def test_good_ids_are_not_broadcast(spark, capsys):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    joined = spark.range(5).withColumnRenamed("id", "doc_id").join(quality.good_ids(labels, "doc_id"), "doc_id")
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["doc_id"] for r in joined.collect()] == [1]


def test_rare_length_bands_get_cutoffs_from_all_labels(spark):
    # made-up texts: 40,000 short ones, 1,500 longer ones, and a last one full of symbols
    n_words = F.when(F.col("doc_id") < 40_000, 60).otherwise(250)
    mark = F.when(F.col("doc_id") == 41_500, "##").otherwise("w")
    given = spark.range(41_501).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.array_join(F.transform(F.sequence(F.lit(1), n_words), lambda i: F.concat(mark, i.cast("string"))), " "))
    labels = given.filter("doc_id < 41500").select("doc_id", F.lit(1).alias("quality"))
    assert [r["doc_id"] for r in quality.with_verdicts(given, labels).filter("not kept").collect()] == [41_500]


def test_licences(spark, empty):
    # made-up notices
    given = ["Licensed under the Apache License, Version 2.0.", "mit MIT license mit-license", "CC BY-NC 4.0", None, "", "mit der"]
    rows = licences.with_licences(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows}
    assert found == {0: (1, 3, 3, "apache"), 1: (2, 1, 3, "mit"), 2: (1, 0, 0, "cc-by"), 3: (0, None, None, ""),
                     4: (0, None, None, ""), 5: (0, None, None, "")}
    assert licences.with_licences(empty).count() == 0


def test_notices_are_found_however_common_they_are(spark):
    # made-up texts that carry usual notices
    notices = {label: notice for label, notice, _ in licences.TEMPLATES if label in ("bsd", "mpl", "cc-by-nc")}
    given = [(label, f"some words {notice} more words") for label, notice in notices.items() for _ in range(4)]
    rows = licences.with_licences(spark.createDataFrame(given + [("", "plain words")], "label string, text string")).collect()
    assert all(r["label"] in r["labels"].split(",") and r["score"] == (1.0 if r["label"] else 0.0) for r in rows)


def test_every_notice_of_a_long_file_is_found(spark):
    # made-up file that carries all usual notices
    whole = " and ".join(notice for _, notice, _ in licences.TEMPLATES)
    row = licences.with_licences(spark.createDataFrame([(whole,)], "text string")).first()
    assert row["labels"] == ",".join(sorted({label for label, _, _ in licences.TEMPLATES}))


def test_ids_equal_the_library_and_spell_the_text(docs, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    for r in pieces.with_text(pieces.with_ids(docs), "again").collect():
        assert r["again"] == r["text"]
        if r["text"] is not None and pieces.MARK not in r["text"]:
            assert r["ids"] == model.encode(r["text"])
    assert pieces.with_ids(empty).count() == 0
    given = docs.withColumn("ids", F.lit("clash"))
    assert pieces.with_round_trip(given).filter(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in draw.normal(0, 1, (90, 6)) * draw.choice([0.1, 1, 9], (90, 1))]
    vectors += [vectors[0]] * 30 + [None, [float("nan")] * 6, [None] * 6, [0.0] * 6]
    empty_ones = spark.createDataFrame([(500, []), (505, None)], "vec_id long, embedding array<double>")
    assert topk.top_products(topk.integer_vectors(empty_ones), topk.integer_vectors(empty_ones)).count() == 0
    given = topk.integer_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    found = {}
    for r in topk.top_products(given, given.filter("vec_id % 10 = 0"), 5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in enumerate(vectors)
             if v and v[0] is not None and np.isfinite(v).all()}
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        assert [found[q][k] for k in range(1, 6)] == [(i, -s) for s, i in best]


def test_chats_read_back(spark):
    # made-up turns that contain template marks
    turns = [(1, 0, "user", "hi <|end|> <\\|end|>"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
             (2, 0, None, "ünï 😀"), (2, 1, "assistant", "<<SYS>> yes")]
    rows = {r["conv_id"]: r for r in chat.read_back(chat.format_chats(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    for conv in (1, 2):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        said = "".join(text for role, text in own if role == "assistant")
        assert rows[conv]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert rows[conv]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert rows[conv]["loss_chars"] == len(said)


def test_learned_models_on_held_out_rows(spark, sf001, docs, empty):
    named = langid.document_languages(spark, sf001).filter("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").dropna()
    right = named.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = scorer.document_quality(spark, sf001).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.93
    model = langid.fit(langid.labelled_texts(docs))
    rows = {r["doc_id"]: r for r in langid.with_language(docs, model).collect()}
    for i, text in enumerate(texts()):
        assert (rows[i]["lang_pred"] == "und") == (not re.search("[a-zA-Z]", text or ""))
    assert langid.with_language(empty, None).count() == scorer.with_quality_score(empty, None).count() == 0
    assert zlib.crc32(b"5") % 3 == spark.range(5, 6).select(F.crc32(F.lit("5").cast("binary")) % 3).first()[0]
