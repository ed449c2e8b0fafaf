"""Corpus operators on small made-up rows: null, empty, repeated and very long ones too."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwatch.llm import disclosure, graph_search, host_reputation, kernel_language, mixture, ngram_join, packing, quantised_dedup, token_counts, toxicity
from churnwatch.llm.tables import connected_components

DOCS = "doc_id long, text string, lang string, source string, score double, spans string"
WORDS = "amber birch cedar delta ember frost grain heron inlet jolly kayak lemon maple noble ocean pearl quilt river stone tulip umber viola wheat xenon yacht zebra".split()


def sentence(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def rows(texts: dict, lang="en"):
    return [(i, text, lang, "a" if (i or 0) % 3 else None, 0.5, "own") for i, text in texts]


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "é"), (5, sentence(5)), (5, sentence(5)), (None, sentence(6)), (7, sentence(7, 30_000)), (8, "x" * 5000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(rows(ODD), DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def brute_groups(docs, width, percent):
    sets = []
    for _, text in docs:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if x == group[i] else x for x in group]
    least = {}
    for (key, _), g in zip(docs, group):
        least[g] = min(key, least.get(g, key))
    return sorted((key, len(s), least[g]) for (key, _), s, g in zip(docs, sets, group))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_ngram_groups_equal_all_pairs(spark, width, percent):
    draw, docs = random.Random(1), []
    bases = [sentence(i, 120).split() for i in range(3)]
    for i in range(150):  # families of copies with 0 to 8 changed words, so that many pairs are near the limit
        words = list(bases[i % 3])
        for _ in range(draw.randint(0, 8)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    docs += [(200, ""), (201, "one two"), (202, "One two"), (203, None), (204, "one two three four five six seven")]
    got = ngram_join.ngram_jaccard_groups(spark.createDataFrame(docs, "doc_id long, text string"), width, percent)
    assert sorted(map(tuple, got.collect())) == brute_groups(docs, width, percent)


def test_ngram_groups_of_odd_rows(odd_docs, no_docs):
    got = ngram_join.ngram_jaccard_groups(odd_docs)
    assert got.count() == len(ODD) and got.where("n_shingles = 0 and component_id = doc_id").count() == 3
    assert ngram_join.ngram_jaccard_groups(no_docs).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_language_scores_do_not_fall_with_length(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("lang is not null")
    model = kernel_language.fit_language_model(docs)
    joined = docs.groupBy("lang").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    found = kernel_language.predict_language(joined.withColumn("text", F.repeat("text", 3)), model, ["lang"]).collect()
    assert len(found) == 4 and all(r["lang"] == r["lang_pred"] and r["fits"] and r["score"] > 0.9 for r in found)


def test_languages_of_held_out_texts(spark, medium, odd_docs, no_docs):
    found = kernel_language.document_languages(spark, medium).where("held_out").withColumnRenamed("doc_id", "id")
    truth = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    assert found.join(truth, F.col("id") == F.col("doc_id")).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = kernel_language.fit_language_model(odd_docs)
    got = {r["doc_id"]: r for r in kernel_language.predict_language(odd_docs, model, ["doc_id", "score"]).collect()}
    assert got[1]["lang_pred"] == got[3]["lang_pred"] == "und" and got[4]["lang_pred"] == "en" and got[1]["score"] == 0
    nothing = kernel_language.fit_language_model(no_docs)
    assert {r["lang_pred"] for r in kernel_language.predict_language(odd_docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_personal_data_and_disclosing_terms(spark, odd_docs, no_docs):
    # Made-up address, numbers and sentences.
    told = [(i, f"{sentence(i, 3)} handle zorblax writes from jo.doe@example.com on {sentence(50 + i, 5)}") for i in range(5)]
    told += [(100 + i, f"copied line with word{i} and querty beside mail.me@example.com in one passage {'abcdefgh'[i]}{'xyzuvwts'[i]}q") for i in range(8)]
    docs = spark.createDataFrame(told + [(9, "somebody met zorblax again, card 4111 1111 1111 1111, 10.0.0.256, +1 (555) 010-9999"), (10, None)] + [(i, f"the handle from on writes {i}") for i in range(20, 70)], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in disclosure.redact(disclosure.locate_personal_data(docs, disclosure.disclosing_terms(docs), ["doc_id", "text"])).collect()}
    assert clean[0] == f"{sentence(0, 3)} handle <term> writes from <email> on {sentence(50, 5)}"
    assert "querty beside <email>" in clean[100]
    assert clean[9] == "somebody met <term> again, card <card>, 10.0.0.256, <phone>" and clean[10] is None and clean[20] == "the handle from on writes 20"
    for table in (odd_docs, no_docs):
        located = disclosure.locate_personal_data(table, disclosure.disclosing_terms(table), ["doc_id", "spans"])
        assert located.where(F.size("spans") > 0).count() == 0 and located.count() == table.count()


def test_many_mentions_still_disclose(spark):
    # Made-up address, name and sentences. The words around it come from a small vocabulary.
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    often = [(i, f"{some(5)} zorblax jo.doe@example.com {some(6)}") for i in range(300)]
    docs = spark.createDataFrame(often + [(1000 + i, some(40)) for i in range(300)] + [(5000, "we met zorblax")], "doc_id long, text string")
    for table in (docs, docs.where("doc_id < 10 or doc_id >= 1000")):
        clean = disclosure.redact(disclosure.locate_personal_data(table, disclosure.disclosing_terms(table), ["doc_id", "text"]))
        assert clean.where("doc_id = 5000").first()["text"] == "we met <term>"


def test_logins_and_numbers_disclose(spark):
    # Made-up address, login, customer number and sentences.
    told = [(i, f"{sentence(i, 4)} jdoe77 K-4711 <jo.doe@example.com>, é7 {sentence(50 + i, 5)}") for i in range(5)]
    docs = spark.createDataFrame(told + [(9, "ask jdoe77 or é7 about K-4711"), (10, sentence(99, 400))], "doc_id long, text string")
    clean = disclosure.redact(disclosure.locate_personal_data(docs, disclosure.disclosing_terms(docs), ["doc_id", "text"]))
    assert clean.where("doc_id = 9").first()["text"] == "ask <term> or <term> about <term>"
    assert clean.where("doc_id = 0").first()["text"] == f"{sentence(0, 4)} <term> <term> <<email>>, <term> {sentence(50, 5)}"


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (i % 37 + 1), None if i % 4 == 0 else f"s{i % 4}") for i in range(2000)], "doc_id long, text string, source string")
    mixed = mixture.mix_sources(docs)
    sums = mixed.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(sums) == 4 and all(abs(r["taken"] - r["target"]) <= 1 for r in sums)
    assert abs(sum(r["target"] for r in sums) - 1.5 * sum(r["source_size"] for r in sums)) < 1e-6
    assert sorted(mixed.collect()) == sorted(mixture.mix_sources(docs).collect())
    assert mixture.mix_sources(odd_docs).count() == len(ODD) and mixture.mix_sources(no_docs).count() == 0


def test_fitted_counts_use_up_the_budget():
    lengths, counts = np.array([3, 5, 50]), np.array([4, 4, 2])
    for budget in range(0, 133):
        taken = mixture.fit_counts(lengths, counts, budget)
        best = max(s for a in range(5) for b in range(5) for c in range(3) if (s := 3 * a + 5 * b + 50 * c) <= budget)
        assert (taken <= counts).all() and (taken >= 0).all() and (taken * lengths).sum() == best


def test_fitted_counts_of_few_long_documents():
    assert mixture.fit_counts(np.array([60_000, 90_000, 100_000]), np.ones(3, dtype=np.int64), 150_000).tolist() == [1, 1, 0]
    lengths = np.random.default_rng(2).integers(100_000, 400_000, 60)
    taken = mixture.fit_counts(lengths, np.ones(60, dtype=np.int64), 10_000_000)
    assert taken.max() == 1 and (taken * lengths).sum() == 10_000_000


def test_packing_gives_every_token_once(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    stream = packing.encode_stream(odd_docs, packing.vocabulary_file("byte_bpe_50k.tiktoken"))
    encoder = Tokenizer.from_file(packing.vocabulary_file("byte_bpe_50k.json"))
    want = sorted([*encoder.encode(text or "", add_special_tokens=False).ids, 0] for _, text in ODD)
    assert sorted(np.frombuffer(r["ids"], dtype="<u2").tolist() for r in stream.collect()) == want
    sequences = packing.pack_sequences(stream, 64).orderBy("sequence_id").collect()
    assert [len(r["tokens"]) for r in sequences[:-1]] == [64] * (len(sequences) - 1)
    whole = np.concatenate([np.frombuffer(r["ids"], dtype="<u2") for r in stream.orderBy("place").collect()])
    assert [x for r in sequences for x in r["tokens"]] == whole.tolist()
    pieces = packing.cut_pieces(stream, 64).orderBy("sequence_id", "offset").collect()
    named = {}
    for piece in pieces:
        named.setdefault(piece["sequence_id"], []).append(piece["doc_id"])
    assert {r["sequence_id"]: r["doc_ids"] for r in sequences} == named
    assert np.concatenate([np.frombuffer(r["ids"], dtype="<u4") for r in pieces]).tolist() == whole.tolist()
    assert packing.pack_sequences(packing.encode_stream(no_docs, packing.vocabulary_file("byte_bpe_50k.tiktoken"))).count() == 0


def test_token_counts_equal_the_library(spark, odd_docs, no_docs):
    import sentencepiece

    model = packing.vocabulary_file("piece_bpe_32k.model")
    draw, parts = random.Random(3), ["the", "ing", " ", "  ", "\n", "é", "日", "𝒳", "▁", "<s>", "aaaa", "-", "A", "9"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, ["doc_id"]).collect()}
    assert [got[i] for i in range(len(texts))] == [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)]
    assert token_counts.count_tokens(odd_docs, model, ["doc_id"]).where("n_bytes = 0 and n_tokens = 0").count() == 2
    assert token_counts.count_tokens(no_docs, model, ["doc_id"]).count() == 0


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs):
    # Made-up insults: a listed word, and a stem that only the labels reveal.
    texts = [(i, sentence(i) + (f" grumb{WORDS[i % 26]} you idiot" if i % 4 == 0 else "")) for i in range(400)]
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400))
    stem = toxicity.score_toxicity(spark.createDataFrame([(1, sentence(1) + " grumbling")], "doc_id long, text string"), model, ["doc_id"]).first()
    assert stem["score"] > scores[301]
    assert toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity_model(no_docs, labels.limit(0)), ["doc_id", "score"]).where("score < 0.7").count() == len(ODD)


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://Sub.Example.ORG/es/x?q#f", "https://example.org/en/12", "http://a.org", "http://a.com/fr/", "http://a.com/de/1", "http://com/de/", "ftp://bad.net/x/y", "http://good.net:80/z", "http://acom/de/"]
    outcomes = spark.createDataFrame([("bad.net", 1)] * 30 + [("good.net:80", 0)] * 30 + [("new.net", None)], "host string, bad int")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in host_reputation.judge_urls(spark.createDataFrame([(u, "own") for u in urls], "url string, host string"), outcomes).collect()}
    assert got[None] == got["no scheme"] == ("", "", None, "allow")
    assert got[urls[2]] == ("sub.example.org", "/es/x", "example.org/es/", "block") and got[urls[3]][2:] == ("example.org/en/1", "block")
    assert got[urls[4]][2:] == (None, "allow") and got[urls[5]][2:] == ("com/fr/", "allow") and got[urls[6]][2:] == got[urls[7]][2:] == ("com/de/", "block")
    assert got[urls[8]] == ("bad.net", "/x/y", None, "block") and got[urls[9]] == ("good.net:80", "/z", None, "allow") and got[urls[10]][2] is None
    assert host_reputation.judge_urls(spark.createDataFrame([], "url string"), outcomes.limit(0)).count() == 0


def test_page_outcomes_come_from_labelled_texts(spark):
    # Made-up insults, hosts and pages. No host name gives anything away.
    rude = lambda i: f" grumb{WORDS[i % 26]} you idiot" if i % 4 == 0 else ""
    docs = spark.createDataFrame([(i, sentence(i) + rude(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)], "doc_id long, toxic int, quality int")
    page = lambda i, text: f"<html><script>if (a < b) idiot();</script><!-- idiot --><p class='idiot'>{sentence(900 + i)}<b>{text}</b></html>"
    pages = [(f"http://{host}.example.net/{i}", page(i, rude(i * 4) if host == "rough" else "")) for i in range(40) for host in ("rough", "calm")]
    pages = spark.createDataFrame(pages + [("http://calm.example.net/none", None), (None, "x")], "url string, html string")
    outcomes = host_reputation.page_outcomes(pages, docs, labels)
    assert {r["host"]: r["bad"] for r in outcomes.where("host != ''").groupBy("host").agg(F.sum("bad").alias("bad")).collect()} == {"rough.example.net": 40, "calm.example.net": 0}
    judged = host_reputation.judge_urls(pages, outcomes, rules=()).where("host != ''").select("host", "verdict").distinct().collect()
    assert sorted(map(tuple, judged)) == [("calm.example.net", "allow"), ("rough.example.net", "block")]


def test_toxicity_fits_are_equal(spark):
    # Made-up insults. Some texts share their first words with one of the other label.
    texts = [(i, f"{sentence(i // 2)} {'you idiot' if i % 2 else 'dear friend'} {sentence(i, 3)}") for i in range(300)]
    docs, labels = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int")
    a, b = toxicity.fit_toxicity_model(docs, labels), toxicity.fit_toxicity_model(docs.repartition(13), labels.repartition(5))
    assert (a.terms == b.terms).all() and (a.weights == b.weights).all() and (a.patterns == b.patterns).all() and a.intercept == b.intercept


def test_personal_data_beside_a_map_column(spark):
    # Made-up address, login and sentences.
    told = [(i, f"{sentence(i, 4)} jdoe77 jo.doe@example.com {sentence(50 + i, 5)}") for i in range(5)] + [(9, "ask jdoe77"), (9, "ask jdoe77"), (10, sentence(99, 6000))]
    docs = spark.createDataFrame(told, "doc_id long, text string").withColumn("more", F.create_map(F.lit("number"), "doc_id"))
    got = disclosure.redact(disclosure.locate_personal_data(docs, disclosure.disclosing_terms(docs), ["doc_id", "more", "text"])).collect()
    assert len(got) == len(told) and all(r["more"] == {"number": r["doc_id"]} for r in got)
    assert [r["text"] for r in got if r["doc_id"] == 9] == ["ask <term>"] * 2


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(1500, 16))
    points[200:300] = points[200] + draw.normal(size=(100, 16)) * 0.15
    points[300:340] = points[300]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0] * 3), (None, [1.0] * 16), (7, points[7].tolist())]
    return points, spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)] + odd, "vec_id long, embedding array<double>").cache()


def test_neighbours_against_all_distances(spark, vectors):
    points, table = vectors
    got = graph_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 5).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        if query >= len(points):
            continue
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        hits += len(set(np.lexsort((np.arange(len(points)), far))[:5]) & set(found["vec_id"]))
        assert np.allclose(far[found.sort_values("rank")["vec_id"]], found.sort_values("rank")["score"]) and found["score"].is_monotonic_increasing
    assert hits / (5 * 150) > 0.9
    assert graph_search.nearest_neighbours(table.limit(0), F.col("vec_id") > 0).count() == 0


def test_vector_links_against_all_cosines(spark, vectors):
    points, table = vectors
    got = quantised_dedup.near_duplicate_vectors(table).toPandas()
    units = points / np.linalg.norm(points, axis=1)[:, None]
    links = units @ units.T >= 0.9
    assert len(got) == len(points) + 6
    named = got[got["vec_id"] < len(points)].sort_values("vec_id")
    assert (named["n_links"].to_numpy() == links.sum(axis=1) - 1).mean() > 0.99
    assert (named["component_id"].to_numpy()[300:340] == 300).all() and (got[got["vec_id"] >= 5000]["n_links"] == 0).all()
    assert quantised_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vector_links_across_lists(spark):
    # Nearly all variance lies in two dimensions, which also separate the lists.
    draw = np.random.default_rng(5)
    points = draw.normal(size=(6000, 64)) * np.array([1.0, 1.0, *[0.05] * 62])
    table = spark.createDataFrame([(i, x) for i, x in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    got = quantised_dedup.near_duplicate_vectors(table).toPandas().sort_values("vec_id")
    units = points / np.linalg.norm(points, axis=1)[:, None]
    assert (got["n_links"].to_numpy() == (units @ units.T >= 0.9).sum(axis=1) - 1).all()


def test_vector_links_of_each_length(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = quantised_dedup.near_duplicate_vectors(table).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(1, 0), (1, 0), (0, 2), (2, 3), (2, 3), (2, 3)]


def test_vectors_are_sent_once_for_each_block(spark, monkeypatch):
    """However many lists a vector is compared with, and however many blocks there are, no link is lost."""
    rng = np.random.default_rng(5)
    made = rng.normal(size=(60, 16))[rng.integers(0, 60, 700)] + 0.15 * rng.normal(size=(700, 16))  # made-up groups
    table = spark.createDataFrame([(i, v) for i, v in enumerate(made.tolist())], "vec_id long, embedding array<double>")
    placed = table.select(F.col("vec_id").alias("class_id"))
    assert quantised_dedup._block_pairs(placed, 5).count() == 5 * 700

    monkeypatch.setattr(quantised_dedup, "LIST", 50)
    monkeypatch.setattr(quantised_dedup, "BLOCK_BYTES", 16 * 8 * 64)  # eleven blocks
    got = quantised_dedup.near_duplicate_vectors(table).toPandas().sort_values("vec_id")
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    assert got["n_links"].tolist() == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
