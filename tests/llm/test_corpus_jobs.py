"""The corpus jobs on whole small tables against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest

from churnwatch.llm import disclosure, graph_search, host_reputation, mixture, ngram_join, packing, quantised_dedup, token_counts, toxicity

SPACES = " \t\n\v\f\r"
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def points(spark, small):
    table = spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").toPandas()
    return table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), dtype=np.float64)


def rows(job, spark, folder, key="doc_id"):
    return {r[key]: r for r in job(spark, folder).collect()}


def holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_of_all_documents(spark, small, texts):
    got = rows(disclosure.document_personal_data, spark, small)
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if holds(kind, m.group())]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [sum(x[2] == kind for x in found) for kind in PATTERNS]
        assert got[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(got[i]["spans"].split(","))


def test_token_counts_of_all_documents(spark, small, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=packing.vocabulary_file("piece_bpe_32k.model"))
    got = rows(token_counts.document_token_counts, spark, small)
    counts = {i: len(model.encode(text)) for i, text in texts.items()}
    assert {i: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for i, r in got.items()} == {i: (len(texts[i].encode()), n, n > 4096) for i, n in counts.items()}


def test_pieces_of_all_documents(spark, small, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(packing.vocabulary_file("byte_bpe_50k.json"))
    ids = {i: np.array([*encoder.encode(text, add_special_tokens=False).ids, 0], dtype="<u4") for i, text in texts.items()}
    pieces = packing.packed_documents(spark, small).toPandas()
    for r in pieces.itertuples():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert len(part) == r.length > 0 and zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
    for keys, first, whole in ((["doc_id", "start"], "start", None), (["sequence_id", "offset"], "offset", 1024)):
        for _, some in pieces.sort_values(keys).groupby(keys[0]):
            assert some[first].tolist() == [0, *some["length"].cumsum()[:-1]] and (whole is None or some["length"].sum() <= whole)
    assert pieces["length"].sum() == sum(map(len, ids.values()))
    assert pieces["sequence_id"].nunique() == -(-pieces["length"].sum() // 1024)


def test_mixture_of_all_documents(spark, small, texts):
    mixed = mixture.document_mixture(spark, small).toPandas()
    assert dict(zip(mixed["doc_id"], mixed["size"])) == {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in texts.items()}
    assert (mixed["taken"] <= 2 * mixed["size"]).all() and (mixed["taken"] >= 0).all()
    sources = mixed.groupby(["source_size", "target"])["taken"].sum().reset_index()
    longest = mixed["size"].max()
    assert (abs(sources["taken"] - sources["target"]) <= longest).all() and (sources["target"] <= 2 * sources["source_size"] + 1e-6).all()


def test_near_copies_of_all_documents(spark, small, texts):
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split(f"[{SPACES}]+", re.sub("[A-Z]", lambda m: m.group().lower(), text)) if w]
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = rows(ngram_join.near_copies, spark, small)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_verdicts_of_all_pages(spark, small):
    urls = {r["page_id"]: r["url"] or "" for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url").collect()}
    got = rows(host_reputation.page_verdicts, spark, small, "page_id")
    assert got.keys() == urls.keys()
    for i, url in urls.items():
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), verdict, h + p) for verdict, h, p in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, max(fits)[2] if fits else None)
        assert got[i]["verdict"] == max(fits)[1] if fits else got[i]["verdict"] in ("allow", "block")


def test_toxicity_of_all_documents(spark, small, texts):
    got = rows(toxicity.document_toxicity, spark, small)
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7)


def test_neighbours_of_all_vectors(spark, small, points):
    ids, vectors = points
    got = graph_search.embedding_neighbours(spark, small).toPandas()
    assert set(got["query_id"]) == {i for i in ids.tolist() if i % 100 == 0}
    hits = 0
    for query, found in got.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[ids == query]) ** 2).sum(axis=1))
        far[ids == query] = np.inf
        found = found.sort_values("rank")
        assert found["rank"].tolist() == [*range(1, 11)] and np.allclose(far[np.searchsorted(ids, found["vec_id"])], found["score"])
        hits += len(set(ids[np.lexsort((ids, far))[:10]]) & set(found["vec_id"]))
    assert hits >= 0.9 * len(got)


def test_duplicates_of_all_vectors(spark, small, points):
    ids, vectors = points
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = units @ units.T >= 0.9
    root = np.arange(len(ids))
    for _ in ids:
        root = np.array([root[x].min() for x in links])
    got = quantised_dedup.embedding_duplicates(spark, small).orderBy("vec_id").toPandas()
    assert got["n_links"].tolist() == (links.sum(axis=1) - 1).tolist() and got["component_id"].tolist() == ids[root].tolist()
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()
