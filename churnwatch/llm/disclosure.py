"""Find and remove personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each distinct value is a protected entity. The words near its mentions are
counted over the whole corpus. A term that says almost as much about an entity
as its own name does, by pointwise mutual information, discloses it: whoever
reads the term can tell the entity. Such terms are marked wherever they occur,
also in texts without the entity.

A mention counts with its context, so that copies of one passage are a single
piece of evidence. Contexts that share most of their words are edited copies of
one passage, and count once as well. More mentions never take evidence away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.tables import add_text_columns, in_small_batches, key_filter, may_hold, store
from churnwatch.llm.text import LOWER, groups, text_bytes, words
from churnwatch.sources.tables import scan_table

#: Pattern kinds, in the order in which spans with the same start are listed; `term` is a disclosing term.
KINDS = ("email", "ip", "card", "phone")
#: Words on each side of a mention that are its context.
NEAR = 6
#: Percentage of the longer context's words that edited copies of one passage share at least.
COPIED = 67

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (done := domain.end())
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in parts)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of all pattern matches in code points, in order."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _hashes(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, dtype=np.uint8)
    return words(LOWER[raw], np.array([0, len(raw)])).hashes.view(np.int64)


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entity, words, terms) of each mention: the distinct words near it, and those of them that no pattern match overlaps."""
    for batch in batches:
        entities, near, terms = [], [], []
        for text in batch.column(0).to_pylist():
            if not (spans := pattern_spans(text or "")):
                continue
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            found = words(LOWER[raw], np.array([0, len(raw)]))
            hashes, point = found.hashes.view(np.int64), np.cumsum((raw & 0xC0) != 0x80)
            # The first word that ends after a match starts, and the first that starts after it ends.
            first = np.searchsorted(point[found.ends - 1], [start for start, _, _ in spans], side="right")
            after = np.searchsorted(point[found.starts] - 1, [end for _, _, end in spans])
            free = np.ones(len(hashes), dtype=bool)
            for i, j in zip(first, after):
                free[i:j] = False
            for (start, kind, end), i, j in zip(spans, first, after):
                places = np.r_[max(0, i - NEAR) : i, j : min(len(hashes), j + NEAR)]
                entities.append(int(_hashes(KINDS[kind].encode() + text[start:end].replace(" ", "").encode())[0]))
                near.append(np.unique(hashes[places]))
                terms.append(np.unique(hashes[places[free[places]]]))
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (near, terms)]
        yield pa.RecordBatch.from_arrays([pa.array(entities, pa.int64()), *lists], ["entity", "words", "terms"])


def _term_counts(bits: np.ndarray):
    """How often the words that a filter may hold occur; term 0 stands for all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, last in groups(offsets):
                at = offsets[first : last + 1]
                found = words(LOWER[data[at[0] : at[-1]]], at - at[0]).hashes.view(np.int64)
                terms, counts = np.unique(found[may_hold(bits.value, found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, 0)), pa.array(np.append(counts, len(found)))], ["term", "n"])

    return run


def _independent(evidence: DataFrame, contexts: int) -> DataFrame:
    """The terms in `evidence` (entity, term, words) with at least `contexts` contexts that aren't copies of each other.

    Each round takes one context of every entity and term, and drops its edited
    copies. One context can't be a copy of two that share less than a third of
    their words, so contexts that differ that much are always told apart,
    however many others there are.
    """
    for _ in range(contexts - 1):
        first = evidence.groupBy("entity", "term").agg(F.min("words").alias("first"))
        shared = F.size(F.array_intersect("words", "first"))
        evidence = evidence.join(first, ["entity", "term"]).where(100 * shared < COPIED * F.greatest(F.size("words"), F.size("first"))).drop("first")
    return evidence.select("term").distinct()


def disclosing_terms(docs: DataFrame, threshold: float = 0.95, contexts: int = 3) -> DataFrame:
    """Hashes of the terms that disclose an entity: (term).

    A term's disclosure is its mutual information with the entity as a share of
    the entity's own information content; 1 means that the term occurs only
    near the entity. It must hold in at least `contexts` independent contexts.
    """
    texts = in_small_batches(docs).select(F.col("text").cast("string"))
    seen = store(texts.mapInArrow(_mentions, "entity long, words array<long>, terms array<long>").groupBy("entity", "words", "terms").count(), "entity-contexts")
    mentions = seen.groupBy("entity").agg(F.sum("count").alias("mentions"))
    near = seen.select("entity", "count", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.sum("count").alias("together"), F.count("*").alias("contexts"))
    likely = store(near.where(F.col("contexts") >= contexts).drop("contexts"), "entity-terms")
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(likely.select("term")))
    counts = store(texts.mapInArrow(_term_counts(bits), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")), "term-counts")
    total = (counts.where("term = 0").first() or [0, 0])[1]
    information = F.log(F.lit(float(max(total, 1))) / F.col("mentions"))
    disclosure = 1 - F.log(F.col("n") / F.least("n", "together")) / information
    telling = store(likely.join(counts, "term").join(mentions, "entity").where(disclosure >= threshold).select("entity", "term"), "telling-terms")
    evidence = seen.select("entity", F.explode("terms").alias("term"), "words").join(telling, ["entity", "term"])
    return _independent(evidence, contexts)


def locate_personal_data(docs: DataFrame, terms: DataFrame, keep: list[str]) -> DataFrame:
    """Add `spans` to the `keep` columns: array of (start, kind, end) in code points, by start, then kind as in KINDS.

    Null and empty texts have no spans. `terms` holds the disclosing terms; a
    term inside a pattern match isn't marked again.
    """
    terms = store(terms, "disclosing-terms")
    bits = key_filter(terms)
    any_terms, shared = bool(bits.any()), docs.sparkSession.sparkContext.broadcast(bits)

    def locate(column: pa.Array) -> list[pa.Array]:
        found = []
        for text in column.to_pylist():
            spans = [{"start": s, "kind": k, "end": e, "term": None} for s, k, e in pattern_spans(text or "")]
            if any_terms and text:
                raw = np.frombuffer(text.encode(), dtype=np.uint8)
                seen = words(LOWER[raw], np.array([0, len(raw)]))
                hits = np.flatnonzero(may_hold(shared.value, seen.hashes.view(np.int64)))
                point = np.cumsum((raw & 0xC0) != 0x80) if len(hits) else raw
                for i in hits.tolist():
                    start, end = int(point[seen.starts[i]]) - 1, int(point[seen.ends[i] - 1])
                    if not any(start < x["end"] and x["start"] < end for x in spans if x["term"] is None):
                        spans.append({"start": start, "kind": len(KINDS), "end": end, "term": int(seen.hashes[i : i + 1].view(np.int64)[0])})
                spans.sort(key=lambda x: (x["start"], x["kind"]))
            found.append(spans)
        return [pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("term", pa.int64())])))]

    located = add_text_columns(docs, locate, "spans array<struct<start:int,kind:int,end:int,term:bigint>>", keep)
    if not any_terms:
        return located
    # Stored with a number for each row, so that no text is searched twice. A filter may also let other words pass,
    # so rows with possible terms are joined with the terms themselves. The others, nearly all, needn't be shuffled.
    doubtful = F.exists("spans", lambda x: x["term"].isNotNull()).alias("doubtful")
    stored = store(located.select(F.struct("*").alias("row"), doubtful, F.monotonically_increasing_id().alias("number")), "located")
    rest = stored.where("doubtful")
    possible = rest.select("number", F.explode("row.spans").alias("x")).where("x.term is not null").select("number", F.col("x.term").alias("term")).distinct()
    sure = possible.join(terms, "term").groupBy("number").agg(F.collect_set("term").alias("sure"))
    kept = F.filter("row.spans", lambda x: x["term"].isNull() | F.coalesce(F.array_contains("sure", x["term"]), F.lit(False)))
    rest = rest.join(sure, "number", "left").select(F.col("row").withField("spans", kept).alias("row"))
    return stored.where("not doubtful").select("row").unionByName(rest).select("row.*")


def redact(located: DataFrame) -> DataFrame:
    """Replace each span in `text` by its kind, like `<email>`; drops `spans`. Overlapping spans become one."""
    names = [f"<{kind}>" for kind in (*KINDS, "term")]
    place = located.columns.index("text")
    columns = [c for c in located.columns if c != "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    text, parts, done = texts[i], [], 0
                    for span in spans:
                        if span["start"] >= done:
                            parts += [text[done : span["start"]], names[span["kind"]]]
                        done = max(done, span["end"])
                    texts[i] = "".join([*parts, text[done:]])
            data = [batch.column(c) for c in columns]
            data[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(data, columns)

    return located.select(*(F.col(f"`{c}`") for c in columns), "spans").mapInArrow(run, located.drop("spans").schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in each document."""
    docs = scan_table(spark, data_dir, "documents")
    located = locate_personal_data(docs, disclosing_terms(docs), ["doc_id"])
    names = F.array(*(F.lit(kind) for kind in (*KINDS, "term")))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])))
    number = lambda i: F.size(F.filter("spans", lambda x: x["kind"] == i)).cast("long")
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    base = F.filter("spans", lambda x: x["kind"] < len(KINDS))
    return located.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
