"""Token alignment against a plain reading of both tokenizer libraries. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwatch.llm.alignment import align_tokens, common_ends, link_statistics

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")
WORDS = ["tokens", "überall", "naïve", "x", "42", "3.14", "don't", "été", "漢字", "🙂", "<|endoftext|>", "</s>", "a b", "re-use", "HTTPServer", "\t", "\n", " ", "  ", "\r\n", "supercalifragilistic", "▁"]


def odd_texts(n: int) -> list:
    draw = random.Random(7)
    made = ["".join(draw.choice(WORDS[:21] if i % 9 else WORDS) + draw.choice(["", " ", " ", " ", "  ", "\n"]) for _ in range(draw.randrange(1, 40))) for i in range(n)]
    return [None, "", " ", "\n", "a", made[0], made[0], " leading", "trailing ", "x" * 3000, "tokens and re-use " * 8_000, *made]


def plain_alignment(texts: list) -> list[tuple]:
    """The groups, links and counts of all texts, token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    json_file = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    json_file.encode_special_tokens = True
    alphabet = {c: b for b in range(256) for c in [_shown(b)]}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        code, ids_b = json_file.encode(" " + text, add_special_tokens=False), model.encode(text)
        a = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(code.ids, code.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(ids_b, map(model.id_to_piece, ids_b))]
        whole = (" " + text).encode()
        found.append((a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else None)
    rows, docs = [], Counter()
    for pair in found:
        if pair is None:
            rows.append(None)
            continue
        a, b = pair
        ends_a, ends_b = np.cumsum([len(x) for _, x in a]).tolist(), np.cumsum([len(x) for _, x in b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            p, q = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append(([x for x, _ in a[i:p]], [x for x, _ in b[j:q]]))
            i, j = p, q
        links, j = [], 0
        for i, end in enumerate(ends_a):
            begin = end - len(a[i][1])
            while ends_b[j] <= begin:
                j += 1
            k = j
            while k < len(b) and ends_b[k] - len(b[k][1]) < end:
                links.append((a[i][0], b[k][0]))
                k += 1
        docs.update(set(links))
        rows.append((len(a), len(b), groups, links))
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, "", ""))
        else:
            n_a, n_b, groups, links = row
            text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            out.append((n_a, n_b, len(groups), len(links), sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links), hashlib.sha256(text.encode()).hexdigest(), text))
    return out


def _shown(byte: int) -> str:
    """The printable character that stands for a byte in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in kept else chr(256 + [b for b in range(256) if b not in kept].index(byte))


def test_equals_the_libraries(spark):
    texts = odd_texts(300)
    expected = plain_alignment(texts)
    docs = spark.createDataFrame([(i, x, "own") for i, x in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    found = {r["doc_id"]: r for r in link_statistics(docs, RANKS, MODEL, ["doc_id"]).collect()}
    assert len(found) == len(texts)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for i, row in enumerate(expected):
        assert tuple(found[i][c] for c in names) == row[:-1], repr(texts[i])[:200]
    written = {r["doc_id"]: r["groups"] for r in align_tokens(docs, RANKS, MODEL, ["doc_id"]).collect()}
    assert [written[i] for i in range(len(texts))] == [row[-1] for row in expected]


def test_no_documents(spark):
    assert link_statistics(spark.createDataFrame([], "doc_id long, text string"), RANKS, MODEL, ["doc_id"]).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_run_skipping_finds_every_common_end(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    cuts_a, cuts_b = common_ends(a, b)
    assert [a[i] for i in cuts_a] == [b[i] for i in cuts_b] == sorted(set(a) & set(b))


@pytest.mark.parametrize("n", [1, 2, 3, 1000])
def test_one_run(n):
    cuts_a, cuts_b = common_ends([*range(1, n + 1)], [*range(1, n + 1)])
    assert cuts_a.tolist() == cuts_b.tolist() == [*range(n)]
