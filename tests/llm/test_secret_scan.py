"""Secrets in texts with credentials made up for the tests."""

import hashlib
import random
import re

from shoplake.llm import secret_scan

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
BASE = {"assign": (ASSIGN, 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}


def frame(spark, rows, schema="doc_id long, text string, source string"):
    return spark.createDataFrame(rows, schema)


def test_base_kinds_match_a_plain_scan(spark):
    draw = random.Random(3)
    parts = ["password", "Secret", "API_KEY", "apikey", "token", '"', "'", " ", ":", "=", " = ", "abc123", "x" * 7,
             "AKIA" + "Z9" * 9, "AKIA", "0f" * 13, "é", "日本", "\n", ".", "-", "😀"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randrange(60))), "s") for i in range(400)]
    rows += [(900, "", "s"), (901, None, None), (902, "é " * 400_000 + "token=abcdefgh", "s"), (0, rows[0][1], "s")]
    got = secret_scan.scan_secrets(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        spans = []
        for rank, (kind, (pattern, group, least)) in enumerate(BASE.items()):
            own = [m for m in pattern.finditer(texts[r.doc_id]) if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(own)
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in own]
        text = ",".join(s for *_, s in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_ordinary_words_stay(spark):
    texts = ["A task-specific-fine-tuning-method works.", "/shop/desk-chairs-for-small-home-offices?page=12",
             "The sk-learn-style-pipeline-interface is common.", "risk-Adjusted-Return-Over-2024-Index"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    assert {r.spans for r in secret_scan.scan_secrets(frame(spark, rows)).collect()} == {""}
    assert {r.text for r in secret_scan.mask_secrets(frame(spark, rows)).collect()} == set(texts)


def test_holders_are_counted_by_owner_and_repository(spark):
    token = "sk-" + "aB3" * 12
    rows = [(i, f"{token} {i}", f"owner{i % 2}", f"repo{i % 5}") for i in range(20)]
    docs = frame(spark, rows, "doc_id long, text string, source string, repo string")
    got = secret_scan.scan_secrets(docs, repository="repo").collect()
    assert {(r.n_live, r.n_repositories, r.n_owners) for r in got} == {(1, 5, 2)}
    assert {r.n_repositories for r in secret_scan.scan_secrets(docs).collect()} == {20}
    example = secret_scan.scan_secrets(docs, repository="repo", most_owners=1).collect()
    assert {(r.spans, r.n_live, r.n_owners) for r in example} == {("", 0, 2)}


def test_any_column_names_are_kept(spark):
    names = "doc_id long, text string, source string, _key int, _hash string, _VALUES string, spans string, h int"
    docs = frame(spark, [(1, "token=abcdefgh", "s", 1, "x", "y", "z", 2)], names)
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [tuple(r) for r in masked.collect()] == [(1, "token=[SECRET]", "s", 1, "x", "y", "z", 2)]
