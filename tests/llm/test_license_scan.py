"""License names and notices against a plain search. All texts are made up for the tests."""

import random
import re

import pytest

from tidemark.llm.license_scan import NOTICES, PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, key string, words string, place int"


def plain(text):
    """Words, places of the counted phrases and their labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["MIT License", "cc-by", "CC", "by", "apache", "license", "GNU General\nPublic License", "gnu general public", "é", "ÉCOLE", "42", "..", "mit"]
    made = [" ".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 20, 400]))) for _ in range(80)]
    return [*made, None, "", " .,", "mit license mit license mit license", "x" * 70_000 + " MIT LICENSE", "word " * 30_000 + "Apache License"]


def test_places_of_phrases(spark, texts):
    rows = [(i, t, "a", "b", 1) for i, t in enumerate(texts)] + [(None, "mit license", None, None, None), (0, "cc by", None, None, None)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=key) == sorted(
        ((i, *plain(t)) for i, t, *_ in rows), key=key
    )
    for r in got:
        assert 0 <= r.score <= 1 and (r.score == 1 or not r.n_base)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices_are_found_if_some_words_differ(spark):
    rng = random.Random(2)
    rows = []
    for n, (_, notice) in enumerate(NOTICES):
        words = notice.split()
        around = lambda: [rng.choice(["ta", "ri", "mo", "lu"]) for _ in range(50)]
        rows.append((n, " ".join([*around(), *words[:6], "indeed", *words[6:], *around()])))
        rows.append((100 + n, " ".join([*around(), *words[:5], *around()])))
        rows.append((200 + n, " ".join(rng.sample(words, len(words)))))
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n, (label, _) in enumerate(NOTICES):
        assert label in got[n].labels.split(",") and got[n].score >= 0.6
        assert got[100 + n].labels == "" and 0 < got[100 + n].score < 0.6
        assert got[200 + n].score < 0.6 or got[200 + n].labels != ""


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
