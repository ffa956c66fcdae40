"""The corpus operators against brute force, the tokenizers library and held-out labels. All texts are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import (
    bpe,
    contamination,
    language_model,
    line_dedup,
    quality_cnn,
    quality_rules,
    repeated_passages,
    similar_texts,
    suffix_array,
    url_filters,
    warc,
)

SCHEMA = "doc_id long, text string, n_words string, id string, score string"
LOWER = {i: i + 32 for i in range(65, 91)}


def prose(rng, n):
    """Words of random syllables."""
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "né", "lu", "sk"]) for _ in range(rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Rows with copies, near copies, shared passages, repeated ids, nulls, and columns named like the operators' own."""
    rng = random.Random(5)
    passage = prose(rng, 70)
    texts = [prose(rng, rng.choice([3, 40, 90, 300])) for _ in range(60)]
    texts += [texts[7], texts[7], passage + "\n" + prose(rng, 60), prose(rng, 50) + " " + passage, "", None, "é", " \t\n", "a" * 900, "ab " * 300]
    words = texts[10].split()
    texts += [" ".join(words[:-1] + ["zz"]), " ".join(["yy", *words])]
    lines = [prose(rng, 6) for _ in range(9)]
    texts += ["\n".join(lines), "\n".join([*lines[2:6], prose(rng, 9), "", *lines[6:]])]
    return [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in corpus], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_statistics_and_hard_rules(docs, corpus, spark, empty):
    labels = spark.createDataFrame([(i, i % 5 != 0) for i in range(40)], "doc_id long, good boolean").selectExpr("doc_id", "cast(good as int) as quality")
    found = quality_rules.judge_quality(docs, labels).collect()
    texts = dict(corpus)
    assert len(found) == len(corpus)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(empty, labels).count() == 0
    assert quality_rules.judge_quality(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_every_labelled_row_shapes_the_verdict(spark):
    """The unusual texts are few and have the highest id hashes of many, so no part of the labels drawn by hash holds one."""
    texts = "concat_ws(' ', transform(sequence(1, 60), n -> concat(if(bad, '#$%', 'w'), n, repeat('x', pmod(hash(doc_id, n), 5)))))"
    rows = spark.range(9000).selectExpr("id as doc_id", "row_number() over (order by xxhash64(id)) > 8900 as bad").selectExpr("doc_id", "bad", f"{texts} as text")
    found = quality_rules.judge_quality(rows, rows.selectExpr("doc_id", "int(not bad) as quality")).join(rows.select("doc_id", "bad"), "doc_id")
    assert found.where("bad and not kept").count() == 100 and found.where("not bad and kept").count() >= 0.99 * 8900


def test_tokens_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = bpe.Codec(path), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = "ab cdefnthinganre'’sS09٣½ÉßΣİ ﬁ́\x1c\x85　!?.#😀中\x00"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["<|endoftext|>a<|startoftext|>", "<|endoftext", "in" * 500, "a" * 3000, prose(rng, 2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids).decode() == library.decode(ids, skip_special_tokens=False)


def test_encoded_documents(docs, corpus, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = bpe.encode_documents(docs, path).collect()
    assert len(rows) == len(corpus)
    assert all(r.n_tokens == len(r.token_ids) for r in rows)
    assert {r.n_tokens for r in rows if not (dict(corpus)[r.doc_id] or "").strip()} == {0}
    assert bpe.encode_documents(empty, path).count() == 0


def test_network_learns_and_reads_whole_texts():
    rng = random.Random(2)
    good, bad = [prose(rng, 80).encode() for _ in range(150)], [prose(rng, 80).upper().replace(" ", "## ").encode() for _ in range(150)]
    network = quality_cnn.ByteNetwork().fit(good[:100] + bad[:100], np.repeat([1.0, 0.0], 100), epochs=6)
    network.prepare()
    assert network.score(good[100:]).min() > 0.5 > network.score(bad[100:]).max()
    late = good[0] * 300 + bad[0] * 900  # longer than one tile; only the end is bad
    assert network.score([late])[0] < network.score([good[0] * 300])[0]
    assert np.isfinite(network.score([b"", b"a"])).all()
    together, alone = network.score(good[:9]), [network.score([t])[0] for t in good[:9]]
    assert np.allclose(together, alone, atol=1e-4)


def test_classifier_without_labels(docs, spark):
    network = quality_cnn.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.own for r in docs.select(quality_cnn.score_column(network).alias("own")).collect()} == {0.5}


def test_url_rules(spark):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice(["a", "b", "a-b", "com", "x1"]) for _ in range(rng.randint(1, 4)))
    rules = list({(rng.choice(["allow", "block"]), host(), "/" + "ab"[: rng.randint(0, 2)]) for _ in range(60)})
    urls = [(i, rng.choice(["http://", "X://", ""]) + host().upper() + rng.choice(["", "/", "/a", "/ab?x", "#/a"])) for i in range(3000)]
    urls += [(3000, None), (3001, "://"), (3002, "a://.")]

    def expected(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        h, p = (m[1].translate(LOWER), m[2]) if m else ("", "")
        fits = [(len(rh) + len(rp), len(rh), v, rh + rp) for v, rh, rp in rules if h and (h == rh or h.endswith("." + rh)) and p.startswith(rp)]
        best = max(fits, default=None)
        return h, p, best and best[3], best[2] if best else "allow"

    pages = spark.createDataFrame(urls, "page_id long, url string")
    listed = spark.createDataFrame([*rules, ("block", None, "/"), ("block", "", "/"), rules[0]], "verdict string, host string, path string")
    found = url_filters.match_rules(pages, listed).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: expected(u) for i, u in urls}
    assert {r.verdict for r in url_filters.match_rules(pages, listed.limit(0), default="block").collect()} == {"block"}
    assert url_filters.match_rules(pages.limit(0), listed).count() == 0


def test_phrases_and_near_matches(docs, corpus, spark, empty):
    texts = dict(corpus)
    source = texts[5] if len(texts[5].split()) >= 40 else texts[10]
    words = source.split()
    items = [("a", " ".join(words[3:15])), ("b", " ".join(words[:4])), ("c", None), (None, words[0]), ("d", "no such words here"), ("e", " ".join([*words[20:24], words[25], words[24], *words[26:30]]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    index = contamination.stored_index(docs)
    found = contamination.find_contamination(index, bench).collect()
    windows = [(i, w) for i, t in items if t for w in [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(LOWER))]]
    for r in found:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.id] or "").translate(LOWER))
        hit, names = set(), set()
        for item, w in windows:
            for k in range(max(1, len(w) - 9)):
                part = w[k : k + 10]
                for a in range(len(own) - len(part) + 1):
                    if own[a : a + len(part)] == part:
                        hit |= set(range(a, a + len(part)))
                        names.add(item)
        assert (r.n_words, r.hit_words, r["items"]) == (len(own), sorted(hit), sorted(names - {None}))
    blocks = contamination.find_contamination(index, bench, block_bytes=40).collect()
    assert sorted((str(r.id), r.n_words, r.hit_words, r["items"]) for r in blocks) == sorted((str(r.id), r.n_words, r.hit_words, r["items"]) for r in found)
    near = contamination.find_contamination(index, bench, slop=2).where("array_contains(items, 'e')").count()
    assert near > 0 == sum("e" in r["items"] for r in found)
    assert contamination.find_contamination(contamination.positional_index(empty), bench).count() == 0


def test_clean_documents_without_id_stay(spark, scratch):
    rng = random.Random(9)
    item, clean = prose(rng, 30), [prose(rng, 40) for _ in range(3)]
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, clean[0]), (None, f"{clean[1]} {item}"), (None, None), (1, clean[1]), (2, item), (2, clean[2])]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert {*map(tuple, left)} == {rows[0], rows[2], rows[3]} and len(left) == 3


def test_archives_round_trip(spark, scratch):
    rows = [
        (1, "http://é x", "aé" * 50 + warc.BOUNDARY * 3 + "b\r\n\r\n"), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", "\r\n\r\n"),
        (5, "u", "😀" * 333), (6, "u", "😀" * 333), (5, "u", "x" * 999), (None, "u", "zz"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/small", chunk_bytes=64)
    got = sorted((str(r.page), r.payload_bytes, r.payload_digest) for r in warc.read_payloads(spark, f"{scratch}/small").collect())
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert got == sorted((str(i), len((t or "").encode()), sha(t)) for i, _, t in rows)
    kinds = {(r.page, r.refers_to) for r in warc.read_payloads(spark, f"{scratch}/small").where("record_type = 'revisit'").collect()}
    assert kinds == {("3", "2"), ("6", "5")}
    warc.write_archives(pages, f"{scratch}/all", min_bytes=10_000)
    assert warc.read_payloads(spark, f"{scratch}/all").where("record_type = 'revisit'").count() == 0


def test_classifier_with_clashing_columns(spark):
    """Columns of documents that are named like those of labels don't matter, and long texts are not drawn."""
    rng = random.Random(3)
    rows = [(i, prose(rng, 40) if i % 2 else "$ # 0 " * 40, "x", "y") for i in range(60)] + [(60, "z" * 99, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, quality string")
    labels = spark.createDataFrame([(i, i % 2, "a") for i in range(61)], "doc_id long, quality int, text string")
    network = quality_cnn.train(docs, labels, rows_per_label=25, most_bytes=1 << 14)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_cnn.score_column(network).alias("s")).collect()}
    assert sum((scores[i] > 0.5) == bool(i % 2) for i in range(60)) >= 57


def test_archive_records_have_the_required_fields(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 200), (2, "v", "x" * 200), (2, "v", "x" * 200), (3, None, "y")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/fields", chunk_bytes=64)
    headers = [dict(line.split(": ", 1) for line in r.header.strip().split("\r\n")[0:] if ": " in line) for r in (
        spark.read.option("lineSep", warc.BOUNDARY).text(f"{scratch}/fields").selectExpr("substring_index(value, '\\r\\n\\r\\n', 1) as header").collect())]
    assert all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= h.keys() for h in headers)
    names = [h["WARC-Record-ID"] for h in headers]
    assert len({*names}) == len(names) == 4 + 2 + 1
    assert all(("WARC-Profile" in h) == (h["WARC-Type"] == "revisit") for h in headers)
    assert {h["WARC-Segment-Origin-ID"] for h in headers if h["WARC-Type"] == "continuation"} <= {*names}


def test_archived_archives(spark, scratch):
    line = warc.VERSION
    texts = [line + "WARC-Type: response\r\n\r\nx", "\r\n" + line, "\r\n\r\n" + line * 2, "WARC/1.1", "x\r\n\r\nWARC/1.1", "a" * 60 + "\r\n\r\n" + line + "b" * 90, "a" * 64 + line + "b"]
    pages = spark.createDataFrame([(k, "u", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/nested", chunk_bytes=64)
    got = sorted((int(r.page), r.payload_bytes, r.payload_digest) for r in warc.read_payloads(spark, f"{scratch}/nested").collect())
    assert got == [(k, len(t), base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()) for k, t in enumerate(texts)]


def test_long_payloads_leave_in_chunks():
    column = warc.pa.array(["é" * 5000, None, ""])
    (long, *others), made = warc.payloads(column), []
    assert [*map(bytes, others)] == [b"", b""]
    assert warc.payload_sha1(long) == base64.b32encode(hashlib.sha1(("é" * 5000).encode()).digest()).decode()

    def records():
        for a, b in warc.cut_points(long, 1000):
            made.append(b - a)
            yield str(long[a:b], "utf-8")

    batches = warc.record_batches(records(), limit=900)
    assert next(batches).num_rows == 2 and made == [1000, 1000]
    assert sum(b.num_rows for b in batches) == 8


def test_similar_texts_equal_brute_force(docs, corpus, empty):
    texts, sets = dict(corpus), {}
    for i, t in texts.items():
        w = (t or "").translate(LOWER).encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else None
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    rows = Counter(i for i, _ in corpus)
    for r in similar_texts.join_similar(docs, bucket_rows=2).collect():
        linked = [j for j in texts if alike(sets[r.doc_id], sets[j])]
        assert r.n_links == max(0, sum(rows[j] for j in linked) - 1)
        assert r.class_id == min(linked, default=r.doc_id)
    assert similar_texts.join_similar(empty).count() == 0


def test_different_texts_under_one_id(spark):
    rng = random.Random(12)
    one, two = prose(rng, 80), prose(rng, 80)
    rows = [(5, one), (5, two), (3, one + " né"), (9, two + " né"), (7, prose(rng, 80))]
    found = similar_texts.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(3, 3, 1), (5, 3, 1), (5, 5, 1), (7, 7, 0), (9, 5, 1)]


def test_repeated_lines(docs, corpus, empty):
    first, gone = {}, {}
    for i, t in sorted((r for r in corpus if r[0] is not None), key=lambda r: r[0]):
        whole = line_dedup.short_lines(t or "")
        lines = [(x, n) for n, parts in enumerate(whole) for x in parts]
        solid = [k for k, (x, _) in enumerate(lines) if x.strip()]
        cut = set()
        for a in range(max(len(solid) - 2, 1) if solid else 0):
            own = solid[a : a + 3]
            window = tuple(lines[k][0].strip() for k in own)
            if first.setdefault(window, (i, own[0])) != (i, own[0]):
                cut |= set(range(own[0], own[-1] + 1))
        left = {}
        for k, (x, n) in enumerate(lines):
            if k not in cut:
                left[n] = left.get(n, "") + x
        gone[i] = "\n".join(left.values()) if cut else t
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines"]
    assert {r.doc_id: r["lines"].text for r in found.collect() if r.doc_id is not None} == gone
    assert gone[max(gone)] != dict(corpus)[max(gone)]
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_passages_on_one_line(spark):
    rng = random.Random(8)
    sentences = lambda n: " ".join(prose(rng, 9) + "." for _ in range(n))
    shared, unbroken, short = sentences(8), prose(rng, 60), prose(rng, 4)
    starts, ends = [sentences(2) for _ in range(2)], [sentences(2) for _ in range(2)]
    texts = [f"{starts[0]} {shared} {ends[0]}", f"{starts[1]} {shared} {ends[1]}", unbroken, f"  {unbroken}\nnew", short, short, "Yes. No.", "Yes. No. Why?"]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    left = {r.doc_id: r["lines"].text for r in found.collect()}
    assert [left[k] for k in (0, 2, 4, 6, 7)] == [texts[k] for k in (0, 2, 4, 6, 7)]
    assert left[1] == f"{starts[1]} {ends[1]}" and left[3] == "new" and left[5] == ""
    for text in (*texts, "é" * 500, "。".join(["字" * 45] * 9), " a\t" * 200, "\n\n x"):
        assert "\n".join(map("".join, line_dedup.short_lines(text))) == text


def test_rows_that_share_an_id_are_cut_apart(spark):
    """Unrelated texts with one id, or without any, lose only what an earlier document has."""
    rng = random.Random(9)
    lines = [prose(rng, 6) for _ in range(12)]
    own, other, copy = "\n".join(lines[:6]), "\n".join(lines[6:]), "\n".join(["new", *lines[:6]])
    rows = [(1, own), (2, other), (2, copy), (None, other), (None, "\n".join([*lines[7:], "end"]))]
    left = {(r.doc_id, r.text): r["lines"].text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # Rows without an id come first, so they keep what document 2 then loses.
    assert left[1, own] == own and left[2, other] == "" and left[2, copy] == "new"
    assert sum(left[r] == r[1] for r in rows[3:]) == 1


def test_suffix_arrays():
    rng = np.random.default_rng(1)
    for _ in range(300):
        data = rng.integers(0, rng.integers(2, 6), rng.integers(1, 60)).astype(np.uint8)
        text = data.tobytes()
        order = suffix_array.suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, common = suffix_array.common_prefixes(data, order)
        for i, b, n in zip(range(len(text)), before.tolist(), common.tolist(), strict=True):
            assert n == (len(os.path.commonprefix([text[i:], text[b:]])) if b >= 0 else 0)


def test_repeated_strings(docs, corpus, empty):
    rows = [(i, (t or "").encode()) for i, t in corpus]
    starts = Counter(t[k : k + 200] for _, t in rows for k in range(len(t) - 199))
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    for i, t in rows:
        gone = {j for k in range(len(t) - 199) if starts[t[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert bytes(found[i].kept) == bytes(x for k, x in enumerate(t) if k not in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_repeats_in_rows_without_an_id(spark):
    rng = random.Random(15)
    shared = prose(rng, 90)[:300]
    rows = [(1, f"{prose(rng, 30)}<{shared}>{prose(rng, 30)}"), (None, f"{prose(rng, 20)}({shared}){prose(rng, 40)}")]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in found] == [len(shared.encode())] * 2


def test_notice_in_many_texts(spark, monkeypatch):
    rng = random.Random(6)
    notice, longer = prose(rng, 22)[:130], prose(rng, 60)[:260]
    texts = [f"{prose(rng, 40)} {notice if k % 3 else longer} {prose(rng, 40)}" for k in range(40)]
    texts += [f"{prose(rng, 30)} {texts[k][60:-60]} {prose(rng, 30)}" for k in (1, 2, 3)]
    groups, sort_shards = [], repeated_passages.sort_shards

    def watched(rows, length):
        groups.extend(r["count"] for r in rows.groupBy("key").count().collect())
        return sort_shards(rows, length)

    monkeypatch.setattr(repeated_passages, "MANY", 8, raising=False)
    monkeypatch.setattr(repeated_passages, "sort_shards", watched)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    rows = [t.encode() for t in texts]
    starts = Counter(t[k : k + 200] for t in rows for k in range(len(t) - 199))
    for i, t in enumerate(rows):
        gone = {j for k in range(len(t) - 199) if starts[t[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert found[i] == bytes(x for k, x in enumerate(t) if k not in gone)
    assert max(groups) <= 8


def test_language_model(docs, corpus, empty):
    found = language_model.score_documents(docs, language_model.fold("doc_id", 5) != 1, frequent_words=20).collect()
    tokens = lambda t: [*(t or "").translate(LOWER).encode().split(), b"\n"]
    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in corpus if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for r in found:
        own = tokens(dict(corpus)[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(base) and -1e6 < r.score < 0
    assert language_model.score_documents(empty, language_model.fold("doc_id", 5) != 1).count() == 0


def test_word_order_counts(spark):
    rng = random.Random(3)
    names = [f"w{k}" for k in range(30)]
    rows = []
    for i in range(200):
        start = rng.randrange(30)
        rows.append((i, " ".join(names[(start + k) % 30] for k in range(30))))
    ordered, mixed = " ".join(names), " ".join(rng.sample(names, 30))
    docs = spark.createDataFrame([*rows, (1000, ordered), (1001, mixed)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_documents(docs, language_model.F.col("doc_id") < 1000, frequent_words=40).collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 30


def test_customers_sit_one_by_one():
    sizes, weights = np.array([1, 0, 400, 37, 2]), np.array([2.0, 1.0, 3.0, 0.5, 0.0])
    rng, plain = np.random.default_rng(4), random.Random(4)

    def tables(c, a):
        t = min(c, 1)
        for seated in range(1, c):
            t += plain.random() * (a + seated - 0.6 * t) < a
        return t

    found = np.mean([language_model.sample_tables(sizes, weights, 0.6, rng) for _ in range(2000)], axis=0)
    assert found == pytest.approx(np.mean([[tables(c, a) for c, a in zip(sizes.tolist(), weights, strict=True)] for _ in range(2000)], axis=0), rel=0.03)


def test_pipeline_stages(spark, sf_small):
    """Each stage keeps the columns of documents and only rows that it was given; a near copy leaves no scrap behind."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rng = random.Random(12)
    text = "\n".join(prose(rng, 12) + "." for _ in range(40))
    near = text.replace("\n", " new\n", 1)
    extra = spark.createDataFrame([(10**9, text, "en", "x", len(text)), (10**9 + 1, near, "en", "x", len(near))], docs.schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        given = docs.union(extra) if name == "line_dedup" else docs
        kept = stage(spark, given, sf_small)
        assert kept.columns == docs.columns, name
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert len(set(ids)) == len(ids) > 0 and set(ids) <= {r.doc_id for r in given.select("doc_id").collect()}, name
        assert name != "line_dedup" or (10**9 in ids and 10**9 + 1 not in ids)


def test_pipeline_run(spark, sf_small):
    found = corpus_pipeline.run(spark, sf_small)
    assert {"doc_id", "n_tokens", "token_ids"} <= set(found.columns)
    assert 0 < found.count() < spark.read.parquet(f"{sf_small}/documents.parquet").count()


def test_seating_keeps_exact_shares():
    """Of three customers, 1, 2 or 3 tables have the weights (1-d)(2-d)a, 3(1-d)a^2 and a^3."""
    a, d, n = 1.7, 0.6, 40_000
    weights = np.array([(1 - d) * (2 - d) * a, 3 * (1 - d) * a**2, a**3])
    found, mean = language_model.settle(np.full(n, 3), np.full(n, a), d, 12, np.random.default_rng(8))
    assert np.bincount(found, minlength=4)[1:] / n == pytest.approx(weights / weights.sum(), abs=0.012)
    assert mean.mean() == pytest.approx((weights * [1, 2, 3]).sum() / weights.sum(), rel=0.01)


def test_many_customers_keep_exact_shares():
    a, d, c = 1.7, 0.6, 60
    ways = [1.0]
    for seated in range(1, c):
        ways = [x * (seated - d * (t + 1)) + y for t, (x, y) in enumerate(zip([*ways, 0.0], [0.0, *ways], strict=True))]
    weights = np.array(ways) * a ** np.arange(c)
    expected = (weights * np.arange(1, c + 1)).sum() / weights.sum()
    found, mean = language_model.settle(np.full(5000, c), np.full(5000, a), d, 4, np.random.default_rng(5))
    assert found.mean() == pytest.approx(expected, rel=0.03) and mean.mean() == pytest.approx(expected, rel=0.03)


def test_probabilities_after_each_word_add_up(spark, scratch):
    rng = random.Random(12)
    text = [min(int(rng.expovariate(0.2)), 39) for _ in range(4000)]
    text += [*range(40), text[0]]  # every word follows one and precedes one, and each is known
    pairs, words = Counter(zip(text, text[1:])), Counter(text[1:])
    spelled = -math.log10(len(words))
    values, seated, discount = language_model.seat_words(
        spark.createDataFrame([(w, c, spelled) for w, c in words.items()], "word long, c long, spelled double"),
        spark.createDataFrame([(u, w, c) for (u, w), c in pairs.items() if c > 1], "context long, word long, c long"),
        len(text) - 1,
        f"{scratch}/model",
    )
    values = {r.word: r for r in values.collect()}
    weights = {(r.context, r.word): r.seated for r in seated.collect()}
    assert sum(10**r.shared for r in values.values()) == pytest.approx(1)
    for u, own in values.items():
        after = sum(weights.get((u, w), (1 - discount) * ((u, w) in pairs)) + 10 ** (own.opening + r.shared) for w, r in values.items())
        assert after / 10**own.log_customers == pytest.approx(1)
