"""The corpus operators against brute force, round trips and hand-made odd rows (all texts are made up)."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from newsloom.llm import (byte_pairs, compression, lines, near_text, near_vectors, packing, personal_data,
                          quality_model, secrets, url_trust)
from newsloom.llm.common import Scratch, connected_components

DOCS = "doc_id long, text string, text_hash string, spans int"
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (None, "one two"), (5, "é" * 50_000),
       (6, "word " * 20_000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and very long rows, and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in ODD], DOCS)


def _components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)]
    found = connected_components(Scratch(spark, "test"), spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("limits", [{}, {"node_rows": 4, "block_shingles": 300}])
def test_near_text_equals_brute_force(spark, limits):
    rng = random.Random(3)
    docs = []
    for family in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(rng.choice([1, 2, 15])):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(60)] = f"n{rng.randrange(10**6)}"
            docs.append((len(docs), " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = near_text.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"),
                                      Scratch(spark, "test"), **limits).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(sets, links)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_near_text_on_odd_rows(spark, odd_docs):
    rows = near_text.near_duplicates(odd_docs, Scratch(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (0, 1, 4, False), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (4, 1, 4, True),
        (5, 1, 5, True), (6, 1, 6, True)]
    assert near_text.drop_near_duplicates(odd_docs, Scratch(spark, "test")).columns == odd_docs.columns


def test_edit_distance_is_exact_up_to_its_limit(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(12)))
    rows = spark.createDataFrame([(word(), word()) for _ in range(800)], "a string, b string")
    for most in (1, 3):
        assert rows.where(lines.edit_distance_within("a", "b", most)
                          != F.least(F.lit(most + 1), F.levenshtein("a", "b"))).isEmpty()


def test_repeated_lines_go_and_copies_stay_whole(spark, odd_docs):
    own = ["An own first line that nobody else has, at some length.", "Quite another text with words of its own here."]
    notice = "All of this may be copied by anyone."
    docs = [(1, own[0] + "\n" + notice), (2, own[1] + "\n" + notice.replace("copied", "copled")), (3, notice), (4, "short\nshort")]
    found = {r.doc_id: (r.text, r.n_repeated, r.n_dropped) for r in lines.drop_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string"), Scratch(spark, "test")).collect()}
    assert found == {1: (docs[0][1], 0, 0), 2: (own[1], 1, 1), 3: (notice, 1, 0), 4: ("short\nshort", 0, 0)}
    assert lines.drop_repeated_lines(odd_docs, Scratch(spark, "test")).count() == len(ODD)


def test_a_short_text_around_a_shared_notice_loses_the_notice(spark):
    notice = "This notice stands under very many texts, and it is longer than some of them are."
    long = "\n".join(f"Line number {i * 7919} of a text that is much longer than the notice {i * i}." for i in range(9))
    twice = "A line that its own document has once more."
    docs = [(1, f"{long}\n{notice}"), (2, f"Short words of its own.\n{notice}"), (3, f"{twice}\n{twice}"),
            (4, f"{long}\nAnother end than the first one has.")]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string"), Scratch(spark, "test")).collect()}
    assert found == {1: docs[0][1], 2: "Short words of its own.", 3: twice, 4: docs[3][1]}


def test_a_row_given_twice_loses_the_same_lines(spark):
    shared = "a line that two of the documents share"
    own = "this line stands in one document and in no other one at all"
    rows = [(1, f"the first document begins here\n{shared}"), (2, f"{shared}\n{own}"), (2, f"{shared}\n{own}")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark, "test"))
    assert [r.text for r in found.where("doc_id = 2").collect()] == [own, own]


def test_url_rules_and_trust(spark):
    link = "<a href='http://{}/x'>x</a>"
    pages = [(1, "http://good.com/a", link.format("friend.org")), (2, "https://WWW.Example.com/en/1?q", None),
             (3, "http://a.example.com/en/1#x", ""), (4, "http://friend.org/", None),
             (5, "http://shady.org/", link.format("a.example.com")), (6, None, None), (7, "no host", "x"), (8, "http://x.net/es/", "")]
    rows = url_trust.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                 Scratch(spark, "test")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("a.example.com", "/en/1", "example.com/en/", "block"), 4: ("friend.org", "/", None, "allow"),
        5: ("shady.org", "/", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("x.net", "/es/", "net/es/", "block")}


def test_quality_model_learns_from_few_rows(spark, odd_docs):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(40))
    docs = [(i, prose() if i % 2 else prose().replace(" ", " | ").upper()) for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = frame.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality_model.train(frame, labels, Scratch(spark, "test"))
    scored = quality_model.score_documents(frame, model).where("doc_id >= 150").collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored)
    assert all(0 <= r.score <= 1 for r in quality_model.score_documents(odd_docs, model).collect())
    nothing = quality_model.train(frame, labels.limit(0), Scratch(spark, "test"))
    assert {r.score for r in quality_model.score_documents(frame, nothing).collect()} == {0.5}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 16)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None)]
    found = near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), Scratch(spark, "test"),
        shard_rows=10).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    degree, low = Counter(i for pair in links for i in pair), _components(range(len(rows)), links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        **{i: (degree[i], low[i]) for i in range(len(rows))}, **{i: (0, i) for i in range(900, 904)}}


def test_clusters_overlap_enough_for_pairs_just_in_range():
    import pandas as pd
    rng = np.random.default_rng(6)
    x = rng.standard_normal((6000, 64)).astype(np.float32)
    rows = pd.DataFrame({"label": 1, "vector": [v.tobytes() for v in x]})
    centres = near_vectors.fit_centres(rows[:5000], {1: 100_000}, 1000)
    overlap = near_vectors.needed_overlap(centres, rows[5000:5200], 0.93, near_vectors.OVERLAP)
    a = x[5200:] / np.linalg.norm(x[5200:], axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.94 * a + np.sqrt(1 - 0.94 ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    centre, = centres.values()
    near = [np.argsort(-(v @ centre.T), axis=1) for v in (a, b)]
    met = lambda reach: np.mean([bool(set(p[:reach]) & set(q[:reach])) for p, q in zip(*near)])
    assert met(near_vectors.OVERLAP) < 0.95 and met(overlap) > 0.97


def test_personal_data_by_format_and_context(spark, odd_docs):
    numbers = ["4111 1111 1111 1111", "5500005555555559", "340000000000009"]
    docs = [(i, f"Please charge card number {n} before friday {i}.") for i, n in enumerate(numbers * 2)]
    docs.append((50, "Please charge card number 4111 1111 1111 1112 before friday. a.b@c.de at 10.0.0.256, +1 (523) 555-7040"))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame, Scratch(spark, "test")).collect()}
    text = docs[-1][1]
    assert [text[s.start:s.end] for s in found[50].base] == ["a.b@c.de", "+1 (523) 555-7040"]
    assert "4111 1111 1111 1112" in [text[s.start:s.end] for s in found[50].spans]
    masked = personal_data.mask_personal_data(frame, Scratch(spark, "test")).where("doc_id = 0").first().text
    assert masked == "Please charge card number <card> before friday 0."
    assert personal_data.mask_personal_data(odd_docs, Scratch(spark, "test")).count() == len(ODD)


def test_compression_bands_come_from_the_corpus(spark, odd_docs):
    rng = random.Random(1)
    known = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(known) for _ in range(n))
    phrases = [prose(4) for _ in range(10)]
    docs = [(i, prose(rng.randrange(250, 320)), "good") for i in range(150)]
    # Four words return with another number each time, so the rule on repeated 5-word windows keeps these texts.
    docs += [(i, " ".join(f"{rng.choice(phrases)} {rng.randrange(10**5)}" for _ in range(60)), "bad") for i in range(150, 160)]
    docs += [(i, "one and the same text " + docs[0][1], "copy") for i in range(160, 560)]
    docs += [(560, docs[0][1] * 3 + " " + " ".join(["x1 y2 z3 w4 v5 u6"] * 900), "bad"), (561, None, "bad"), (562, "", "bad")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, kept string")
    rows = frame.select("doc_id", frame.kept.alias("kind"), compression.quality(F.col("text"), compression.learn_bands(frame))
                        .alias("q")).collect()
    assert all(r.q.kept == (r.kind != "bad") for r in rows)
    assert sum(not r.q.base_failed and not r.q.kept for r in rows) >= 10
    assert compression.keep_acceptable(frame).columns == frame.columns
    assert compression.keep_acceptable(odd_docs).count() == compression.keep_acceptable(odd_docs.limit(0)).count() == 0
    counts = odd_docs.limit(1).select(compression.quality(F.lit("a b#\na b#\n\nc d e\ta b#"), {}).alias("q")).first().q
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (9, 12, 3, 1, 0)


def test_quality_rules_reject_bad_documents_and_keep_good_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = compression.document_quality(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    assert docs.count() == compression.document_quality(spark, sf001).count()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) < 0.8 * len(bad)


def test_secrets_under_layers():
    import base64
    import gzip
    open_text = 'token = "e51a5499e3950eabef3742d6"'  # made up
    packed = base64.b64encode(gzip.compress(open_text.encode())).decode()
    assert [s[0] for s in secrets.find(open_text)] == ["assign", "hex"]
    text = f"see {packed} there"
    assert {(k, text[a:b]) for k, a, b, _ in secrets.find(text)} == {("assign", packed), ("hex", packed)}
    assert secrets.find("passwd%3Dhunter22")[0][:3] == ("assign", 0, 17)
    assert secrets.find(None) == secrets.find("") == secrets.find("%25" * 50) == []


@pytest.mark.parametrize("code", ["utf-16", "utf-16-le", "utf-16-be", "latin-1", "utf-8"])
@pytest.mark.parametrize("around", ["{}", "caf\u00e9 {} ol\u00e9", "{}\0", "\0\0{}\0 more"])
def test_secrets_in_other_encodings(code, around):
    import base64
    import gzip
    data = around.format("password = hunter2222").encode(code)  # made up
    for run in (base64.b64encode(data).decode(), base64.b64encode(gzip.compress(data)).decode()):
        assert [s[:3] for s in secrets.find(f"see {run} there")] == [("assign", 4, 4 + len(run))]


def test_deeply_nested_escapes_take_no_longer():
    deep = "%" + "25" * 100_000
    found = secrets.find(f"password{deep}3Dhunter22 and {deep}")  # made up
    assert [s[:3] for s in found if s[0] == "assign"] == [("assign", 0, len(deep) + 18)]
    assert [s[0] for s in secrets.find("token%25253D%2568unter%252022, token%3Dabc%C3%A9")] == ["assign"]  # made up


def test_an_encoded_secret_is_found_wherever_it_stands():
    import base64
    run = base64.b64encode(b"password = hunter2222").decode()  # made up
    text = f"first {run} then {run} and caf%C3%A9 {run}"
    places = [i for i in range(len(text)) if text.startswith(run, i)]
    assert [(k, a, b) for k, a, b, _ in secrets.find(text)] == [("assign", i, i + len(run)) for i in places]


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    "])
def test_secrets_in_wrapped_base64(width, end):
    import base64
    import gzip
    rng = random.Random(5)
    noise = " ".join(str(rng.random()) for _ in range(40))
    secret = "password = hunter2222"  # made up
    plain = "a" * (width * 3 // 4 - 12) + " " + secret + " and so on" * 9
    for data in (plain.encode(), gzip.compress(f"{noise} {secret} {noise}".encode())):
        for data in (data, data[:len(data) // (width * 3 // 4) * (width * 3 // 4)] if data[:1] == b"a" else data):
            run = base64.b64encode(data).decode()
            block = end.join(run[i:i + width] for i in range(0, len(run), width))
            for after in ("", "\n-----END FILE-----", "\nRegards\nSomebody else"):
                text = f"-----BEGIN FILE-----{end}{block}{after}"
                assert block in {text[a:b] for kind, a, b, _ in secrets.find(text) if kind == "assign"}


@pytest.mark.parametrize("pack", ["gzip", "bz2", "zlib", "zstandard"])
def test_a_large_compressed_layer_is_searched_to_its_end(pack, monkeypatch):
    import base64
    import importlib
    line = "a line of the log, caf\u00e9\n"
    packed = lambda text: base64.b64encode(importlib.import_module(pack).compress(text.encode())).decode()
    if pack == "gzip":
        run = packed(line * 700_000 + "password = hunter2222")  # made up
        assert [s[:3] for s in secrets.find(run)] == [("assign", 0, len(run))]
    monkeypatch.setattr(secrets, "PIECE", 50_000)
    inner = base64.b64encode(b"and so on, " * 3000 + b"password = hunter2222").decode()  # made up
    for before in range(0, 3000, 500):
        run = packed(line * before + inner + "\n" + line * 3000)
        assert [s[:3] for s in secrets.find(run)] == [("assign", 0, len(run))]
    assert secrets.find(base64.b64encode(b"x is the token: hunter2222").decode())  # made up


def test_secrets_of_a_table(spark, odd_docs):
    import base64
    run = base64.b64encode("token = hunter2222".encode("latin-1") + b"\xe9").decode()  # made up
    docs = spark.createDataFrame([(1, f"see {run}"), (None, "passwd: hunter22"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [("assign", 4, 4 + len(run))], None: [("assign", 0, 16)], 2: []}
    assert secrets.find_secrets(odd_docs).count() == len(ODD)


def test_byte_pairs_equal_the_library_and_round_trip():
    ranks = byte_pairs.read_ranks()
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choice(" \n\tabcdetheing'sé1世,.!\x85") for _ in range(rng.randrange(60))) for _ in range(800)]
    texts += [None, "", "ab" * 30_000, "a" * 30_001]
    codec = byte_pairs.Codec(ranks)
    for text, coded in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(coded, np.int32)
        assert ids.tolist() == known.encode_ordinary(text or "") and codec.decode(ids) == (text or "").encode()


def _least_sequences(sizes, room):
    """No packing needs fewer: pieces over half a sequence can't share one, others fill what these leave."""
    bounds = []
    for least in range(room // 2 + 1):
        alone = [s for s in sizes if s > room - least]
        half = [s for s in sizes if room // 2 < s <= room - least]
        rest = sum(s for s in sizes if least <= s <= room // 2) - sum(room - s for s in half)
        bounds.append(len(alone) + len(half) + max(0, -(-rest // room)))
    return max(bounds)


def test_packing_plans_stay_small():
    for sizes in ({1500: 300_000, 400: 300_000}, {1500: 10**9, 400: 10**9 + 1, 60: 5}):
        plan = packing.plan_fillings(sizes)
        assert len(plan) < 20 and sum(n for _, n in plan) <= max(sizes.values()) + 1


def test_packing_is_gapless_and_close_to_the_bound(spark, odd_docs):
    rng = random.Random(6)
    for _ in range(50):
        sizes = Counter(rng.randrange(1, 65) for _ in range(200))
        plan = packing.plan_fillings(sizes, 64)
        used = Counter()
        for filling, times in plan:
            assert sum(filling) <= 64
            used.update({s: n * times for s, n in Counter(filling).items()})
        assert used == sizes
        assert sum(t for _, t in plan) <= 1.03 * _least_sequences(list(sizes.elements()), 64) + 1
    rows = packing.pack_documents(odd_docs, Scratch(spark, "test"), packing.read_tokenizer()).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    assert len(rows[rows.piece == 0]) == len(ODD)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    scratch = Scratch(spark, "test")
    for result in (near_text.near_duplicates(none, scratch), lines.drop_repeated_lines(none, scratch),
                   personal_data.find_personal_data(none, scratch), secrets.find_secrets(none),
                   packing.pack_documents(none, scratch, packing.read_tokenizer()),
                   near_vectors.near_duplicate_vectors(
                       spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), scratch),
                   url_trust.filter_urls(spark.createDataFrame([], "page_id long, url string, html string"), scratch)):
        assert result.count() == 0
