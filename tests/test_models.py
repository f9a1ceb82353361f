"""Feature, classifier, topic and recommendation laws on small built inputs."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import settings
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from newsloom.operators import classifier as clf
from newsloom.operators import features as feat
from newsloom.operators import recommend as rec
from newsloom.operators import topics as tp
from newsloom.plans import classifier as plan_clf
from newsloom.plans import corpus as plan_corpus
from newsloom.plans import text as plan_text
from newsloom.sources.tables import read_table

from murmur import term_bucket_value


def test_idf_example_and_agreement_with_ml(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "b"]), (2, ["a", "b"]), (3, ["a", "c"]),
                                  (4, [])], "tag_id long, tokens array<string>")
    hashed = feat.hashed_counts(docs, "tag_id", 1024)
    idf = {r["bucket"]: r["idf"] for r in feat.idf_table(hashed, "tag_id", 4, 2).collect()}
    assert abs(idf[term_bucket_value("a", 1024)] - 0.223144) < 1e-6
    assert abs(idf[term_bucket_value("b", 1024)] - 0.510826) < 1e-6
    assert idf[term_bucket_value("c", 1024)] == 0.0
    model = Pipeline(stages=[HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1024),
                             IDF(inputCol="tf", outputCol="w", minDocFreq=2)]).fit(docs)
    ml_idf = model.stages[1].idf.toArray()
    for bucket, value in idf.items():
        assert abs(ml_idf[bucket] - value) < 1e-9


def test_vocabulary_matches_brute_force(spark, sf001):
    tokens = plan_text.catalogue_tokens(spark, sf001)
    got = plan_text.category_vocabularies(spark, sf001).collect()
    totals: dict[str, Counter] = {}
    docs: dict[str, Counter] = {}
    for r in tokens.collect():
        totals.setdefault(r["category"], Counter()).update(r["tokens"])
        docs.setdefault(r["category"], Counter()).update(set(r["tokens"]))
    expected = []
    for c, counter in totals.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))
        expected += [(c, i, t, n, docs[c][t]) for i, (t, n) in enumerate(ranked)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_split_is_seeded_and_within_tolerance(spark, sf001):
    a = {r["tag_id"]: r["side"] for r in plan_corpus.train_test_split(spark, sf001, 3).collect()}
    b = {r["tag_id"]: r["side"] for r in plan_corpus.train_test_split(spark, sf001, 3).collect()}
    c = {r["tag_id"]: r["side"] for r in plan_corpus.train_test_split(spark, sf001, 2).collect()}
    assert a == b and a != c
    labeled = spark.read.parquet(f"{sf001}/labeled_news.parquet").where("category is not null")
    cats = {r["tag_id"]: r["category"] for r in labeled.collect()}
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= feat.split_tolerance(len(a))
    for cat, n in Counter(cats.values()).items():
        test_n = sum(1 for t, s in a.items() if s == "test" and cats[t] == cat)
        assert abs(test_n / n - 0.2) <= feat.split_tolerance(n)


def test_classifier_beats_majority_and_round_trips(spark, sf001):
    settings = clf.ClassifierSettings(num_features=4096, min_doc_freq=5)
    sides = feat.split_sides(plan_text.labeled_tokens(spark, sf001), "tag_id", 3)
    train = sides.where("side = 'train'")
    test = sides.where("side = 'test'").select("tag_id", F.col("category").alias("actual"),
                                                 "tokens")
    model = clf.fit_classifier(train, settings)
    acc = clf.accuracy(model.predict(test))
    majority = test.groupBy("actual").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    path = f"{spark.conf.get('spark.newsloom.store')}/roundtrip"
    model.save(path)
    loaded = clf.CategoryClassifier.load(spark, path)
    a = {r["tag_id"]: r["category"] for r in model.predict(test).collect()}
    b = {r["tag_id"]: r["category"] for r in loaded.predict(test).collect()}
    assert a == b


def test_labels_decode_unbalanced_classes(spark):
    rows = ([("Zeta", ["zebra", "zoo"])] * 6 + [("Alpha", ["apple", "ant"])] * 2
            + [("Mid", ["melon", "moon"])] * 3)
    df = spark.createDataFrame(rows, "category string, tokens array<string>")
    model = clf.fit_classifier(df, clf.ClassifierSettings(num_features=64, min_doc_freq=1,
                                                          reg_param=0.0, elastic_net_param=0.0))
    labels = {r["category"]: r["label"] for r in model.labels.collect()}
    assert labels == {"Zeta": 0, "Mid": 1, "Alpha": 2}
    got = {tuple(r["tokens"]): r["category"] for r in model.predict(df).collect()}
    assert got == {("zebra", "zoo"): "Zeta", ("apple", "ant"): "Alpha", ("melon", "moon"): "Mid"}


def test_active_bucket_slicing_keeps_the_model(spark, sf0001):
    """LR on the non-zero IDF buckets predicts exactly as LR on all buckets."""
    from pyspark.ml.classification import LogisticRegression
    tokens = plan_text.labeled_tokens(spark, sf0001)
    settings = clf.ClassifierSettings(num_features=2048, min_doc_freq=3, max_iter=30)
    compact = clf.fit_classifier(tokens, settings)
    labels = compact.labels
    data = clf.attach_labels(tokens.select("tag_id", "category", "tokens"), labels)
    full = Pipeline(stages=[clf.hashing_stage(settings), clf.idf_stage(settings),
                            LogisticRegression(featuresCol="features", labelCol="label",
                                               maxIter=30, regParam=0.1, elasticNetParam=0.1,
                                               family="multinomial")]).fit(data.coalesce(1))
    p_full = {r["tag_id"]: r["prediction"] for r in full.transform(data).collect()}
    p_compact = {r["tag_id"]: float(r["label"]) for r in compact.predict(data).collect()}
    assert p_full == p_compact


def test_dominant_topic_rule(spark):
    df = spark.createDataFrame([(1, [0.4, 0.4, 0.2]), (2, None), (3, []), (4, [None, None]),
                                (5, [None, 0.1, float("nan"), 0.3]), (6, [0.1, 0.3, 0.3])],
                               "id long, m array<float>")
    got = {r["id"]: r["t"] for r in df.select("id", tp.dominant_topic(F.col("m")).alias("t"))
           .collect()}
    assert got == {1: 0, 2: None, 3: None, 4: None, 5: 2, 6: 1}


def test_topic_model_laws(spark):
    rows = []
    words_a = ["goal", "match", "league", "coach"]
    words_b = ["stock", "bank", "market", "rates"]
    for i in range(60):
        pool = words_a if i % 2 == 0 else words_b
        rows.append((i, "Sports", [pool[j % 4] for j in range(i % 5 + 3)]))
    rows.append((100, "Sports", []))
    rows.append((101, "Sports", ["unknownword"]))
    df = spark.createDataFrame(rows, "id long, category string, tokens array<string>")
    known = df.where("id <> 101")
    vocab = feat.vocabulary(feat.term_counts(known, "id", ["category"]), "category", "id", 1000)
    models = tp.fit_models(df, vocab, {"Sports": 2}, max_iter=20)
    again = tp.fit_models(df, vocab, {"Sports": 2}, max_iter=20)
    m1 = models["Sports"].lda.topicsMatrix().toArray()
    m2 = again["Sports"].lda.topicsMatrix().toArray()
    assert np.allclose(m1, m2)
    scored = {r["id"]: (r["mixture"], r["topic"])
              for r in tp.score_by_category(df, models, ["id"]).collect()}
    for i, (mix, topic) in scored.items():
        assert len(mix) == 2 and all(v >= 0 for v in mix)
        if i >= 100:
            assert sum(mix) == 0 and topic is None
        else:
            assert abs(sum(mix) - 1) < 1e-4 and topic in (0, 1)
    terms = models["Sports"].top_terms(3)
    for _topic, t, w in terms:
        assert len(set(t)) == len(t) and all(x > 0 for x in w) and w == sorted(w, reverse=True)
    other = spark.createDataFrame([(200, "Games", ["goal", "match"]), (201, None, ["bank"])],
                                  "id long, category string, tokens array<string>")
    mixed = df.unionByName(other)
    plain = {r["id"] for r in tp.score_by_category(mixed, models, ["id"]).collect()}
    assert 200 not in plain and 201 not in plain
    with_fallback = {r["id"]: (r["category"], r["topic"]) for r in
                     tp.score_by_category(mixed, models, ["id", "category"],
                                          fallback="Sports").collect()}
    assert with_fallback[200] == ("Games", _sports_topic(models, spark, ["goal", "match"]))
    assert 201 not in with_fallback
    assert {i: t for i, (_, t) in with_fallback.items() if i != 200} == \
        {i: t for i, (_, t) in scored.items()}


def _sports_topic(models, spark, tokens):
    one = spark.createDataFrame([(0, "Sports", tokens)],
                                "id long, category string, tokens array<string>")
    return tp.score_by_category(one, models, ["id"]).first()["topic"]


def _py_coherence(docs, topics, window=110, eps=1e-12):
    wins = []
    for d in docs:
        if len(d) <= window:
            wins.append(set(d))
        else:
            wins += [set(d[s:s + window]) for s in range(len(d) - window + 1)]
    n = len(wins)
    out = {}
    for topic, terms in topics.items():
        p = {t: sum(t in w for w in wins) / n for t in terms}
        pxy = {(a, b): sum(a in w and b in w for w in wins) / n for a, b in product(terms, terms)}
        npmi = {(a, b): math.log((pxy[a, b] + eps) / (p[a] * p[b])) / -math.log(pxy[a, b] + eps)
                for a, b in product(terms, terms)}
        s = {u: sum(npmi[w, u] for w in terms) for u in terms}
        scores = []
        for w in terms:
            v = [npmi[w, u] for u in terms]
            sv = [s[u] for u in terms]
            scores.append(sum(a * b for a, b in zip(v, sv))
                          / (math.sqrt(sum(a * a for a in v)) * math.sqrt(sum(b * b for b in sv))))
        out[topic] = sum(scores) / len(scores)
    return out


def test_interest_is_top_topic_within_top_category(spark):
    rows = ([("u1", "A", t) for t in (0, 0, 1, 2)] + [("u1", "B", 0)] * 3
            + [("u1", "A", None)] + [("u2", "C", None)])
    df = spark.createDataFrame(rows, "user_name string, category string, topic int")
    got = {r["user_name"]: tuple(r)[1:] for r in rec.user_interests(df).collect()}
    assert got["u1"] == ("A", 5, 0, 2)
    assert got["u2"] == ("C", 1, None, None)


def test_recommend_small_pool_and_distinct_picks(spark):
    pool = spark.createDataFrame([(i, "A", 0) for i in range(3)] + [(10 + i, "A", 1)
                                                                    for i in range(40)],
                                 "id long, category string, topic int")
    users = spark.createDataFrame([("u1", "A", 0), ("u2", "A", 1), ("u3", "A", None),
                                   ("u4", "A", 7)],
                                  "user_name string, category string, topic int")
    picks = rec.recommend(users, pool, n=5, seed=3).collect()
    by_user: dict[str, list] = {}
    for r in picks:
        by_user.setdefault(r["user_name"], []).append((r["rank"], r["id"], r["topic"]))
    assert sorted(i for _, i, _ in by_user["u1"]) == [0, 1, 2]
    assert len(by_user["u2"]) == 5 and len({i for _, i, _ in by_user["u2"]}) == 5
    assert all(t == 1 for _, _, t in by_user["u2"])
    assert sorted(r for r, _, _ in by_user["u2"]) == [1, 2, 3, 4, 5]
    assert "u3" not in by_user and "u4" not in by_user


def test_recommend_reaches_every_post_of_a_large_pool(spark):
    pool = spark.createDataFrame([(i, "A", 0) for i in range(3000)],
                                 "id long, category string, topic int")
    users = spark.createDataFrame([(f"u{i}", "A", 0) for i in range(2000)],
                                  "user_name string, category string, topic int")
    picks = rec.recommend(users, pool, n=5, seed=9, bucket_rows=256)
    shown = {r["id"] for r in picks.select("id").distinct().collect()}
    assert picks.count() == 10000
    assert max(shown) >= 2000 and len(shown) > 2500


def test_predictions_are_stable(spark, sf0001):
    settings = clf.ClassifierSettings(num_features=4096, min_doc_freq=5)
    a = plan_clf.predict_user_categories(spark, sf0001, settings).select(
        "user_name", "post_id", "category", "tokens").collect()
    b = plan_clf.predict_user_categories(spark, sf0001, settings).select(
        "user_name", "post_id", "category").collect()
    assert {(r[0], r[1]): r[2] for r in a} == {(r[0], r[1]): r[2] for r in b}
    by_tokens: dict[tuple, set] = {}
    for r in a:
        by_tokens.setdefault(tuple(r["tokens"]), set()).add(r["category"])
    assert all(len(v) == 1 for v in by_tokens.values())


def test_vocabulary_ranks_with_short_prefixes_and_ties(spark):
    words = ["b", "ba", "a", "ab", "aa", "abc", "c", "ca", "é", "z", "a_b", "Ab"]
    rows = [(i, "X", words[: (i % len(words)) + 1]) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, category string, tokens array<string>")
    counts = feat.term_counts(df, "id", ["category"])
    totals = Counter(t for _, _, toks in rows for t in toks)
    expected = [t for t, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))]
    for prefix in (1, 2, 5):
        got = feat.vocabulary(counts, "category", "id", 1000, prefix_chars=prefix).collect()
        assert [r["term"] for r in sorted(got, key=lambda r: r["term_index"])] == expected
    capped = feat.vocabulary(counts, "category", "id", 4).collect()
    assert sorted(r["term_index"] for r in capped) == [0, 1, 2, 3]


def test_recommendation_coverage_agrees_with_picks(spark, sf0001):
    from newsloom.plans import users as plan_users
    cov = {(r["category"], r["topic"]): r for r in
           plan_users.recommendation_coverage(spark, sf0001).collect()}
    picks = plan_users.recommend_posts(spark, sf0001).collect()
    pool = plan_users.served_posts(spark, sf0001).collect()
    for key, row in cov.items():
        mine = [p for p in picks if (p["category"], p["topic"]) == key]
        assert row["picks"] == len(mine)
        assert row["users"] == len({p["user_name"] for p in mine})
        assert row["shown_posts"] == len({p["id"] for p in mine}) <= row["pool_size"]
        assert row["pool_size"] == sum(1 for p in pool if (p["category"], p["topic"]) == key)
    assert sum(r["picks"] for r in cov.values()) == len(picks)


def test_category_drift_against_python(spark):
    from newsloom.operators.evaluation import category_drift
    corpus_rows = [("A",)] * 6 + [("B",)] * 3 + [("C",)] + [(None,)] * 2
    preds = ([("fa", "A")] * 4 + [("fa", "B")] * 2 + [("fb", "B")] * 3 + [("other", "A")]
             + [(None, "D")] + [("fc", "A")])
    feed_rows = [("fa", "A"), ("fb", "B"), ("fc", "E")]
    corpus = spark.createDataFrame(corpus_rows, "category string")
    predictions = spark.createDataFrame(preds, "community string, category string")
    feeds = spark.createDataFrame(feed_rows, "feed string, category string")
    got = {r["category"]: r.asDict() for r in category_drift(corpus, predictions, feeds).collect()}

    feed_cat = dict(feed_rows)
    labelled = [c for (c,) in corpus_rows if c is not None]
    cats = set(labelled) | {c for _, c in preds} | {feed_cat[f] for f, _ in preds if f in feed_cat}
    assert set(got) == cats
    for c in cats:
        row = got[c]
        tracked = [p for f, p in preds if feed_cat.get(f) == c]
        assert row["corpus_rows"] == labelled.count(c)
        assert row["predicted_posts"] == sum(1 for _, p in preds if p == c)
        assert abs(row["corpus_share"] - labelled.count(c) / len(labelled)) < 1e-12
        assert abs(row["predicted_share"] - row["predicted_posts"] / len(preds)) < 1e-12
        assert abs(row["share_gap"] - (row["predicted_share"] - row["corpus_share"])) < 1e-12
        assert row["tracked_posts"] == len(tracked)
        if tracked:
            assert abs(row["tracked_agreement"] - tracked.count(c) / len(tracked)) < 1e-12
        else:
            assert row["tracked_agreement"] is None


def test_classifier_drift_laws(spark, sf0001):
    drift = plan_clf.classifier_drift(spark, sf0001).collect()
    scored = plan_clf.predict_categories(spark, sf0001).count()
    labelled = (read_table(spark, sf0001, "labeled_news")
                .where(F.col("category").isNotNull()).count())
    assert sum(r["predicted_posts"] for r in drift) == scored
    assert sum(r["corpus_rows"] for r in drift) == labelled
    assert abs(sum(r["predicted_share"] for r in drift) - 1) < 1e-9
    assert abs(sum(r["corpus_share"] for r in drift) - 1) < 1e-9
    assert len({r["category"] for r in drift}) == len(drift)
    assert all(r["tracked_agreement"] is None or 0 <= r["tracked_agreement"] <= 1 for r in drift)
