"""Near-duplicate embeddings by search in a robust-pruned flat graph.

Only vectors of one label are compared.  Each label is split into clusters,
and every vector joins its nearest few, so that clusters overlap.  Each cluster
shard builds a graph whose neighbour lists are pruned to diverse directions; a
vector's lists from all its shards are united.  A search starts at the shard's
medoid, walks greedily towards the query, and then widens over everything in
range.  The overlap is chosen on made-up neighbours of sampled vectors, just in
range, so it doesn't depend on how many links there are.  Recall is then audited
against a scan of all vectors for a few queries, and the overlap is doubled
until it is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.common import Scratch, connected_components, lowest
from newsloom.sources.tables import read_table

COSINE = 0.93
SHARD_ROWS = 1000
OVERLAP = 2
NEIGHBOURS = 24
CANDIDATES = 64
BEAM = 16
ALPHA = 1.2
# Vectors that the cluster centres are fitted on, and queries of the recall audit.
SAMPLE_ROWS = 20_000
AUDIT_QUERIES = 200
# Made-up neighbours of each of these.
TURNS = 10
MIN_RECALL = 0.99


def _unit(packed) -> np.ndarray:
    """Packed 32-bit rows as unit vectors in double precision."""
    x = np.stack([np.frombuffer(p, np.float32) for p in packed]).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        packed = []
        for vector in batch["embedding"]:
            v = None if vector is None else np.array(vector, np.float32)
            packed.append(v.tobytes() if v is not None and len(v) and np.isfinite(v).all() and v.any() else None)
        yield pd.DataFrame({"id": batch["vec_id"].astype("Int64"), "label": batch["label"].astype("Int64"),
                            "vector": packed})


def fit_centres(rows: pd.DataFrame, sizes: dict, shard_rows: int, rounds: int = 6) -> dict[tuple, np.ndarray]:
    """Unit cluster centres for each (label, vector width), by a few rounds of k-means."""
    centres = {}
    for key, group in rows.groupby(["label", rows["vector"].map(len)]):
        x = _unit(group["vector"])
        centre = x[:max(1, min(len(x), -(-sizes[key[0]] // shard_rows)))]
        for _ in range(rounds):
            near = (x @ centre.T).argmax(axis=1)
            sums = np.zeros_like(centre)
            np.add.at(sums, near, x)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centre = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centre)
        centres[key] = centre
    return centres


def needed_overlap(centres: dict[tuple, np.ndarray], sample: pd.DataFrame, cosine: float, least: int) -> int:
    """How many nearest clusters vectors must join for pairs just in range to meet, ``least`` or more.

    Each sampled vector is turned to the limit in random directions.  Labels of
    one cluster can't miss a pair and don't count.
    """
    rng, needed = np.random.default_rng(20240521), [least]
    for key, group in sample.groupby(["label", sample["vector"].map(len)]):
        centre = centres.get(key)
        if centre is None or len(centre) < 2:
            continue
        for x in _unit(group["vector"]):
            turn = rng.standard_normal((TURNS, len(x)))
            turn -= np.outer(turn @ x, x)
            turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-9)
            both = np.vstack([x, cosine * x + np.sqrt(1 - cosine ** 2) * turn])
            rank = (-(both @ centre.T)).argsort(axis=1).argsort(axis=1)
            needed += (np.maximum(rank[0], rank[1:]).min(axis=1) + 1).tolist()
    return max(least, int(np.quantile(needed, MIN_RECALL, method="higher")))


def pruned_graph(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists of unit vectors: near ones first, none that a chosen one already leads to."""
    n = len(x)
    if n < 2:
        return [np.empty(0, np.int64)] * n
    far = np.sqrt(np.maximum(0, 2 - 2 * (x @ x.T)))
    np.fill_diagonal(far, np.inf)
    k = min(CANDIDATES, n - 1)
    rows = np.arange(n)
    near = np.argpartition(far, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(axis=1), 1)
    own = np.take_along_axis(far, near, 1)
    open_, links = np.ones((n, k), bool), []
    for _ in range(min(NEIGHBOURS, k)):
        pick = open_.argmax(axis=1)
        some = open_[rows, pick]
        chosen = near[rows, pick]
        links.append(np.stack([rows[some], chosen[some]]))
        open_ &= ALPHA * far[chosen[:, None], near] > own
        open_[rows, pick] = False
    pairs = np.concatenate(links, axis=1)
    pairs = np.unique(np.concatenate([pairs, pairs[::-1]], axis=1), axis=1)
    return np.split(pairs[1], np.searchsorted(pairs[0], rows[1:]))


def range_search(x: np.ndarray, graph: list[np.ndarray], query: np.ndarray, entries: list[int],
                 cosine: float) -> np.ndarray:
    """Members within ``cosine`` of ``query``: a greedy walk, then everything in range around it."""
    score = np.full(len(x), -2.0)
    done = np.zeros(len(x), bool)
    score[entries] = x[entries] @ query
    seen = np.array(entries)
    while True:
        order = seen[score[seen].argsort()[::-1]]
        # Those in range are all followed, of the others the closest few.
        front = order[(score[order] >= cosine) | (np.arange(len(order)) < BEAM)]
        front = front[~done[front]]
        if not len(front):
            return seen[score[seen] >= cosine]
        done[front] = True
        new = np.unique(np.concatenate([graph[i] for i in front]))
        new = new[score[new] == -2.0]
        score[new] = x[new] @ query
        seen = np.concatenate([seen, new])


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member that each of ``n`` members reaches over links ``a``-``b``."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["id"].to_numpy()
    graph = pruned_graph(_unit(shard["vector"]))
    return pd.DataFrame({"id": ids, "near": [ids[g] for g in graph]})


def _search(cosine: float):
    def search(task: pd.DataFrame) -> pd.DataFrame:
        index, asked = (task[task["asks"] == k].drop_duplicates("id").sort_values("id") for k in (False, True))
        if not len(index) or not len(asked):
            return pd.DataFrame({"id": [], "n": [], "pairs": [], "root": []}, dtype="int64")
        shard = task["shard"].iloc[0]
        x, q = _unit(index["vector"]), _unit(asked["vector"])
        ids, others = index["id"].to_numpy(), asked["id"].to_numpy()
        at = {v: i for i, v in enumerate(ids.tolist())}
        graph = [np.array([at[v] for v in near.tolist() if v in at], np.int64) for near in index["near"]]
        medoid = int((x @ x.mean(axis=0)).argmax())
        weights = index["copies"].to_numpy()
        # A pair that meets in several shards counts in the first of them.
        first = [set(s.tolist()) for s in index["shards"]]
        links, counts, pairs = [], [], []
        for query, own, shards in zip(q, others.tolist(), asked["shards"]):
            entries = [medoid] if at.get(own, medoid) == medoid else [medoid, at[own]]
            hit = range_search(x, graph, query, entries, cosine)
            hit = hit[ids[hit] != own]
            lower = {s for s in shards.tolist() if s < shard}
            new = [j for j in hit.tolist() if not lower & first[j]]
            counts.append(int(weights[new].sum()))
            pairs.append(len(new))
            links.append(ids[hit])
        every = np.unique(np.concatenate([ids, others]))
        a = np.searchsorted(every, np.repeat(others, [len(x) for x in links]))
        b = np.searchsorted(every, np.concatenate(links))
        root = _labels(a, b, len(every))
        return pd.DataFrame({"id": every, "root": every[root]}).merge(
            pd.DataFrame({"id": others, "n": counts, "pairs": pairs}), on="id", how="left").fillna(
            {"n": 0, "pairs": 0}).astype("int64")[["id", "n", "pairs", "root"]]
    return search


def near_duplicate_vectors(vectors: DataFrame, scratch: Scratch, cosine: float = COSINE,
                           overlap: int = OVERLAP, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links and groups of ``vectors`` (``vec_id, embedding, label``).

    Returns ``vec_id, n_links, component_id, kept``, a row for each input row.
    Vectors that are null, empty, zero or not finite, and those without label
    or id, link with nothing.  Equal vectors of a label are searched once.
    Rows that repeat an id count as links of each other.
    """
    spark = vectors.sparkSession
    packed = scratch.store(vectors.select("vec_id", F.col("label").cast("long"), "embedding")
                           .mapInPandas(_pack, "id long, label long, vector binary"))
    usable = packed.where("id is not null and label is not null and vector is not null")
    classes = scratch.store(usable.groupBy("label", "vector").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    # A repeated id can stand for several vectors, so classes have numbers of their own.
    nodes = scratch.store(classes.withColumn("id", F.xxhash64("label", "vector")))
    sizes = {r[0]: r[1] for r in nodes.groupBy("label").count().collect()}
    sample = lowest(nodes, F.xxhash64("id"), SAMPLE_ROWS).select("label", "vector").toPandas()
    centres = spark.sparkContext.broadcast(fit_centres(sample, sizes, shard_rows))
    audit = lowest(nodes, F.xxhash64("id", F.lit(1)), AUDIT_QUERIES).toPandas()
    truth = _scan(nodes, audit, cosine)
    overlap = needed_overlap(centres.value, audit, cosine, overlap)

    while True:
        def place(batches: Iterator[pd.DataFrame], reach: int = overlap) -> Iterator[pd.DataFrame]:
            for batch in batches:
                shards = []
                for label, vector in zip(batch["label"], batch["vector"]):
                    centre = centres.value.get((label, len(vector)))
                    near = [0] if centre is None else np.argsort(-(centre @ _unit([vector])[0]))[:reach]
                    shards.append([hash((label, len(vector), int(k))) for k in near])
                yield batch.assign(shards=shards)

        placed = scratch.store(nodes.select("id", "label", "vector", "copies").mapInPandas(
            place, "id long, label long, vector binary, copies long, shards array<long>"))
        spread = placed.select("*", F.explode("shards").alias("shard"))
        # A crowded shard is cut into blocks, and each block is searched by every block.
        blocks = scratch.store(spread.groupBy("shard").agg(
            F.ceil(F.count(F.lit(1)) / (4 * shard_rows)).alias("blocks")))
        spread = spread.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        lists = (spread.select("id", "vector", "shard", "block").groupBy("shard", "block")
                 .applyInPandas(_build, "id long, near array<long>"))
        graph = scratch.store(lists.groupBy("id").agg(
            F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        columns = ["id", "vector", "copies", "shards", "shard"]
        index = spread.join(graph, "id").select(*columns, "near", F.lit(False).alias("asks"), "block", every)
        asked = spread.select(*columns, F.lit(None).cast("array<long>").alias("near"), F.lit(True).alias("asks"),
                              every, F.col("block").alias("_own")).withColumnsRenamed({"other": "block", "_own": "other"})
        found = scratch.store(index.unionByName(asked).groupBy("shard", "block", "other")
                              .applyInPandas(_search(cosine), "id long, n long, pairs long, root long"))
        counts = scratch.store(found.groupBy("id").agg(F.sum("n").alias("n"), F.sum("pairs").alias("pairs")))
        got = counts.join(F.broadcast(spark.createDataFrame(truth, "id long, links long")), "id") \
            .agg(F.sum(F.least("pairs", "links")), F.sum("links")).first()
        widest = max((len(c) for c in centres.value.values()), default=1)
        if not got[1] or got[0] >= MIN_RECALL * got[1] or overlap >= widest:
            break
        overlap *= 2

    groups = connected_components(scratch, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (nodes.join(counts, "id").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    least = linked.groupBy("component").agg(F.min("rep").alias("component_id"))
    result = scratch.store(linked.join(least, "component").select(
        "label", "vector", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component_id"))
    alone = packed.where("id is null or label is null or vector is null").select(
        F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (usable.join(result, ["label", "vector"])
            .select(F.col("id").alias("vec_id"), "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _scan(nodes: DataFrame, queries: pd.DataFrame, cosine: float) -> list[tuple[int, int]]:
    """True link counts of a few queries, from one pass over all vectors."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = batch["vector"].map(len)
            for (label, size), asked in queries.groupby(["label", queries["vector"].map(len)]):
                part = batch[(batch["label"] == label) & (width == size)]
                if len(part):
                    hit = _unit(asked["vector"]) @ _unit(part["vector"]).T >= cosine
                    hit &= asked["id"].to_numpy()[:, None] != part["id"].to_numpy()
                    yield pd.DataFrame({"id": asked["id"].to_numpy(), "links": hit.sum(axis=1)})

    return [tuple(r) for r in nodes.select("id", "label", "vector")
            .mapInPandas(scan, "id long, links long").groupBy("id").agg(F.sum("links")).collect()]


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings: equal label, cosine 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), Scratch(spark, "vectors"))
