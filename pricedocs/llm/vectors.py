"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Vectors are dealt into shards by hash, and each shard gets a hierarchical graph: upper levels
hold ever fewer vectors, so a search strides across the shard first and then walks among close
neighbours, keeping a beam of the best. A walk goes on for as long as it meets vectors that are
similar enough, so large families are found whole. Each shard audits its searches against exact
ones and doubles the beam until they find enough. Every vector is searched in every shard, every
link is verified in double precision, and components of the links are the groups.

Equal vectors are one point that counts for as many as it stands for. Vectors that are null,
zero, or hold null or non-finite numbers link with nothing, and vectors of different lengths do
not link. A null id is the least of a group only where it has no other.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedocs.llm.components import connected_components
from pricedocs.session import work_root

LEAST_COSINE = 0.9
SHARD_VECTORS = 16_000
# Searches of one pair of shards are split over this many tasks.
SEARCH_PARTS = 3
NEIGHBOURS = 12
BUILD_BEAM = 32
FIRST_BEAM = 16
AUDITED_VECTORS = 400
LEAST_RECALL = 0.98


class SmallWorldGraph:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, least: float, seed: int = 3):
        self._scale(vectors)
        self.least = least
        random = np.random.default_rng(seed)
        heights = (-np.log(1 - random.random(len(vectors))) / np.log(NEIGHBOURS)).astype(int)
        self.levels: list[dict[int, list[int]]] = []
        self.entry = 0
        for node, height in enumerate(heights.tolist()):
            self._insert(node, height)
        self.beam = self._audited_beam(random)

    def _scale(self, vectors: np.ndarray) -> None:
        self.vectors, exact = vectors, vectors.astype(np.float64)
        self.exact = exact / np.linalg.norm(exact, axis=1, keepdims=True)
        self.unit = self.exact.astype(np.float32)

    def __getstate__(self) -> dict:
        """Without the scaled copies, which take three times the room of the vectors."""
        return {name: value for name, value in self.__dict__.items() if name not in ("exact", "unit")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._scale(self.vectors)

    def _walk(self, query: np.ndarray, entries: list[int], beam: int, level: int,
              reach: float = 2.0) -> tuple[list[tuple[float, int]], list[int]]:
        """The best ``beam`` nodes met, and all nodes met whose cosine is at least ``reach``."""
        links = self.levels[level]
        seen = set(entries)
        first = list(zip((self.unit[entries] @ query).tolist(), entries))
        best, near = list(first), [node for cosine, node in first if cosine >= reach]
        todo = [(-cosine, node) for cosine, node in first]
        heapq.heapify(best)
        heapq.heapify(todo)
        while todo:
            cosine, node = heapq.heappop(todo)
            if len(best) >= beam and -cosine < best[0][0] and -cosine < reach:
                break
            fresh = [other for other in links[node] if other not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for cosine, other in zip((self.unit[fresh] @ query).tolist(), fresh):
                if cosine >= reach:
                    near.append(other)
                elif len(best) >= beam and cosine <= best[0][0]:
                    continue
                heapq.heappush(todo, (-cosine, other))
                heapq.heappush(best, (cosine, other))
                if len(best) > beam:
                    heapq.heappop(best)
        return best, near

    def _spread(self, node: int, others: list[int], most: int) -> list[int]:
        """Close neighbours in different directions: none closer to a chosen one than to the node."""
        vectors = self.unit[others]
        own = vectors @ self.unit[node]
        between = vectors @ vectors.T
        closest = np.full(len(others), -2.0, np.float32)
        chosen, left = [], []
        for i in np.argsort(-own, kind="stable").tolist():
            if len(chosen) == most:
                break
            if closest[i] <= own[i]:
                chosen.append(others[i])
                closest = np.maximum(closest, between[i])
            else:
                left.append(others[i])
        return chosen + left[:max(0, most // 2 - len(chosen))]

    def _insert(self, node: int, height: int) -> None:
        entries, query = [self.entry], self.unit[node]
        for level in range(len(self.levels) - 1, -1, -1):
            if level > height:
                best, _ = self._walk(query, entries, 1, level)
                entries = [max(best)[1]]
                continue
            best, _ = self._walk(query, entries, BUILD_BEAM, level)
            entries = [other for _, other in best]
            most = NEIGHBOURS * (2 if level == 0 else 1)
            links = self.levels[level]
            links[node] = self._spread(node, entries, NEIGHBOURS)
            for other in links[node]:
                links[other].append(node)
                if len(links[other]) > most + NEIGHBOURS // 2:
                    links[other] = self._spread(other, links[other], most)
        while len(self.levels) <= height:
            self.levels.append({node: []})
            self.entry = node

    def similar(self, query: np.ndarray, beam: int | None = None) -> list[int]:
        """Nodes found whose cosine with a unit vector in double precision is large enough."""
        entries, single = [self.entry], query.astype(np.float32)
        for level in range(len(self.levels) - 1, 0, -1):
            best, _ = self._walk(single, entries, 1, level)
            entries = [max(best)[1]]
        _, near = self._walk(single, entries, beam or self.beam, 0, self.least - 1e-5)
        if not near:
            return near
        cosines = self.exact[near] @ query
        return [node for node, cosine in zip(near, cosines.tolist()) if cosine >= self.least]

    def _audited_beam(self, random: np.random.Generator) -> int:
        """The first doubled beam whose searches find enough of what exact ones find.

        Each audited vector with links counts alike, and none counts as its own link.
        """
        audited = random.permutation(len(self.exact))[:AUDITED_VECTORS]
        near = self.exact[audited] @ self.exact.T >= self.least
        near[np.arange(len(audited)), audited] = False
        wanted = {int(node): int(links) for node, links in zip(audited, near.sum(axis=1), strict=True) if links}
        beam = FIRST_BEAM
        while beam < len(self.exact):
            recalls = [len(set(self.similar(self.exact[node], beam)) - {node}) / links
                       for node, links in wanted.items()]
            if sum(recalls) >= LEAST_RECALL * len(wanted):
                break
            beam *= 2
        return beam


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _build_shard(least: float):
    def built(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        nodes, copies, vectors = rows["node"].to_numpy(), rows["copies"].to_numpy(), np.stack(rows["vector"].to_list())
        parts = [slice(part, None, SEARCH_PARTS) for part in range(SEARCH_PARTS)]
        return pd.DataFrame({"width": rows["width"].iloc[:1], "shard": rows["shard"].iloc[:1],
                             "graph": [pickle.dumps((nodes, copies, SmallWorldGraph(vectors, least)))],
                             "queries": [[pickle.dumps((nodes[p], copies[p], vectors[p])) for p in parts]]})
    return built


def _search_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search one shard's vectors in another: per vector, what it links to and a group member."""
    for batch in batches:
        for same, own, other in zip(batch["same"], batch["own"], batch["graph"]):
            nodes, copies, queries = pickle.loads(own)
            queries = queries.astype(np.float64)
            queries /= np.linalg.norm(queries, axis=1, keepdims=True)
            targets, target_copies, graph = pickle.loads(other)
            linked = {}
            group: dict[int, int] = {}

            def root(node: int) -> int:
                while group.setdefault(node, node) != node:
                    group[node] = node = group[group[node]]
                return node

            for i, node in enumerate(nodes.tolist()):
                for j in graph.similar(queries[i]):
                    target = int(targets[j])
                    if same and target == node:
                        continue
                    linked[node] = linked.get(node, 0) + int(target_copies[j])
                    if not same:
                        linked[target] = linked.get(target, 0) + int(copies[i])
                    low, high = sorted((root(node), root(target)))
                    group[high] = low
            yield pd.DataFrame({"node": list(group), "links": [linked.get(n, 0) for n in group],
                                "member": [root(n) for n in group]}, dtype="int64")


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Rows (node, links, member): vectors linked to a node in one search, and one of its group.

    ``vectors`` has the columns node, copies and vector, one row per distinct vector.
    """
    vectors = vectors.withColumn("width", F.size("vector"))
    shards = {r.width: -(-r["count"] // SHARD_VECTORS) for r in vectors.groupBy("width").count().collect()}
    if not shards:
        return vectors.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("member"))
    counts = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])
    graphs = (vectors.withColumn("shard", F.pmod(F.xxhash64("node"), counts[F.col("width")]).cast("int"))
              .groupBy("width", "shard").applyInPandas(_build_shard(least), "width int, shard int, graph binary, queries array<binary>")
              .checkpoint())
    # Every block of queries meets every graph in a product of partitions, which reads both where
    # they lie: shuffled pairs would take room that grows with the square of the shards.
    # Links are symmetric, so each pair of shards is searched from one side.
    shard_count = sum(shards.values())
    own = (graphs.select("width", F.col("shard").alias("own_shard"), F.explode("queries").alias("own"))
           .repartition(shard_count * SEARCH_PARTS))
    searches = (graphs.drop("queries").repartition(shard_count)
                .join(own.hint("shuffle_replicate_nl"), "width").filter("shard <= own_shard")
                .withColumn("same", F.col("shard") == F.col("own_shard")))
    return (searches.select("same", "own", "graph")
            .mapInPandas(_search_shards, "node long, links long, member long"))


def similar_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Every vector with its number of links, its group's least id and whether it is that one."""
    work_root(embeddings.sparkSession)
    vector = F.col("embedding")
    rows = embeddings.select("vec_id", vector, F.when(_usable(vector), F.xxhash64(vector)).alias("node"))
    points = (rows.filter("node IS NOT NULL").groupBy("node")
              .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"),
                   F.first("embedding").alias("vector")).checkpoint())
    found = vector_links(points.select("node", "copies", "vector"), least).checkpoint()
    groups = connected_components(found, "node", "member")
    placed = (points.select("node", "copies", "vec_id")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    judged = placed.join(first, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "node").join(judged, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return similar_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
