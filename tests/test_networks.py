"""Graph questions against brute-force versions computed in plain Python."""

from collections import defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablecraft.plans import networks as nw
from tests.helpers import assert_matches_sql, norm_row, spark_rows, tables_dir

FOLDERS = ["sf0.01", "odd"]


def _rows(folder, table, cols):
    t = pq.read_table(f"{tables_dir(folder)}/{table}.parquet", columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


def _bfs_all(adj):
    out = {}
    for s in list(adj):
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            if v != s:
                out[(s, v)] = d
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_hops_equal_breadth_first_search(spark, folder):
    adj = defaultdict(set)
    for o, d, c in _rows(folder, "flights", ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLED"]):
        if c == 0 and o is not None and d is not None:
            adj[o].add(d)
    want = _bfs_all(adj)
    got = {(a, b): h for a, b, h in spark_rows(nw.route_hops_from_tables(spark, tables_dir(folder)))}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_airport_rank_is_the_fixed_point(spark, folder):
    rows = _rows(folder, "flights", ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLED"])
    nodes = sorted({x for o, d, _ in rows for x in (o, d) if x is not None})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d, c in rows:
        if c == 0 and o is not None and d is not None:
            w[idx[o], idx[d]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        live = out > 0
        flow += (r[live][:, None] * w[live] / out[live][:, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + r[~live].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = dict(spark_rows(nw.airport_rank_from_tables(spark, tables_dir(folder))))
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-9


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_movie = defaultdict(list)
    for m, a in pairs:
        parent.setdefault(a, a)
        by_movie[m].append(a)
    for actors in by_movie.values():
        for a in actors[1:]:
            ra, rb = find(actors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    members = defaultdict(list)
    for a, c in comp.items():
        members[c].append(a)
    return {a: (min(members[c]), len(members[c])) for a, c in comp.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_costar_components_equal_union_find(spark, folder):
    want = _components(_rows(folder, "movie_actors", ["movie_id", "actor_id"]))
    got = {a: (c, s) for a, c, s in spark_rows(nw.costar_components_from_tables(spark, tables_dir(folder)))}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_actor_separation_equals_breadth_first_search(spark, folder):
    pairs = _rows(folder, "movie_actors", ["movie_id", "actor_id"])
    by_movie, by_actor = defaultdict(set), defaultdict(set)
    for m, a in pairs:
        by_movie[m].add(a)
        by_actor[a].add(m)
    src = min(a for _, a in pairs)
    dist = {src: 0}
    q = deque([src])
    while q:
        u = q.popleft()
        for m in by_actor[u]:
            for v in by_movie[m]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
    got = dict(spark_rows(nw.actor_separation_from_tables(spark, tables_dir(folder))))
    assert got == dist


@pytest.mark.parametrize("folder", FOLDERS)
def test_costar_pairs_match_duckdb_sql(spark, folder):
    d = tables_dir(folder)
    assert_matches_sql(nw.costar_pairs_from_tables(spark, d), d, nw.COSTAR_PAIRS_SQL)


def test_costar_pairs_through_large_casts(spark):
    # Made-up cast rows: movies 1 and 2 have large casts, movie 3 a small one.
    rows = [(1, a) for a in range(1, 8)] + [(2, a) for a in range(4, 11)] + [(3, 1), (3, 2), (3, 20), (3, 20)]
    rows += [(4, 5), (4, 30)]
    df = spark.createDataFrame(rows, "movie_id bigint, actor_id bigint")
    by_movie = defaultdict(set)
    for m, a in rows:
        by_movie[m].add(a)
    shared = defaultdict(int)
    for actors in by_movie.values():
        for a in actors:
            for b in actors:
                if a < b:
                    shared[(a, b)] += 1
    want = sorted((a, b, n) for (a, b), n in shared.items() if n >= 2)
    for max_cast in (2, 3, 1000):
        got = sorted(map(norm_row, spark_rows(nw.costar_pairs(df, 2, max_cast))))
        assert got == want, max_cast


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "run,sql",
    [
        (nw.route_hops_from_tables, nw.ROUTE_HOPS_SQL),
        (nw.actor_separation_from_tables, nw.ACTOR_SEPARATION_SQL),
        (nw.costar_components_from_tables, nw.COSTAR_COMPONENTS_SQL),
    ],
    ids=["route_hops", "actor_separation", "costar_components"],
)
def test_graph_answers_match_duckdb_sql(spark, folder, run, sql):
    d = tables_dir(folder)
    assert_matches_sql(run(spark, d), d, sql)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
@pytest.mark.parametrize("block_size", [3, 1000])
def test_shared_pairs_match_a_plain_count(spark, min_shared, block_size):
    from collections import Counter
    from itertools import combinations

    from tablecraft.operators.graph import shared_group_pairs

    groups = {g: [n for n in range(25) if (n * 7 + g * g) % 5 < 1 + g % 4] for g in range(8)}
    rows = [(n, g) for g, nodes in groups.items() for n in nodes]
    got = shared_group_pairs(spark.createDataFrame(rows + rows[:5], "node int, group int"), min_shared, block_size)
    counts = Counter(pair for nodes in groups.values() for pair in combinations(nodes, 2))
    assert {(r["node_a"], r["node_b"]): r["shared"] for r in got.collect()} == {p: n for p, n in counts.items() if n >= min_shared}


def test_a_search_cut_short_is_an_error(spark):
    from tablecraft.operators.graph import shortest_hops

    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "src int, dst int")
    with pytest.raises(RuntimeError, match="max_rounds"):
        shortest_hops(edges, max_rounds=3)
