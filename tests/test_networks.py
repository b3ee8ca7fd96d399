"""Test the network jobs against brute-force implementations in plain Python."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from newsgauge.networks import actors, countries, stories
from newsgauge.operators import communities, graph
from newsgauge.operators.sql import RATING
from tests.compare import assert_same_rows, query
from tests.tables import event, write_input_tables


def shortest_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def build_undirected_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def reference_page_rank(weights: Counter, iterations: int) -> list[tuple]:
    weight_in, weight_out = Counter(), Counter()
    for (a, b), weight in weights.items():
        weight_out[a] += weight
        weight_in[b] += weight
    nodes = {*weight_in, *weight_out}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in nodes if not weight_out[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (a, b), weight in weights.items():
            contributions[b] += scores[a] * weight / weight_out[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, scores[node], weight_in[node], weight_out[node]) for node in nodes]


def test_story_clusters_match_brute_force(spark, data_dir):
    rows = query(data_dir, "SELECT globaleventid, evntname FROM mention_feed")
    mention_counts = Counter(event_id for event_id, _ in rows if event_id is not None)
    adjacency = build_undirected_adjacency(
        (row[0], ("article", row[1])) for row in rows if None not in row
    )
    expected = {}
    for root in sorted(mention_counts):
        if root not in expected:
            story = [
                node
                for node in shortest_distances(adjacency, root)
                if node in mention_counts
            ]
            totals = (root, len(story), sum(mention_counts[member] for member in story))
            expected.update({member: (member, *totals) for member in story})
    assert_same_rows(stories.story_clusters(spark, data_dir), expected.values())


def test_connected_components_converges_quickly_on_long_ordered_chains(
    spark, monkeypatch
):
    calls = []
    original = graph.materialize_counted
    monkeypatch.setattr(
        graph, "materialize_counted", lambda df: calls.append(1) or original(df)
    )
    chains_df = (
        spark.range(1000).filter("id != 600").selectExpr("id AS a", "id + 1 AS b")
    )
    expected = [(node, 0 if node <= 600 else 601) for node in range(1001)]
    assert_same_rows(graph.connected_components(chains_df), expected)
    assert len(calls) < 25


def test_influence_matches_brute_force(spark, data_dir):
    sql = "SELECT actorname, actor2name FROM event_feed WHERE actorname <> actor2name"
    edges = query(data_dir, sql)
    expected = reference_page_rank(Counter(edges), 20)
    assert_same_rows(actors.actor_influence_rank(spark, data_dir), expected)


def test_hub_sharding_preserves_page_rank_scores(spark, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 7)
    rng = Random(1)
    sources = [rng.choice([0, rng.randrange(40)]) for _ in range(400)]
    weights = Counter((source, rng.randrange(1, 90)) for source in sources)
    edges = pa.Table.from_pylist(
        [{"a": a, "b": b, "weight": n} for (a, b), n in weights.items()]
    )
    scores_df = graph.page_rank(spark.createDataFrame(edges), 3)
    assert_same_rows(scores_df, reference_page_rank(weights, 3))


def reference_exposure(input_dir: str) -> list[tuple]:
    hostile_events = query(
        input_dir,
        f"""SELECT actorname, actor2name, {RATING} AS rating FROM event_feed
            WHERE actorname <> actor2name AND rating < 0""",
    )
    adjacency = build_undirected_adjacency((a, b) for a, b, _ in hostile_events)
    nearest = {}
    for origin in {
        name for *pair, rating in hostile_events if rating <= -9 for name in pair
    }:
        for actor, hops in shortest_distances(adjacency, origin).items():
            nearest[actor] = min(nearest.get(actor, (hops, origin)), (hops, origin))
    return [(actor, *nearest.get(actor, (None, None))) for actor in adjacency]


def test_exposure_matches_brute_force(spark, data_dir):
    assert_same_rows(
        actors.conflict_exposure_hops(spark, data_dir), reference_exposure(data_dir)
    )


def test_exposure_follows_long_chains_and_breaks_ties_by_name(spark, tmp_path):
    chain = ["Z", *(f"M{step}" for step in range(15)), "A"]
    edges = [
        *((a, b, "-1") for a, b in zip(chain, chain[1:])),
        ("Y", "Z", "-9"),
        ("A", "B", "-10"),
    ]
    edges += [("far", "away", "-8.9"), ("far", "A", "0")]
    events = [
        event(actorname=a, actor2name=b, goldsteinscale=rating)
        for a, b, rating in edges
    ]
    input_dir = write_input_tables(tmp_path, event_feed=events)
    exposure = actors.conflict_exposure_hops(spark, input_dir).collect()
    assert {("M7", 8, "A"), ("M6", 7, "Z"), ("far", None, None)} <= set(exposure)
    assert_same_rows(exposure, reference_exposure(input_dir))


class Modularity:
    """Reference implementation of modularity over a Counter of undirected edge weights."""

    def __init__(self, weights: Counter):
        self.ties = weights
        self.total = weights.total()
        self.degrees = Counter()
        for pair, weight in weights.items():
            self.degrees.update(dict.fromkeys(pair, weight))

    def _group_degrees(self, labels: dict) -> Counter:
        totals = Counter()
        for node, degree in self.degrees.items():
            totals[labels[node]] += degree
        return totals

    def of(self, labels: dict) -> float:
        intra_weight = sum(
            weight for (a, b), weight in self.ties.items() if labels[a] == labels[b]
        )
        expected = sum(
            (d / (2 * self.total)) ** 2 for d in self._group_degrees(labels).values()
        )
        return intra_weight / self.total - expected

    def by_greedy_merging(self) -> float:
        labels = {node: node for node in self.degrees}
        while True:
            degrees, pair_weights = self._group_degrees(labels), Counter()
            for pair, weight in self.ties.items():
                pair_weights[frozenset(labels[node] for node in pair)] += weight
            gains = {
                (g, h): pair_weights[frozenset((g, h))]
                - degrees[g] * degrees[h] / (2 * self.total)
                for g, h in combinations(degrees, 2)
            }
            if max(gains.values(), default=0) <= 0:
                return self.of(labels)
            target, source = max(gains, key=gains.get)
            labels = {
                node: target if label == source else label
                for node, label in labels.items()
            }


def assert_good_communities(weights: Counter, rows: list) -> None:
    modularity = Modularity(weights)
    labels = {node: label for node, _, label in rows}
    assert_same_rows([row[:2] for row in rows], modularity.degrees.items())
    assert all(
        label <= node and labels[label] == label for node, label in labels.items()
    )
    score = modularity.of(labels)
    assert score >= 0.9 * modularity.by_greedy_merging() - 1e-12
    for node in labels:
        for target in {*labels.values(), "a new bloc"}:
            assert modularity.of({**labels, node: target}) <= score + 0.001


def test_bloc_modularity_is_near_greedy_baseline_and_locally_optimal(spark, data_dir):
    edges = query(
        data_dir,
        f"""SELECT least(cntrycd, actor2countrycode) AS a, greatest(cntrycd, actor2countrycode) AS b
            FROM event_feed WHERE cntrycd <> actor2countrycode AND {RATING} > 0
            AND a IN (SELECT cntrycd FROM country_codes)
            AND b IN (SELECT cntrycd FROM country_codes)""",
    )
    assert_good_communities(
        Counter(edges), countries.country_blocs(spark, data_dir).collect()
    )


def test_node_moves_refine_merged_communities(spark, monkeypatch):
    rng = Random(3)
    moved = []
    move_nodes = communities._Search.move_nodes
    monkeypatch.setattr(
        communities._Search,
        "move_nodes",
        lambda self: moved.append(move_nodes(self)) or moved[-1],
    )
    weights = Counter(tuple(sorted(rng.sample(range(24), 2))) for _ in range(120))
    edges = pa.Table.from_pylist(
        [{"a": a, "b": b, "weight": n} for (a, b), n in weights.items()]
    )
    communities_df = communities.find_communities(spark.createDataFrame(edges))
    assert_good_communities(weights, communities_df.collect())
    assert any(moved)


def test_country_blocs_scales_to_thousands_of_countries(spark, tmp_path):
    codes = [f"{number:04}" for number in range(2400)]
    triangles = [
        pair for i in range(0, 2400, 3) for pair in combinations(codes[i : i + 3], 2)
    ]
    input_dir = write_input_tables(
        tmp_path,
        country_codes=[{"cntrycd": code} for code in codes],
        event_feed=[event(cntrycd=a, actor2countrycode=b) for a, b in triangles],
    )
    expected = [(code, 2, codes[i - i % 3]) for i, code in enumerate(codes)]
    assert_same_rows(countries.country_blocs(spark, input_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        stories.story_clusters,
        actors.actor_influence_rank,
        actors.conflict_exposure_hops,
        countries.country_blocs,
    ],
    ids=lambda job: job.__name__,
)
def test_graph_without_edges_returns_no_rows(spark, tmp_path, job):
    assert (
        job(spark, write_input_tables(tmp_path, event_feed=[event()])).collect() == []
    )
