"""The port network against a direct solution of the same equations."""

import numpy as np

from berthlake.plans import queries


def test_rank_solves_the_equations(spark, sf001):
    edges = queries.port_transition_counts(spark, sf001).collect()
    ports = sorted({p for e in edges for p in (e.from_port, e.to_port)})
    at = {p: i for i, p in enumerate(ports)}
    moves = np.zeros((len(ports), len(ports)))
    for e in edges:
        moves[at[e.from_port], at[e.to_port]] = e.transitions
    out = moves.sum(1, keepdims=True)
    step = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(ports))
    wanted = np.linalg.solve(np.eye(len(ports)) - 0.85 * step.T, np.full(len(ports), 0.15 / len(ports)))
    found = sorted(queries.port_network_rank(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(1, len(ports) + 1))
    np.testing.assert_allclose([r.rank_value for r in found], [wanted[at[r.porto_atracacao]] for r in found], atol=1e-10)
    assert [r.rank_value for r in found] == sorted((r.rank_value for r in found), reverse=True)


def test_rank_with_dead_end_and_without_moves(spark):
    """Calls made up for the test: one vessel goes from A to B, where nothing leaves."""
    from berthlake.operators.vessels import port_network_components, port_network_rank
    calls = spark.createDataFrame([("1", "A", "01/01/2024 00:00:00"), ("1", "B", "02/01/2024 00:00:00"),
                                   ("2", "C", "01/01/2024 00:00:00")],
                                  "numero_do_imo string, porto_atracacao string, data_chegada string")
    calls = calls.selectExpr("*", "data_chegada as data_atracacao", "data_chegada as data_desatracacao",
                             "porto_atracacao as id_atracacao")
    a, b = 1 / (2 + 0.85), 1.85 / (2 + 0.85)
    found = {r.porto_atracacao: r.rank_value for r in port_network_rank(calls).collect()}
    assert set(found) == {"A", "B"} and abs(found["A"] - a) < 1e-10 and abs(found["B"] - b) < 1e-10
    assert port_network_rank(calls.where("numero_do_imo = '2'")).collect() == []
    assert sorted(map(tuple, port_network_components(calls).collect())) == [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)]


def test_long_chain_is_one_component(spark):
    from berthlake.operators.components import connected
    chain = [(f"p{i:03}", f"p{i + 1:03}") for i in range(0, 40)]
    edges = spark.createDataFrame(chain + [("x", "y"), ("y", "x"), ("z", "z"), ("x", "y")], "a string, b string")
    found = {r.id: r.component for r in connected(edges).collect()}
    assert found == {f"p{i:03}": "p000" for i in range(41)} | {"x": "x", "y": "x"}
