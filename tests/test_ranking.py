from pyspark.sql import functions as F

from piste.operators.ranking import count_below, numbered


def test_positions_equal_a_plain_sort(spark):
    rows = [(None if k % 5 == 0 else f"g{k % 3}", k * 7919 % 1009) for k in range(900)]
    df = spark.createDataFrame(rows, "kind string, value long").repartition(5)
    found = numbered(df, ["kind"], [F.desc("value")]).collect()
    groups = {}
    for kind, value in rows:
        groups.setdefault(kind, []).append(value)
    want = {(g, v, i, len(vs)) for g, vs in groups.items() for i, v in enumerate(sorted(vs, reverse=True))}
    assert {tuple(r) for r in found} == want and len(found) == len(rows)


def test_whole_table_equal_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "value long")
    assert sorted(tuple(r) for r in numbered(df, [], ["value"]).collect()) == [(0, 0, 4), (1, 1, 4), (1, 2, 4), (1, 3, 4)]
    assert numbered(df.where("value > 5"), [], ["value"]).count() == 0


def test_counts_below_points(spark):
    values = [k * 31 % 97 for k in range(500)] + [50] * 300 + [None]
    points = [-1, 0, 50, 50, 51, 96, 97, 1000, None]
    found = count_below(spark.createDataFrame([(v,) for v in values], "v long").repartition(6), spark.createDataFrame([(p,) for p in points], "p long"))
    found = {r.point: r.below for r in found.collect()}
    assert {p: found[p] for p in points if p is not None} == {p: sum(v < p for v in values if v is not None) for p in points if p is not None}
