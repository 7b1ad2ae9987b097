"""Dense ids and global ranks: exact against a brute-force numbering, independent of how rows are split."""

import random

from pomill.operators.keys import assign_ids, rank_descending


def rows_with_repeats():
    rng = random.Random(7)
    base = [(rng.choice(["a", "b", "B", "é", None, ""]), rng.randint(0, 5), rng.choice([None, "x", "y"])) for _ in range(120)]
    hot = [("a", 1, "x")] * 200  # a large group of identical rows
    return base + hot


def brute_force(rows):
    key = lambda r: tuple((v is None, "" if v is None else v) for v in r)
    return [(i + 1,) + r for i, r in enumerate(sorted(rows, key=key))]


def test_assign_ids_matches_sorted_numbering(spark):
    rows = rows_with_repeats()
    df = spark.createDataFrame(rows, "a string, b int, c string")
    got = sorted(tuple(r) for r in assign_ids(df, "row_id", ["a", "b", "c"]).collect())
    assert got == brute_force(rows)


def test_assign_ids_independent_of_partitioning(spark):
    rows = rows_with_repeats()
    df = spark.createDataFrame(rows, "a string, b int, c string")
    results = [
        sorted(tuple(r) for r in assign_ids(df.repartition(n), "row_id", ["a", "b", "c"], partitions=p).collect())
        for n, p in ((1, 1), (7, 3), (3, 11))
    ]
    assert results[0] == results[1] == results[2]


def test_assign_ids_overwrites_supplied_id(spark):
    df = spark.createDataFrame([(99, "b"), (99, "a")], "id long, v string")
    assert [tuple(r) for r in assign_ids(df, "id", ["v"]).orderBy("id").collect()] == [(1, "a"), (2, "b")]


def test_rank_descending_has_gaps_after_ties(spark):
    values = [5, 9, 9, 1, 5, 5, 7, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rnk for r in rank_descending(df, "v").collect()}
    expected = {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    assert assign_ids(df, "row_id", ["v"]).count() == 0
