"""Tables stored by part: only changed parts are built and written."""

import uuid

from qualis.sources.catalog import read_parts, store_by_part


def test_only_changed_parts_are_rewritten(spark):
    name = f"parts.t{uuid.uuid4().hex}"
    built = []

    def build(rows):
        return rows.withColumn("twice", rows["v"] * 2)

    def store(rows):
        table = spark.createDataFrame(rows, "q string, v long")
        changed = store_by_part(table, name, "q", build)
        built.append(changed)
        expected = sorted(((q, v, v and v * 2) for q, v in rows), key=str)
        assert sorted(map(tuple, read_parts(spark, name).collect()), key=str) == expected
        return changed

    rows = [("a", 1), ("a", 1), ("b", None), ("it's /odd\\", 3), (None, 4)]
    assert sorted(store(rows)) == ["", "a", "b", "it's /odd\\"]
    assert store(rows[::-1]) == []
    assert store([*rows, ("b", 2)]) == ["b"]
    assert store([("a", 1), *rows[2:]]) == ["a", "b"]  # a repeat less counts as a change
    assert store(rows[2:]) == ["a"]
    assert store([]) == ["", "b", "it's /odd\\"]
