"""Tables in parts: an update writes only the parts that its keys fall into."""

from __future__ import annotations

from podium.sinks.parts import read_note, read_parts, update_parts, write_note
from podium.streaming.roster_stream import publish_upsert, read_published


def test_only_touched_parts_are_written(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, "new") for i in ids], "id long, v string")
    add = lambda standing, new: new if standing is None else standing.unionByName(new)
    first = update_parts(spark, {}, rows(*range(100)), ["id"], 8, f"{scratch}/a", add)
    second = update_parts(spark, first, rows(3), ["id"], 8, f"{scratch}/b", add)
    assert len(first) == 8 and sum(first[p] != second[p] for p in first) == 1
    assert read_parts(spark, second).count() == 101 and read_parts(spark, first).count() == 100
    assert read_parts(spark, {}) is None


def test_upserts_in_parts_replace_rows(spark, scratch):
    sink = publish_upsert(scratch, ["id"], parts=4)
    for batch, ids in enumerate(([1, 2, 3, None], [3, 4], [])):
        sink(spark.createDataFrame([(i, batch) for i in ids], "id long, batch int"), batch)
    assert sorted(map(tuple, read_published(spark, scratch).na.fill(-1).collect())) == [(-1, 0), (1, 0), (2, 0), (3, 1), (4, 1)]


def test_notes_are_written_once(spark, scratch):
    assert read_note(spark, f"{scratch}/note") is None
    assert write_note(spark, f"{scratch}/note", {"é": [1]})
    assert not write_note(spark, f"{scratch}/note", {})
    assert read_note(spark, f"{scratch}/note") == {"é": [1]}
