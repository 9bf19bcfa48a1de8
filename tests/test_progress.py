import os
import random

import pytest

from streamfold.sources.topics import stream_topic
from streamfold.streaming.progress import ReadProgress, TopicReader

from .test_streaming import land, ts

SCHEMA = "topic string, partition int, offset long"


def _ranges(positions, delivered):
    """The record that one landing after another should leave, from a plain set of positions."""
    found = []
    for topic, partition, offset in sorted(positions):
        if found and found[-1][:2] == [topic, partition] and found[-1][3] == offset - 1:
            found[-1][3] = offset
        else:
            found.append([topic, partition, offset, offset, 0])
        found[-1][4] += delivered[topic, partition, offset] - 1
    return {tuple(r) for r in found}


@pytest.mark.parametrize("range_size", [4, 1 << 20])
def test_each_message_is_passed_on_once(spark, scratch_dir, range_size):
    draw = random.Random(range_size)
    progress = ReadProgress(spark, os.path.join(scratch_dir, "record"), range_size)
    seen, delivered = set(), {}
    for batch_id in range(4):
        rows = [("t" + str(draw.randrange(2)), draw.randrange(2), draw.randrange(40)) for _ in range(50)]
        before = set(seen)
        for _ in range(2):  # the second time, the batch is replayed
            marked = progress.mark(spark.createDataFrame(rows, SCHEMA), batch_id)
            passed = [tuple(r)[:3] for r in marked.where("fresh").collect()]
            assert len(passed) == len(set(passed)) and set(passed) == set(rows) - before
            assert marked.count() == len(rows)
            progress.note(marked, batch_id)
        seen |= set(rows)
        for r in rows:
            delivered[r] = delivered.get(r, 0) + 1
        assert {tuple(r) for r in progress.ranges().collect()} == _ranges(seen, delivered)


def test_reader_skips_what_is_landed_again(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    reader = TopicReader(spark, os.path.join(scratch_dir, "reader"))
    rows = [(b"x", "t", 0, k, ts(0, k)) for k in (0, 1, 2, 5)]  # made-up messages; offsets 3 and 4 come later
    land(spark, rows + rows[:1], f"{landing}/b1")
    reader.run(stream_topic(spark, landing))
    assert [tuple(r)[2:] for r in reader.progress.ranges().orderBy("first_offset").collect()] == [(0, 2, 1), (5, 5, 0)]
    land(spark, rows + [(b"y", "t", 0, 3, ts(1, 0)), (b"y", "t", 0, 4, ts(1, 1))], f"{landing}/b2")
    reader.run(stream_topic(spark, landing))
    assert sorted(r.offset for r in reader.messages().collect()) == list(range(6))
    assert [tuple(r)[2:] for r in reader.progress.ranges().collect()] == [(0, 5, 5)]
