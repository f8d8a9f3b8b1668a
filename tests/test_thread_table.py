"""The live thread table against a plain grouping of all messages."""

import datetime as dt
import random

from deskstat.streaming import thread_table

_MESSAGE = "mailbox string, archive_year int, thread_key string, sent_at timestamp_ntz"


def _messages(rng, count):
    start = dt.datetime(2024, 1, 1)
    return [("desk", 2024, rng.choice(["a", "b", "c", "d", None]), start + dt.timedelta(hours=rng.randrange(3000)))
            for _ in range(count)]


def _spans(rows):
    spans = {}
    for _, _, key, sent in rows:
        if key:
            first, last, n = spans.get(key, (sent, sent, 0))
            spans[key] = min(first, sent), max(last, sent), n + 1
    return spans


def test_threads_stay_current_when_batches_run_again(spark, tmp_path):
    rng, seen, path = random.Random(5), [], str(tmp_path / "threads")
    assert thread_table.current_threads(spark, path).count() == 0
    for batch_id, size in enumerate([3, 0, 4, 1, 5, 2]):
        batch = _messages(rng, size)
        seen += batch
        rows = spark.createDataFrame(batch, _MESSAGE)
        for _ in range(2 if batch_id in (2, 4) else 1):
            thread_table.add_batch(spark, rows, path, batch_id, snapshot_every=2)
        now = thread_table.current_threads(spark, path, snapshot_every=2).collect()
        assert {r.thread_key: (r.first_sent, r.last_sent, r.messages) for r in now} == _spans(seen)
        changed = thread_table.changed_threads(spark, path).where(f"batch_id = {batch_id}").collect()
        assert {r.thread_key for r in changed} == {key for _, _, key, _ in batch if key}
        assert all(r.turnaround_seconds is not None for r in changed)
