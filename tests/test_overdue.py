"""Overdue alerts against judging every thread on every day, on made-up mail."""

import random
from datetime import date, datetime, timedelta

from deskstat.streaming import overdue
from deskstat.streaming.extraction import StreamLayout

SENT = "mailbox string, thread_key string, sent_at timestamp_ntz, known_on date, is_own boolean, is_final_reply boolean"
ASK, REPLY, HANDOVER = (False, False), (True, True), (True, False)


def day(number):
    return date(2024, 1, 1) + timedelta(number)


def message(thread, sent, known, kind):
    return "desk", thread, datetime(2024, 1, 1) + timedelta(sent), day(known), *kind


def day_by_day(messages, last, days):
    raised = {}
    for today in map(day, range(last + 1)):
        for thread in {row[1] for row in messages} - {None}:
            known = [row for row in messages if row[1] == thread and row[3] <= today]
            replied = max((row[2] for row in known if row[5]), default=datetime.min)
            since = min((row[2] for row in known if not row[4] and row[2] > replied), default=None)
            if since and (today - since.date()).days >= days:
                raised.setdefault(("desk", thread, since), today)
    return sorted((*key, alerted) for key, alerted in raised.items())


def raised(spark, layout):
    return sorted(map(tuple, overdue.alerts(spark, layout).collect()))


def test_late_mail_in_batches_that_cut_days_and_run_twice(spark, tmp_path):
    draw = random.Random(3)
    messages = []
    for _ in range(500):
        sent = draw.randrange(120) / 2
        known = int(sent) + draw.choice([0, 0, 1, draw.randrange(30)])
        messages.append(message(draw.choice([None, *map(str, range(40))]), sent, known, draw.choice([ASK, ASK, REPLY, HANDOVER])))
    messages += [(*row[:3], row[3] + timedelta(draw.randrange(9)), *row[4:]) for row in messages[:60]]
    messages.sort(key=lambda row: row[3])
    layout = StreamLayout(str(tmp_path))
    for batch_id, part in [(0, messages[:200]), (1, messages[200:400]), (1, messages[200:400]), (3, messages[400:])]:
        overdue.add_batch(spark, spark.createDataFrame(part, SENT), part[-1][3] - timedelta(1), layout, batch_id, days=5)
    overdue.add_batch(spark, spark.createDataFrame([], SENT), day(110), layout, 4, days=5)
    wanted = day_by_day(messages, 110, 5)
    assert len(wanted) > 60 and raised(spark, layout) == wanted


def test_a_wait_falls_due_by_the_clock_and_is_raised_once(spark, tmp_path):
    layout = StreamLayout(str(tmp_path))
    first = [message("silent", 10, 10, ASK), message("just in time", 10, 10, ASK), message("back", 5, 5, ASK)]
    # An older ask turns up and is then answered, so that the thread waits since day 5 again.
    second = [message("just in time", 40, 40, REPLY), message("back", 1, 41, ASK), message("back", 2, 43, REPLY)]
    overdue.add_batch(spark, spark.createDataFrame(first, SENT), day(39), layout, 0)
    assert [(row[1], row[3]) for row in raised(spark, layout)] == [("back", day(35))]
    overdue.add_batch(spark, spark.createDataFrame(second, SENT), day(90), layout, 1)
    assert [(row[1], row[2].day, row[3]) for row in raised(spark, layout)] == [
        ("back", 2, day(41)), ("back", 6, day(35)), ("silent", 11, day(40))]
