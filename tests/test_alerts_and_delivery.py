"""Stateful streams against the same rules applied to all readings at once."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from stationlake.streaming import delivery

START = datetime(2024, 5, 1)
READING = "station_id bigint, ts_utc timestamp, bikes int"


def _arrive(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _expected(readings):
    """Alerts by going through each station's readings in order."""
    stations, latest, patience = {}, max(row[1] for row in readings), timedelta(minutes=30)
    for station, time, bikes in readings:
        stations.setdefault(station, {})[time] = max(bikes, stations.get(station, {}).get(time, 0))
    found = set()
    for station, seen in stations.items():
        since = None
        for time in sorted(seen):
            if seen[time] == 0:
                since = since or time
            elif since:
                if time - since > patience:
                    found |= {(station, since, "empty", since + patience), (station, since, "recovered", time)}
                since = None
        if since and latest >= since + patience:
            found.add((station, since, "empty", since + patience))
    return found


def test_delivery_equals_a_batch_computation(spark, tmp_path):
    draw = random.Random(3)
    sent = [(station, START + timedelta(minutes=5 * poll)) for poll in range(60) for station in (1, 2, 3)]
    delays = [0, 40, 7200, 7201, -5, 300]
    landed = [(*row, row[1] + timedelta(seconds=draw.choice(delays))) for row in sent if draw.random() < 0.8 for _ in range(draw.choice([1, 1, 2]))]
    sent += draw.sample(sent, 20)
    last = spark.createDataFrame([(max(row[1] for row in sent),), (max(row[2] for row in landed),)], "at timestamp")
    mark = tuple(delivery.end_mark(spark, last).first())
    folders = {name: str(tmp_path / name) for name in ("sent", "landed", "settled", "checkpoint")}

    def run():
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folders[name])
                   for name, schema in (("sent", delivery.MESSAGES), ("landed", delivery.LANDINGS))]
        delivery.run_delivery(*streams, folders["settled"], folders["checkpoint"]).awaitTermination()
        return delivery.read_settled(spark, folders["settled"])

    sent, landed = sorted(sent, key=lambda row: row[1]), sorted(landed, key=lambda row: row[2])
    for rows, schema, name in ((sent, delivery.MESSAGES, "sent"), (landed, delivery.LANDINGS, "landed")):
        for part in range(3):
            _arrive(spark, rows[part * len(rows) // 3:(part + 1) * len(rows) // 3], schema, folders[name])
    early = run()
    # Most lost messages are settled before the streams end.
    assert early.where("landed_at IS NULL").count() > 0
    _arrive(spark, [mark[:2]], delivery.MESSAGES, folders["sent"])
    _arrive(spark, [mark], delivery.LANDINGS, folders["landed"])
    found = {row.hour: tuple(row[1:]) for row in delivery.delivery_delays(run()).collect()}
    want = {}
    for message in set(sent):
        times = [(row[2] - row[1]).total_seconds() for row in landed if row[:2] == message and 0 <= (row[2] - row[1]).total_seconds() <= 7200]
        want.setdefault(message[1].replace(minute=0), []).append(min(times, default=None))
    assert found.keys() == want.keys()
    for hour, delays in want.items():
        seen = [delay for delay in delays if delay is not None]
        assert found[hour][:3] == (len(delays), len(seen), len(delays) - len(seen))
        assert abs(found[hour][3] - sum(seen) / len(seen)) < 1e-6 and found[hour][4] == max(seen)
