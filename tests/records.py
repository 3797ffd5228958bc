"""Made-up topic records for tests: copies, late timestamps, reused ids, bad payloads."""

from __future__ import annotations

import datetime as dt
import random

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
ENVELOPE = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def record(partition, offset, seconds, order_id=None, amount=None, customer=None, key="auto", raw=None):
    if raw is None:
        fields = {"order_id": order_id, "amount": amount, "customer_id": customer}
        body = ", ".join(f'"{k}": {v}' for k, v in fields.items() if v is not None)
        raw = ("{" + body + "}").encode()
    if key == "auto":
        key = f"order-{order_id}" if order_id is not None else None
    key_bytes = key.encode() if isinstance(key, str) else key
    return (key_bytes, raw, "orders", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def random_records(seed: int, n: int, partitions: int = 3):
    """Made-up topic records with copies, late timestamps, reused ids and bad payloads."""
    rng = random.Random(seed)
    rows = []
    next_offset = {p: 1000 * p for p in range(partitions)}
    clock = 0
    for i in range(n):
        p = rng.randrange(partitions)
        clock += rng.randint(1, 30)
        seconds = clock - (rng.randint(60, 4000) if rng.random() < 0.05 else 0)
        order_id = rng.randint(1, n // 3)
        roll = rng.random()
        if roll < 0.05:
            row = record(p, next_offset[p], seconds, key="hello", raw=b"Hello!")
        elif roll < 0.1:
            row = record(p, next_offset[p], seconds, order_id=order_id, customer=rng.choice([7, 8, 9]))
        else:
            customer = 7 if rng.random() < 0.3 else rng.randint(10, 40)
            row = record(p, next_offset[p], seconds, order_id=order_id, amount=rng.randint(2, 30), customer=customer)
        next_offset[p] += 1
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    rng.shuffle(rows)
    return rows
