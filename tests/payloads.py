"""The order-field rules restated in plain Python, to check the Spark parser against."""

from __future__ import annotations

import json
import re

INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*\Z", re.ASCII)
BIGINT = range(-(2**63), 2**63)


def first_pairs(pairs):
    fields = {}
    for key, value in pairs:
        fields.setdefault(key, value)
    return fields


def python_fields(value: bytes | None):
    """The order fields as the rules state them, or 'skip' where plain json cannot decide."""
    if value is None:
        return (None, None, None)
    text = value.decode("utf-8", "replace")
    stripped = text.lstrip(" \t\r\n")
    if not stripped.startswith("{"):
        return (None, None, None)
    if "'" in stripped:
        if '"' in stripped:
            return "skip"
        stripped = stripped.replace("'", '"')
    try:
        fields = json.loads(stripped, object_pairs_hook=first_pairs)
    except ValueError:
        # Not one JSON object (truncated, trailing text): nothing reads.
        return (None, None, None)

    def read(name):
        v = fields.get(name)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return v if v in BIGINT else None
        if isinstance(v, str) and INTEGER.match(v):
            number = int(v.strip())
            return number if number in BIGINT else None
        return None

    return (read("order_id"), read("amount"), read("customer_id"))
