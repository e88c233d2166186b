"""Writing input files for streaming tests, one file per micro-batch."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

TOPIC = pa.schema([
    ("topic_partition", pa.int32()), ("log_offset", pa.int64()), ("log_time", pa.timestamp("us", tz="UTC")),
    ("msg_key", pa.binary()), ("msg_value", pa.binary()),
])
CASTS = pa.schema([
    ("ballot_id", pa.int64()), ("voter_id", pa.string()), ("candidate_id", pa.string()),
    ("voting_time", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")),
])


def write_batch_file(folder: str, index: int, rows: list[tuple], schema: pa.Schema) -> str:
    """Write one parquet file; files written later sort after earlier ones."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(col), type=f.type) for f, col in zip(schema, columns)}, schema=schema)
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    time.sleep(0.05)
    return path
