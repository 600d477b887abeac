"""Build source tables for tests, from hand-written rows or as a dirty copy of the sample data."""

import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Fake secrets used with the sample tables.
SAMPLE_SECRETS = {
    "JOINTSTATS_SALT": "fixture-salt",
    "JOINTSTATS_NEW_SALT": "rotated-salt",
    "JOINTSTATS_RETIRED_SALTS": "retired-salt-1\nretired-salt-2",
    "JOINTSTATS_KEY": "sample-encryption-key",
}

# Non-nullable columns of each source table.
REQUIRED_COLUMNS = {
    "merchant_users": {"id"},
    "merchant_orders": {"order_id", "loaded_at"},
    "merchant_order_items": {"id"},
    "provider_users": {"provider_user_id", "email"},
    "provider_transactions": {"transaction_id", "order_id", "provider_user_id"},
    "provider_load_lines": {"line_id", "file_name", "target_table", "landed_at"},
    "support_notes": {"note_id"},
    "case_notes": {"case_id"},
    "sensitive_terms": {"term_id"},
    "share_query_log": {"log_id", "logged_at"},
    "share_listings": {"listing_id", "share_kind", "owner_org"},
    "staff_entitlements": set(),
    "template_requests": {"request_id"},
    "documents": {"doc_id"},
}

TABLES_WITH_DUPLICATES = (
    "merchant_users",
    "merchant_order_items",
    "provider_transactions",
    "share_query_log",
    "staff_entitlements",
)

# Synthetic edge cases per column, as (fraction of rows to overwrite, replacement values).
EDGE_CASE_VALUES = {
    "merchant_users": {
        "email": (0.01, ["", "nobody", "a@b@c.example", " padded@example.com "]),
        "country": (0.04, ["*", ""]),
        "city": (
            0.01,
            ["", " ", 'a "b", c', "two\nlines", "cr\r\nlf", "back\\slash", "null"],
        ),
        "state": (0.002, ["call +1 555 555-0100"]),
        "age": (0.01, [-11, -1, 0]),
    },
    "merchant_orders": {"user_id": (0.2, [1])},
    "merchant_order_items": {
        "order_id": (0.2, [40]),
        "sale_price": (0.002, [0.001, 1 / 3, -5.0]),
    },
    "provider_transactions": {
        "order_id": (0.1, [40]),
        "transaction_amount": (0.0005, [float("nan"), float("inf"), float("-inf")]),
    },
    "provider_load_lines": {
        "target_table": (0.01, ["provider_users", "provider_transactions", "refunds"]),
        "line_text": (0.005, ["\t", "null", "{}", '{"order_id": 1} {"order_id": 2}']),
    },
    "share_query_log": {
        "subscriber_email": (0.3, ["busy@example.com"]),
        "bytes_processed": (0.02, [-5, 0, 10**11]),
        "epsilon": (0.3, [-1.0, 0.1, 0.3, 3.0, 3.5, float("nan")]),
        "join_columns": (0.05, [[None], ["hashed_email", None], []]),
    },
    "share_listings": {
        "share_kind": (0.2, ["Open", "open"]),
        "subscribers": (0.2, [[None, "busy@example.com"], [None]]),
        "routine_name": (0.1, ["provider_users"]),
    },
    "staff_entitlements": {"country": (0.15, ["*", ""])},
    "template_requests": {"country": (0.1, ["*", ""])},
}


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a source table."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def append_rows(
    template_dir: str, output_dir: Path, rows_by_table: dict[str, list[dict]]
) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for table in REQUIRED_COLUMNS:
        path = output_dir / f"{table}.parquet"
        if table in rows_by_table or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pq.read_schema(Path(template_dir) / path.name)
            arrow_table = pa.Table.from_pylist(rows_by_table.get(table, []), schema)
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(output_dir)


def write_dirty_tables(data_dir: str, output_dir: Path) -> str:
    """Write shuffled copies of the tables with edge-case values, nulls and duplicate rows."""
    rng = random.Random(7)
    rows_by_table = {}
    for table in REQUIRED_COLUMNS:
        rows = [_perturb_row(table, row) for row in read_rows(data_dir, table)]
        if table in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        rows_by_table[table] = rows
    return append_rows(data_dir, output_dir, rows_by_table)


def _perturb_row(table: str, row: dict) -> dict:
    """Inject edge-case values and nulls. The row seeds the RNG, so duplicates stay identical."""
    rng = random.Random(repr(row))
    for column, (fraction, values) in EDGE_CASE_VALUES.get(table, {}).items():
        if rng.random() < fraction:
            row[column] = rng.choice(values)
    for column in row:
        if column not in REQUIRED_COLUMNS[table] and rng.random() < 0.04:
            row[column] = None
    return row
