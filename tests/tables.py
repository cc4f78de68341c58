"""Builds small input folders for tests: every table with its declared schema, mostly empty."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from rosterkit.sources.tables import SCHEMAS

T0 = dt.datetime(2021, 7, 1)

TABLES = [
    "hubs", "zip_centroids", "host_events", "participations", "contacts", "addresses", "emails",
    "phones", "optins", "merged_contacts", "responses", "roster", "dead_letters", "retry_deliveries",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def write_tables(spark, rows: dict[str, list[dict]]) -> str:
    """A new folder holding ``name.parquet`` for every input table; unnamed tables are empty."""
    folder = tempfile.mkdtemp(prefix="rosterkit-inputs-")
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def hub(name, email, zipcode="10001", radius="10", inactivity="30", events="1", stage="scheduled"):
    return {"hub": name, "hub_email": email, "spreadsheet_id": "s", "zipcode": zipcode, "search_radius": radius,
            "inactivity_threshold": inactivity, "event_threshold": events, "stage": stage}


def roster_row(hub_name, seq, email, **cells):
    row = {"hub": hub_name, "row_seq": seq, "email": email, "first_name": "", "last_name": "", "phone": "",
           "status": "", "date_joined": "01/01/2021 00:00:00", "total_signups": "", "total_attendances": "",
           "first_signup": "", "first_attendance": "", "days_since_last_signup": "",
           "days_since_last_attendance": "", "interest_form_responses": "", "data_entry_data": "",
           "zipcode": "", "birthyear": "", "source": "", "date_claimed": "", "extra": []}
    row.update(cells)
    return row


def response(hub_name, channel, seq, email, answers, **cells):
    row = {"hub": hub_name, "channel": channel, "row_seq": seq, "email": email, "date_joined": "",
           "first_name": "", "last_name": "", "phone": "", "zipcode": "", "birthyear": "",
           "answers": [{"pos": p, "question": q, "answer": a} for p, q, a in answers]}
    row.update(cells)
    return row
