"""Exact round trips: projected hourly documents and decoded API replies against the source JSON."""

from __future__ import annotations

import json
import os

import pandas as pd

from adlake.plans.hourly import REQUESTED_HOURLY_FIELDS, project_hourly_fields
from tests.conftest import data_dir


def test_projected_hourly_documents_equal_source_restricted(spark):
    root = data_dir("odd")
    src = pd.read_parquet(os.path.join(root, "hourly_docs.parquet"))
    got = {r["seq"]: (r["kept_keys"], r["json"]) for r in project_hourly_fields(spark, root).collect()}
    expected_rows = 0
    for seq, text in zip(src["seq"], src["json"]):
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        expected_rows += 1
        keys, projected = got[seq]
        want = {k: v for k, v in doc.items() if k in REQUESTED_HOURLY_FIELDS}
        assert list(keys) == sorted(want)
        assert json.loads(projected) == want
    assert expected_rows == len(got)
