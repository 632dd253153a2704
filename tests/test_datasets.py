"""Tests for declarative market dataset definitions and their ingestion."""

import json
from dataclasses import replace

import pytest

from tests.support import append_rows, assert_same_rows
from wattvane.options import JobOptions
from wattvane.plans.market.datasets import PRICES, Dataset, Field
from wattvane.plans.market.ingest import market_datasets_ingest

FLOWS = Dataset(
    name="flows",
    fields=(
        Field("Hour", "hour"),
        Field("Link", "link"),
        Field("MW", "megawatts", "double"),
    ),
    key=("hour", "link"),
    keep={"link": ["north"]},
)


def test_dataset_is_ingested_despite_invalid_pages_in_another_dataset(spark, tmp_path):
    records = [
        {"Hour": "h1", "Link": "north", "MW": "n/a"},
        {"Hour": "h1", "Link": "north", "MW": 100},
        {"Hour": "h1", "Link": "north", "MW": 120},
        {"Hour": "h1", "Link": "south", "MW": 5},
    ]
    # The truncated and failed pages are synthetic test data.
    pages = [
        ("flows", 200, json.dumps({"records": records})),
        ("prices", 200, '{"records": [{"Hour'),
        ("prices", 503, '{"records": []}'),
        ("prices", None, None),
    ]
    append_rows(
        tmp_path,
        "market_pages",
        (
            {
                "page_id": n,
                "fetch_id": n,
                "dataset": dataset,
                "http_status": status,
                "body": body,
            }
            for n, (dataset, status, body) in enumerate(pages)
        ),
    )

    options = JobOptions(output=f"{tmp_path}/out")
    keys_df = market_datasets_ingest(
        spark, str(tmp_path), options, datasets=[PRICES, FLOWS]
    )

    def read_output(table_name: str, *columns: str):
        return spark.read.parquet(f"{options.output}/{table_name}").select(*columns)

    assert_same_rows(keys_df, [("flows", "h1_north", 0, 1)])
    assert_same_rows(read_output("flows", *FLOWS.columns), [("h1", "north", 100.0)])
    assert_same_rows(
        read_output("flows_rejects", "record_pos", "reason"),
        [(0, "missing or mistyped: MW")],
    )
    assert_same_rows(
        read_output("prices_pages", "page_id", "page_problem"),
        [(1, "malformed"), (2, "error_status"), (3, "no_reply")],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"name": "../flows"},
        {"key": ()},
        {"key": ("megawatts",)},
        {"keep": {"area": ["DK1"]}},
        {"fields": (*FLOWS.fields, Field("HOUR", "other"))},
        {"fields": (*FLOWS.fields, Field("Other", "hour"))},
        {"fields": (*FLOWS.fields, Field("Other", "other", "date"))},
    ],
)
def test_rejects_invalid_dataset_definition(change):
    with pytest.raises(ValueError, match="flows"):
        replace(FLOWS, **change)
