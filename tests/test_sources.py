"""Input readers enforce the declared schemas."""

import os
import tempfile

import pandas as pd
import pytest

from ticketlake.plans import ingest
from ticketlake.sources.tables import SchemaMismatch, read_table


def test_declared_schema_is_enforced(spark):
    folder = tempfile.mkdtemp(prefix="bad-", dir="/tmp")
    # Made-up panel rows whose week column arrives as text.
    pd.DataFrame(
        {"fiscal_year": [2024], "fiscal_week": ["W01"], "location_id": ["LOC_00000001"], "weekly_sale_amount": [1.0]}
    ).to_parquet(os.path.join(folder, "location_weekly_sales.parquet"), index=False)
    with pytest.raises(SchemaMismatch, match="fiscal_week"):
        read_table(spark, folder, "location_weekly_sales")
    with pytest.raises(SchemaMismatch):
        ingest.load_location_sales(spark, folder)


def test_missing_column_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="bad-", dir="/tmp")
    pd.DataFrame({"claim_id": ["c1"]}).to_parquet(os.path.join(folder, "retailer_claims.parquet"), index=False)
    with pytest.raises(SchemaMismatch, match="missing column location_id"):
        read_table(spark, folder, "retailer_claims")
