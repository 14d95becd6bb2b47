import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from folioscope.session import build_session
from folioscope.sources.schemas import SCHEMAS

pytest.register_assert_rewrite("tests.support")

# Columns that are never null in the source feeds, and tables whose first column is a unique key.
NON_NULL_COLUMNS = {
    "customer_info": {"cust_no"},
    "cache_changes": {"change_id", "cache_key", "command", "member", "changed_at"},
    "score_bands": {"band_id", "card", "factor", "op", "points"},
    "campaigns": {"task_id", "algorithm_id"},
    "algorithms": set(SCHEMAS["algorithms"].names),
    "campaign_deliveries": {"delivery_id", "task_id"},
    "campaign_responses": {"delivery_id"},
}
LOAD_DATE_COLUMNS = {"etl_dt", "ds", "init_date"}
KEYED_TABLES = {"customer_info", "score_bands", "campaigns", "algorithms"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so test with one that has daylight saving time.
            "spark.sql.session.timeZone": "America/Santiago",
            # Keep small datasets in several partitions, so that the tests exercise partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(test_data, tmp_path_factory) -> str:
    """Write deliberately corrupted input tables with nulls, duplicate rows, swapped values and incorrect load dates."""
    folder = tmp_path_factory.mktemp("dirty")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(test_data / "sf0.01" / f"{name}.parquet")
        if name == "campaign_deliveries":
            # Deduplicate first, because rows with the same id must remain exact duplicates.
            table = table.take(np.unique(table["delivery_id"], return_index=True)[1])
        elif name == "campaigns":
            # Replicate the campaigns, so that some of every type are still due after corruption.
            table = pa.concat_tables([table] * 3).set_column(
                0, "task_id", pa.array(range(3 * table.num_rows))
            )
        size = table.num_rows
        for index, column in enumerate(table.column_names):
            if column not in NON_NULL_COLUMNS.get(name, ()):
                row_indices = np.where(
                    rng.random(size) < 0.02,
                    rng.integers(size, size=size),
                    np.arange(size),
                )
                null_mask = rng.random(size) < (
                    0 if column in LOAD_DATE_COLUMNS else 0.02
                )
                table = table.set_column(
                    index,
                    column,
                    table[column].take(pa.array(row_indices, mask=null_mask)),
                )
        duplicates = table.filter(rng.random(size) < 0.05)
        if name == "customer_info":
            padded_keys = pc.binary_join_element_wise(
                " ", table["cust_no"].slice(0, duplicates.num_rows), ""
            )
            table = pa.concat_tables(
                [table, duplicates.set_column(0, "cust_no", padded_keys)]
            )
        elif name not in KEYED_TABLES:
            table = pa.concat_tables([table, duplicates])
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(test_data, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)
