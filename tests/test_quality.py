from folioscope.config import Settings
from folioscope.jobs import quality as jobs
from folioscope.operators import quality
from folioscope.sources.inputs import FileInputs
from folioscope.sources.warehouse import Warehouse
from tests.support import AS_OF, MadeUpInputs, days_ago, make_raw_table, rows


def test_input_readiness_reports_missing_tables_columns_and_values(spark, tmp_path):
    inputs = FileInputs(spark, tmp_path)
    clicks_df = make_raw_table(
        spark, "app_clicks", [{"cust_no": ""}, {"cust_no": None}]
    )
    clicks_df.drop("ds").write.parquet(inputs.path("app_clicks"))
    required_columns = {
        "app_clicks": ["cust_no", "event_time", "ds"],
        "fund_trades": ["app_amt"],
    }
    assert rows(quality.check_input_readiness(inputs, required_columns)) == [
        ("app_clicks", "cust_no", True, 1, True),
        ("app_clicks", "ds", False, 0, False),
        ("app_clicks", "event_time", True, 0, False),
        ("fund_trades", "app_amt", False, 0, False),
    ]


def test_rows_failing_reconciliation_are_quarantined(spark, tmp_path):
    pnl = [
        {
            "current_position_asset": 110,
            "current_debt": 5,
            "d_asset_in": 100,
            "d_asset_out": 2,
            "d_profit": 7,
        },
        {"d_profit": -0.01},
        {"d_profit": 2},
        {"d_profit": 9, "current_debt": None},
        {"d_profit": None, "occur_date": 200911},
        {"d_profit": 9, "cust_no": " "},
    ]
    report_df = jobs.pnl_reconciliation(
        spark,
        MadeUpInputs(spark, security_pnl=pnl),
        AS_OF,
        Settings(warehouse=str(tmp_path)),
    )
    assert rows(report_df) == [(AS_OF, 2, 1, 2, 1, 2.01)]
    quarantine_df = (
        Warehouse(spark, tmp_path).table("pnl_quarantine").read_snapshot(AS_OF)
    )
    assert rows(quarantine_df.groupBy("row_class").count()) == [
        ("incomplete", 1),
        ("unbalanced", 2),
        ("unusable", 2),
    ]


def test_load_quality_metrics_detect_duplicates_on_raw_values(spark):
    late_record = {"request_date": days_ago(35), "etl_dt": AS_OF, "occur_bal": None}
    transfers = [
        late_record,
        late_record,
        {**late_record, "cust_no": "a "},
        {},
        {"request_date": 0, "etl_dt": days_ago(1)},
    ]
    metrics_df = quality.compute_load_quality_metrics(
        make_raw_table(spark, "bank_transfers", transfers), "request_date"
    )
    assert rows(metrics_df) == [
        (days_ago(1), 1, 1, 0, None, 0),
        (AS_OF, 4, 0, 3, 35, 1),
    ]
