"""Declared schemas of the input tables.

`occur_date` is the business date, `etl_dt` and `ds` are load dates, and `init_date` is the snapshot date.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 2)
COMPACT_DATE = IntegerType()
LOCAL_TIME = TimestampNTZType()

# P&L feed measures: closing balances, opening balances and daily amounts. "Midway" assets are assets in transit.
PNL_MEASURES = (
    "current_position_asset",
    "current_midway_asset",
    "current_debt",
    "d_begin_position",
    "d_begin_midway_asset",
    "d_begin_debt",
    "d_asset_in",
    "d_asset_out",
    "d_profit",
)

# An account's stock value columns: four markets, stocks held on margin, and an adjustment.
STOCK_VALUES = ("stk_gp_jz", "stk_gz_jz", "stk_hgt", "stk_sgt", "stk_rz", "amend_amt")


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customer_info": _table(
        cust_no=TEXT,
        open_date=TEXT,
        close_date=TEXT,
        cust_status=TEXT,
        is_org=TEXT,
        education_level=TEXT,
        profession=TEXT,
        risk_tolerance=TEXT,
        max_net_asset=MONEY,
        evaluate_value=TEXT,
    ),
    "account_assets": _table(
        cust_no=TEXT,
        occur_date=DATE,
        etl_dt=DATE,
        asset_jz=MONEY,
        asset_rz=MONEY,
        net_asset_rz=MONEY,
        **dict.fromkeys(STOCK_VALUES, MONEY),
    ),
    "security_pnl": _table(
        cust_no=TEXT,
        sec_code=TEXT,
        occur_date=COMPACT_DATE,
        etl_dt=DATE,
        **dict.fromkeys(PNL_MEASURES, MONEY),
    ),
    "stock_holdings": _table(
        cuid=TEXT,
        cust_no=TEXT,
        sec_code=TEXT,
        sec_type=TEXT,
        occur_date=DATE,
        etl_dt=DATE,
        stock_balance=MONEY,
        stock_asset=MONEY,
        cost_amount=MONEY,
    ),
    "fund_holdings": _table(
        cust_no=TEXT,
        fund_code=TEXT,
        occur_date=DATE,
        etl_dt=DATE,
        stock_balance=MONEY,
        stock_asset=MONEY,
    ),
    "fund_trades": _table(
        cust_no=TEXT,
        fund_code=TEXT,
        business_code=TEXT,
        occur_date=DATE,
        etl_dt=DATE,
        app_amt=MONEY,
        cfm_amt=MONEY,
    ),
    "bank_transfers": _table(
        cust_no=TEXT,
        request_type=TEXT,
        return_info=TEXT,
        request_date=COMPACT_DATE,
        etl_dt=DATE,
        occur_bal=MONEY,
    ),
    "app_clicks": _table(
        cust_no=TEXT, category=TEXT, item_code=TEXT, event_time=LOCAL_TIME, ds=DATE
    ),
    "cache_changes": _table(
        change_id=LongType(),
        cache_key=TEXT,
        command=TEXT,
        member=TEXT,
        score=DecimalType(18, 4),
        field_value=TEXT,
        changed_at=LOCAL_TIME,
    ),
    "instrument_tags": _table(
        code=TEXT,
        species_type=TEXT,
        tag_type=TEXT,
        tag_value=TEXT,
        weight=DecimalType(6, 4),
        init_date=DATE,
    ),
    "index_returns": _table(
        secucode=TEXT, tradedate=DATE, chg_1y=DecimalType(10, 4), init_date=DATE
    ),
    "score_bands": _table(
        band_id=LongType(),
        card=TEXT,
        factor=TEXT,
        op=TEXT,
        text_value=TEXT,
        num_value=MONEY,
        points=DecimalType(6, 2),
    ),
    "campaigns": _table(
        task_id=LongType(),
        task_name=TEXT,
        trigger_type=TEXT,
        task_sdate=DATE,
        task_edate=DATE,
        client_scope=TEXT,
        reject_client=TEXT,
        algorithm_id=LongType(),
        fund_codes=ArrayType(TEXT),
        recom_num_up=IntegerType(),
        is_del=TEXT,
    ),
    "algorithms": _table(
        algorithm_id=LongType(),
        algorithm_name=TEXT,
        algorithm_version=TEXT,
        algorithm_type=TEXT,
        apply_client_scope=TEXT,
        algorithm_state=TEXT,
        factors=ArrayType(
            _table(
                factor_name=TEXT,
                factor_type=TEXT,
                factor_table=TEXT,
                factor_column=TEXT,
            )
        ),
    ),
    "campaign_deliveries": _table(
        delivery_id=LongType(),
        task_id=LongType(),
        cust_no=TEXT,
        fund_code=TEXT,
        channel=TEXT,
        sent_at=LOCAL_TIME,
        etl_dt=DATE,
    ),
    "campaign_responses": _table(
        delivery_id=LongType(),
        cust_no=TEXT,
        response=TEXT,
        responded_at=LOCAL_TIME,
        etl_dt=DATE,
    ),
}
