from datetime import datetime, time, timedelta

import pandas as pd
import pytest
from folioscope.jobs import sql
from folioscope.operators import attribution
from folioscope.operators.algorithms import Algorithm
from folioscope.plans.campaigns import CampaignPlan
from folioscope.sources.warehouse import Warehouse
from tests.support import AS_OF, days_ago, make_plan, rows

DAILY_CAMPAIGN = {
    "trigger_type": "DAY",
    "task_sdate": days_ago(10),
    "is_del": "0",
    "algorithm_id": 1,
    "client_scope": "all",
}
CUSTOM_ALGORITHM = {
    "algorithm_id": 1,
    "algorithm_name": "own",
    "algorithm_state": "0",
    "apply_client_scope": "all",
}
FACTOR_FIELDS = ("factor_name", "factor_type", "factor_table", "factor_column")


def noon_days_ago(days):
    return datetime.combine(days_ago(days), time(12))


def test_selects_only_due_campaigns(spark):
    due = [
        {},
        {"task_sdate": AS_OF, "task_edate": AS_OF},
        {"trigger_type": "WEEK ", "task_sdate": days_ago(14), "is_del": " 0"},
    ]
    not_due = [
        {"task_sdate": days_ago(-1)},
        {"task_sdate": None},
        {"task_edate": days_ago(1)},
        {"is_del": None},
    ]
    not_due += [{"trigger_type": trigger} for trigger in ("WEEK", "MANUAL", "day")] + [
        {"algorithm_id": 2},
        {"algorithm_id": 3},
    ]
    campaigns = [
        {**DAILY_CAMPAIGN, "task_id": task_id, **overrides}
        for task_id, overrides in enumerate(due + not_due)
    ]
    plan = make_plan(
        spark,
        campaigns=campaigns,
        algorithms=[
            CUSTOM_ALGORITHM,
            {**CUSTOM_ALGORITHM, "algorithm_id": 2, "algorithm_state": "1"},
        ],
    )
    assert rows(CampaignPlan(plan).due, "task_id") == [(0,), (1,), (2,)]


def test_audience_reports_first_matching_exclusion_reason(spark):
    investors = ["plain", "redeemer", "opted", "opted late", "rested", "twice"]
    contacts = {"rested": (1, 3, 6), "opted": (1, 2, 3), "twice": (0, 1, 1, 2, 7)}
    plan = make_plan(
        spark,
        customer_info=[
            *({"cust_no": uid} for uid in [*investors, "idle"]),
            {"cust_no": "new", "open_date": "20200910"},
        ],
        stock_holdings=[{"cust_no": uid} for uid in investors],
        fund_trades=[
            {"cust_no": uid, "business_code": "124"} for uid in ("redeemer", "new")
        ],
        campaigns=[
            {
                **DAILY_CAMPAIGN,
                "task_id": 1,
                "client_scope": "vip| stock |new|",
                "reject_client": "redeemer|Stock",
            },
            {**DAILY_CAMPAIGN, "task_id": 2, "client_scope": None},
        ],
        algorithms=[{**CUSTOM_ALGORITHM, "apply_client_scope": "stock"}],
        campaign_deliveries=[
            {"cust_no": uid, "sent_at": noon_days_ago(age)}
            for uid in contacts
            for age in contacts[uid]
        ],
        campaign_responses=[
            {"cust_no": uid, "response": "opt_out", "etl_dt": days_ago(age)}
            for uid, age in (("opted ", 0), ("redeemer", 0), ("opted late", -1))
        ],
    )
    assert dict(rows(CampaignPlan(plan).audience(), "uid", "status")) == {
        "new": "out_of_scope",
        "redeemer": "rejected",
        "opted": "opted_out",
        "rested": "resting",
        **dict.fromkeys(["plain", "opted late", "twice"], "included"),
    }
    assert rows(
        CampaignPlan(plan, 2).audience().where("status = 'resting'"), "uid"
    ) == [("rested",), ("twice",)]


def make_custom_campaign_plan(spark, *factors):
    factor_specs = [
        factor and dict(zip(FACTOR_FIELDS, factor, strict=True)) for factor in factors
    ]
    plan = make_plan(
        spark,
        customer_info=[
            {"max_net_asset": 7},
            {"cust_no": "outside", "open_date": "20200910"},
        ],
        stock_holdings=[{}],
        fund_trades=[{"fund_code": "H", "app_amt": 5}],
        fund_holdings=[
            {"cust_no": "z", "fund_code": code, "stock_asset": ord(code)}
            for code in "FGH"
        ],
        instrument_tags=[{"code": code} for code in "FGHX"],
        campaigns=[
            {
                **DAILY_CAMPAIGN,
                "task_id": 1,
                "fund_codes": ["F", " F", None, "G", "H", "?"],
                "recom_num_up": 1,
            }
        ],
        algorithms=[
            dict(
                CUSTOM_ALGORITHM,
                algorithm_version="v3",
                algorithm_type="1",
                apply_client_scope="stock",
                factors=factor_specs,
            )
        ],
    )
    return CampaignPlan(plan)


def test_custom_algorithm_receives_in_scope_factors_and_output_is_capped(
    spark, tmp_path
):
    def score(pairs):
        if set(pairs["uid"]) != {"a"}:
            raise ValueError("a customer outside the scope")
        return pd.DataFrame({"score": pairs["a.b"] * pairs["A.B"]})

    campaign = make_custom_campaign_plan(
        spark,
        None,
        ("a.b", "0", None, "uid"),
        (" a.b", "0", "customer_master ", "max_net_asset"),
        ("a.b", "0", "unknown", "ignored"),
        ("A.B", "1", "fund_factor_table", "held_value"),
    )
    algorithm = Algorithm("own", "1", "score double", score)
    assert rows(campaign.algorithm_scores(algorithm)) == [
        (1, "a", code, "v3", 7 * ord(code)) for code in "FGH"
    ]
    assert rows(campaign.run(Warehouse(spark, tmp_path), [algorithm])) == [
        (1, "own", "v3", "a", "G", 1, 7 * ord("G"))
    ]
    assert campaign.run(Warehouse(spark, tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "factor", [("x", "0", "missing", "uid"), ("x", "1", "fund_factor_table", "missing")]
)
def test_rejects_unknown_factor_table_or_column(spark, factor):
    with pytest.raises(ValueError, match="unknown .*missing"):
        make_custom_campaign_plan(spark, factor).algorithm_scores(
            Algorithm("own", "1", "score double", len)
        )


def test_attributes_purchase_to_latest_delivery_within_seven_days(spark):
    deliveries = [
        (1, 10, noon_days_ago(20)),
        (1, 10, noon_days_ago(20)),
        (2, 20, noon_days_ago(3)),
        (3, 30, noon_days_ago(3)),
    ]
    deliveries += [
        (4, 10, noon_days_ago(3) - timedelta(hours=1)),
        (5, 40, noon_days_ago(-1)),
        (6, 40, None),
    ]
    plan = make_plan(
        spark,
        campaign_deliveries=[
            {"delivery_id": n, "task_id": task_id, "sent_at": sent_at}
            for n, task_id, sent_at in deliveries
        ],
        fund_trades=[
            {"occur_date": days_ago(age), "app_amt": 100 + age}
            for age in (21, 13, 12, 3, 3)
        ],
    )
    assert rows(
        attribution.campaign_attribution(plan.deliveries, plan.fund_trades, AS_OF, 7)
    ) == [
        (10, "F", 2, 1, 1, 1, 113, 1),
        (20, "F", 1, 1, 0, 0, 0, 0),
        (30, "F", 1, 1, 2, 1, 206, 1),
    ]
