"""Campaign scheduling and audience selection.

Customer group membership is encoded as a bitmask. A customer can have only 32 possible masks, so campaign scopes are
evaluated once per mask and then equi-joined to customers on that mask.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import left_join_all, broadcast_if_small
from folioscope.sources.cleaning import clean_text
from folioscope.sources.scans import scan_window

CONTACT_LIMIT_DAYS = 3
CONTACT_PERIOD = timedelta(days=6)

# Maps each group that a scope can reference to its membership predicate.
AUDIENCE_GROUP_FILTERS = {
    "all": "true",
    "fund": "is_fund_user = 1",
    "lapsed": "is_fund_user = 2",
    "stock": "is_stock_user = 1",
    "new": "is_new_user = 1",
    "redeemer": "has_redeemed",
}


def campaign_schedule(
    campaigns: DataFrame, algorithms: DataFrame, as_of: date
) -> DataFrame:
    """Join campaigns to algorithms, flagging whether each is `scheduled` on `as_of` and its algorithm is `online`."""
    as_of_sql = f"date '{as_of}'"
    is_scheduled = f"""is_del = '0' and task_sdate <= {as_of_sql} and coalesce(task_edate >= {as_of_sql}, true)
        and (trigger_type = 'DAY' or trigger_type = 'WEEK' and dayofweek(task_sdate) = dayofweek({as_of_sql}))"""
    joined = clean_text(campaigns).join(clean_text(algorithms), "algorithm_id", "left")
    return joined.withColumns(
        {
            "scheduled": F.expr(f"({is_scheduled}) is true"),
            "online": F.expr("(algorithm_state = '0') is true"),
            "fund_codes": F.expr(
                "array_distinct(array_compact(transform(ifnull(fund_codes, array()), c -> trim(c))))"
            ),
        }
    )


def contact_history(
    deliveries: DataFrame, responses: DataFrame, as_of: date, max_contact_days: int
) -> list[DataFrame]:
    """Return the per-customer opt-out (`has_opted_out`) and frequency cap (`is_resting`) flag tables.

    A customer is capped if contacted on at least `max_contact_days` days of the `CONTACT_PERIOD` before `as_of`.
    """
    opt_outs = scan_window(responses, as_of, dates=["etl_dt"]).filter(
        "response = 'opt_out'"
    )
    recent_deliveries = scan_window(deliveries, as_of, dates=["etl_dt"]).filter(
        f"sent_at >= timestamp_ntz '{as_of - CONTACT_PERIOD}' and sent_at < timestamp_ntz '{as_of}'"
    )
    contact_days = (
        f"bit_count(bit_or(shiftleft(1, datediff(date '{as_of}', date(sent_at)))))"
    )
    return [
        opt_outs.selectExpr("uid", "true as has_opted_out").distinct(),
        recent_deliveries.groupBy("uid").agg(
            F.expr(f"{contact_days} >= {max_contact_days} as is_resting")
        ),
    ]


def campaign_audience(
    due_campaigns: DataFrame,
    eligible: DataFrame,
    redeemers: DataFrame,
    *flag_tables: DataFrame,
) -> DataFrame:
    """Return each campaign's eligible customers with a `status`: the first matching exclusion reason, or `included`.

    `flag_tables` are the customer segments and the tables returned by `contact_history`.
    """
    group_mask = " + ".join(
        f"if({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(AUDIENCE_GROUP_FILTERS.values())
    )
    customers = left_join_all(
        "uid",
        eligible.select("uid"),
        redeemers.selectExpr("uid", "true as has_redeemed"),
        *flag_tables,
    )
    campaign_masks = due_campaigns.withColumn(
        "groups",
        F.explode(
            F.sequence(F.lit(1), F.lit(2 ** len(AUDIENCE_GROUP_FILTERS)), F.lit(2))
        ),
    )
    exclusion_reason = F.when(
        ~_matches_scope("apply_client_scope"), "out_of_scope"
    ).when(_matches_scope("reject_client"), "rejected")
    targeted_masks = campaign_masks.filter(_matches_scope("client_scope")).select(
        "task_id", "groups", exclusion_reason.alias("barred")
    )
    contact_status = "case when has_opted_out then 'opted_out' when is_resting then 'resting' else 'included' end"
    return (
        customers.withColumn("groups", F.expr(group_mask))
        .join(broadcast_if_small(targeted_masks), "groups")
        .selectExpr("task_id", "uid", f"coalesce(barred, {contact_status}) as status")
    )


def _matches_scope(scope_column: str) -> Column:
    """Check whether the scope lists any group in the `groups` bitmask. Unknown group names are ignored."""
    group_names = f"transform(split({scope_column}, '[|]'), name -> trim(name))"
    mask = " + ".join(
        f"if(array_contains({group_names}, '{name}'), {1 << bit}, 0)"
        for bit, name in enumerate(AUDIENCE_GROUP_FILTERS)
    )
    return F.expr(f"(groups & ({mask})) != 0")
