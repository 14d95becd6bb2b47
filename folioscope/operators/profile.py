"""The final marketing profile."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.combine import full_outer_join_all


def pushed_customers(propensity: DataFrame, push_threshold: Decimal) -> DataFrame:
    """Return customers scoring at or above the push threshold, with the score as `buy_possibility`."""
    return propensity.filter(F.col("score") >= push_threshold).selectExpr(
        "uid", "score as buy_possibility"
    )


def customer_profile(
    tag_vectors: DataFrame,
    type_vectors: DataFrame,
    cycles: DataFrame,
    push_targets: DataFrame,
) -> DataFrame:
    """Build one profile row per customer found in any input. The holding period is expressed in 30-day months."""
    return full_outer_join_all(
        "uid",
        tag_vectors,
        type_vectors,
        cycles.select("uid", "holdday_avg"),
        push_targets,
    ).selectExpr(
        "uid",
        "tags_preference_vector",
        "coalesce(buy_possibility, 0) as buy_possibility",
        "coalesce(double(holdday_avg) / 30, 0) as hold_stock_cycle",
        "buy_fund_type_vector",
        "user_like_fund_type_vector",
        "int(buy_possibility is not null) as is_push",
    )


def prepare_profile_comparison(profiles: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return each profile as stored (`written`) and with its index-encoded fields taken from `decoded` (`meant`)."""
    field_names = sorted(set(profiles.columns) - {"uid"})
    decoded_cols = (
        F.col(name if name in decoded.columns else f"written.{name}")
        for name in field_names
    )
    joined = profiles.select("uid", F.struct(*field_names).alias("written")).join(
        decoded, "uid", "left"
    )
    return joined.select("uid", "written", F.struct(*decoded_cols).alias("meant"))


def profile_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two `prepare_profile_comparison` results into `added`, `removed`, `changed` and `renumbered` profiles.

    A profile is renumbered when its decoded values are unchanged but its vectors differ because the index changed.
    For changed and renumbered profiles, `changed_fields` lists the affected fields, separated by `@`.
    """

    def build_diff_sql(struct_col: str) -> str:
        names = current.schema[struct_col].dataType.names
        diffs = (
            f"if(old.{struct_col}.{name} is distinct from new.{struct_col}.{name}, '{name}', null)"
            for name in names
        )
        return f"concat_ws('@', {', '.join(diffs)})"

    joined = previous.selectExpr("uid", "struct(written, meant) as old").join(
        current.selectExpr("uid", "struct(written, meant) as new"), "uid", "full"
    )
    change_type_sql = """case when old is null then 'added' when new is null then 'removed'
        when old.meant is distinct from new.meant then 'changed' else 'renumbered' end"""
    fields_sql = f"case change when 'changed' then {build_diff_sql('meant')} when 'renumbered' then {build_diff_sql('written')} end"
    return (
        joined.filter("old is distinct from new")
        .withColumn("change", F.expr(change_type_sql))
        .selectExpr("uid", "change", f"{fields_sql} as changed_fields")
    )
