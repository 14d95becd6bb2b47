"""Test point-in-time correctness: results for a past date must use only the data available on that date."""

import pytest
from pyspark.sql import functions as F

from folioscope.jobs import learning, profile
from folioscope.sources.inputs import FileInputs
from tests.support import days_ago, rows


class PointInTimeInputs(FileInputs):
    """Inputs limited to fact rows loaded by a given date. The trading calendar is known in advance, so it is not filtered."""

    def __init__(self, spark, input_dir, day):
        super().__init__(spark, input_dir)
        self.day = day

    def read(self, table):
        df = super().read(table)
        for load_date_col in {"etl_dt", "ds"} & set(df.columns):
            df = df.filter(F.col(load_date_col) <= self.day)
        return df


def test_later_loads_do_not_change_historical_profile(spark, dirty_tables):
    expected_df = profile.customer_profile(
        spark, PointInTimeInputs(spark, dirty_tables, days_ago(7)), days_ago(7)
    )
    assert rows(profile.customer_profile(spark, dirty_tables, days_ago(7))) == rows(
        expected_df
    )


def test_holdout_data_does_not_leak_into_predictions(spark, dirty_tables):
    point_in_time_probs, full_data_probs = (
        dict(
            rows(
                learning.learned_purchase_propensity(spark, source),
                "uid",
                "probability",
            )
        )
        for source in (
            PointInTimeInputs(spark, dirty_tables, days_ago(14)),
            dirty_tables,
        )
    )
    assert point_in_time_probs == pytest.approx(full_data_probs)
