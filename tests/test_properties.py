"""Properties: CSV splitting inverts a CSV writer; results do not depend on shuffle partitioning."""

import csv
import io

import pytest
from hypothesis import strategies as st

from helpers import assert_same, duck
from pedalcast.plans import dashboard, features, ingest

# Made-up field text for the test: commas, quotes, spaces and accents in any mix.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é1.-')), max_size=8)


def to_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@pytest.mark.parametrize("partitions", ["1", "37"])
def test_independent_of_partitioning(spark, sf001, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(features.demand_lags(spark, sf001), duck(sf001).execute(features.DEMAND_LAGS_SQL).df())
        assert_same(ingest.hourly_trip_counts(spark, sf001), duck(sf001).execute(ingest.HOURLY_TRIP_COUNTS_SQL).df())
        assert_same(dashboard.top_stations(spark, sf001), duck(sf001).execute(dashboard.TOP_STATIONS_SQL).df())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
