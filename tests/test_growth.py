"""Work that grows with the tables is split into parts that one task can hold."""

import random
from churnlab.operators.ordered import asc, with_range_bucket
from churnlab.plans.uplift import causal_table
from churnlab.sources.tables import CAMPAIGN_CONTACTS


def test_a_million_rows_are_ranked_in_several_ranges(spark):
    _, ranges = with_range_bucket(spark.range(1_200_000), [asc("id")])
    assert ranges == 3


def test_customers_are_not_broadcast_to_their_contacts(spark):
    contacts = spark.createDataFrame([], CAMPAIGN_CONTACTS)
    customers = spark.createDataFrame([("c1", 5)], "customerID string, tenure int")
    plan = causal_table(contacts, customers)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
