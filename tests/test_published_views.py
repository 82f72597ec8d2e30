"""Report views that outlast the session which publishes them."""

import os

from starledger import jobs
from tests.compare import rows_of_spark
from tests.conftest import data_root


def test_stored_results_are_replaced(spark):
    folder = os.path.join(data_root(), "odd")
    first = jobs.dim_customer(spark, folder)
    rows = rows_of_spark(first)
    assert rows_of_spark(jobs.dim_customer(spark, folder)) == rows == rows_of_spark(first)
