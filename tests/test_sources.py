"""Sources, sinks and small operators."""

import json
import tempfile
from textflock.sources.tables import from_records


def test_from_records_numbers_in_list_order(spark):
    # made-up documents for the test
    df = from_records(spark, [("b", "second"), ("a", "first"), ("a", "again")],
                      "uuid string, text string")
    assert [(r.seq, r.uuid) for r in df.orderBy("seq").collect()] == [(1, "b"), (2, "a"), (3, "a")]
