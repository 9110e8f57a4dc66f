"""Approximate and learned jobs against exact answers over the same inputs (sf0.01)."""

import math

from eventlake import queries
from eventlake.sources.tables import read_table


def test_typed_form_is_idempotent(spark, sf001):
    from eventlake.operators import catalog as cat

    typed = cat.typed_catalog(read_table(spark, sf001, "stored_listings"))
    again = cat.typed_catalog(typed)
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
