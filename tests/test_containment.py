"""The substring search agrees with a brute-force search.

Probes and entries are generated (made up for the test) over a tiny
alphabet so that overlaps, repeats, one-character entries and matches at
both ends of a probe are common.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from urbanlens.operators.validate import TextRule, mark_containment

RULES = (TextRule("incident_address", "ADDRESS", contains_list="street_name", fold_case=False),)
text = st.text(alphabet="AB C", max_size=12)


@settings(max_examples=12, deadline=None)
@given(st.lists(text, min_size=1, max_size=40), st.lists(text.filter(len), min_size=1, max_size=12))
def test_containment_matches_brute_force(spark, probes, entries):
    values = spark.createDataFrame([("incident_address", p, 1) for p in probes], "column_name string, v string, n long")
    lists = spark.createDataFrame([("street_name", e) for e in entries], "list_name string, entry string")
    got = {r["v"]: r["in_text"] for r in mark_containment(values, RULES, lists).collect()}
    for p in probes:
        assert got[p] == any(e in p for e in entries), (p, entries)
