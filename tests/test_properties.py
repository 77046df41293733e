"""Property tests against plain-Python models: dictionaries and quote-aware splitting."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nearbite.operators.encode import frequency_dictionary, sorted_dictionary

KEYS = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=6)),
    min_size=1,
    max_size=40,
)
LINES = st.lists(st.text(alphabet='ab ,"\t', max_size=20), min_size=1, max_size=20)


def _codepoint_key(s: str):
    return [ord(c) for c in s]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=KEYS)
def test_sorted_ids_follow_code_point_order(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["i"] for r in sorted_dictionary(df, "k", "i", num_partitions=3).collect()}
    distinct = sorted({k for k in keys if k is not None}, key=_codepoint_key)
    assert got == {k: i for i, k in enumerate(distinct)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=KEYS)
def test_frequency_ids_follow_count_then_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: (r["rows"], r["i"]) for r in frequency_dictionary(df, "k", "i", num_partitions=3).collect()}
    counts = {}
    for k in keys:
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    order = sorted(counts, key=lambda k: (-counts[k], _codepoint_key(k)))
    assert got == {k: (counts[k], i) for i, k in enumerate(order)}


def _toggle_split(line: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields
