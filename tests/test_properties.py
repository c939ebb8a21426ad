"""Column rules against plain-Python versions of the same rule, on generated inputs.

Each test draws a batch of inputs and evaluates them in one Spark job.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crosschannel.functions.json import json_scalar, strict_long, value_total
from crosschannel.functions.text import CAMPAIGN_URN, UTM_TAGS, normalise_source_name, tag_value, urn_id

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

QUERY_TEXT = st.lists(st.sampled_from(
    ["utm_source=", "utm_medium=", "utm_campaign=", "x_", "UTM_SOURCE=", "&", "=", "a", "%20",
     "#", " ", "é", "海", "{{ad.name}}", "utm_source", "1"]), max_size=12).map("".join)


def tag_in_python(text, tag):
    if text is None:
        return None
    key = tag + "="
    at = text.find(key)
    if at < 0:
        return None
    return text[at + len(key):].split("&", 1)[0]


@SETTINGS
@given(st.lists(st.one_of(st.none(), QUERY_TEXT), min_size=1, max_size=60))
def test_tags_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", *[tag_value("t", tag).alias(tag) for tag in UTM_TAGS]).collect()
    for row in got:
        assert tuple(row[1:]) == tuple(tag_in_python(row.t, tag) for tag in UTM_TAGS), row.t


URN_TEXT = st.lists(st.sampled_from(
    ["urn:li:sponsoredCampaign:", "urn:li:sponsoredCampaignGroup:", "urn:li:", "12", " ", "x",
     "unknown", "URN:LI:SPONSOREDCAMPAIGN:"]), max_size=5).map("".join)


@SETTINGS
@given(st.lists(st.one_of(st.none(), URN_TEXT), min_size=1, max_size=60))
def test_urn_ids_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", urn_id("t", CAMPAIGN_URN).alias("id")).collect():
        expect = None
        if row.t is not None and CAMPAIGN_URN in row.t:
            expect = row.t[row.t.index(CAMPAIGN_URN) + len(CAMPAIGN_URN):]
        assert row.id == expect, row.t


VALUE = st.one_of(st.none(), st.integers(-10**6, 10**6), st.integers(-10**6, 10**6).map(str),
                  st.just({"n": 1}), st.just([1]))
ELEMENT = st.one_of(
    st.fixed_dictionaries({"action_type": st.sampled_from(["lead", "purchase"])},
                          optional={"value": VALUE}),
    st.integers(0, 5), st.just("x"))


def conversions_text(elements, shape):
    if shape == "array":
        return json.dumps(elements, separators=(",", ":"))
    if shape == "object":
        return json.dumps(elements[0] if elements else {}, separators=(",", ":"))
    if shape == "truncated":
        return json.dumps(elements)[:-1]
    return None


def total_in_python(text):
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        return 0
    if not isinstance(doc, list):
        return 0
    total = 0
    for e in doc:
        v = e.get("value") if isinstance(e, dict) else None
        if v is None or isinstance(v, (dict, list)):
            continue
        total += int(v)
    return total


@SETTINGS
@given(st.lists(st.tuples(st.lists(ELEMENT, max_size=4),
                          st.sampled_from(["array", "array", "object", "truncated", "null"])),
                min_size=1, max_size=40))
def test_conversion_totals_match_python(spark, cases):
    texts = [conversions_text(e, s) for e, s in cases]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    for row in df.select("c", value_total("c").alias("total")).collect():
        assert row.total == total_in_python(row.c), row.c


def test_json_scalar_keeps_long_ids_exact(spark):
    ids = [10**17 + i * 7919 for i in range(50)]
    df = spark.createDataFrame([(json.dumps({"id": i}),) for i in ids], "c string")
    assert [r[0] for r in df.select(json_scalar("c", "$.id")).collect()] == [str(i) for i in ids]


INTEGER_TEXT = st.one_of(st.integers(-2**63, 2**63 - 1).map(str),
                         st.integers(-99, 99).map(lambda i: f" {i} "),
                         st.integers(0, 99).map(lambda i: f"+{i}"))
NOT_INTEGER_TEXT = st.sampled_from(["1.5", "2e3", "abc", "", "9223372036854775808", "1_0", "0x1"])


@SETTINGS
@given(st.lists(INTEGER_TEXT, min_size=1, max_size=40))
def test_strict_long_reads_integers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_long(df.t)).collect()]
    assert got == [int(t) for t in texts]


@SETTINGS
@given(NOT_INTEGER_TEXT)
def test_strict_long_fails_on_anything_else(spark, text):
    import pytest
    df = spark.createDataFrame([("1",), (text,)], "t string")
    with pytest.raises(Exception, match="not a 64-bit integer"):
        df.select(strict_long(df.t)).collect()


@SETTINGS
@given(st.lists(st.text(alphabet="GoOgLe-_ads F", max_size=14), min_size=1, max_size=40))
def test_source_names_normalise_the_same_in_spark_and_python(spark, names):
    from crosschannel.functions.text import normalised_source
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalised_source("n")).collect()]
    assert got == [normalise_source_name(n) for n in names]
