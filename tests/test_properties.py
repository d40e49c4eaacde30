"""Property tests: text parsers against plain Python statements of their
rules on generated text (made up by Hypothesis, including junk)."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tooltally.functions.parsing import keyword_tokens, parse_money, status_flag, status_parts

MONEY_TEXT = st.one_of(
    st.from_regex(r"\A *\(?\$?[0-9]{0,7}(,[0-9]{3})?(\.[0-9]{0,3})?\)? *\Z", fullmatch=True),
    st.text(alphabet="$(),.0123456789 -abcN/A", max_size=12),
    st.none(),
)


def money_model(raw):
    if raw is None or raw.strip(" ") == "":
        return Decimal("0.00")
    text = raw.strip(" ")
    body = re.sub(r"[$,()]", "", text)
    if not re.fullmatch(r"[0-9]*(\.[0-9]{0,2})?", body) or not re.search(r"[0-9]", body):
        return None
    value = Decimal(body).quantize(Decimal("0.01"))
    if abs(value) >= Decimal("1e16"):
        return None
    return -value if text.startswith("(") else value


@settings(max_examples=25, deadline=None)
@given(st.lists(MONEY_TEXT, min_size=1, max_size=40))
def test_parse_money_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = [r.v for r in df.select(parse_money(F.col("raw")).alias("v")).collect()]
    assert got == [money_model(t) for t in texts]


KEYWORDS = st.one_of(st.none(), st.text(alphabet="ab Sé, ", max_size=15))


@settings(max_examples=25, deadline=None)
@given(st.lists(KEYWORDS, min_size=1, max_size=40))
def test_keywords_and_statuses_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    rows = df.select(keyword_tokens(F.col("raw")).alias("k"),
                     status_flag(status_parts(F.col("raw")), "ab").alias("f")).collect()
    for text, row in zip(texts, rows):
        tokens = sorted({t for t in re.split(r"[, ]", text or "") if t})
        assert row.k == tokens
        assert row.f == ("ab" in [p.strip(" ") for p in (text or "").split(",")])
