"""Base and driver keys equal a literal statement of their rules on
generated messy text, and normalising a base key twice changes nothing.

Each example is a batch of strings evaluated in one Spark job."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waybill.functions.keys import base_key, driver_key

# Made-up name fragments for the test: letters in both cases, accented
# Latin letters, digits, separators, no-break spaces and byte-order marks.
ALPHABET = "abcFGHáçãÉ019 -_|\u00a0\ufeff"
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)),
                 min_size=1, max_size=60)


def base_key_rule(s):
    if s is None:
        return None
    x = s.replace("\ufeff", "").replace("\u00a0", " ").replace("_", "-")
    x = re.sub(" *- *", "-", x)
    x = re.sub(" {2,}", " ", x)
    return x.strip(" ").upper()


def driver_key_rule(s):
    if s is None:
        return None
    x = s.split("|", 1)[0].strip(" ").upper()
    return x or None


def _keys(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", base_key("t").alias("b"), base_key(base_key("t")).alias("bb"),
                     driver_key("t").alias("d")).orderBy("i").collect()
    return [(r.b, r.bb, r.d) for r in rows]


@settings(max_examples=15, deadline=None)
@given(texts=TEXTS)
def test_keys_follow_their_rules(spark, texts):
    for t, (b, bb, d) in zip(texts, _keys(spark, texts)):
        assert b == base_key_rule(t), (t, b)
        assert bb == b, (t, b, bb)
        assert d == driver_key_rule(t), (t, d)


def test_known_spellings_share_a_key(spark):
    texts = ["f abc - go", "F ABC_GO", "\ufeffF\u00a0ABC-GO ", "F  ABC -GO"]
    keys = {r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
            .select(base_key("t")).collect()}
    assert keys == {"F ABC-GO"}
    assert spark.range(1).select(driver_key(F.lit("  ent001 | 42"))).first()[0] == "ENT001"
