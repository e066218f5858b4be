"""Money text written in each exported style parses back to the exact
amount: an exact round trip over generated amounts, one Spark job per batch."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from waybill.functions.money import amount_is_bad, parse_amount


def _group(digits: str, sep: str) -> str:
    head = len(digits) % 3 or 3
    parts = [digits[:head]] + [digits[i:i + 3] for i in range(head, len(digits), 3)]
    return sep.join(parts)


def write_amount(cents: int, style: str) -> str:
    """The amount as a person or a spreadsheet would type it."""
    sign = "-" if cents < 0 else ""
    whole, frac = divmod(abs(cents), 100)
    w, f = str(whole), f"{frac:02d}"
    if style == "br":
        return f"{sign}{_group(w, '.')},{f}"
    if style == "br_plain":
        return f"{sign}{w},{f}"
    if style == "us":
        return f"{sign}{_group(w, ',')}.{f}"
    if style == "plain":
        return f"{sign}{w}.{f}"
    if style == "currency":
        return f"R$ {sign}{_group(w, '.')},{f}"
    if style == "br_whole":
        return f"{sign}{_group(w, '.')}"
    raise ValueError(style)


STYLES = ["br", "br_plain", "us", "plain", "currency", "br_whole"]
CASES = st.lists(st.tuples(st.integers(min_value=-10**11, max_value=10**11),
                           st.sampled_from(STYLES)), min_size=1, max_size=80)


@settings(max_examples=15, deadline=None)
@given(cases=CASES)
def test_written_amounts_parse_back_exactly(spark, cases):
    # A whole-number style carries no cents: drop them from the amount.
    cases = [((abs(c) // 100 * 100) * (1 if c >= 0 else -1) if s == "br_whole" else c, s)
             for c, s in cases]
    texts = [(i, write_amount(c, s)) for i, (c, s) in enumerate(cases)]
    df = spark.createDataFrame(texts, "i int, t string")
    rows = (df.select("i", "t", parse_amount("t").alias("a"))
            .select("i", "t", "a", amount_is_bad("t", "a").alias("bad")).orderBy("i").collect())
    for (cents, style), r in zip(cases, rows):
        assert r.a == Decimal(cents) / 100, (style, r.t, r.a)
        assert r.bad is False
