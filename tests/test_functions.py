"""Column functions on small hand-written inputs, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.functions import (
    date_mismatch_flag,
    extract_passback,
    file_stem,
    invoice_lookup_key,
    parse_amount_text,
    parse_day_first,
    promo_flag,
)
from vitrina.functions.passback import _PLAIN, PASSBACK_FIELDS


def test_promo_flag(spark):
    df = spark.createDataFrame(
        [(9, 10), (11, 10), (None, 10), (None, None), (10, 10)], "price int, regular int"
    )
    got = [r[0] for r in df.select(promo_flag("price", "regular")).collect()]
    assert got == [True, True, True, True, False]


def test_parse_day_first(spark):
    df = spark.createDataFrame([("01.02.2024",), ("1.2.2024",), ("31.02.2024",), ("01.02.24",), (None,), ("x",)], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 2, 1), None, None, None, None]


def test_invoice_lookup_key(spark):
    df = spark.createDataFrame([("007", "ЕАПТЕКА"), ("007", "ЕАптека"), ("007", "ЕАПТЕКА "), ("007", None)],
                               "n string, s string")
    got = [r[0] for r in df.select(invoice_lookup_key("n", "s")).collect()]
    assert got == ["007/15", "007", "007", "007"]


def test_date_mismatch_flag(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    df = spark.createDataFrame([(d1, d2), (None, d1), (d1, d1), (d1, None), (None, None)], "w date, i date")
    got = [r[0] for r in df.select(date_mismatch_flag("w", "i")).collect()]
    assert got == ["Не совпадает!", "Не совпадает!", "", "", ""]


def test_extract_passback_edge_cases(spark):
    # Made-up callback parameters for the test.
    rows = [
        ("{'oauth_consumer_key': None, 'lis_result_sourcedid': 'None'}",),
        (None,), ("",), ("junk",), ("[1]",), ("{'oauth_consumer_key': 'k'",),
        ("{u'oauth_consumer_key': u'k1', 'extra': True,}",),
        ("{'oauth_consumer_key': 5, 'lis_outcome_service_url': 'http://x/y?a=1,b=2'}",),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(extract_passback("t").alias("p")).select("p.*").collect()]
    assert got == [
        (None, "None", None),
        (None, None, None), (None, None, None), (None, None, None), (None, None, None), (None, None, None),
        ("k1", None, None),
        (None, None, "http://x/y?a=1,b=2"),
    ]


def test_parse_amount_text(spark):
    df = spark.createDataFrame([("1 234,56",), ("1234,56",), ("1234.56",), ("abc",), (None,), ("12 345",)], "t string")
    got = [r[0] for r in df.select(parse_amount_text("t")).collect()]
    assert got == [Decimal("1234.56"), Decimal("1234.56"), Decimal("1234.56"), None, None, Decimal("12345.00")]


def test_file_stem(spark):
    df = spark.createDataFrame([("Аптека 1+2.csv",), ("a.b.csv",), ("noext",)], "n string")
    assert [r[0] for r in df.select(file_stem("n")).collect()] == ["Аптека 1+2", "a.b", "noext"]


def test_passback_values_are_read_as_python_reads_them(spark):
    import ast

    from vitrina.functions.passback import PASSBACK_FIELDS

    # Made-up literals.
    key = "oauth_consumer_key"
    texts = [
        "{'a': {'%s': 'inner'}, '%s': 5}" % (key, key), "{'%s': 'k', 'b': null}" % key, "{'%s': 'k', 'b': true}" % key,
        "{'%s': 'k'} {'b': 1}" % key, "{'%s': 'k'}\n" % key, "{'%s': 'k', 'b': (1, 'x')}" % key, "{1: 'a', '%s': 'k'}" % key,
        "{'%s': 'k', 'b': 1.}" % key, "{'%s': '\\x41\\\\x41'}" % key, "{'%s': 'a' 'b' u\"c'\"}" % key,
        "{'%s': 'say \"hi\", None, }'}" % key, "{'%s': '%s'}" % (key, "long " * 100_000), "['%s']" % key, "{'%s': ''}" % key,
        "{'%s': 'a', '%s': 'b'}" % (key, key), "{'%s': 'a', '%s': None}" % (key, key), "{'b': {'c': 1, 'c': 2}, '%s': 'k'}" % key,
        "{'%s': '\\101\\0\\1019'}" % key, "{'%s': '\\U0001F600 \\U00000041 \\\\101'}" % key,
    ]

    def expected(text):
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
        found = value.get(key) if isinstance(value, dict) else None
        return found if isinstance(found, str) else None

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", extract_passback("t")[PASSBACK_FIELDS[0]].alias("k"))
    assert {r.t: r.k for r in rows.collect()} == {t: expected(t) for t in texts}


def test_usual_passback_texts_need_no_parsing(spark):
    # Made-up callback parameters: what they hold, and whether they can be cut at their quotes.
    key, other, _ = PASSBACK_FIELDS
    texts = {
        f"{{'{key}': 'a', '{other}': 'None'}}": ("a", "None", True),
        f"{{'{key}': None, '{other}' : '',}}": (None, "", True),
        f"{{'{key}': 'a', 'x': ', ', '{key}': 'b\"'}}": ('b"', None, True),
        f"{{'{key}': 'a', '{key}': None}}": (None, None, True),
        f"{{'{key}': 'a', 'x': '{key}'}}": ("a", None, False),
        f"{{'{key}': 'a' 'b'}}": ("ab", None, False),
        f"{{'{key}': 'a\\'b'}}": ("a'b", None, False),
        f"{{'{key}': 'a',,}}": (None, None, False),
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("p", extract_passback("t"))
    got = {r.t: (r.p[key], r.p[other], r.plain) for r in df.withColumn("plain", F.col("t").rlike(_PLAIN)).collect()}
    assert got == texts
