"""Edge cases of the column functions: tokens, phrase lengths, fields, hosts and lines."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kvspark.functions import (
    delimited_field,
    host_has_suffix,
    is_decimal_long,
    normalized_url,
    phrase_length,
    to_delimited_line,
    tokenize,
    tsv_line,
    url_host,
)
from tests.helpers import plan_text

# (input, whitespace tokens, number of space-separated words)
PHRASES = [
    ("", [], 1),
    (" ", [], 0),
    ("   ", [], 0),
    ("a b", ["a", "b"], 2),
    ("a  b", ["a", "b"], 3),
    (" a", ["a"], 2),
    ("a ", ["a"], 1),
    ("a\tb", ["a", "b"], 1),
    ("a\nb c", ["a", "b", "c"], 2),
    ("a \n", ["a"], 2),
    ("a\fb\rc", ["a", "b", "c"], 1),
    ("a\x0bb", ["a\x0bb"], 1),
    ("a\xa0b", ["a\xa0b"], 1),
    (" a\nb c ", ["a", "b", "c"], 3),
    ("Kros kros kros,", ["Kros", "kros", "kros,"], 3),
    ("été 中文 \U0001f600", ["été", "中文", "\U0001f600"], 3),
]


def test_tokens_and_lengths(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in PHRASES], "s string")
    got = df.select("s", tokenize("s").alias("t"), phrase_length("s").alias("n")).collect()
    by_input = {r.s: (r.t, r.n) for r in got}
    for s, tokens, n in PHRASES:
        assert by_input[s] == (tokens, n), repr(s)


FIELDS = [
    ("u|c", "c"),
    ("u|c|x", "c"),
    ("u||x", ""),
    ("|c", "c"),
    ("u | c", " c"),
    ("u|", None),
    ("u||", None),
    ("u", None),
    ("", None),
    ("u|c||", "c"),
]


def test_delimited_field(spark):
    df = spark.createDataFrame([(s,) for s, _ in FIELDS], "s string")
    got = {r.s: r.f for r in df.select("s", delimited_field("s").alias("f")).collect()}
    assert got == dict(FIELDS)


def test_delimited_field_strict_raises(spark):
    df = spark.createDataFrame([("u|c",), ("u|",)], "s string")
    with pytest.raises(Exception, match="missing field"):
        df.select(delimited_field("s", strict=True)).collect()


HOSTS = [
    ("http://www.gov.uk", "www.gov.uk", True),
    ("http://WWW.CIA.GOV", "WWW.CIA.GOV", False),
    ("http://u:p@a.gov:80/x", "a.gov", True),
    ("http://notgov/", "notgov", True),
    ("http://a_b.gov/", "a_b.gov", True),
    ("http://a.gov/a b", "a.gov", True),
    ("http://a.gov?q=1", "a.gov", True),
    ("http://x.gov./", "x.gov.", False),
    ("https://x.Gov.UK/", "x.Gov.UK", False),
    ("http://[2001:db8::5]/", "[2001:db8::5]", False),
    ("ftp://files.example.org/a", "files.example.org", False),
    ("no scheme here", "", False),
    ("HTTP://A.gov#frag", "A.gov", True),
]


def test_url_host_and_suffix_filter(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in HOSTS] + [(None,)], "u string")
    got = {r.u: (r.h, r.g) for r in df.select("u", url_host("u").alias("h"), host_has_suffix("u").alias("g")).collect()}
    for u, host, gov in HOSTS:
        assert got[u] == (host, gov), u
    assert got[None] == (None, False)


def test_delimited_line_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", ""), (None, "b"), ("a", None), ("a|x", "c")], "a string, b string")
    got = [r.l for r in df.select(to_delimited_line("a", "b").alias("l")).collect()]
    assert got == ["a|b", "a|", None, None, "a|x|c"]


def test_decimal_long(spark):
    cases = [("12", True), ("+12", True), ("-0", True), ("007", True), ("12a", False), (" 5", False), ("5 ", False),
             ("", False), ("9223372036854775807", True), ("9223372036854775808", False),
             ("-9223372036854775808", True), ("99999999999999999999", False), ("+", False)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_decimal_long("s").alias("ok")).collect()}
    assert got == dict(cases)


def test_tsv_line_rejects_breaking_keys(spark):
    ok = spark.createDataFrame([("", 1), ("a b", 2), ("é", 3)], "k string, v bigint")
    assert [r.l for r in ok.select(tsv_line("k", "v").alias("l")).collect()] == ["\t1", "a b\t2", "é\t3"]
    for bad in ("a\tb", "a\nb", "a\rb"):
        df = spark.createDataFrame([(bad, 1)], "k string, v bigint")
        with pytest.raises(Exception, match="tab or line break"):
            df.select(tsv_line("k", "v")).collect()
    with pytest.raises(Exception, match="null"):
        spark.createDataFrame([("a", None)], "k string, v bigint").select(tsv_line("k", "v")).collect()


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "s string")
    plan = plan_text(df.select(tokenize("s"), phrase_length("s"), url_host("s"), delimited_field("s")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


# Characters that decide token and word boundaries, and some that must not.
_ALPHABET = [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "a", "B", "é", "中", ",", "|", "\U0001f600"]


def _tokens_by_rule(s: str) -> list[str]:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    out, cur = [], ""
    for ch in s:
        if ch in " \t\n\r\f":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + ([cur] if cur else [])


def _words_by_rule(s: str) -> int:
    """Pieces between single spaces with trailing empty pieces dropped; a string without a space is one piece."""
    if " " not in s:
        return 1
    pieces = s.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return len(pieces)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(_ALPHABET), max_size=12), min_size=1, max_size=60))
def test_tokens_and_lengths_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: (list(r.t), r.n) for r in df.select("i", tokenize("s").alias("t"), phrase_length("s").alias("n")).collect()}
    assert got == {i: (_tokens_by_rule(t), _words_by_rule(t)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("address,want", [
    ("HTTP://User:Pw@Host.Example:80", "http://User:Pw@host.example/"),
    ("https://h:443?q=A#f", "https://h/?q=A"),
    ("https://h:80/P#", "https://h:80/P"),
    ("ftp://H:21/a", "ftp://h/a"),
    ("http://h:", "http://h/"),
    ("http://h::80/", "http://h:/"),
    ("http://h:80:", "http://h:80/"),
    ("http://a@B@C/", "http://a@b@c/"),
    ("http://\u00c9X/\u00c9", "http://\u00c9x/\u00c9"),
    ("http://h/a\n#b", "http://h/a\n"),
    ("x+y.z-1://H", "x+y.z-1://h/"),
    ("//H/#a", "//H/#a"),
    ("1http://H#a", "1http://H#a"),
    ("", ""),
    (None, None),
])
def test_normalized_url(spark, address, want):
    assert spark.createDataFrame([(address,)], "u string").select(normalized_url("u")).first()[0] == want
