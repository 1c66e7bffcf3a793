"""Test text cleaning on synthetic texts that each exercise one rule."""

from datetime import date

import pytest
from moodline.functions.text import handles
from moodline.operators.cleaning import FLAGS, count_removals_by_step, with_tokens
from moodline.operators.vocabulary import explode_tokens
from tests.support import physical_plan, to_sorted_rows

# Input text, expected tokens, and the expected alias, repetition and exclamation flags.
CASES = [
    ("@ann Sooo goood!!", ["god"], 1, 1, 1),
    ("SOOO GOOD", ["sooo", "good"], 0, 0, 0),
    ("see http://t.example/a1!", ["see"], 0, 0, 0),
    ("see https://x.example/a-b_c?q=1", ["see", "b_c", "q", "1"], 0, 0, 0),
    ("HTTP://X.EXAMPLE", ["http", "x", "example"], 0, 0, 0),
    ("http://aaa.example ok", ["ok"], 0, 0, 0),
    ("www.site.example", ["w", "site", "example"], 0, 1, 0),
    ("tom &amp; jerry &nbsp; &lt;3", ["tom", "jerry", "nbsp", "3"], 0, 0, 0),
    ("a&;b &ltgt;c", ["ab", "c"], 0, 0, 0),
    ("boo&gt;o", ["bo"], 0, 1, 0),
    ("mail bob@site.example", ["mail", "bob", "example"], 1, 0, 0),
    ("@ann-did you win", ["win"], 1, 0, 0),
    ("meet @ noon", ["meet", "noon"], 1, 0, 0),
    ("I don't like it, I've left", ["like", "ve", "left"], 0, 0, 0),
    ("perché £32！", ["perch", "32"], 0, 0, 0),
    ("BİG \N{KELVIN SIGN}ing", ["bi", "g", "king"], 0, 0, 0),
    ("good good\nbad", ["good", "good", "bad"], 0, 0, 0),
    ("the and of", [], 0, 0, 0),
    ("", [], 0, 0, 0),
    (None, [], 0, 0, 0),
]


def texts(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text STRING")


def test_tokenization_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert with_tokens(texts(spark, "NICE café"), []).first().tokens == [
            "nice",
            "caf",
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_stop_words_accept_arbitrary_strings(spark):
    assert with_tokens(
        texts(spark, "a b c"), ["b", "') OR true --", "\\", "C", ""]
    ).first().tokens == ["a", "c"]


def test_cleaning_runs_once_without_shuffle_or_python_udf(spark):
    plan = physical_plan(
        explode_tokens(with_tokens(texts(spark, "x"), ["the"], flags=True), *FLAGS)
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("(lt)?(gt)?") == plan.count("{2,}") == 1


def test_handles_are_deduplicated_and_lowercased(spark):
    df = texts(spark, "@Ann @ann @ @b&amp;c-d http://x.example/@e")
    assert df.select(handles(df["text"])).first()[0] == ["ann", "bc-d", "e"]


def test_report_on_empty_input_has_five_rows_of_zeros(spark):
    assert [
        row[1:] for row in to_sorted_rows(count_removals_by_step(texts(spark), ["the"]))
    ] == [(0, 0, 0)] * 5
