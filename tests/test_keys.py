import pytest

from keyloom import Key

KEY = Key.of("site, day; hour, seq")


def test_key_string_round_trips():
    assert KEY == Key(("site", "day"), ("hour", "seq"))
    assert Key.of(str(KEY)) == KEY
    assert Key.of("id") == Key("id")


@pytest.mark.parametrize("text", ["", "; a", "a; a"])
def test_rejects_malformed_keys(text):
    with pytest.raises(ValueError):
        Key.of(text)


def test_default_prefixes():
    assert KEY.join_prefix() == KEY.columns
    assert KEY.span_prefix() == ("site", "day", "hour")
    assert KEY.after(KEY.span_prefix("site")) == ("day", "hour", "seq")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["site"], "do not cover the partition key"),
        (["day", "site"], "not an ordered prefix"),
        (["site", "day", "seq"], "not an ordered prefix"),
        ([*KEY.columns, "extra"], "not an ordered prefix"),
    ],
)
def test_join_columns_must_be_a_prefix_covering_the_partition_key(columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        KEY.join_prefix(columns)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["site", "value"], "outside key"),
        (["day"], "strict, ordered prefix"),
        (KEY.columns, "strict, ordered prefix"),
        ([], "at least one column"),
    ],
)
def test_span_columns_must_be_a_strict_prefix(columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        KEY.span_prefix(columns)


def test_single_column_key_has_no_default_span_prefix():
    with pytest.raises(ValueError, match="at least one column"):
        Key.of("id").span_prefix()
