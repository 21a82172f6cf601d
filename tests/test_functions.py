"""Test column expressions against Python's standard parsers and decimal arithmetic."""

import csv
import hashlib
import io
import json
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform, unix_micros

from tests.samples import frame, march, collect_rows
from tierflow.functions import calendar, csv_text, json_text, money, text, times

# Each example is a batch of values, to amortize the fixed overhead of a Spark job.
few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
edge_case_text = st.text('"\\ ,[]{}:u02\té\U0001f600', max_size=6)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([2.0, -0.5, 1e22])
    | edge_case_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(edge_case_text, inner, max_size=3),
    max_leaves=5,
)


def batches_of(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=25, max_size=50)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = frame(spark, f"at int, value {data_type}", enumerate(values))
    return [
        result for _, result in collect_rows(df.select("at", column_fn(col("value"))))
    ]


def test_timestamp_strings_parse_to_utc_instants(spark):
    expected = {
        "2024-03-10": datetime(2024, 3, 10, tzinfo=UTC),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-03-10 02:30:00Z": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-03-10T02:30:00.25+05:30": datetime(
            2024, 3, 9, 21, 0, 0, 250_000, tzinfo=UTC
        ),
        "2024-02-29T23:00:00-02:00": datetime(2024, 3, 1, 1, tzinfo=UTC),
        "1500-03-01": datetime(1500, 3, 1, tzinfo=UTC),
    }
    micros = evaluate(
        spark, lambda value: unix_micros(times.parse_instant(value)), expected
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert [epoch + timedelta(microseconds=offset) for offset in micros] == list(
        expected.values()
    )


def test_invalid_timestamp_strings_parse_to_null(spark):
    invalid = [None, "", "tbd", "2024", "10:15:00", "2023-02-29", "2024-03-01T24:00:00"]
    invalid += [
        "2024-03-01T10:15",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T10:15:00 UTC",
    ]
    assert evaluate(spark, times.parse_instant, invalid) == [None] * len(invalid)


def test_timestamps_truncate_in_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 3, 10, 1, tzinfo=UTC),
    ]
    assert evaluate(spark, times.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, times.minute_text, timestamps, "timestamp") == [
        "1969-12-31 23:59",
        "2024-03-10 01:00",
    ]


def test_date_list_helpers():
    assert times.normalize_dates(march(2)) == [march(2)]
    assert times.normalize_dates([march(2), march(1), march(2)]) == [march(1), march(2)]
    assert times.trailing_window_dates([march(2), march(9)], 2) == [
        *map(march, (1, 2, 8, 9))
    ]
    assert times.trailing_dates(date.min, 7) == [date.min]
    with pytest.raises(ValueError, match="reversed"):
        times.days_between(march(2), march(1))


@pytest.mark.parametrize("days", [None, "", "2024-03-01", [datetime(2024, 3, 1)]])
def test_normalize_dates_rejects_non_date_values(days):
    with pytest.raises(TypeError):
        times.normalize_dates(days)


@few_examples
@given(batches_of(st.decimals(-(10**9), 10**9, places=3)))
def test_money_aggregates_match_decimal_arithmetic(spark, amounts):
    def round_to_cents(amount: Decimal) -> Decimal:
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    amounts += [Decimal("1.005"), Decimal("-2.675")]
    total = sum(map(round_to_cents, amounts))
    df = frame(
        spark, "amount double", [(None,), *((float(value),) for value in amounts)]
    )
    amount = col("amount")
    assert collect_rows(df.agg(money.money_sum(amount), money.money_mean(amount))) == [
        (float(total), float(round_to_cents(total / len(amounts))))
    ]


def test_calendar_table_matches_python_for_every_date(spark):
    expected, week = [], 0
    for day in times.days_between(date(2020, 1, 1), date(2030, 12, 31)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        periods = (day.year, (day.month + 2) // 3, day.month, f"{day:%B}", week)
        expected.append((day, *periods, day.isoweekday(), day.isoweekday() > 5))
    assert collect_rows(calendar.calendar_table(spark)) == expected


def test_key_hash_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    keys = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab")]
    df = frame(spark, "one string, two string", keys)
    hashes = {
        digest for (digest,) in collect_rows(df.select(text.key_hash(df.one, df.two)))
    }
    assert len(hashes) == len(keys)
    assert hashlib.sha256(b"a\x01b").hexdigest() in hashes


@few_examples
@given(batches_of(st.lists(edge_case_text, min_size=2, max_size=4)))
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    actual = evaluate(
        spark,
        lambda line: transform(csv_text.split_csv_fields(line), csv_text.cell_text),
        lines,
    )
    assert actual == [[field or None for field in record] for record in records]


def test_csv_numeric_cast_accepts_only_plain_decimal_notation(spark):
    fields = [" +3 ", "-0.5", "3.", ".5", "1e3", "NaN", "1d", "9223372036854775808"]
    bigints, doubles = (
        evaluate(
            spark,
            lambda field, dtype=dtype: csv_text.cast_csv_field(field, dtype),
            fields,
        )
        for dtype in ("bigint", "double")
    )
    assert bigints == [3, *[None] * 7]
    assert doubles == [3.0, -0.5, *[None] * 5, 2.0**63]


@few_examples
@given(batches_of(st.lists(json_values, max_size=3)), st.booleans())
def test_json_array_items_round_trip(spark, arrays, ensure_ascii):
    bodies = [
        json.dumps({"items": items}, indent=1, ensure_ascii=ensure_ascii)
        for items in arrays
    ]
    actual = evaluate(
        spark, lambda body: json_text.extract_array_items(body, "items"), bodies
    )
    assert not any("\n" in line for lines in actual for line in lines)
    assert repr([[json.loads(line) for line in lines] for lines in actual]) == repr(
        arrays
    )


@few_examples
@given(batches_of(st.dictionaries(edge_case_text, json_values, max_size=4)))
def test_json_member_types_match_python_types(spark, objects):
    type_names = {
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        type(None): "null",
    }
    type_names |= {list: "array", dict: "object"}
    actual = evaluate(spark, json_text.member_types, map(json.dumps, objects))
    assert [[tuple(member.values()) for member in members] for members in actual] == [
        [(key, type_names[type(value)]) for key, value in obj.items()]
        for obj in objects
    ]


def test_is_json_requires_exactly_one_valid_value(spark):
    # The malformed inputs are synthetic.
    valid = ["{}", " [1] ", "null", '"text"']
    invalid = [
        None,
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
    ]
    invalid += [
        '{"order_id":"A"}],"x":[1',
        "{}]}} x",
        '1]},"body":{"a":[{}',
        '{}],"closed":true} x',
    ]
    assert evaluate(spark, json_text.is_json, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)
