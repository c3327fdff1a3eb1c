from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from logweave.functions import values
from logweave.functions.sql_text import (
    fill_default,
    fingerprint,
    string_literal,
    quoted,
)
from logweave.operators.shaping import (
    cast_all_to_string,
    conform_schema,
    drop_null_rows,
    fan_out,
)
from logweave.schemas import LOG_SCHEMAS
from tests.support import make_df, collect_sorted, settings


@pytest.mark.parametrize("ansi", [True, False])
def test_decimals_cast_to_strings_in_plain_notation(spark, ansi):
    texts = ["-0.5", "0", "0.0000000001", "100", "12.5", "1" + "0" * 27]
    decimals_df = make_df(
        spark, "n decimal(38,10)", *[(Decimal(text),) for text in texts], (None,)
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert {text for (text,) in cast_all_to_string(decimals_df).collect()} == {
            *texts,
            None,
        }


def test_json_field_returns_json_text(spark):
    cases = {
        '{"progress":"half"}': '"half"',
        '{"progress":null}': "null",
        ' {"page": 1, "progress": 0.5} ': "0.5",
        '{"progress":{"a":[1,true],"b":"é\\n"}}': '{"a":[1,true],"b":"é\\n"}',
        '{"a":1,"a":2,"progress":3}': "3",
        "{}": None,
        '{"Progress":1}': None,
        '{"draft":{"progress":1}}': None,
        '[{"progress":1}]': None,
        "null": None,
        "": None,
        None: None,
        # Deliberately malformed JSON.
        '{"progress":1': None,
        "{'progress':1}": None,
        '{"progress":NaN}': None,
        '{"progress":1} x': None,
        '{"progress":1},{"progress":2}]': None,
    }
    documents_df = make_df(spark, "meta string", *[(text,) for text in cases])
    assert (
        dict(
            documents_df.select("meta", values.json_field("meta", "progress")).collect()
        )
        == cases
    )


def test_json_field_preserves_original_value_representation(spark):
    long_string = '"' + '\\"},' * 50_000 + '"'
    raw_values = [
        "1e5",
        "-0",
        "1e999",
        "1234567890" * 4 + "12",
        '{"a":1,"a":2}',
        "[]",
        long_string,
    ]
    cases = {
        f'{{"a":"progress","progress":{value},"b":{{"progress":0}}}}': value
        for value in raw_values
    }
    cases['{"progress":1, "progres\\u0073" : [ 2, " " ]}'] = '[2," "]'
    documents_df = make_df(spark, "meta string", *zip(cases))
    assert (
        dict(
            documents_df.select("meta", values.json_field("meta", "progress")).collect()
        )
        == cases
    )


def test_join_path_levels_returns_null_if_any_level_is_null(spark):
    paths_df = make_df(spark, "a string, b string", ("a-b", "c"), ("", ""), ("a", None))
    assert collect_sorted(paths_df.select(values.join_path_levels("a", "b"))) == [
        ("-",),
        ("a-b-c",),
        (None,),
    ]


def test_defaults_replace_only_null(spark):
    names_df = make_df(spark, "name string", ("",), (None,))
    assert collect_sorted(names_df.selectExpr(fill_default("name", "unknown"))) == [
        ("",),
        ("unknown",),
    ]


def test_explode_value_handles_arrays_and_scalars(spark):
    df = make_df(
        spark, "many array<int>, one int", ([1, 2], 3), ([], None), (None, None)
    )
    array_df, scalar_df = (
        df.select(values.explode_value(field.name, field.dataType))
        for field in df.schema
    )
    assert (collect_sorted(array_df), collect_sorted(scalar_df)) == (
        [(1,), (2,)],
        [(3,)],
    )


def test_sql_identifiers_and_literals_are_escaped(spark):
    unsafe_text = "it's `a` \\' ${env:HOME} --"
    result_df = spark.range(1).selectExpr(
        f"{string_literal(unsafe_text)} AS {quoted('a `b`')}"
    )
    assert result_df.first().asDict() == {"a `b`": unsafe_text}


def test_fingerprint_distinguishes_column_boundaries(spark):
    fragments = [None, "", "-", "a", "1:a", "a1:a", "0:"]
    pairs_df = make_df(
        spark, "a string, b string", *[(a, b) for a in fragments for b in fragments]
    )
    assert (
        pairs_df.selectExpr(fingerprint("a", "b")).distinct().count()
        == len(fragments) ** 2
    )


def test_wall_clock_times_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamp = values.moment(dst_gap_time)
        hour = values.time_bucket_start(
            values.time_bucket_index(timestamp, timedelta(hours=1)), timedelta(hours=1)
        )
        row = (
            spark.range(1)
            .select(timestamp, hour, values.truncate_to_day(timestamp))
            .first()
        )
    assert tuple(row) == (dst_gap_time, datetime(2024, 3, 31, 2), date(2024, 3, 31))
    with pytest.raises(ValueError, match="without a zone"):
        values.moment(datetime.now(UTC))


def test_buckets_have_equal_width_on_both_sides_of_zero(spark):
    buckets_df = spark.range(-7, 8).select("id", values.bucket_index("id", 3))
    assert collect_sorted(buckets_df) == [
        (number, number // 3) for number in range(-7, 8)
    ]


def test_random_in_range_is_uniformly_distributed(spark):
    samples_df = spark.range(3000).select(values.random_in_range(-1, 1, 7, "id"))
    counts = Counter(sample for (sample,) in samples_df.collect())
    assert counts.keys() == {-1, 0, 1}
    assert all(abs(count - 1000) < 100 for count in counts.values())


def test_conform_schema_drops_fills_and_casts_columns_idempotently(spark):
    source_df = make_df(
        spark,
        "junk string, created_at timestamp_ntz, id int, description string",
        ("x", datetime(2024, 1, 2, 23, 59), 1, "withheld"),
    )
    conformed_df = conform_schema(
        source_df, LOG_SCHEMAS["papers"], exclude=["description"]
    )
    assert conformed_df.schema.simpleString() == LOG_SCHEMAS["papers"].simpleString()
    assert collect_sorted(conformed_df) == [
        (None, 1, None, date(2024, 1, 2), None, None)
    ]
    assert collect_sorted(
        conform_schema(conformed_df, LOG_SCHEMAS["papers"])
    ) == collect_sorted(conformed_df)


def test_drop_null_rows_keeps_empty_strings(spark):
    df = make_df(spark, "a string, b string", ("", ""), ("a", None), (None, "b"))
    assert collect_sorted(drop_null_rows(df, ["a", "b"])) == [("", "")]


def test_fan_out_fills_missing_columns_with_nulls(spark):
    df = spark.range(1).select(lit("x").alias("text"))
    result_df = fan_out(
        df, {"kind": "'a'", "name": "text"}, {"kind": "'b'", "id": "text"}
    )
    assert collect_sorted(result_df, "kind", "name", "id") == [
        ("a", "x", None),
        ("b", None, "x"),
    ]
