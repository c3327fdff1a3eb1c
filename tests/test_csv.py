import csv
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.sources.csv_files import write_csv, read_csv
from tests.support import make_df, collect_sorted

SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", "\0", " ", "\t", "#", "\ufeff", "a"]


def _csv_round_trip(spark, output_dir, texts):
    df = make_df(
        spark,
        "a string, n string, b string",
        *[(t, str(n), t) for n, t in enumerate(texts)],
    )
    write_csv(df, str(output_dir))
    return collect_sorted(read_csv(spark, str(output_dir), df.columns)), collect_sorted(
        df
    )


def _read_raw_csv(csv_dir) -> str:
    return "".join(file.read_bytes().decode() for file in sorted(csv_dir.glob("*.csv")))


def test_round_trip_preserves_special_character_combinations(spark, tmp_path):
    combinations = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    texts = [*combinations, None, "NULL", "\\N", "é🙂汉", 'long "text",\r\n' * 20_000]
    actual, expected = _csv_round_trip(spark, tmp_path / "out", texts)
    assert actual == expected


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=30, max_size=60))
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    actual, expected = _csv_round_trip(
        spark, tmp_path_factory.mktemp("csv") / "out", texts
    )
    assert actual == expected


def test_files_are_standard_csv(spark, tmp_path):
    values = (None, "", ' a "b"\r\n')
    write_csv(
        make_df(spark, "a string, b string, c string", values), str(tmp_path / "out")
    )
    content = _read_raw_csv(tmp_path / "out")
    assert content == 'a,b,c\n,""," a ""b""\r\n"\n'
    assert list(csv.reader(content.splitlines(keepends=True)))[1] == ["", "", values[2]]


def test_empty_export_has_header(spark, tmp_path):
    write_csv(make_df(spark, "id long, name string"), str(tmp_path / "out"))
    assert _read_raw_csv(tmp_path / "out") == "id,name\n"


def test_columns_resolve_by_name_using_first_occurrence_of_duplicates(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "line0,id,junk,sync_id,id,sync_id\r\nx,1,y,2,8,9\r\n"
    )
    df = read_csv(spark, str(tmp_path), ["sync_id", "content", "id", "line0"])
    assert collect_sorted(df) == [("2", None, "1", "x")]


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "saved.csv").write_text("id,name\n1,a\n", encoding="utf-8-sig")
    assert collect_sorted(read_csv(spark, str(tmp_path), ["id", "name"])) == [
        ("1", "a")
    ]


def test_mismatched_header_fails_instead_of_reading_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,a\n")
    (tmp_path / "b.csv").write_text("name,id\nb,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not conform"):
        read_csv(spark, str(tmp_path), ["id", "name"]).collect()
