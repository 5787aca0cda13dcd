"""Tests for ingesting CSV exports. The malformed lines are synthetic."""

import csv
import gzip
from random import Random

import pyarrow.parquet as pq

from clickmill import schemas
from clickmill.plans.layers import land_exports
from tests.support import data_files, order, collect_sorted_rows, read_stored_rows

HEADER = ",".join(schemas.EVENT_COLUMNS)


def land(spark, journal, base_dir):
    return land_exports(
        spark, journal, *(str(base_dir / name) for name in ("exports", "raw", "broken"))
    )


def test_csv_round_trip_preserves_special_characters(spark, journal, tmp_path):
    rng, alphabet = Random(0), ',"\\ \t#0aÉ\U0001f600'
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(9)]
        for _ in range(500)
    ]
    (tmp_path / "exports").mkdir()
    for name, opener, quoting in (
        ("a.csv", open, csv.QUOTE_MINIMAL),
        ("b.csv.gz", gzip.open, csv.QUOTE_ALL),
    ):
        with opener(
            tmp_path / "exports" / name, "wt", encoding="utf-8", newline=""
        ) as file:
            file.write(HEADER + "\r\n")
            csv.writer(file, quoting=quoting).writerows(records)

    run = land(spark, journal, tmp_path)

    expected = sorted(
        (tuple(text or None for text in record) for record in records * 2), key=order
    )
    assert read_stored_rows(spark, str(tmp_path / "raw"), schemas.RAW) == expected
    assert (run.rows, run.figures) == (1000, {"broken_lines": 0})


def test_quarantines_malformed_lines_and_overwrites_previous_load(
    spark, journal, tmp_path
):
    malformed_lines = [
        "a,b,c,d,e,f,g,h",
        "a,b,c,d,e,f,g,h,i,j",
        '"a,b,c,d,e,f,g,h,i',
        '"a"x,b,c,d,e,f,g,h,i',
    ]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "a.csv").write_text(
        "\n".join([HEADER, *malformed_lines, "", HEADER, 'a"x,b,c,d,e,f,g,h,""'])
    )

    land(spark, journal, tmp_path)
    land(spark, journal, tmp_path)

    assert read_stored_rows(spark, str(tmp_path / "raw"), schemas.RAW) == [
        ('a"x', *"bcdefgh", None)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "broken")), "line"
    ) == [(line,) for line in sorted(malformed_lines)]
    (file,) = data_files(tmp_path / "raw")
    assert (
        pq.read_metadata(tmp_path / "raw" / file).row_group(0).column(0).compression
        == "ZSTD"
    )
