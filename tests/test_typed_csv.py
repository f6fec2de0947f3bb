"""Typed CSV files with quoted fields. All records are made up for these tests."""

from __future__ import annotations

import datetime as dt

from demand_engine.sources.typed_csv import read_typed_csv

SCHEMA = "id bigint, datetime timestamp_ntz, user_id bigint, station string"
T = dt.datetime(2024, 3, 10, 2, 30, 5)
SOUND = [
    ('1,2024-03-10 02:30:05,7,"Elm St, North"', (1, T, 7, "Elm St, North")),
    ('2,2024-03-10 02:30:05,,"The ""Old"" \\ Mill "', (2, T, None, 'The "Old" \\ Mill ')),
    ('3,2024-03-10 02:30:05,8,', (3, T, 8, None)),
    ('4,2024-03-10 02:30:05,8,"  ÉCOLE x  "', (4, T, 8, "  ÉCOLE x  ")),
]
MALFORMED = [
    "5,2024-03-10 02:30:05,8",
    '6,,8,"Elm"',
    "seven,2024-03-10 02:30:05,8,Elm",
    "8,2024-02-30 02:30:05,8,Elm",
    "9,2024-03-10 02:30:05,8,Elm,more",
    '10,,8,"a ""b"", c"',
]


def test_quoted_fields_survive_and_malformed_records_keep_their_text(spark, tmp_path):
    for part, lines in (("a", [x for x, _ in SOUND]), ("b", MALFORMED)):
        (tmp_path / f"source={part}").mkdir()
        (tmp_path / f"source={part}" / "f.csv").write_text("\n".join(["id,datetime,user_id,station", *lines, ""]), encoding="utf-8")
    rows = read_typed_csv(spark, str(tmp_path), SCHEMA, required=("datetime",)).collect()
    sound = sorted((r.id, r.datetime, r.user_id, r.station) for r in rows if r.source == "a")
    assert sound == [wanted for _, wanted in SOUND] and all(r.malformed_record is None for r in rows if r.source == "a")
    assert sorted(r.malformed_record for r in rows if r.source == "b") == sorted(MALFORMED)
    assert all(r.id is r.datetime is r.user_id is r.station is None for r in rows if r.source == "b")
