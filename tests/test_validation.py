"""Input checks on hand-made rows: patient profiles and logged search requests."""

from __future__ import annotations

from trialscope.operators import matching

PATIENT_SCHEMA = "patient_id long, sex string, age string, condition string, notes string"
REQUEST_FIELDS = ["age", "enrollment_min", "enrollment_max", "start_year_min", "start_year_max"]


def test_patient_checks(spark):
    rows = [
        (1, "male", "42", "asthma", "  a note  "),
        (2, " Female ", " 42 ", None, None),
        (3, "F", "42", None, None),
        (4, "X", "42", None, None),
        (5, "", "42", None, None),
        (6, None, "42", None, None),
        (7, "MALE", "abc", None, None),
        (8, "MALE", "131", None, None),
        (9, "MALE", "-3", None, None),
        (10, "MALE", "nan", None, None),
        (11, "MALE", "1e2", None, None),
        (12, "MALE", "130", None, None),
        (13, "MALE", "inf", None, None),
        (14, "MALE", None, None, None),
        (15, "x", "abc", None, None),
    ]
    df = spark.createDataFrame(rows, PATIENT_SCHEMA)
    got = {r.patient_id: (r.valid, r.reason, r.sex_norm, r.age_years, r.notes_norm) for r in matching.validate_patients(df).collect()}
    assert got[1] == (True, None, "MALE", 42.0, "a note")
    assert got[2] == (True, None, "FEMALE", 42.0, "")
    assert [got[i][1] for i in (3, 4, 5, 6)] == ["sex"] * 4
    assert [got[i][1] for i in (7, 8, 9, 10, 13, 14)] == ["age"] * 6
    assert got[11][:4] == (True, None, "MALE", 100.0)
    assert got[12][0] is True
    assert got[15][1] == "sex"
    assert got[4][2] is None and got[4][3] is None


def _request(rid, **fields):
    return (rid, *[fields.get(f) for f in REQUEST_FIELDS])
