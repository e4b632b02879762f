"""CSV export files read from disk, and the jobs that start from them."""

import datetime as dt
import logging

import pytest
from perkline.plans import generation
from perkline.sources.csv_files import MalformedCsvError, read_latin1_csv, read_utf8_csv

# Made-up export files for the tests.
ROSTER = (
    "ID salarié;Salaire brut;Adresse du domicile;Moyen de déplacement;distance_domicile_travail_km\n"
    "AB1;30000;\"12 rue A; bât \"\"B\"\"\";Marche/running;15\n"
    "2;NA;3 rue C;Vélo/Trottinette/Autres;4.5\n"
    "3;45000.50;;  VELO ;N/A\n"
    "4;42 500;5 rue D;Marche/running;2\n"
)
ACTIVITIES = (
    "ID activité,ID salarié,Date,Type d'activité,Durée (min)\n"
    "a1,ab1,2025-01-02,Course à pied,30\n"
    "a2,AB1,2025-01-03,,45\n"
    "a3,3,2025-01-04,Vélo,NA\n"
    "a4,3,2025-01-05,\"Vélo, route\",60\n"
)


def write(tmp_path, name, text, encoding):
    p = tmp_path / name
    p.write_bytes(text.encode(encoding))
    return str(p)


def test_strict_and_tolerant_reads(spark, tmp_path):
    path = write(tmp_path, "rh.csv", "ID salarié;Moyen\n1;Vélo\n2;Marche;extra\n3\n", "latin-1")
    with pytest.raises(MalformedCsvError):
        read_latin1_csv(spark, path)
    rows = sorted(tuple(r) for r in read_latin1_csv(spark, path, skip_bad_lines=True).collect())
    assert rows == [("1", "Vélo"), ("3", None)]


def test_missing_file_is_an_error(spark, tmp_path):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        read_utf8_csv(spark, str(tmp_path / "absent.csv"))


def test_generation_from_csv_and_fallback(spark, tmp_path):
    roster = write(tmp_path, "rh.csv", "ID salarié;Salaire brut\n7;30000\n8;31000\n8;31000\n9;1;bad\n", "latin-1")
    sports = write(tmp_path, "sp.csv", "ID salarié;Pratique d'un sport\n7;Yoga\n8;\n8;Tennis;extra\n", "latin-1")
    src = {(r.kind, r.item_value, r.fallback) for r in
           generation.generation_sources_from_csv(spark, roster, sports).collect()}
    assert src == {("employee_id", "7", False), ("employee_id", "8", False), ("sport", "Yoga", False)}
    out = generation.generate_from_csv(spark, roster, sports, str(tmp_path / "gen"), dt.date(2025, 6, 15), 1)
    assert {r.activity_type for r in out.collect()} == {"Yoga"}
    assert {r.employee_id for r in out.collect()} == {"7", "8"}
    fallback = {(r.kind, r.item_value) for r in
                generation.generation_sources_from_csv(spark, roster, str(tmp_path / "nope.csv")).collect()}
    assert ("employee_id", "59019") in fallback and ("sport", "Marche") in fallback


def test_write_table_and_read_source_round_trip(spark, tmp_path):
    from perkline.sources.tables import read_source, write_table

    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    target = str(tmp_path / "t")
    write_table(df.limit(1), target)
    write_table(df, target)
    assert sorted(tuple(r) for r in read_source(spark, target).collect()) == [("a", 1), ("b", 2)]
