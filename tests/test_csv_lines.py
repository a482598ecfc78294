"""CSV line parsing on hand-made lines (names and values made up for the test)."""

from pyspark.sql import functions as F

from harbormaster.sources.csv_lines import csv_scan, csv_sink, landed_rows, parse_lines, rejected_lines
from harbormaster.sources.tables import MANIFEST

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def _lines(spark, texts):
    return spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(texts)], "file_id bigint, line_no int, line string")


def test_classifies_lines(spark):
    texts = [
        HEADER,
        '1,0,2,"Roe, Mr. Al ""Bo""", male ,61,0,4,ZQ 900,33.5,,S',
        "2,1,3,Plain Name,female,NA,2,2,KX 17,5.125,F09,C\r",
        "",
        HEADER,
        '3,1,3,"Cut, Mis',
        "41,1,2,Ova Quill,female,ninety,3,1,WB 12,61.75,,Q",
        "52,1,1,Ivo Tarn,female,,6,2,XC 77,240.5,,",
        "63,1,2,Ena Vorr,female,,4,1,YD 5,19.25,",
        "74,1,2.0,Udo Pell,female,,5,3,ZE 31,133.125,,C",
    ]
    parsed = parse_lines(_lines(spark, texts))
    good = {r["line_no"]: r for r in landed_rows(parsed).collect()}
    bad = {r["line_no"]: r["reason"] for r in rejected_lines(parsed).collect()}
    assert set(good) == {2, 3, 8}
    assert good[2]["Name"] == 'Roe, Mr. Al "Bo"' and good[2]["Sex"] == " male " and good[2]["Cabin"] is None
    assert good[3]["Age"] is None and good[3]["Embarked"] == "C"
    assert good[8]["Embarked"] is None
    assert bad == {6: "shape", 7: "type", 9: "shape", 10: "type"}
    statuses = {r["line_no"]: r["status"] for r in parsed.collect()}
    assert statuses[1] == statuses[4] == statuses[5] == "skip"


def test_landed_csv_round_trip(spark, tmp_path):
    texts = [HEADER, '1,0,2,"Roe, Mr. Al ""Bo""", male ,61,0,4,ZQ 900,33.5,,S',
             '2,1,1,"  Spaced  ",female,0.5,0,0,"1,2",0,,']
    good = landed_rows(parse_lines(_lines(spark, texts))).drop("file_id", "line_no")
    good = good.unionByName(good.limit(1).withColumn("Cabin", F.lit('two\nlines, "one" cell')))
    path = str(tmp_path / "landed")
    csv_sink(good, path)
    schema = MANIFEST.__class__([f for f in MANIFEST.fields if f.name != "landed_at"])
    back = csv_scan(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(good.collect(), key=str)


def test_long_quoted_fields(spark):
    texts = ['8,1,2,"' + "n, " * 70000 + '",male,,0,0,T,1,,S', '9,1,2,"' + '""' * 20000 + '",male,,0,0,T,1,,S', ",1,2,Name,male,,0,0,T,1,,S"]
    good = {r["line_no"]: r for r in landed_rows(parse_lines(_lines(spark, texts))).collect()}
    assert good[1]["Name"] == "n, " * 70000 and good[2]["Name"] == '"' * 20000
    assert good[3]["PassengerId"] is None and good[3]["Survived"] == 1
