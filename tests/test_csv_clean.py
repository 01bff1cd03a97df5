"""Typed CSV reading and cleaning on a small dirty file."""

from pyspark.sql import functions as F

from effectlab.functions.parse import parse_decimal
from effectlab.functions.text import blank_to_null, trim_whitespace
from effectlab.operators.clean import CleanSpec, model_table
from effectlab.sources.typed_csv import read_typed_csv

# Made-up rows with padding, quoting, missing tokens and bad numbers.
DIRTY = '''row_id,EVENT_TYPE,ACTOR2,LATITUDE,FATALITIES
1,Remote violence,P,12.5,0
2," Violence against civilians ",P,-1.25,39
3,Strategic development,,1.2.3,1
4,Battle-no change of territory,NA,7,2
5,remote violence,"Q, ""x""",1e3,3
6,Riots,Q,.5,40
7,Riots,Q,,1.5
8,Riots,"",3,4
9,Remote violence (air),Q,3,-1
'''


def test_dirty_csv(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    path.write_text(DIRTY)
    raw = read_typed_csv(spark, str(path), {"row_id": "bigint", "FATALITIES": "int"})
    assert dict(raw.dtypes)["FATALITIES"] == "int" and dict(raw.dtypes)["LATITUDE"] == "string"
    lat = {r.row_id: r.lat for r in raw.select("row_id", parse_decimal("LATITUDE").alias("lat")).collect()}
    assert lat == {1: 12.5, 2: None, 3: None, 4: 7.0, 5: None, 6: 0.5, 7: None, 8: 3.0, 9: 3.0}
    spec = CleanSpec(id_column="row_id", target="FATALITIES", text_columns=("EVENT_TYPE", "ACTOR2"),
                     other_columns=("FATALITIES",), label_column="EVENT_TYPE", target_limit=40,
                     keep_order=("EVENT_TYPE", "ACTOR2", "FATALITIES"))
    kept = {r.row_id: (r.EVENT_TYPE, r.ACTOR2) for r in model_table(raw, spec).collect()}
    assert kept == {1: ("Remote Violence", "P"), 2: ("Violence Against Civilians", "P"),
                    5: ("remote violence", 'Q, "x"'), 9: ("Remote Violence (air)", "Q")}


def test_whitespace_and_anchors(spark):
    df = spark.createDataFrame([("\t a\r\n", "12\n")], "a string, b string")
    row = df.select(trim_whitespace("a").alias("t"), blank_to_null(F.lit("NA")).alias("n"),
                    parse_decimal("b").alias("d")).first()
    assert row.t == "a" and row.n is None and row.d is None
