"""Reading CSV files with column types declared by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.parse import parse_integer
from effectlab.functions.text import blank_to_null


def read_typed_csv(spark: SparkSession, path: str, types: dict[str, str], *,
                   default: str = "string", multi_line: bool = False) -> DataFrame:
    """Read CSV with a header; type columns by name (others get `default`).

    Every field is read as text first, because a supplied schema would be matched by
    position. Fields are trimmed (space, tab, CR, LF) and empty or NA becomes null; integers
    must be an optional minus and digits, other types use ``try_cast``, so bad values become
    null instead of failing the job. Doubled quotes inside quoted fields are one quote.
    multi_line allows quoted line breaks but stops a file from being split across tasks.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("escape", '"').option("multiLine", multi_line)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    out = []
    for name in raw.columns:
        v = blank_to_null(F.col(f"`{name}`"))
        dtype = types.get(name, default)
        if dtype in ("int", "bigint", "smallint", "tinyint"):
            v = parse_integer(v, dtype)
        elif dtype != "string":
            v = v.try_cast(dtype)
        out.append(v.alias(name))
    return raw.select(*out)
