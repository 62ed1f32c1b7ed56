"""JSON-lines review dumps: writing, loading with quarantine, and schema inference.

Loading reads the files as lines and parses each with ``from_json`` against
the declared schema.  (``spark.read.json`` would turn a line holding an
array of objects into rows, and skips blank lines silently.)  A line is a
row only if it is one JSON object whose fields fit the schema; every other
line is set aside with its file and text, so good plus set-aside lines
always equal all lines.  In fail-fast mode the first bad line aborts the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.tables import REVIEW_RECORDS

CORRUPT = "_corrupt_record"


def write_jsonl(df: DataFrame, path: str, nan_as_null: bool = False) -> str:
    """Writes one JSON object per line, null fields written as null.

    Spark writes NaN as the string ``"NaN"``, which its reader takes for a number where the
    schema declares one; ``nan_as_null`` writes null instead, for consumers that would see a string.
    """
    rows = df
    if nan_as_null:
        for field in df.schema.fields:
            if field.dataType.typeName() in ("double", "float"):
                rows = rows.withColumn(field.name, F.when(~F.isnan(field.name), F.col(field.name)))
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


@dataclass
class JsonLoad:
    rows: DataFrame
    rejected: DataFrame


def load_jsonl(spark: SparkSession, path: str, schema: str = REVIEW_RECORDS, mode: str = "PERMISSIVE") -> JsonLoad:
    """Loads JSON lines with a declared schema.

    ``rows`` are the good lines typed as declared; ``rejected`` holds
    (``file``, ``line``) of every other line.  With ``mode="FAILFAST"``
    reading ``rows`` raises at the first bad line instead.
    """
    struct = StructType.fromDDL(schema)
    columns = struct.fieldNames()
    with_corrupt = f"{schema}, {CORRUPT} string"
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    # Spark's parser stops after the first value.  Inside an array, anything after it shows.
    alone = F.size(F.from_json(F.concat(F.lit("["), "line", F.lit(",{}]")), "array<map<string,string>>")) == 2
    is_object = F.col("line").rlike(r"^[ \t\r]*\{") & F.coalesce(alone, F.lit(False))
    if mode.upper() == "FAILFAST":
        parsed = lines.select(
            F.when(~is_object, F.raise_error(F.concat(F.lit("malformed JSON line: "), F.col("line"))))
            .otherwise(F.from_json("line", schema, {"mode": "FAILFAST"})).alias("j"))
        return JsonLoad(parsed.select(*[F.col(f"j.{c}").alias(c) for c in columns]),
                        spark.createDataFrame([], "file string, line string"))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = lines.withColumn("j", F.from_json("line", with_corrupt, options))
    good = is_object & F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull()
    return JsonLoad(parsed.where(good).select(*[F.col(f"j.{c}").alias(c) for c in columns]),
                    parsed.where(~good | good.isNull()).select("file", "line"))


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """Column names and types inferred from every line of a JSON-lines folder.

    Inference is Spark's own distributed pass over all lines (sampling ratio
    1): integers give bigint, any fraction or exponent double, strings or
    mixed kinds string, arrays ``array<T>``, and all-null keys string.  Only
    the schema, one row per column, comes back to the driver.
    """
    schema = spark.read.option("samplingRatio", 1.0).option("primitivesAsString", "false").json(path).schema
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != CORRUPT]
    return spark.createDataFrame(rows, "column_name string, data_type string")
