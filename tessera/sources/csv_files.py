"""CSV deliveries: written without loss, loaded under declared types, with misfits set aside."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# White space belongs to the values, quotes are doubled, and rows end in a line feed.
FORMAT = {"header": True, "escape": '"', "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write rows as CSV files with a header; null is an empty field, empty text a quoted one.

    Values are written as their full text, so timestamps keep their microseconds.  A file whose
    texts hold line breaks is read by one task, so files are kept to ``rows_per_file`` rows.
    """
    df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]) \
        .write.options(**FORMAT, maxRecordsPerFile=rows_per_file).csv(path)


def load_csv(spark: SparkSession, source: str, schema: StructType, target: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into a typed table under ``target``; return (loaded rows, rows set aside).

    A row is set aside whole if a non-empty value cannot be read as its column's type, or if it
    has more or fewer fields than the header.  Rows set aside keep their fields as text, and
    ``record`` (``record_`` if that name is declared) holds the row as delivered where its number of fields is wrong.  The files are
    read once.  Headers must name the declared columns in their order; others raise an error.
    """
    names = schema.fieldNames()
    record = "record"
    while record in [n.lower() for n in names]:
        record += "_"
    texts = StructType([StructField(n, StringType()) for n in [*names, record]])
    # The reader takes one text for null. A random one stands for empty fields, so no real text becomes null.
    rows = spark.read.schema(texts).options(**FORMAT, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex,
                                            columnNameOfCorruptRecord=record).csv(source)
    typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in schema}
    unread = [(F.col(f"`{n}`") != "") & value.isNull() for n, value in typed.items()]
    misfit = F.col(record).isNotNull() | F.coalesce(F.greatest(*unread, F.lit(False)), F.lit(False))
    rows.select(F.struct(*[value.alias(n) for n, value in typed.items()]).alias("row"),
                F.when(misfit, F.struct(*[F.col(f"`{n}`") for n in texts.names])).alias("aside"), (~misfit).alias("fits")) \
        .write.partitionBy("fits").parquet(target)
    stored = StructType([StructField("row", schema), StructField("aside", texts)])
    table = spark.read.schema(StructType(stored.fields).add("fits", "boolean")).parquet(target)
    return table.where(F.col("fits")).select("row.*"), table.where(~F.col("fits")).select("aside.*")
