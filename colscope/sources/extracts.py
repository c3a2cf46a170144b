"""Value/frequency column extracts and the manifests that list them.

A column extract lists the distinct values of one dataset column with the
number of cells holding each; its name is ``<dataset_id>.<column>.txt.gz``.
The extracts of a whole corpus live in one table
``(extract_name, value, freq)`` so that one job reads all of them at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXTRACT_KEY = ["extract_name"]


def extract_value_counts(extracts: DataFrame) -> DataFrame:
    """The value-count frame of a corpus of extracts.

    Lines repeated within an extract are copies of one another and count
    once, so the frame is de-duplicated on ``(extract_name, value)``.
    """
    return (extracts.select("extract_name", "value", F.col("freq").cast("long"))
            .dropDuplicates(["extract_name", "value"]))


def read_value_counts(extracts: DataFrame) -> DataFrame:
    """Value counts with each extract name split into dataset id and column.

    The dataset id is the name up to its first dot; the column name is the
    rest without a final ``.txt.gz``.
    """
    vc = extract_value_counts(extracts)
    name = F.col("extract_name")
    rest = F.substring_index(name, ".", 1)
    column = F.regexp_replace(
        F.when(F.instr(name, ".") > 0, F.expr("substr(extract_name, instr(extract_name, '.') + 1)"))
        .otherwise(F.lit("")),
        r"\.txt\.gz\z", "")
    return vc.select("extract_name", rest.alias("dataset_id"), column.alias("column_name"),
                     "value", "freq")


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """Distinct extract names quoted in the manifests' listings."""
    names = F.regexp_extract_all(F.col("listing"), F.lit(r"'([^']*)'"), 1)
    return manifests.select(F.explode(names).alias("extract_name")).distinct()


def read_column_manifest(manifests: DataFrame, extracts: DataFrame) -> DataFrame:
    """Listed extracts, each once, flagged ``found`` when it has data.

    The flag is a left join against the distinct extract names, so names
    listed without data are reported rather than silently skipped.
    """
    present = extracts.select("extract_name").distinct().withColumn("found", F.lit(True))
    return (manifest_entries(manifests).join(present, "extract_name", "left")
            .select("extract_name", F.coalesce("found", F.lit(False)).alias("found")))


_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
_NULL = "\\N"


def write_extract_files(extracts: DataFrame, folder: str) -> None:
    """Store every extract below ``folder`` as headerless lines of value, tab and frequency.

    A backslash, tab or line break inside a value is escaped with a backslash
    and NULL is written as ``\\N``, as in the text format of database dumps.
    Files are compressed.  An extract's lines are brought together first, so
    small extracts get one file each and large ones several.
    """
    value = F.col("value")
    for plain, escaped in _ESCAPES.items():
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    line = F.concat(F.coalesce(value, F.lit(_NULL)), F.lit("\t"), F.col("freq").cast("string"))
    (extracts.select(line.alias("line"), "extract_name").hint("rebalance", F.col("extract_name")).write.partitionBy("extract_name")
     .option("compression", "gzip").text(folder))


def read_extract_files(spark: SparkSession, folder: str, manifests: DataFrame | None = None) -> DataFrame:
    """``(extract_name, value, freq)`` of every listed extract that ``folder`` holds, of all without a list.

    An extract counts once however often it is listed, and so does a repeated
    line.  Listed names without files give no rows.
    """
    lines = spark.read.schema("line string, extract_name string").option("lineSep", "\n").text(folder)
    if manifests is not None:
        lines = lines.join(manifest_entries(manifests), "extract_name", "left_semi")
    text = F.substring_index("line", "\t", 1)

    def unescaped(part: Column) -> Column:
        for plain, escaped in list(_ESCAPES.items())[1:]:
            part = F.replace(part, F.lit(escaped), F.lit(plain))
        return part

    # between two escaped backslashes no backslash stands for itself
    value = F.array_join(F.transform(F.split(text, r"\\\\"), unescaped), "\\")
    return lines.select(
        "extract_name", F.when(text != _NULL, value).alias("value"),
        F.substring_index("line", "\t", -1).cast("long").alias("freq")).distinct()
