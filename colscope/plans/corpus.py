"""Whole-corpus profiling: one profile document per dataset.

The catalog (``open_datasets``) names the datasets; their raw lines
(``dataset_lines``) are split into cells, counted per column and value,
typed, and profiled in one plan for all datasets and columns together -
never one job per dataset or column.  The typed value counts are written to
the shared folder once and every statistic is computed from that table,
which also makes the job restartable from there after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colscope.functions.types import with_data_type
from colscope.operators import documents as DOCS
from colscope.operators import itemsets as I
from colscope.operators import profile as P
from colscope.plans.profiling import request_cells
from colscope.session import new_work_path, read_table
from colscope.sources import catalog as CAT
from colscope.sources import documents as DOC
from colscope.sources import extracts as X
from colscope.sources import lines as L


def _materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back (lineage cut)."""
    path = new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def profile_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Profile documents ``(dataset_name, columns)`` of every dataset in ``lines``."""
    vc = L.cell_value_counts(lines)
    typed_all = _materialise(spark, with_data_type(vc), "typed_cells")
    profiles = DOCS.column_profiles(typed_all, L.CELL_KEY)
    return DOCS.dataset_documents(profiles, L.header_columns(lines), "dataset_id", "column_pos")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile document per dataset of ``dataset_lines``: for each column,
    in input order, its counts, key test, frequent values and the statistics
    of every data type present."""
    return profile_lines(spark, read_table(spark, root, "dataset_lines"))


def _catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    catalog = CAT.read_dataset_catalog(read_table(spark, root, "open_datasets"))
    return read_table(spark, root, "dataset_lines").join(
        catalog.select("dataset_id"), "dataset_id", "left_semi")


def profile_dataset_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Profile every catalogued dataset and write the documents as JSON lines
    to the shared folder; returns the documents read back from there."""
    docs = profile_lines(spark, _catalog_lines(spark, root))
    path = new_work_path(spark, "profiles")
    DOC.write_profile_documents(docs, path)
    return DOC.read_profiles(spark, path)


def profile_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """Profile all columns of the wide request table in one job and write
    the single document; returns it read back."""
    requests = read_table(spark, root, "service_requests")
    cells = request_cells(requests)
    vc = P.value_counts(cells, ["column_name"])
    typed_all = _materialise(spark, with_data_type(vc), "typed_request_cells")
    profiles = DOCS.column_profiles(typed_all, ["column_name"]).withColumn(
        "dataset", F.lit("service_requests"))
    order = F.create_map(*[x for i, c in enumerate(requests.columns)
                           for x in (F.lit(c), F.lit(i))])
    columns = spark.createDataFrame(
        [("service_requests", i, c) for i, c in enumerate(requests.columns)],
        "dataset string, column_pos int, column_name string")
    profiles = profiles.withColumn("column_pos", order[F.col("column_name")])
    docs = DOCS.dataset_documents(profiles.drop("column_name"), columns, "dataset", "column_pos")
    path = new_work_path(spark, "request_profile")
    DOC.write_profile_documents(docs, path)
    return DOC.read_profiles(spark, path)


def profile_column_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Profile documents built from the column extracts alone.

    Extracts name their dataset and column (``<dataset_id>.<column>.txt.gz``),
    so they are grouped into one document per dataset with one entry per
    extracted column, in column-name order.  The statistics are those of
    ``dataset_profile``, computed from the value counts the extracts carry;
    the documents are written as JSON lines to the shared folder and read
    back from there.
    """
    keys = ["dataset_id", "column_name"]
    vc = X.read_value_counts(read_table(spark, root, "column_extracts"))
    typed_all = _materialise(spark, with_data_type(vc.select(*keys, "value", "freq")),
                             "typed_extract_cells")
    profiles = DOCS.column_profiles(typed_all, keys)
    order = Window.partitionBy("dataset_id").orderBy("column_name")
    columns = (vc.select(*keys).distinct()
               .withColumn("column_pos", (F.row_number().over(order) - 1).cast("int")))
    docs = DOCS.dataset_documents(profiles.join(columns, keys).drop("column_name"),
                                  columns, "dataset_id", "column_pos")
    path = new_work_path(spark, "extract_profiles")
    DOC.write_profile_documents(docs, path)
    return DOC.read_profiles(spark, path)


def type_cooccurrence_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile the catalog, read the written documents back and report, per
    itemset size 1 to 4, how many columns hold each combination of data
    types (contiguous runs of the profile order), plus per-type counts.

    Rows are ``(kind, size, itemset, n_columns)`` with ``kind`` either
    ``itemset`` or ``type``.
    """
    profiles = profile_dataset_corpus(spark, root)
    sets = DOCS.profile_type_sets(profiles)
    itemsets = I.type_itemsets(sets).select(
        F.lit("itemset").alias("kind"), "size", "itemset", "n_columns")
    per_type = I.type_frequencies(sets).select(
        F.lit("type").alias("kind"), F.lit(1).alias("size"),
        F.col("data_type").alias("itemset"), "n_columns")
    return itemsets.unionByName(per_type)


def read_dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    return CAT.read_dataset_catalog(read_table(spark, root, "open_datasets"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return CAT.catalog_coverage(read_table(spark, root, "open_datasets"),
                                read_table(spark, root, "dataset_lines"))


# -- Reference SQL (DuckDB dialect, tables registered as views by name) -------

READ_DATASET_CATALOG_SQL = """
SELECT DISTINCT dataset_id, dataset_id || '.tsv.gz' AS file_name FROM open_datasets"""

CATALOG_COVERAGE_SQL = r"""
WITH l AS (SELECT dataset_id, line_no, regexp_replace(line, '\r$', '') AS line FROM dataset_lines),
s AS (SELECT dataset_id, bool_or(line_no = 0) AS head,
             count(*) FILTER (WHERE line_no > 0 AND line <> '') AS n,
             max(CASE WHEN line_no = 0 THEN len(string_split(line, chr(9))) END) AS w
      FROM l GROUP BY 1)
SELECT o.dataset_id, coalesce(head, false) AS has_lines, CAST(coalesce(n, 0) AS BIGINT) AS n_data_lines,
       CAST(w AS INTEGER) AS n_columns
FROM (SELECT DISTINCT dataset_id FROM open_datasets) o LEFT JOIN s USING (dataset_id)"""
