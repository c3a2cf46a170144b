"""Column profiling jobs over extracts, raw datasets and the request table.

Three inputs share one set of operators (``operators.profile``) through the
value-count frame:

* ``column_extracts`` already *is* value counts, keyed by ``extract_name``;
* ``dataset_lines`` are split into cells and counted per
  ``(dataset_id, column_pos, value)``;
* the wide ``service_requests`` table is unpivoted into
  ``(column_name, value)`` cells - one scan and one ``Expand`` for all
  columns, never one job per column - and counted the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions import types as T
from colscope.operators import dependencies as D
from colscope.operators import itemsets as I
from colscope.operators import joinable as J
from colscope.operators import keys as K
from colscope.operators import profile as P
from colscope.operators.formats import usual_formats
from colscope.operators.quantiles import weighted_quantiles
from colscope.operators.spelling import merged_spellings
from colscope.session import read_table
from colscope.sources import extracts as X
from colscope.sources import lines as L

EK = X.EXTRACT_KEY
DK = L.CELL_KEY
RK = ["column_name"]


def extract_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_value_counts(read_table(spark, root, "column_extracts"))


def extract_typed(spark: SparkSession, root: str) -> DataFrame:
    return P.typed_values(extract_counts(spark, root))


def request_cells(requests: DataFrame) -> DataFrame:
    """``(column_name, value)`` for every cell of the wide request table.

    Every column is read as text; the numeric key as its decimal text.
    """
    cols = requests.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return requests.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(request_cells(read_table(spark, root, "service_requests")), RK)


# -- column extracts ---------------------------------------------------------

def non_empty_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.non_empty_counts(extract_counts(spark, root), EK)


def empty_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.empty_counts(extract_counts(spark, root), EK)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_counts(extract_counts(spark, root), EK)


def frequent_values(spark: SparkSession, root: str) -> DataFrame:
    return P.frequent_values(extract_counts(spark, root), EK)


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    return P.candidate_keys(extract_counts(spark, root), EK)


def infer_value_types(spark: SparkSession, root: str) -> DataFrame:
    return extract_typed(spark, root).select("extract_name", "value", "freq", "data_type")


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.type_counts(extract_typed(spark, root), EK)


def integer_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.integer_stats(extract_typed(spark, root), EK)


def real_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.real_stats(extract_typed(spark, root), EK)


def datetime_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.datetime_stats(extract_typed(spark, root), EK)


def shortest_values(spark: SparkSession, root: str) -> DataFrame:
    return P.shortest_values(extract_typed(spark, root), EK)


def longest_values(spark: SparkSession, root: str) -> DataFrame:
    return P.longest_values(extract_typed(spark, root), EK)


def average_text_length(spark: SparkSession, root: str) -> DataFrame:
    return P.average_text_length(extract_typed(spark, root), EK)


def column_type_sets(spark: SparkSession, root: str) -> DataFrame:
    return P.type_sets(extract_typed(spark, root), EK)


def type_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return I.type_itemsets(column_type_sets(spark, root)).select("itemset", "n_columns")


def type_itemsets_all_subsets(spark: SparkSession, root: str) -> DataFrame:
    return I.type_itemsets(column_type_sets(spark, root), contiguous=False).select(
        "itemset", "size", "n_columns")


def type_itemsets_by_size(spark: SparkSession, root: str) -> DataFrame:
    return I.type_itemsets(column_type_sets(spark, root)).select(
        "size", "itemset", "n_columns")


def type_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return I.type_frequencies(column_type_sets(spark, root))


def read_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.read_value_counts(read_table(spark, root, "column_extracts"))


# -- raw datasets -------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_lines")


def read_tsv_dataset(spark: SparkSession, root: str) -> DataFrame:
    return L.read_tsv_dataset(_lines(spark, root))


def dataset_frequent_values(spark: SparkSession, root: str) -> DataFrame:
    return P.frequent_values(L.cell_value_counts(_lines(spark, root)), DK, count_name="count")


def dataset_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.type_counts(P.typed_values(L.cell_value_counts(_lines(spark, root))), DK)


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Filled, empty, distinct and key test for every dataset column.

    Columns of datasets without data rows still appear (all counts 0, a
    key), because the result is driven by the header columns.  Every data row
    gives one cell per header column, so a column's cells are its rows.
    """
    lines = _lines(spark, root)
    stats = P.completeness(L.cell_value_counts(lines), DK)
    return L.header_columns(lines).join(stats, DK, "left").select(
        "dataset_id", "column_pos", "column_name",
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_non_empty", F.lit(0)).cast("long").alias("n_non_empty"),
        F.coalesce("n_empty", F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce("is_key", F.lit(True)).alias("is_key"))


def malformed_line_report(spark: SparkSession, root: str) -> DataFrame:
    return L.malformed_line_report(_lines(spark, root))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns that determine others in the same dataset, to find keys and redundant columns."""
    return D.column_dependencies(_lines(spark, root))


# -- the wide request table ------------------------------------------------

def request_column_completeness(spark: SparkSession, root: str) -> DataFrame:
    return P.completeness(request_counts(spark, root), RK).select(
        "column_name", "n_non_empty", "n_empty", "n_distinct", "is_key")


def request_frequent_values(spark: SparkSession, root: str) -> DataFrame:
    return P.frequent_values(request_counts(spark, root), RK, count_name="count")


def joinable_columns(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of column extracts with common values, to find tables that can be joined."""
    return J.joinable_columns(X.extract_value_counts(read_table(spark, root, "column_extracts")))


def composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """All smallest sets of columns that identify the lines of each dataset."""
    return K.composite_keys(_lines(spark, root))


PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def numeric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Seven quantiles of the numbers in every column extract, within one percent of its cells."""
    number = F.when(T.is_real_text(T.trimmed(F.col("value"))), T.number_value(F.col("value")))
    numbers = extract_counts(spark, root).select("extract_name", number.alias("x"), F.col("freq").alias("weight"))
    return weighted_quantiles(numbers.where(T.is_finite(F.col("x"))), EK, PERCENTS).select(
        "extract_name", "percent", "n_cells", "quantile")


def filled_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of all extracts without empty cells."""
    return extract_counts(spark, root).where(F.col("value").isNotNull() & ~F.col("value").isin("", *P.NULL_TOKENS))


def usual_value_formats(spark: SparkSession, root: str) -> DataFrame:
    """The usual formats of every column extract, and the values that have another one."""
    return usual_formats(filled_counts(spark, root), EK)


def merge_misspelt_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value of every column extract with the value that its spellings stand for."""
    return merged_spellings(filled_counts(spark, root), "extract_name")


# -- Reference SQL (DuckDB dialect, tables registered as views by name) -------

JOINABLE_COLUMNS_SQL = """
WITH v AS (SELECT DISTINCT extract_name AS e, value, freq FROM column_extracts
           WHERE value IS NOT NULL AND value NOT IN ('', 'null')),
n AS (SELECT e, count(*) AS n FROM v GROUP BY e)
SELECT a.e AS extract_a, b.e AS extract_b, count(*) AS n_shared,
       count(*) / any_value(na.n) AS share_a, count(*) / any_value(nb.n) AS share_b,
       sum(CAST(a.freq AS DOUBLE) * b.freq) AS join_rows
FROM v a JOIN v b ON a.value = b.value AND a.e < b.e
JOIN n na ON na.e = a.e JOIN n nb ON nb.e = b.e GROUP BY 1, 2"""

_EXTRACTS_SQL = """
WITH vc AS (SELECT DISTINCT extract_name, value, freq FROM column_extracts)
"""

NON_EMPTY_COUNTS_SQL = _EXTRACTS_SQL + """
SELECT extract_name, CAST(coalesce(sum(CASE WHEN value IS NOT NULL AND value <> 'null'
                                            THEN freq END), 0) AS BIGINT) AS n_non_empty
FROM vc GROUP BY 1"""

EMPTY_COUNTS_SQL = _EXTRACTS_SQL + """
SELECT extract_name, CAST(coalesce(sum(CASE WHEN value IS NULL OR value = 'null'
                                            THEN freq END), 0) AS BIGINT) AS n_empty
FROM vc GROUP BY 1"""

DISTINCT_COUNTS_SQL = _EXTRACTS_SQL + """
SELECT extract_name, count(value) AS n_distinct FROM vc GROUP BY 1"""

FREQUENT_VALUES_SQL = _EXTRACTS_SQL + """
SELECT extract_name, CAST(rank AS INTEGER) AS rank, value, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY extract_name ORDER BY freq DESC, value) AS rank
  FROM vc WHERE value IS NOT NULL) WHERE rank <= 5"""

CANDIDATE_KEYS_SQL = _EXTRACTS_SQL + """
SELECT extract_name FROM vc GROUP BY 1 HAVING max(freq) <= 1"""

# White space that trimming removes (what Python's str.strip removes).
_WS_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

INTEGER_STATS_SQL = _EXTRACTS_SQL + rf"""
, t AS (SELECT extract_name, freq,
               regexp_replace(value, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS t
        FROM vc WHERE value IS NOT NULL),
ints AS (SELECT extract_name, freq, replace(t, '_', '') AS d FROM t
         WHERE regexp_full_match(t, '[+-]?[0-9]+(_[0-9]+)*')),
m AS (SELECT extract_name, sum(freq) AS n, max(TRY_CAST(d AS BIGINT)) AS mx,
             min(TRY_CAST(d AS BIGINT)) AS mn,
             sum(freq * CAST(d AS DOUBLE)) / sum(freq) AS mean
      FROM ints GROUP BY 1)
SELECT m.extract_name, CAST(n AS BIGINT) AS count, mx AS max_value, mn AS min_value, mean,
       CASE WHEN n > 1 THEN sqrt(sum(i.freq * (CAST(i.d AS DOUBLE) - mean) ^ 2) / (n - 1))
       END AS stddev
FROM m JOIN ints i USING (extract_name) GROUP BY m.extract_name, n, mx, mn, mean"""

_DIGITS_SQL = "[0-9]+(_[0-9]+)*"

REAL_STATS_SQL = _EXTRACTS_SQL + rf"""
, t AS (SELECT extract_name, freq,
               regexp_replace(value, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS t
        FROM vc WHERE value IS NOT NULL),
r AS (SELECT extract_name, freq, lower(replace(t, '_', '')) AS d FROM t
      WHERE NOT regexp_full_match(t, '[+-]?{_DIGITS_SQL}')
        AND regexp_full_match(t, '[+-]?((?i:nan|inf|infinity)|({_DIGITS_SQL}(\.({_DIGITS_SQL})?)?|\.{_DIGITS_SQL})([eE][+-]?{_DIGITS_SQL})?)')),
x AS (SELECT extract_name, freq,
             CASE WHEN regexp_full_match(d, '[+]?(inf|infinity)') THEN 'inf'::DOUBLE
                  WHEN regexp_full_match(d, '-(inf|infinity)') THEN '-inf'::DOUBLE
                  WHEN regexp_full_match(d, '[+-]?nan') THEN 'nan'::DOUBLE
                  ELSE CAST(d AS DOUBLE) END AS x FROM r),
f AS (SELECT * FROM x WHERE isfinite(x)),
m AS (SELECT extract_name, sum(freq) AS n, max(x) AS mx, min(x) AS mn,
             sum(freq * x) / sum(freq) AS mean FROM f GROUP BY 1),
s AS (SELECT extract_name, sum(f.freq * (f.x - m.mean) ^ 2) AS ss
      FROM f JOIN m USING (extract_name) GROUP BY 1),
c AS (SELECT extract_name, sum(freq) AS count FROM x GROUP BY 1)
SELECT c.extract_name, CAST(c.count AS BIGINT) AS count, m.mx AS max_value, m.mn AS min_value,
       m.mean, CASE WHEN m.n > 1 THEN sqrt(s.ss / (m.n - 1)) END AS stddev
FROM c LEFT JOIN m USING (extract_name) LEFT JOIN s USING (extract_name)"""

READ_VALUE_COUNTS_SQL = _EXTRACTS_SQL + r"""
SELECT extract_name, split_part(extract_name, '.', 1) AS dataset_id,
       regexp_replace(CASE WHEN strpos(extract_name, '.') > 0
                           THEN substr(extract_name, strpos(extract_name, '.') + 1) ELSE '' END,
                      '\.txt\.gz$', '') AS column_name,
       value, freq
FROM vc"""

_CELLS_SQL = r"""
WITH l AS (SELECT dataset_id, line_no, regexp_replace(line, '\r$', '') AS line FROM dataset_lines),
h AS (SELECT dataset_id, string_split(line, chr(9)) AS header FROM l WHERE line_no = 0),
d AS (SELECT dataset_id, line_no, string_split(line, chr(9)) AS f FROM l
      WHERE line_no > 0 AND line <> ''),
cols AS (SELECT dataset_id, CAST(i - 1 AS INTEGER) AS column_pos, header[i] AS column_name
         FROM h, range(1, len(header) + 1) r(i)),
cells AS (SELECT d.dataset_id, d.line_no AS row_no, cols.column_pos, cols.column_name,
                 nullif(d.f[cols.column_pos + 1], '') AS value
          FROM d JOIN cols USING (dataset_id)),
nrows AS (SELECT h.dataset_id, count(d.line_no) AS n_rows FROM h LEFT JOIN d USING (dataset_id)
          GROUP BY 1),
cvc AS (SELECT dataset_id, column_pos, value, count(*) AS freq FROM cells GROUP BY ALL)
"""

READ_TSV_DATASET_SQL = _CELLS_SQL + """
SELECT dataset_id, row_no, column_pos, column_name, value FROM cells"""

DATASET_FREQUENT_VALUES_SQL = _CELLS_SQL + """
SELECT dataset_id, column_pos, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT dataset_id, column_pos, value, freq AS count,
         row_number() OVER (PARTITION BY dataset_id, column_pos ORDER BY freq DESC, value) AS rank
  FROM cvc WHERE value IS NOT NULL) WHERE rank <= 5"""

COLUMN_COMPLETENESS_SQL = _CELLS_SQL + """,
s AS (SELECT dataset_id, column_pos,
             sum(CASE WHEN value IS NOT NULL AND value <> 'null' THEN freq ELSE 0 END) AS ne,
             sum(CASE WHEN value IS NULL OR value = 'null' THEN freq ELSE 0 END) AS e,
             count(value) AS nd, max(freq) <= 1 AS k
      FROM cvc GROUP BY ALL)
SELECT cols.dataset_id, cols.column_pos, cols.column_name, CAST(nrows.n_rows AS BIGINT) AS n_rows,
       CAST(coalesce(ne, 0) AS BIGINT) AS n_non_empty, CAST(coalesce(e, 0) AS BIGINT) AS n_empty,
       CAST(coalesce(nd, 0) AS BIGINT) AS n_distinct, coalesce(k, true) AS is_key
FROM cols JOIN nrows USING (dataset_id) LEFT JOIN s USING (dataset_id, column_pos)"""

MALFORMED_LINE_REPORT_SQL = r"""
WITH l AS (SELECT dataset_id, line_no, regexp_replace(line, '\r$', '') AS line,
                  len(string_split(regexp_replace(line, '\r$', ''), chr(9))) AS n FROM dataset_lines),
w AS (SELECT dataset_id, n AS n_columns FROM l WHERE line_no = 0)
SELECT l.dataset_id, CAST(max(w.n_columns) AS INTEGER) AS n_columns,
       count(*) FILTER (WHERE line_no > 0 AND line <> '') AS n_rows,
       count(*) FILTER (WHERE line_no > 0 AND line <> '' AND n < w.n_columns) AS n_short,
       count(*) FILTER (WHERE line_no > 0 AND line <> '' AND n > w.n_columns) AS n_long,
       count(*) FILTER (WHERE line_no > 0 AND line = '') AS n_blank
FROM l LEFT JOIN w USING (dataset_id) GROUP BY 1"""

COLUMN_DEPENDENCIES_SQL = _CELLS_SQL + """,
filled AS (SELECT dataset_id, row_no, column_pos AS pos, value FROM cells WHERE value <> 'null'),
pairs AS (SELECT a.dataset_id, a.pos AS determinant_pos, b.pos AS dependent_pos, a.value, count(*) AS n
          FROM filled a JOIN filled b USING (dataset_id, row_no) WHERE a.pos <> b.pos
          GROUP BY 1, 2, 3, 4, b.value),
by_value AS (SELECT dataset_id, determinant_pos, dependent_pos, value, sum(n) AS n, max(n) AS kept
             FROM pairs GROUP BY ALL)
SELECT dataset_id, determinant_pos, dependent_pos, CAST(sum(n) AS BIGINT) AS n_lines,
       count(*) AS n_values, sum(kept) / sum(n) AS strength FROM by_value GROUP BY ALL"""

# Every column of the request export, in file order.
_REQUEST_COLUMNS = """unique_key, created_date, closed_date, agency, agency_name, complaint_type,
descriptor, location_type, incident_zip, incident_address, street_name, cross_street_1,
cross_street_2, intersection_street_1, intersection_street_2, address_type, city, landmark,
facility_type, status, due_date, resolution_description, resolution_action_updated_date,
community_board, bbl, borough, x_coordinate_state_plane, y_coordinate_state_plane,
open_data_channel_type, park_facility_name, park_borough, vehicle_type, taxi_company_borough,
taxi_pick_up_location, bridge_highway_name, bridge_highway_direction, road_ramp,
bridge_highway_segment, latitude, longitude, location"""

_REQUEST_CELLS_SQL = f"""
WITH src AS (SELECT * REPLACE (CAST(unique_key AS VARCHAR) AS unique_key) FROM service_requests),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_REQUEST_COLUMNS}))),
rvc AS (SELECT column_name, value, count(*) AS freq FROM cells GROUP BY ALL)
"""

REQUEST_COLUMN_COMPLETENESS_SQL = _REQUEST_CELLS_SQL + """
SELECT column_name,
       CAST(sum(CASE WHEN value IS NOT NULL AND value <> 'null' THEN freq ELSE 0 END) AS BIGINT)
         AS n_non_empty,
       CAST(sum(CASE WHEN value IS NULL OR value = 'null' THEN freq ELSE 0 END) AS BIGINT)
         AS n_empty,
       count(value) AS n_distinct, max(freq) <= 1 AS is_key
FROM rvc GROUP BY 1"""

REQUEST_FREQUENT_VALUES_SQL = _REQUEST_CELLS_SQL + """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT column_name, value, freq AS count,
         row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value) AS rank
  FROM rvc WHERE value IS NOT NULL) WHERE rank <= 5"""
