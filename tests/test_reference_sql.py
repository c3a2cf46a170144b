"""Each query with a SQL statement of its result is compared with DuckDB.

The statements live beside the queries in ``colscope.plans``; they are run
by DuckDB over the same parquet tables and the two results must be equal
as multisets of rows, with the same column names.
"""

from __future__ import annotations

import os

import pytest

from colscope.plans import corpus, profiling, requests
from colscope.plans import semantic
from colscope.streaming import requests as streaming

from compare import duck, rows_equal

CASES = {
    "non_empty_counts": (profiling.non_empty_counts, profiling.NON_EMPTY_COUNTS_SQL),
    "empty_counts": (profiling.empty_counts, profiling.EMPTY_COUNTS_SQL),
    "distinct_counts": (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    "frequent_values": (profiling.frequent_values, profiling.FREQUENT_VALUES_SQL),
    "candidate_keys": (profiling.candidate_keys, profiling.CANDIDATE_KEYS_SQL),
    "integer_stats": (profiling.integer_stats, profiling.INTEGER_STATS_SQL),
    "real_stats": (profiling.real_stats, profiling.REAL_STATS_SQL),
    "read_value_counts": (profiling.read_value_counts, profiling.READ_VALUE_COUNTS_SQL),
    "joinable_columns": (profiling.joinable_columns, profiling.JOINABLE_COLUMNS_SQL),
    "read_tsv_dataset": (profiling.read_tsv_dataset, profiling.READ_TSV_DATASET_SQL),
    "dataset_frequent_values": (profiling.dataset_frequent_values,
                                profiling.DATASET_FREQUENT_VALUES_SQL),
    "column_completeness": (profiling.column_completeness, profiling.COLUMN_COMPLETENESS_SQL),
    "malformed_line_report": (profiling.malformed_line_report,
                              profiling.MALFORMED_LINE_REPORT_SQL),
    "column_dependencies": (profiling.column_dependencies, profiling.COLUMN_DEPENDENCIES_SQL),
    "request_column_completeness": (profiling.request_column_completeness,
                                    profiling.REQUEST_COLUMN_COMPLETENESS_SQL),
    "request_frequent_values": (profiling.request_frequent_values,
                                profiling.REQUEST_FREQUENT_VALUES_SQL),
    "read_dataset_catalog": (corpus.read_dataset_catalog, corpus.READ_DATASET_CATALOG_SQL),
    "catalog_coverage": (corpus.catalog_coverage, corpus.CATALOG_COVERAGE_SQL),
    "read_dictionaries": (semantic.read_dictionaries, semantic.READ_DICTIONARIES_SQL),
    "read_column_manifest": (semantic.read_column_manifest, semantic.READ_COLUMN_MANIFEST_SQL),
    "prune_request_columns": (requests.prune_request_columns,
                              requests.PRUNE_REQUEST_COLUMNS_SQL),
    "require_created_date": (requests.require_created_date, requests.REQUIRE_CREATED_DATE_SQL),
    "parse_request_timestamps": (requests.parse_request_timestamps,
                                 requests.PARSE_REQUEST_TIMESTAMPS_SQL),
    "keep_positive_duration": (requests.keep_positive_duration,
                               requests.KEEP_POSITIVE_DURATION_SQL),
    "keep_valid_zip": (requests.keep_valid_zip, requests.KEEP_VALID_ZIP_SQL),
    "clean_requests": (requests.clean_requests, requests.CLEAN_REQUESTS_SQL),
    "clean_housing": (requests.clean_housing, requests.CLEAN_HOUSING_SQL),
    "distinct_zip_count": (requests.distinct_zip_count, requests.DISTINCT_ZIP_COUNT_SQL),
    "distinct_boroughs": (requests.distinct_boroughs, requests.DISTINCT_BOROUGHS_SQL),
    "unspecified_borough_types": (requests.unspecified_borough_types,
                                  requests.UNSPECIFIED_BOROUGH_TYPES_SQL),
    "top_complaint_types": (requests.top_complaint_types, requests.TOP_COMPLAINT_TYPES_SQL),
    "complaints_by_borough_type": (requests.complaints_by_borough_type,
                                   requests.COMPLAINTS_BY_BOROUGH_TYPE_SQL),
    "top_complaints_per_borough": (requests.top_complaints_per_borough,
                                   requests.TOP_COMPLAINTS_PER_BOROUGH_SQL),
    "complaints_by_month": (requests.complaints_by_month, requests.COMPLAINTS_BY_MONTH_SQL),
    "complaints_by_borough_month": (requests.complaints_by_borough_month,
                                    requests.COMPLAINTS_BY_BOROUGH_MONTH_SQL),
    "avg_processing_by_borough": (requests.avg_processing_by_borough,
                                  requests.AVG_PROCESSING_BY_BOROUGH_SQL),
    "heat_by_month": (requests.heat_by_month, requests.HEAT_BY_MONTH_SQL),
    "heat_by_hour": (requests.heat_by_hour, requests.HEAT_BY_HOUR_SQL),
    "noise_by_month": (requests.noise_by_month, requests.NOISE_BY_MONTH_SQL),
    "noise_by_hour": (requests.noise_by_hour, requests.NOISE_BY_HOUR_SQL),
    "noise_by_descriptor": (requests.noise_by_descriptor, requests.NOISE_BY_DESCRIPTOR_SQL),
    "rental_units_by_borough": (requests.rental_units_by_borough,
                                requests.RENTAL_UNITS_BY_BOROUGH_SQL),
    "heat_by_borough": (requests.heat_by_borough, requests.HEAT_BY_BOROUGH_SQL),
    "heat_vs_rental_share": (requests.heat_vs_rental_share, requests.HEAT_VS_RENTAL_SHARE_SQL),
    "housing_units_by_borough": (requests.housing_units_by_borough,
                                 requests.HOUSING_UNITS_BY_BOROUGH_SQL),
    "heat_complaints_near_housing": (requests.heat_complaints_near_housing,
                                     requests.HEAT_COMPLAINTS_NEAR_HOUSING_SQL),
    "request_backlog_by_hour": (requests.request_backlog_by_hour, requests.REQUEST_BACKLOG_BY_HOUR_SQL),
    "streaming_clean_requests": (streaming.streaming_clean_requests,
                                 requests.CLEAN_REQUESTS_SQL),
}

# Tables each case reads; a folder lacking one of them skips the case.
_CATALOG_CASES = {"read_dataset_catalog", "catalog_coverage"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if name in _CATALOG_CASES and not os.path.exists(f"{root}/open_datasets.parquet"):
        pytest.skip("no dataset catalog in this folder")
    query, sql = CASES[name]
    df = query(spark, root)
    got = df.collect()
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert rows_equal(got, expected) == []
