"""Semantic typing jobs over the column extracts and the term dictionary.

``column_extracts`` supplies the value counts (``extract_name`` is the
column), ``dictionary_terms`` the terms of the dictionary labels and
``extract_manifests`` the lists of extracts to label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions import rules as R
from colscope.operators import semantic as SEM
from colscope.session import new_work_path, read_table
from colscope.sources import dictionaries as D
from colscope.sources import documents as DOC
from colscope.sources import extracts as X


def _vc(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_value_counts(read_table(spark, root, "column_extracts"))


def _terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dictionary_terms")


def _detect(name: str):
    rule = R.RULES_BY_NAME[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        terms = _terms(spark, root) if rule.kind == R.VALUE and rule.terms is None else None
        return SEM.detect(spark, _vc(spark, root), rule, terms)

    job.__name__ = name
    job.__doc__ = (f"Apply the ``{rule.label}`` rule alone: per extract, the distinct "
                   f"values and cells it accepts.")
    return job


detect_borough = _detect("detect_borough")
detect_neighborhood = _detect("detect_neighborhood")
detect_city = _detect("detect_city")
detect_city_agency = _detect("detect_city_agency")
detect_car_make = _detect("detect_car_make")
detect_color = _detect("detect_color")
detect_zip = _detect("detect_zip")
detect_phone = _detect("detect_phone")
detect_email = _detect("detect_email")
detect_coordinate = _detect("detect_coordinate")
detect_address = _detect("detect_address")
detect_street = _detect("detect_street")
detect_subject = _detect("detect_subject")
detect_website = _detect("detect_website")
detect_school = _detect("detect_school")
detect_college = _detect("detect_college")
detect_vehicle_type = _detect("detect_vehicle_type")
detect_school_level = _detect("detect_school_level")
detect_business_name = _detect("detect_business_name")
detect_building_class = _detect("detect_building_class")
detect_park = _detect("detect_park")
detect_person_name = _detect("detect_person_name")


def fuzzy_value_match(spark: SparkSession, root: str) -> DataFrame:
    return SEM.fuzzy_value_match(spark, _vc(spark, root), _terms(spark, root))


def fuzzy_token_match(spark: SparkSession, root: str) -> DataFrame:
    """``(extract_name, value, label, freq)``: values with a token resembling a
    term of a token rule."""
    return SEM.fuzzy_token_match(spark, _vc(spark, root))


def classify_values(spark: SparkSession, root: str) -> DataFrame:
    """``(extract_name, value, freq, label)``: each non-NULL value's first rule."""
    return SEM.classify_values(spark, _vc(spark, root), _terms(spark, root))


def semantic_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(extract_name, label, n)``: cells per extract and label."""
    return SEM.semantic_label_counts(classify_values(spark, root))


def dominant_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(extract_name, semantic_type, count)``: each extract's dominant labels."""
    vc = _vc(spark, root)
    counts = SEM.semantic_label_counts(
        SEM.classify_values(spark, vc, _terms(spark, root)))
    return SEM.dominant_labels(counts, vc)


def label_share_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset_id, label, n, share)``: per dataset (the part of the extract
    name before its first dot), the non-NULL cells of all its extracts under
    each label and their share of the dataset's non-NULL cells."""
    classified = SEM.classify_values(spark, _vc(spark, root), _terms(spark, root))
    return SEM.label_shares(classified, F.substring_index(F.col("extract_name"), ".", 1))


def read_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    return D.read_dictionaries(_terms(spark, root))


def read_column_manifest(spark: SparkSession, root: str) -> DataFrame:
    return X.read_column_manifest(read_table(spark, root, "extract_manifests"),
                                  read_table(spark, root, "column_extracts"))


def label_column_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Label every extract listed in the manifests and write one document each.

    Listed names are de-duplicated (a name listed twice is labelled once);
    names without data are reported by ``read_column_manifest`` and get no
    document.  Only the listed extracts are read (a semi-join), all values
    shared between them are scored once, and the documents are written as
    JSON lines to the shared folder.  Returns the written documents.
    """
    extracts = read_table(spark, root, "column_extracts")
    listed = X.manifest_entries(read_table(spark, root, "extract_manifests"))
    vc = X.extract_value_counts(extracts.join(listed, "extract_name", "left_semi"))
    counts = SEM.semantic_label_counts(SEM.classify_values(spark, vc, _terms(spark, root)))
    labels = SEM.dominant_labels(counts, vc)
    path = new_work_path(spark, "semantic_types")
    DOC.write_semantic_documents(labels, path)
    return DOC.read_semantic_documents(spark, path)


# -- Reference SQL (DuckDB dialect, tables registered as views by name) -------

READ_DICTIONARIES_SQL = r"""
SELECT label, t AS term, count(*) AS n_lines FROM (
  SELECT label, regexp_replace(term, '^\s+|\s+$', '', 'g') AS t FROM dictionary_terms)
WHERE t <> '' GROUP BY 1, 2"""

READ_COLUMN_MANIFEST_SQL = """
WITH names AS (SELECT DISTINCT unnest(regexp_extract_all(listing, '''([^'']*)''', 1)) AS extract_name
               FROM extract_manifests)
SELECT extract_name, extract_name IN (SELECT extract_name FROM column_extracts) AS found
FROM names"""
