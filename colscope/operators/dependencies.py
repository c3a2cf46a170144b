"""Which columns of a dataset determine which others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.session import ship_package, stored
from colscope.sources import lines as L

#: Datasets up to this size (bytes of text, and 8 for each cell) are counted by one task each.
MAX_TASK_BYTES = 128 << 20

_RESULT = "dataset_id string, determinant_pos int, dependent_pos int, n_lines long, n_values long, strength double"


def _dependencies_within(dataset: pa.Table) -> pa.Table:
    """The dependencies of one dataset, given all its lines."""
    cells = dataset["cells"].combine_chunks().flatten()
    width = len(cells) // dataset.num_rows
    values = [cells[i::width].dictionary_encode() for i in range(width)]
    # missing cells are -1
    codes = [v.indices.fill_null(-1).to_numpy().astype(np.int64) for v in values]
    found = []
    for i in range(width):
        for j in range(i + 1, width):
            filled = (codes[i] >= 0) & (codes[j] >= 0)
            if not filled.any():
                continue
            pairs, n = np.unique(codes[i][filled] * len(values[j].dictionary) + codes[j][filled], return_counts=True)
            for by, to, value in zip((i, j), (j, i), np.divmod(pairs, len(values[j].dictionary))):
                kept = np.zeros(len(values[by].dictionary), np.int64)
                np.maximum.at(kept, value, n)
                n_lines = int(n.sum())
                found.append((by, to, n_lines, np.count_nonzero(kept), int(kept.sum()) / n_lines))
    by, to, n_lines, n_values, strength = zip(*found) if found else [()] * 5
    return pa.table({
        "dataset_id": pa.array([dataset["dataset_id"][0].as_py()] * len(found), pa.string()),
        "determinant_pos": pa.array(by, pa.int32()), "dependent_pos": pa.array(to, pa.int32()),
        "n_lines": pa.array(n_lines, pa.int64()), "n_values": pa.array(n_values, pa.int64()),
        "strength": pa.array(strength, pa.float64())})


def _spread_dependencies(rows: DataFrame) -> DataFrame:
    """The dependencies of datasets of any size.

    Lines are counted once per pair of columns and values, which serves both
    directions; a frequent pair is one row after the partial counts, so neither
    a large dataset nor a common value is one task's.
    """
    cells = F.filter(F.transform("cells", lambda value, i: F.struct(i.cast("int").alias("pos"), value.alias("value"))),
                     lambda c: c["value"].isNotNull())
    pairs = (rows.select("dataset_id", cells.alias("cells"))
             .select("dataset_id", "cells", F.explode("cells").alias("a"))
             .select("dataset_id", "a", F.explode(F.filter("cells", lambda c: c["pos"] > F.col("a.pos"))).alias("b"))
             .groupBy("dataset_id", "a", "b").agg(F.count(F.lit(1)).alias("n")))
    directed = pairs.select("dataset_id", "n", F.explode(F.array(
        F.struct(F.col("a").alias("by"), F.col("b.pos").alias("dependent_pos")),
        F.struct(F.col("b").alias("by"), F.col("a.pos").alias("dependent_pos")))).alias("d"))
    by_value = (directed.groupBy("dataset_id", F.col("d.by.pos").alias("determinant_pos"),
                                 F.col("d.dependent_pos").alias("dependent_pos"), F.col("d.by.value").alias("value"))
                .agg(F.sum("n").alias("n"), F.max("n").alias("kept")))
    return (by_value.groupBy("dataset_id", "determinant_pos", "dependent_pos")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_values"),
                 (F.sum("kept") / F.sum("n")).alias("strength")))


def column_dependencies(lines: DataFrame, max_task_bytes: int = MAX_TASK_BYTES) -> DataFrame:
    """How strongly each column of a dataset fixes each other one.

    ``strength`` is the largest share of the lines with both cells filled that
    can be kept so that every value of the determinant goes with one value of
    the dependent.  A line has a pair of cells for every two columns.  So
    datasets up to ``max_task_bytes`` are shuffled as lines, and only the pairs of
    larger ones are.
    """
    ship_package(lines.sparkSession)
    widths = L.header_widths(lines)
    size = F.sum(F.octet_length("line") + 8 * F.col("n_columns"))
    sizes = stored(L.with_header(L.clean_lines(lines), widths, F.length("dataset_id")).groupBy("dataset_id")
                   .agg(F.first("n_columns").alias("n_columns"), (size > max_task_bytes).alias("large")), "sizes")
    cells = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1),
                        lambda i: F.when(~F.get("fields", i).isin("", "null"), F.get("fields", i)))
    rows = (L.with_header(L.data_rows(lines), sizes, F.length("dataset_id"))
            .select("dataset_id", "large", cells.alias("cells")))
    whole = (rows.where(~F.col("large")).select("dataset_id", "cells")
             .groupBy("dataset_id").applyInArrow(_dependencies_within, _RESULT))
    if sizes.where("large").isEmpty():
        return whole
    return whole.unionByName(_spread_dependencies(rows.where("large")))
