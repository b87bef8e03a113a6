import random

import numpy as np
import pyarrow.parquet as pq
from feedscope.plans import extracts
from tests.support import assert_rows_equal, to_tuples


def test_extract_files_are_globally_sorted_by_time(spark, odd_dir, tmp_path):
    extract_df = extracts.feed_sorted_extract(spark, odd_dir, output_dir=str(tmp_path))
    files = sorted((tmp_path / "feed_extract").glob("*.parquet"))
    row_numbers = [
        row_number
        for file in files
        for row_number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "feed_extract_preview")),
        extract_df.orderBy("row_no").limit(5),
    )
    summary = to_tuples(spark.read.parquet(str(tmp_path / "feed_extract_summary")))
    assert [str(value) for value in summary[0]] == [
        str(len(row_numbers)),
        "2023-09-03",
        "2023-11-03",
    ]
