"""Both salary streams read a table stored as one file or as a folder of part files."""

from __future__ import annotations

import pytest

from workforce import jobs


@pytest.mark.parametrize("table,job", [("salaries", jobs.current_salary_stream), ("dump_lines", jobs.dump_stream_ingest)])
def test_folder_and_file_give_the_same_rows(spark, sf0001, tmp_path, table, job):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    one = sorted(map(tuple, job(spark, sf0001, f"{tmp_path}/one").collect()), key=repr)
    parts = sorted(map(tuple, job(spark, str(tmp_path), f"{tmp_path}/parts").collect()), key=repr)
    assert one and one == parts
