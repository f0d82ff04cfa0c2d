"""History CSV files: written and read back with the declared text schema."""

import os
from collections import Counter

from fareflow.sources.history import read_history_csv
from fareflow.streaming.sources import stage_history_csv
from fareflow.workspace import table_path


def test_csv_round_trip_keeps_every_value(spark, data_root, scratch):
    # The odd table has blanks around values, empty strings, nulls, header rows and a
    # fare field holding several lines.
    table = spark.read.parquet(table_path(f"{data_root}/odd", "ride_history"))
    folder = os.path.join(scratch, "csv")
    stage_history_csv(table.repartition(3), folder)
    back = read_history_csv(spark, folder)
    assert back.schema == table.schema

    def as_csv(row):
        # An empty field in CSV text is null.
        return tuple(None if v == "" else v for v in row)

    assert Counter(map(tuple, back.collect())) == Counter(map(as_csv, table.collect()))
