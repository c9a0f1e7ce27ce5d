"""The whole run over both quote logs: feature and record files, and a report of what was read and written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.quote import is_valid_quote_row
from kestrel.plans.features import customer_features, write_features
from kestrel.plans.records import first_matching_record, last_record, write_records
from kestrel.session import scratch_path
from kestrel.sources.quotes import valid_quote_rows
from kestrel.sources.tables import read_table

#: How the record of a customer is picked in each log: the first purchase, or the last row where nobody has bought yet.
RECORDS = {"train": first_matching_record, "test": last_record}


def export_log(raw: DataFrame, mode: str, out: str) -> list[tuple[str, int, int, int]]:
    """Write ``features_<mode>`` and ``records_<mode>`` under ``out``; per file: name, lines read, invalid and written.

    The lines written are counted in the files themselves.
    """
    spark, valid = raw.sparkSession, valid_quote_rows(raw)
    read, kept = raw.select(F.count("*"), F.count_if(is_valid_quote_row())).first()
    write_features(customer_features(valid, mode=mode), f"{out}/features_{mode}")
    write_records(RECORDS[mode](valid), f"{out}/records_{mode}")
    return [(name, read, read - kept, spark.read.text(f"{out}/{name}").count()) for name in (f"features_{mode}", f"records_{mode}")]


def quote_log_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export both logs of ``folder`` to ``out`` (default: a fresh folder under the checkpoint folder); one report row per file."""
    out = out or scratch_path(spark, "exports")
    rows = [row for mode in RECORDS for row in export_log(read_table(spark, folder, f"quote_{mode}"), mode, out)]
    return spark.createDataFrame(rows, "file string, lines_read long, lines_invalid long, lines_written long")
