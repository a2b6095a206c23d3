"""Raw requests as JSON text files by day, and back again without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import utc_day
from sluice.plans import inputs
from sluice.session import new_run_folder
from sluice.sources.intake_lines import parse_lines
from sluice.sources.tables import QUOTE_REQUESTS

# Null members are left out, which tells them from empty texts.
LINE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX", "timeZone": "UTC"}


def write_archive(requests: DataFrame, path: str) -> None:
    """One JSON line for each distinct request, in one folder for each UTC day.

    Writing days again replaces them and leaves the others alone, so a day's requests
    must be given together.  Heavy days are spread over several files.
    """
    distinct = requests.dropDuplicates(["submission_id"])
    line = F.to_json(F.struct(*QUOTE_REQUESTS.names), LINE_OPTIONS)
    lines = distinct.select(line.alias("value"), utc_day("ts").alias("day")).hint("rebalance", "day")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").text(path)


def restore_archive(spark: SparkSession, path: str, out: str, day: str | None = None) -> DataFrame:
    """Read the archive (or one ``day``, as 2026-03-01) into the request table under ``out``.

    Lines that do not parse go to the quarantine beside it (``quarantined_lines``) with
    their text and file.  Both are written in one pass over the lines, and the requests
    are read back.
    """
    lines = spark.read.option("lineSep", "\n").text(f"{path.rstrip('/')}/day={day}" if day else path)
    # The archive has no line ids and no receipt times.
    numbered = lines.select(F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("timestamp").alias("received_at"),
                            F.col("value").alias("line"), F.input_file_name().alias("file"))
    parsed = parse_lines(numbered, keep=["file"])
    kept = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("file", "line")]
    parsed.select(*QUOTE_REQUESTS.names, *kept, "valid").write.mode("overwrite").partitionBy("valid").parquet(out)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in QUOTE_REQUESTS)
    found = spark.read.schema(f"{columns}, file string, line string, valid boolean").parquet(out)
    return found.where("valid").select(*QUOTE_REQUESTS.names)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """``(file, line)`` of the archive lines that a restore into ``out`` could not parse."""
    return spark.read.schema("file string, line string, valid boolean").parquet(out).where("not valid").select("file", "line")


def archive_restore_quotes(spark: SparkSession, root: str, archive: str | None = None, out: str | None = None) -> DataFrame:
    """Archive all requests and restore them from the files alone."""
    archive = archive or new_run_folder(spark, "quote-archive")
    write_archive(inputs.requests(spark, root), archive)
    return restore_archive(spark, archive, out or new_run_folder(spark, "quote-restore"))


# Reference SQL (DuckDB) ----------------------------------------------------------

ARCHIVE_RESTORE_QUOTES_SQL = "SELECT DISTINCT * FROM quote_requests"
