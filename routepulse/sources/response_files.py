"""Reader for response bodies saved by a poller, one file per response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse import schemas

# File names start with the UTC request timestamp, e.g. 20240314T211507.123456Z-17.json.
FILE_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSSX"
_FILE_TIME_PATTERN = r"^\d{8}T\d{6}\.\d{6}Z"


def read_response_files(
    spark: SparkSession, folder: str, endpoint: str = schemas.VEHICLES_ENDPOINT
) -> DataFrame:
    """Recursively read the UTF-8 files in ``folder``, returning one envelope per file with its full text.

    A file name without a timestamp yields a null ``ingested_at``, which the raw tables reject.
    """
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    file_time = F.regexp_extract("_metadata.file_name", _FILE_TIME_PATTERN, 0)
    return files_df.select(
        F.try_to_timestamp(file_time, F.lit(FILE_TIME_FORMAT)).alias("ingested_at"),
        F.lit(endpoint).alias("endpoint"),
        F.lit("200").alias("http_status"),
        F.col("value").alias("raw_json"),
    )
