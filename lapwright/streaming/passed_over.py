"""A streaming source that signals the arrival of race files ignored by Spark's built-in file source."""

import hashlib
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from lapwright.sources.named_files import iter_files
from lapwright.sources.paths import qualify_path
from lapwright.sources.race_folder import SUFFIX

# Pickle this module's classes by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_ignored_file_arrivals(spark: SparkSession, directory: str) -> DataFrame:
    """Return a stream that emits one ``has_arrivals`` row whenever ignored files arrive in a directory.

    Consumers must list the directory to find the files themselves.
    """
    spark.dataSource.register(_IgnoredFilesDataSource)
    return (
        spark.readStream.format(_IgnoredFilesDataSource.name())
        .option("folder", qualify_path(spark, directory))
        .load()
    )


class _IgnoredFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "passed_over_race_files"

    def schema(self) -> str:
        return "has_arrivals boolean"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _IgnoredFilesStreamReader(self.options["folder"])


class _IgnoredFilesStreamReader(DataSourceStreamReader):
    """Uses the sum of the file name hashes as its offset, so memory and checkpoint size don't grow with file count."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"names": hex(0)}

    def latestOffset(self) -> dict:
        ignored_names = (
            name
            for name, _, is_scanned in iter_files(self.folder, SUFFIX)
            if not is_scanned
        )
        return {
            "names": hex(
                sum(
                    int(hashlib.sha256(name.encode()).hexdigest(), 16)
                    for name in ignored_names
                )
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(start != end)]

    def read(self, partition: InputPartition) -> Iterator[tuple[bool]]:
        return iter([(True,)] if partition.value else [])
