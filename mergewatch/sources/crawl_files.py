"""A data source for plain ``<org>/<repo>.json`` files, whatever their names.

Spark's own file readers take names that start with ``.`` or ``_`` for hidden
files and skip them without a word. Repositories called ``.github`` or ``_config``
are common, and their pull requests would be missing from the report. This source
lists the folder itself:

    spark.dataSource.register(CrawlFiles)
    spark.read.format("crawl_files").option("org", "acme").load("/data/repo_data")

gives one row for each file: ``org``, ``repo`` and ``content``. With ``org`` only that
folder is listed. Executors read the files, in partitions of about
``PARTITION_BYTES``. The path may be on any file system that pyarrow opens: local
or shared disks, HDFS, S3, GCS.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PARTITION_BYTES = 64 << 20
SUFFIX = ".json"


class RepositoryFile(NamedTuple):
    org: str
    repo: str
    path: str


class Files(InputPartition):
    def __init__(self, files: list[RepositoryFile]):
        self.files = files


class CrawlFileReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.root, self.org = options["path"], options.get("org")

    def partitions(self) -> list[Files]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(self.root)
        folder = root.rstrip("/") if self.org is None else f"{root.rstrip('/')}/{self.org}"
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=self.org is None))
        parts, size = [[]], 0
        for file in sorted(found, key=lambda file: file.path):
            place = file.path.removeprefix(root.rstrip("/")).strip("/").split("/")
            if file.type != fs.FileType.File or len(place) != 2 or not place[1].endswith(SUFFIX):
                continue
            if size and size + file.size > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(RepositoryFile(place[0], place[1].removesuffix(SUFFIX), file.path))
            size += file.size
        return [Files(part) for part in parts]

    def read(self, partition: Files) -> Iterator[tuple[str, str, str]]:
        from pyarrow import fs

        system, _ = fs.FileSystem.from_uri(self.root)
        for org, repo, path in partition.files:
            with system.open_input_stream(path) as stream:
                yield org, repo, stream.read().decode("utf-8", "replace")


class CrawlFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "crawl_files"

    def schema(self) -> str:
        return "org string, repo string, content string"

    def reader(self, schema) -> CrawlFileReader:
        return CrawlFileReader(self.options)
