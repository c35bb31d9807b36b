"""Tables that one run leaves for the next."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class VersionedTable:
    """A table in one folder, with all its versions.

    Rows lie in Parquet folders under `rows`. A file under `versions`, named by
    its number, lists the folders of a version and appears at once and whole.
    So readers see a version or the one before, a run that stops while it
    writes changes nothing, and of two runs that write the same version only
    one succeeds. Earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at("").getFileSystem(self._conf)

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        folder = self._at("versions")
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")), default=0)

    def _manifest(self, version: int) -> dict:
        path = f"{self.path}/versions/{version:08d}.json"
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def read(self, version: int | None = None) -> DataFrame:
        """The current version, or an earlier one."""
        version = self.version() if version is None else version
        if not version:
            raise ValueError(f"no version of {self.path} yet")
        manifest = self._manifest(version)
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *[f"{self.path}/rows/{part}" for part in manifest["parts"]])

    def replace(self, rows: DataFrame) -> int:
        """Make `rows`, which may derive from the current version, the next one; returns its number."""
        return self._commit(self.version(), rows, [])

    def append(self, rows: DataFrame) -> int:
        """Add `rows`, with the table's columns, as the next version; returns its number."""
        version = self.version()
        if not version:
            return self._commit(0, rows, [])
        manifest = self._manifest(version)
        columns = StructType.fromJson(manifest["schema"]).names
        return self._commit(version, rows.select(*columns), manifest["parts"])

    def _commit(self, after: int, rows: DataFrame, parts: list[str]) -> int:
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/rows/{part}")
        text = json.dumps({"parts": [*parts, part], "schema": rows.schema.jsonValue()})
        draft, final = self._at(f"versions/.{part}"), self._at(f"versions/{after + 1:08d}.json")
        out = self._files.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        # Unlike a file system's own rename, this one fails if the version exists.
        no_options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf).rename(
            self._files.makeQualified(draft), self._files.makeQualified(final), no_options)
        return after + 1
