"""Tables that change in one step.

A versioned table is a folder with data folders and a log.  Each log entry
names the data folders that make up one version; readers take the entry with
the highest number.  A job writes new folders first and its entry last, so a
reader sees the old version or the new one, never a part of either, and a job
that broke off leaves nothing that anybody reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

LOG = "_versions"
#: Data folders written by this process, by table: the only ones that it may remove.
_MADE: dict[str, set[str]] = {}


class VersionTaken(RuntimeError):
    """Another writer has committed this version first."""


class VersionedTable:
    """A folder of data folders whose current version is named by a log.

    An entry is a dictionary; ``folders`` in it lists data folders relative to
    the table, everything else belongs to the writer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop.Path(self.root).getFileSystem(self._conf)

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.root}/{name}")

    def numbers(self) -> list[int]:
        """Numbers of all log entries, ascending."""
        log = self._path(LOG)
        names = [s.getPath().getName() for s in self._files.listStatus(log)] if self._files.exists(log) else []
        return sorted(int(n) for n in names if n.isdigit())

    def entry(self, number: int) -> dict:
        stream = self._files.open(self._path(f"{LOG}/{number:012d}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def current(self) -> tuple[int, dict]:
        """Number and entry of the current version; 0 and an empty entry before the first."""
        numbers = self.numbers()
        return (numbers[-1], self.entry(numbers[-1])) if numbers else (0, {"folders": []})

    def paths(self) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.current()[1]["folders"]]

    def new_folder(self) -> str:
        """Name of an unused data folder for this process to write."""
        name = f"run={uuid.uuid4().hex}"
        _MADE.setdefault(self.root, set()).add(name)
        return name

    def commit(self, after: int, entry: dict) -> None:
        """Make ``entry`` the version after number ``after``; VersionTaken if there is one already."""
        draft, final = self._path(f"{LOG}/.{uuid.uuid4().hex}"), self._path(f"{LOG}/{after + 1:012d}")
        stream = self._files.create(draft, False)
        stream.write(json.dumps(entry).encode())
        stream.close()
        keep_existing = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            # Unlike FileSystem.rename, this refuses to replace a file.
            self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf).rename(draft, final, keep_existing)
        except Exception as failure:
            self._files.delete(draft, False)
            if self._files.exists(final):
                raise VersionTaken(f"{self.root}: version {after + 1} exists") from failure
            raise

    def update(self, change: Callable[[dict], dict]) -> None:
        """Commit what ``change`` makes of the current entry, and again if another writer was faster."""
        while True:
            number, entry = self.current()
            try:
                return self.commit(number, change(entry))
            except VersionTaken:
                continue

    def replace(self, write: Callable[[str], None]) -> str:
        """Have ``write`` fill a new folder, make it the whole table, and return its path.

        Of the versions that this process wrote, the one before stays for its readers; older ones are removed.
        """
        folder = self.new_folder()
        write(f"{self.root}/{folder}")
        self.update(lambda _: {"folders": [folder]})
        self.remove_replaced(keep=2)
        return f"{self.root}/{folder}"

    def remove_replaced(self, keep: int = 1) -> list[str]:
        """Remove data that this process wrote and that none of the last ``keep`` versions names.

        Folders of other processes stay; :meth:`unused_folders` lists them for whoever looks after the storage.
        """
        mine = _MADE.get(self.root, set())
        removed = [folder for folder in self.unused_folders(keep) if folder.split("/")[0] in mine]
        for folder in removed:
            self._files.delete(self._path(folder), True)
        return removed

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Data folders that earlier versions name and the last ``keep`` do not."""
        numbers = self.numbers()
        named = lambda some: {folder for n in some for folder in self.entry(n)["folders"]}
        old = named(numbers[:-keep]) - named(numbers[-keep:])
        return sorted(folder for folder in old if self._files.exists(self._path(folder)))
