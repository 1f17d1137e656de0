"""Lake tables on Parquet: versioned replace, append and read-back.

Without a transactional table format, replacing a table writes its new
contents as the next version folder ``v=<n>``; readers take the highest
committed version (one with a ``_SUCCESS`` marker). Nothing is deleted: a
failed write leaves an uncommitted folder that readers skip, and a table may
be replaced while it is an input of its own new contents (an upsert). Logs
are appended. Everything lives under one root in the cluster's shared folder.

Tables may lie in blocks of neighbouring keys. An update is a folder ``u=<n>``
with the new contents of just the blocks it touches; a block's rows are those
of its newest folder.

A load that touches most blocks is a folder ``d=<n>`` with just its own rows,
which replace others by key. Readers take each key's newest row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.dedup import latest_per_key
from shoplake.session import shared_dir

_VERSION = re.compile(r"^([vud])=(\d+)$")
_BLOCK = re.compile(r"^(block_\d+x\d+)=(-?\d+)$")
BLOCK_KEYS = 1 << 20  # neighbouring keys that share a block
BLOCKS = 4096  # keys start again from the first block after as many
MAX_UPDATES = 100  # the update after these rewrites the table, so that readers list few folders
LOAD_KEY = "load_key"  # names the key column by which a load's rows replace others


class Lake:
    """Tables of one deployment, addressed by ``(layer, name)``."""

    def __init__(self, spark: SparkSession, root: str | None = None, block_keys: int = BLOCK_KEYS):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/lake").rstrip("/")
        self.block_keys = block_keys
        # the name tells how keys were dealt, so a table written with other settings is never misread
        self.block_column = f"block_{block_keys}x{BLOCKS}"

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "Lake":
        """The lake fed from one source folder, so that loads from different
        sources never share tables or watermarks."""
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").split("/")[-1] or "source")
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"{shared_dir(spark)}/lake/{tag}-{digest}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- Hadoop file system access (metadata only, from the driver) ----------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath, jvm

    def _exists(self, path: str) -> bool:
        fs, hpath, _ = self._fs(path)
        return bool(fs.exists(hpath))

    def _folders(self, layer: str, name: str, committed: bool = True) -> list[tuple[int, str]]:
        """``(number, path)`` of a table's versions and updates, oldest first."""
        base = self.path(layer, name)
        if not self._exists(base):
            return []
        fs, hpath, jvm = self._fs(base)
        found = []
        for status in fs.listStatus(hpath):
            m = _VERSION.match(status.getPath().getName())
            if m and (not committed or fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
                found.append((int(m.group(2)), f"{base}/{m.group(0)}"))
        return sorted(found)

    def _current(self, layer: str, name: str) -> list[str]:
        """The newest version's folder and those of the updates since, oldest first."""
        paths = [path for _, path in self._folders(layer, name)]
        whole = [i for i, path in enumerate(paths) if "/v=" in path[-10:]]
        return paths[whole[-1]:] if whole else []

    def _blocks(self, folders: list[str]) -> dict[tuple[str, int], str]:
        """Where the current rows of each block, named by its column and number, lie;
        empty if the table isn't in blocks."""
        found = {}
        for folder in folders:
            fs, hpath, _ = self._fs(folder)
            for status in fs.listStatus(hpath):
                if m := _BLOCK.match(status.getPath().getName()):
                    found[m.group(1), int(m.group(2))] = f"{folder}/{m.group(0)}"
        return found

    def names(self, layer: str) -> list[str]:
        """The tables of a layer, committed or not."""
        base = f"{self.root}/{layer}"
        if not self._exists(base):
            return []
        fs, hpath, _ = self._fs(base)
        return sorted(status.getPath().getName() for status in fs.listStatus(hpath))

    # -- writers ---------------------------------------------------------------
    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's rows and schema (as its next version); returns it read back."""
        return self.replace_version(df, layer, name, partition_by)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows (creating the table on first use); returns the table."""
        df.write.mode("append").parquet(self.path(layer, name))
        return self.read(layer, name)

    def replace_version(self, df: DataFrame, layer: str, name: str,
                        partition_by: list[str] | None = None) -> DataFrame:
        """Commit ``df`` as the next version of a table that ``df`` may read."""
        self._commit(df, layer, name, "v", partition_by)
        return self.read_current(layer, name, schema=df.schema)

    def _commit(self, df: DataFrame, layer: str, name: str, kind: str,
                partition_by: list[str] | None = None) -> None:
        """Write the table's next folder.

        The number is above every existing folder, committed or not, and the
        write refuses an existing path, so no earlier files are touched.
        """
        for _ in range(8):
            taken = self._folders(layer, name, committed=False)
            folder = f"{self.path(layer, name)}/{kind}={(taken[-1][0] + 1) if taken else 1:06d}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            try:
                writer.parquet(folder)
                break
            except AnalysisException as exc:
                # another writer took this number first: take the next one
                if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
                    raise
        else:
            raise RuntimeError(f"could not commit a new version of {layer}/{name}")

    def block_of(self, key: str) -> Column:
        """The block of a whole-number key; rows without one share block -1."""
        block = F.pmod(F.floor(F.col(key) / F.lit(self.block_keys)), F.lit(BLOCKS))
        return F.coalesce(block, F.lit(-1)).cast("int")

    def _write_blocks(self, df: DataFrame, layer: str, name: str, key: str, kind: str) -> None:
        # gathers each block's rows in few files, and splits blocks that are large
        dealt = df.withColumn(self.block_column, self.block_of(key)).hint("rebalance", self.block_column)
        self._commit(dealt, layer, name, kind, [self.block_column])

    def replace_blocks(self, df: DataFrame, layer: str, name: str, key: str) -> None:
        """Commit ``df``, which has rows, as the table's next version, in blocks of keys."""
        self._write_blocks(df, layer, name, key, "v")

    def update_blocks(self, layer: str, name: str, key: str, touched: list[int],
                      change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of the ``touched`` blocks by what ``change`` makes of them.

        ``change`` may add columns (null in the other blocks) and rows of these
        blocks, but not drop a column. The whole table is rewritten if it isn't
        in such blocks yet, if a column changes its type, and after ``MAX_UPDATES``.
        """
        folders = self._current(layer, name)
        blocks = self._blocks(folders)
        stored = self.read_current(layer, name)
        mine = [blocks[self.block_column, b] for b in touched if (self.block_column, b) in blocks]
        changed = change(self.spark.read.schema(stored.schema).parquet(*mine) if mine else stored.limit(0))
        types = {f.name: f.dataType for f in changed.schema}
        dealt_alike = {column for column, _ in blocks} == {self.block_column} and not self._loads(folders)
        if not dealt_alike or len(folders) > MAX_UPDATES or any(types[f.name] != f.dataType for f in stored.schema):
            self._write_blocks(change(stored), layer, name, key, "v")
        else:
            self._write_blocks(changed, layer, name, key, "u")

    def _loads(self, folders: list[str]) -> dict[str, str]:
        """The folders with rows of loads, and the key by which these replace others."""
        found = {}
        for folder in folders:
            if "/d=" in folder[-10:]:
                fs, hpath, _ = self._fs(folder)
                for status in fs.listStatus(hpath):
                    leaf = status.getPath().getName()
                    if leaf.startswith(f"{LOAD_KEY}="):
                        found[f"{folder}/{leaf}"] = leaf.split("=", 1)[1]
        return found

    def adds_loads(self, layer: str, name: str, touched: list[int]) -> bool:
        """Whether a load of the ``touched`` blocks should be added rather than rewrite these:
        if they are most of the table, or if earlier loads wait to be merged anyway."""
        folders = self._current(layer, name)
        blocks = self._blocks(folders)
        return 2 * sum((self.block_column, b) in blocks for b in touched) > len(blocks) or bool(self._loads(folders))

    def add_load(self, df: DataFrame, layer: str, name: str, key: str) -> None:
        """Commit rows that replace those of their keys; ``df`` has the table's columns and each key once.

        Rows without a key are added. Stored rows stay where they are, except
        after ``MAX_UPDATES``, when the whole table is rewritten.
        """
        self._commit(df.withColumn(LOAD_KEY, F.lit(key)), layer, name, "d", [LOAD_KEY])
        if len(self._current(layer, name)) > MAX_UPDATES:
            self._write_blocks(self.read_current(layer, name), layer, name, key, "v")

    def publish(self, df: DataFrame, layer: str, name: str, target_schema: str,
                required: list[str] | None = None, month_key: str | None = None) -> DataFrame:
        """Copy a staged table into a published one, keeping only the target's
        columns cast to its types, committed as a new version.

        A null in a required column fails the write job itself (no separate
        checking pass), and since only a completed version is ever read, a
        refused publish leaves the previous contents in place. With
        ``month_key`` (a ``yyyyMMdd`` column) the table is partitioned by month
        and sorted by that key inside each file, so date filters prune folders
        and row groups; the result read back has the declared columns only.
        """
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(target_schema)
        checked = []
        for f in schema.fields:
            c = F.col(f.name).cast(f.dataType)
            if required and f.name in required:
                c = F.when(c.isNull(), F.raise_error(
                    F.lit(f"{layer}/{name}: null in required column {f.name}"))).otherwise(c)
            checked.append(c.alias(f.name))
        shaped = df.select(*checked)
        if not month_key:
            return self.replace_version(shaped, layer, name)
        # Range partitioning on (date, row key) balances writer tasks even when
        # one day or month holds a large share of the rows.
        tiebreak = [required[0]] if required else []
        monthly = (shaped.withColumn("month", (F.col(month_key) / 100).cast("int"))
                   .repartitionByRange(month_key, *tiebreak)
                   .sortWithinPartitions(month_key, *tiebreak))
        return self.replace_version(monthly, layer, name, partition_by=["month"]).select(
            *[f.name for f in schema.fields])

    def truncate(self, layer: str, name: str) -> DataFrame | None:
        """Empty a table that exists (an empty next version with the same
        schema); a missing table is left alone."""
        if not self.has_current(layer, name):
            return None
        current = self.read_current(layer, name)
        return self.replace_version(self.spark.createDataFrame([], current.schema), layer, name)

    def bucketed(self, layer: str, name: str, schema: StructType, key: str, buckets: int) -> str:
        """The catalog's name of a table that lies in buckets of ``key``, for ``spark.table`` and ``insertInto``.

        Only the catalog can tell Spark about buckets. A session that doesn't
        know the table yet takes it in with all rows stored before.
        """
        path = self.path(layer, f"{name}_{buckets}")  # files dealt to another number of buckets lie apart
        table = f"{layer}_{name}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                       f"CLUSTERED BY (`{key}`) INTO {int(buckets)} BUCKETS LOCATION :path", args={"path": path})
        return table

    # -- readers ---------------------------------------------------------------
    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        """Read an appended (log) table; a known schema also fixes partition types."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def has_current(self, layer: str, name: str) -> bool:
        return bool(self._current(layer, name))

    def read_current(self, layer: str, name: str, schema=None) -> DataFrame:
        """The table's current rows: of a table in blocks each block's newest ones, after loads each key's."""
        folders = self._current(layer, name)
        if not folders:
            raise FileNotFoundError(f"no committed version of {layer}/{name}")
        loads = self._loads(folders)
        folders = [f for f in folders if "/d=" not in f[-10:]]
        stored = self._read_folders(folders, schema)
        if not loads:
            return stored
        key = next(iter(loads.values()))
        base = list(self._blocks(folders).values()) or folders
        number = F.regexp_extract(F.col("_metadata.file_path"), rf"/d=(\d+)/{LOAD_KEY}=", 1)
        rows = self.spark.read.schema(stored.schema).parquet(*base, *loads).withColumn(
            "_load", F.when(number != "", number.cast("int")).otherwise(0))
        newest = latest_per_key(rows, key, "_load", keep_null_keys=False)
        return newest.unionByName(rows.filter(F.col(key).isNull())).select(*stored.columns)

    def _read_folders(self, folders: list[str], schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        # updates only ever add columns, so the newest folder has them all
        newest = reader.parquet(folders[-1])
        newest = newest.drop(*[c for c in newest.columns if _BLOCK.match(f"{c}=0")])
        if len(folders) == 1:
            return newest
        return self.spark.read.schema(newest.schema).parquet(*self._blocks(folders).values())

    def read_blocks(self, layer: str, name: str, wanted: Callable[[int], bool]) -> DataFrame:
        """The current rows of those blocks whose number is ``wanted``; other blocks aren't opened."""
        stored = self.read_current(layer, name)
        mine = [path for (_, block), path in self._blocks(self._current(layer, name)).items() if wanted(block)]
        return self.spark.read.schema(stored.schema).parquet(*mine) if mine else stored.limit(0)

    def newest_rows(self, layer: str, name: str) -> DataFrame | None:
        """What the table's newest version or update wrote; None for a table that isn't there."""
        folders = self._current(layer, name)
        return self.spark.read.parquet(folders[-1]) if folders else None
