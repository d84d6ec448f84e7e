"""Where the shop tables live and how jobs read and append to them.

A shop folder holds one Parquet file or folder per table, named
``shop_<table>.parquet``.  The source folder may be read-only, so jobs that
append (ingest, populate, shipping) write into a separate *warehouse* folder:
``<warehouse>/shop_<table>/<tag>/``, one sub-folder per append.  Reading a
table unions the source with every appended part.  Writing a part under a tag
that already exists replaces it, so a replayed micro-batch or a re-run job
rewrites its own output instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from shoplake.schema import SIDE_TABLES, TABLES, Table


class FileSystem:
    """Hadoop file-system calls, so paths work on HDFS and object stores alike."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def is_file(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def children(self, path: str) -> list[str]:
        """Visible sub-folders of ``path`` (names not starting with ``_`` or ``.``)."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and not name.startswith(("_", ".")):
                out.append(st.getPath().toString())
        return sorted(out)


class ShopStore:
    """The six shop tables, the order inbox and the price history of one shop folder.

    ``source`` is the folder the tables are read from; ``warehouse``, if given,
    is where appends go and is read together with the source.
    """

    def __init__(self, spark: SparkSession, source: str, warehouse: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        self.warehouse = warehouse.rstrip("/") if warehouse else None
        self.fs = FileSystem(spark)

    # -- locations ---------------------------------------------------------
    @staticmethod
    def table(name: str) -> Table:
        if name in SIDE_TABLES:
            return SIDE_TABLES[name]
        if name not in TABLES:
            raise KeyError(f"unknown shop table {name!r}")
        return TABLES[name]

    def source_path(self, name: str) -> str:
        return f"{self.source}/{self.table(name).file_name}.parquet"

    def append_root(self, name: str) -> str:
        if not self.warehouse:
            raise RuntimeError("this store has no warehouse to append to")
        return f"{self.warehouse}/{self.table(name).file_name}"

    def parts(self, name: str, exclude: tuple[str, ...] = ()) -> list[str]:
        if not self.warehouse:
            return []
        return [
            p for p in self.fs.children(self.append_root(name))
            if p.rstrip("/").rsplit("/", 1)[-1] not in exclude
        ]

    # -- reading -----------------------------------------------------------
    def read_source(self, name: str) -> DataFrame:
        """The source table with exactly its declared columns and types.

        Fails naming the table or column when the table is missing, a declared
        column is missing or has another type.  Extra columns are dropped.
        """
        t = self.table(name)
        path = self.source_path(name)
        if not self.fs.exists(path):
            raise FileNotFoundError(f"table {name}: {path} does not exist")
        df = self.spark.read.parquet(path)
        found = {f.name: f.dataType for f in df.schema.fields}
        for f in t.schema.fields:
            if f.name not in found:
                raise ValueError(f"table {name}: column {f.name} is missing")
            if found[f.name] != f.dataType:
                raise ValueError(
                    f"table {name}: column {f.name} has type "
                    f"{found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
                )
        return df.select(*t.columns)

    def read(self, name: str, exclude: tuple[str, ...] = ()) -> DataFrame:
        """The table as stored: the source plus every appended part.

        Parts whose tag is in ``exclude`` are left out, which lets a replayed
        batch see the table as it was before its own earlier attempt.
        """
        df = self.read_source(name)
        parts = self.parts(name, exclude)
        if parts:
            appended = self.spark.read.schema(self.table(name).schema).parquet(*parts)
            df = df.unionByName(appended)
        return df

    def tables(self, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in (names or tuple(TABLES))}

    # -- appending ---------------------------------------------------------
    def append(self, name: str, df: DataFrame, tag: str) -> str:
        """Write ``df`` as the part ``tag`` of table ``name``; returns its path.

        Writing the same tag again replaces that part, which makes appends
        idempotent when the tag is derived from the input (a batch or epoch id).
        """
        t = self.table(name)
        path = f"{self.append_root(name)}/{tag}"
        df.select(*t.columns).write.mode("overwrite").parquet(path)
        return path

    # -- side tables kept by jobs (ledgers, logs, quarantines) -------------
    def side_root(self, kind: str) -> str:
        if not self.warehouse:
            raise RuntimeError("this store has no warehouse for side tables")
        return f"{self.warehouse}/_{kind}"

    def write_side(self, kind: str, df: DataFrame, tag: str) -> str:
        """Write ``df`` as the part ``tag`` of side table ``kind`` (replacing it)."""
        path = f"{self.side_root(kind)}/{tag}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_side(self, kind: str, schema, exclude: tuple[str, ...] = ()) -> DataFrame:
        """All parts of side table ``kind`` but those tagged in ``exclude``."""
        if not self.warehouse:
            return self.spark.createDataFrame([], schema)
        parts = [
            p for p in self.fs.children(self.side_root(kind))
            if p.rstrip("/").rsplit("/", 1)[-1] not in exclude
        ]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)


class Tables(Mapping[str, DataFrame]):
    """A read-only mapping of table name to DataFrame, read lazily on first use.

    Parts tagged in ``exclude`` are left out of every table.
    """

    def __init__(self, store: ShopStore, exclude: tuple[str, ...] = ()):
        self._store = store
        self._exclude = exclude
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._store.read(name, self._exclude)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def shop_tables(spark: SparkSession, root: str) -> Tables:
    """The shop tables stored under ``root``, each read on first use."""
    return Tables(ShopStore(spark, root))
