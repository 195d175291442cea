"""Small file-system helpers on Hadoop's FileSystem API, so paths work on any
Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

MOVES_AT_ONCE = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """(name, is_directory, length) of the entries of `path`; empty when it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]


def folders_with(spark: SparkSession, pattern: str, name: str) -> list[str]:
    """Full paths of the folders that match a glob pattern and hold a file of this name."""
    fs, p = _fs(spark, f"{pattern}/{name}")
    return [s.getPath().getParent().toString() for s in fs.globStatus(p) or []]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files below `path`, recursively."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the entries that match a glob pattern; unlike `list_files` it asks for no details of each."""
    fs, p = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


def move_file(spark: SparkSession, src: str, dst: str) -> None:
    """Rename `src` to `dst` in the same file system, taking the place of an existing `dst`."""
    _, source = _fs(spark, src)
    fs, target = _fs(spark, dst)
    fs.mkdirs(target.getParent())
    if not fs.exists(target):
        if not fs.rename(source, target):
            raise OSError(f"cannot move {src} to {dst}")
        return
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, options)


def move_files(spark: SparkSession, moves: dict[str, str]) -> None:
    """Rename many files within one file system, as `move_file` does each.

    The file system is looked up once and each folder made once, so that a file
    costs a few calls only.
    """
    if not moves:
        return
    fs, _ = _fs(spark, next(iter(moves.values())))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(src: str, dst: str) -> None:
        target = path(dst)
        if fs.exists(target):
            move_file(spark, src, dst)
        elif not fs.rename(path(src), target):
            raise OSError(f"cannot move {src} to {dst}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda folder: fs.mkdirs(path(folder)), {dst.rsplit("/", 1)[0] for dst in moves.values()}))
        list(pool.map(move, moves, moves.values()))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the current run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(data))
    out.close()
