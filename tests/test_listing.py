"""Test listing and opening exports on any file system, with constant driver overhead."""

import bz2
import gzip
import random
import zlib
from urllib.parse import unquote

import pyarrow.fs
import pytest
from py4j.java_gateway import JavaMember
from orderlens.scratch import Scratch, make_unique_name
from orderlens.sources import walking
from orderlens.sources.folders import SourceFolder
from orderlens.sources.headers import read_headers
from tests.support import assert_rows, settings, collect_tuples, write_files

FILE_TREE = {
    "a.csv": "1",
    "empty.csv": "",
    "_hidden.csv": "22",
    "upload.csv._COPYING_": "333",
    "_year=2023/b é+%20;.csv": "4444",
    "x/y/z/c.csv": "55555",
    "x/.git/deep/d.csv": "666666",
    "x/.git/e.csv": "7777777",
}
EXPECTED_LISTING = [
    ("a.csv", 1, False),
    ("empty.csv", 0, False),
    ("_hidden.csv", 2, True),
    ("upload.csv._COPYING_", 3, True),
    ("_year=2023/b%20é+%2520;.csv", 4, False),
    ("x/y/z/c.csv", 5, False),
    ("x/.git", 0, True),
]


@pytest.fixture(params=["local", "only for Hadoop"])
def store(request, spark, tmp_path):
    """Yield ``tmp_path`` as a local path or as a Hadoop ViewFs URI that Arrow cannot resolve."""
    mount_table = make_unique_name("store").replace("_", "")
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield (
            str(tmp_path)
            if request.param == "local"
            else f"viewfs://{mount_table}/data"
        )


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def test_listing_includes_hidden_and_empty_files(spark, tmp_path, store):
    write_files(tmp_path / "in [1] é", FILE_TREE)
    assert_rows(
        SourceFolder(spark, f"{store}/in [1] é").listing(Scratch(spark)),
        EXPECTED_LISTING,
    )


def test_large_directory_tree_is_listed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(walking, "FOLDERS_ON_DRIVER", 1)
    monkeypatch.setattr(walking, "FOLDERS_PER_TASK", 1)
    files = {f"{a}/{b}/é %/f.csv": "x" for a in range(6) for b in range(3)}
    listing_df = SourceFolder(spark, write_files(tmp_path, files)).listing(
        Scratch(spark)
    )
    assert sorted(unquote(row.file_key) for row in listing_df.collect()) == sorted(
        files
    )
    assert len(listing_df.inputFiles()) > 5


def test_file_keys_match_spark_path_encoding(spark, tmp_path):
    characters = [*map(chr, range(1, 0x100)), " ", "　", "​", "é", "\U0001f600"]
    files = {
        f"a{character}41": "x" for character in characters if character not in "/:"
    }
    folder = SourceFolder(spark, write_files(tmp_path, files))
    scratch = Scratch(spark)
    listing_df = folder.listing(scratch)
    assert listing_df.count() == len(files)
    assert_rows(
        folder.lines(listing_df, scratch).select(folder.key()),
        listing_df.select("file_key"),
    )


def test_driver_call_count_is_independent_of_subfolder_count(
    spark, tmp_path, store, monkeypatch
):
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )
    original_selector = pyarrow.fs.FileSelector
    monkeypatch.setattr(
        pyarrow.fs,
        "FileSelector",
        lambda path: calls.append(1) or original_selector(path),
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def measure_driver_cost(num_folders):
        names = (
            f"{n}/{'d/' * (n % 9)}{name}"
            for n in range(num_folders)
            for name in ("a", "_b")
        )
        write_files(tmp_path / str(num_folders), dict.fromkeys(names, "x"))
        before = files_discovered.getCount(), len(calls)
        folder = SourceFolder(spark, f"{store}/{num_folders}")
        scratch = Scratch(spark)
        assert folder.lines(folder.listing(scratch), scratch).count() == num_folders
        return len(calls) - before[1], files_discovered.getCount() - before[0]

    measure_driver_cost(30)
    assert measure_driver_cost(40) == measure_driver_cost(200)


def test_bytes_read_for_headers_are_independent_of_file_size(spark, tmp_path, store):
    long_name = "A\n" * 5000

    def measure_bytes_read(megabytes):
        body = f"{'1,' * 50}\n" * 10_000 * megabytes
        files = {
            "plain.csv": f"a,b\n{body}",
            "wrapped.csv": f'\n"{long_name}",b\n{body}',
        }
        write_files(tmp_path / str(megabytes), files)
        before = get_bytes_read(spark)
        headers = dict(collect_tuples(read_headers(spark, f"{store}/{megabytes}")))
        assert headers == {"plain.csv": ["a", "b"], "wrapped.csv": [long_name, "b"]}
        return get_bytes_read(spark) - before

    assert measure_bytes_read(40) == pytest.approx(measure_bytes_read(1), abs=20_000)


def test_read_headers_does_not_decompress_entire_file(spark, tmp_path, store):
    # The file is intentionally truncated, so reading it to the end would fail.
    truncated_gzip = gzip.compress(b'\xef\xbb\xbf"A\nB",c\n' + b"1,2\n" * 5_000_000, 1)[
        :-100
    ]
    write_files(
        tmp_path, {"long.csv.gz": truncated_gzip, "nothing.csv.gz": gzip.compress(b"")}
    )
    headers = dict(collect_tuples(read_headers(spark, store)))
    assert headers == {"long.csv.gz": ["A\nB", "c"], "nothing.csv.gz": []}
