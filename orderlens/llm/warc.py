"""Write web pages to WARC files (ISO 28500) and locate the records in existing files."""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderlens.llm import batches as arrays
from orderlens.llm.corpus import documents, materialize, text_as_bytes
from orderlens.scratch import Scratch, resolve_hadoop_path, make_unique_name
from orderlens.sources.folders import SourceFolder, file_name
from orderlens.sources.walking import is_readable_by_executors

GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
CONTENT_LENGTH_PATTERN = re.compile(rb"^Content-Length: *(\d{1,18}) *\r$", re.I | re.M)
TARGET_URI_PATTERN = re.compile(rb"^WARC-Target-URI: *(.*?) *\r$", re.I | re.M)
MAX_HEADER_BYTES = 1 << 16
READ_BYTES = 1 << 13
WINDOW_BYTES = 4 << 20
TASK_BYTES = 512 << 20


class RecordSpan(NamedTuple):
    """A byte range of a file that holds either exactly one record or no readable record."""

    offset: int
    length: int
    is_record: bool
    uri: str | None


def write_warc(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id, url, html`` to ``folder`` and return ``page_id, file, offset, length``.

    Each partition becomes one file of ``resource`` records dated ``date``. Records are gzipped
    individually to allow random access by offset. A retried task replaces its file atomically.
    Null html produces an empty record, and a null url is omitted from the header. Pages are keyed
    by ``page_id`` under the same rules as documents by ``doc_id``.
    """
    spark = pages.sparkSession
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    uri = get_folder_uri(spark, folder)
    staging_dir = make_unique_name(".unfinished")
    file_system.mkdirs(staging_path := path.suffix(f"/{staging_dir}"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        nonempty_batches = (batch for batch in batches if len(batch))
        if (first_batch := next(nonempty_batches, None)) is None:
            return
        with replacing(uri, name, staging_dir) as file:
            for batch in chain([first_batch], nonempty_batches):
                offsets = [file.tell()]
                for page in zip(*map(arrays.as_objects, batch.columns), strict=True):
                    offsets.append(
                        offsets[-1] + file.write(_build_gzip_member(*page, date))
                    )
                lengths = [end - start for start, end in pairwise(offsets)]
                columns = [batch["page_id"], [name] * len(batch), offsets[:-1], lengths]
                yield pa.record_batch(columns, ["page_id", "file", "offset", "length"])

    pages_df = documents(pages, "url", "html", key="page_id")
    pages_df = pages_df.select("page_id", text_as_bytes("url"), text_as_bytes("html"))
    index_df = materialize(
        pages_df.mapInArrow(
            write_partition, "page_id long, file string, offset long, length long"
        )
    )
    file_system.delete(staging_path, True)
    return index_df


def get_folder_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


@contextmanager
def replacing(uri: str, name: str, staging_dir: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file in ``staging_dir`` and move it to ``name`` on success.

    Both paths are relative to ``uri``. Runs on executors.
    """
    file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
    temp_path = f"{folder}/{staging_dir}/{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")


def _build_gzip_member(page_id: int, url: bytes, html: bytes, date: str) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;="),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(html)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), html), 1, wbits=31
    )


class BufferedFileReader:
    """Random-access file reader that buffers one window of the file in memory at a time."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._window = memoryview(b"")

    def read(self, start: int, length: int) -> memoryview:
        end = min(start + length, self.size)
        if start >= end:
            return memoryview(b"")
        if start < self._start or end > self._start + len(self._window):
            window = self._file.read_at(
                min(max(length, WINDOW_BYTES), self.size - start), start
            )
            self._start, self._window = start, memoryview(window)
        return self._window[start - self._start : end - self._start]

    def blocks(self, start: int, end: int) -> Iterator[memoryview]:
        return (
            self.read(offset, min(READ_BYTES, end - offset))
            for offset in range(start, end, READ_BYTES)
        )


def read_files(spark: SparkSession, folder: str, scratch: Scratch) -> DataFrame:
    """List all files under ``folder``, regardless of name or size, partitioned for ``iter_files``.

    Executors open the files directly where possible. On other file systems, Spark loads each file
    in full into the ``content`` column, and hidden files or files over 2 GB raise an error.
    """
    source = SourceFolder(spark, folder)
    files_df = source.listing(scratch, hiding=False)
    needs_spark_read = (col("size") > 0) & lit(not is_readable_by_executors(source.uri))
    hidden_file = files_df.filter(
        needs_spark_read & col("file_key").rlike(r"(^|/)(\.[^/]*|_[^/=]*)$")
    ).first()
    if hidden_file:
        raise OSError(
            f"Spark does not read {hidden_file.file_key}, and tasks cannot open {folder}."
        )
    spark_read_df = source.contents(files_df.filter(needs_spark_read), scratch).select(
        source.key(), "content"
    )
    file_count, total_bytes = (
        files_df.filter(~needs_spark_read).agg(count("*"), F.sum("size")).first()
    )
    num_partitions = max(
        1,
        min(file_count, spark.sparkContext.defaultParallelism),
        (total_bytes or 0) // TASK_BYTES,
    )
    direct_read_df = files_df.filter(~needs_spark_read).select(
        "file_key", when(col("size") == 0, lit(b""))
    )
    combined_df = spark_read_df.union(direct_read_df.repartition(num_partitions))
    return combined_df.select(
        lit(source.uri).alias("folder"), file_name().alias("file"), "content"
    )


def iter_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, BufferedFileReader]]:
    """Yield the relative path and a reader for each row of ``read_files``. Runs on executors."""
    for batch in batches:
        for folder, name, content in zip(*batch.columns, strict=True):
            if content.is_valid:
                yield name.as_py(), BufferedFileReader(
                    pa.BufferReader(content.as_buffer())
                )
                continue
            file_system, root = pyarrow.fs.FileSystem.from_uri(folder.as_py())
            with file_system.open_input_file(f"{root}/{name}") as file:
                yield name.as_py(), BufferedFileReader(file)


def spans(content: BufferedFileReader) -> Iterator[RecordSpan]:
    """Split a plain or per-record gzipped WARC file into spans covering each byte exactly once.

    After corrupt data, parsing resumes at the next complete record. An empty file yields one empty
    span.
    """
    position = last_record_end = 0
    while (start := _find_next_record_start(content, position)) is not None:
        parse_record = (
            _parse_gzip_record
            if content.read(start, 3) == GZIP_MAGIC
            else _parse_plain_record
        )
        end, header = parse_record(content, start)
        if header is None:
            position = start + 1
            continue
        if start > last_record_end:
            yield RecordSpan(last_record_end, start - last_record_end, False, None)
        uri = (uri_match := TARGET_URI_PATTERN.search(header)) and uri_match[1].decode(
            errors="replace"
        )
        yield RecordSpan(start, end - start, True, uri)
        position = last_record_end = end
    if last_record_end < content.size or not content.size:
        yield RecordSpan(last_record_end, content.size - last_record_end, False, None)


def _find_next_record_start(content: BufferedFileReader, position: int) -> int | None:
    for offset in range(position, content.size, READ_BYTES):
        if start_match := RECORD_START_PATTERN.search(
            content.read(offset, READ_BYTES + len(b"WARC/1.1\r\n"))
        ):
            return offset + start_match.start()
    return None


def _parse_plain_record(
    content: BufferedFileReader, start: int
) -> tuple[int, bytes | None]:
    header_match = HEADER_PATTERN.match(content.read(start, MAX_HEADER_BYTES))
    length_match = header_match and CONTENT_LENGTH_PATTERN.search(header_match[1])
    end = (
        start + header_match.end() + int(length_match[1]) + 4 if length_match else start
    )
    return end, (
        header_match[1]
        if length_match and content.read(end - 4, 4) == b"\r\n\r\n"
        else None
    )


def _parse_gzip_record(
    content: BufferedFileReader, start: int
) -> tuple[int, bytes | None]:
    decompressor = zlib.decompressobj(wbits=31)
    position = start
    header_buffer = b""
    try:
        while not decompressor.eof and position < content.size:
            block = content.read(position, READ_BYTES)
            decompressed, position = decompressor.decompress(block), position + len(
                block
            )
            header_buffer += decompressed[: MAX_HEADER_BYTES - len(header_buffer)]
    except zlib.error:
        return start, None
    header_match = HEADER_PATTERN.match(header_buffer) if decompressor.eof else None
    return position - len(decompressor.unused_data), header_match and header_match[1]
