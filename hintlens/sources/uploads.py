"""Decodes untrusted pickle uploads on the executors.

Pickles can execute arbitrary code, so they are read by a restricted unpickler that can only build
lists, tuples, dicts, strings and numbers. A corrupt, malformed or malicious file is reported with
a reason and never fails the job. Each file is decoded by one task, so parallelism is across files.

A small pickle can reference the same objects many times. Each object is therefore validated only
once and rows are generated lazily, so task memory scales with the file size rather than the size
of the expanded data.
"""

import io
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hintlens.session import new_scratch_folder
from hintlens.sources.folders import Folder

# The only globals that a pickle may reference. `__builtin__` is the Python 2 module name.
ALLOWED_GLOBALS = {
    ("collections", "defaultdict"): defaultdict,
    ("builtins", "list"): list,
    ("__builtin__", "list"): list,
}

_BATCH_CHARS = 4 << 20
_MAX_TUPLE_LENGTH = 6

# Converts a file's data to (item, size) pairs. It must validate all data before returning.
UnpackFn = Callable[[object], Iterator[tuple[tuple, int]]]


class UnreadableFileError(Exception):
    """Raised when a file is not a complete, safe pickle with the expected structure."""


def _restrict_to_flat_tuples(load_fn: Callable) -> Callable:
    """Wrap a tuple opcode handler to reject nested or oversized tuples.

    Hashing such tuples can crash or hang the interpreter, and legitimate files never contain them.
    """

    def load_flat_tuple(unpickler):
        load_fn(unpickler)
        require(len(unpickler.stack[-1]) <= _MAX_TUPLE_LENGTH, "short tuples")
        require(tuple not in map(type, unpickler.stack[-1]), "no tuple inside a tuple")

    return load_flat_tuple


def _reject_opcode(unpickler):
    raise UnreadableFileError("builds an object that is not plain data")


def _make_empty_container(unpickler):
    """Handle the REDUCE opcode, allowing only calls that create an empty container.

    Any other call could use a few bytes of input to copy a large part of the file's data.
    """
    args = unpickler.stack.pop()
    constructor = unpickler.stack.pop()
    if (constructor, args) not in (
        (list, ()),
        (defaultdict, ()),
        (defaultdict, (list,)),
    ):
        _reject_opcode(unpickler)
    unpickler.stack.append(constructor(*args))


class _RestrictedUnpickler(pickle._Unpickler):
    """An unpickler restricted to plain data.

    Uses the pure-Python implementation because the C one allocates any size a header declares.
    """

    dispatch = dict(pickle._Unpickler.dispatch)
    dispatch[pickle.REDUCE[0]] = _make_empty_container
    for code in pickle.TUPLE + pickle.TUPLE1 + pickle.TUPLE2 + pickle.TUPLE3:
        dispatch[code] = _restrict_to_flat_tuples(dispatch[code])
    for code in (
        pickle.INST + pickle.OBJ + pickle.NEWOBJ + pickle.NEWOBJ_EX + pickle.BUILD
    ):
        dispatch[code] = _reject_opcode
    for code in pickle.EXT1 + pickle.EXT2 + pickle.EXT4:
        dispatch[code] = _reject_opcode
    for code in pickle.BYTEARRAY8 + pickle.LONG4 + pickle.FROZENSET:
        dispatch[code] = _reject_opcode

    def find_class(self, module, name):
        if (module, name) not in ALLOWED_GLOBALS:
            raise UnreadableFileError(
                f"names the forbidden global {ascii(f'{module}.{name}')}"
            )
        return ALLOWED_GLOBALS[module, name]


def load_plain(content: bytes | None):
    """Deserialize a pickle without executing its code, or raise :class:`UnreadableFileError`."""
    if not content:
        raise UnreadableFileError("no content")
    try:
        return _RestrictedUnpickler(
            io.BytesIO(content), encoding="utf-8", errors="replace"
        ).load()
    except UnreadableFileError:
        raise
    except Exception as error:  # Corrupt pickles can raise almost any exception type.
        raise UnreadableFileError(
            f"not a complete pickle ({type(error).__name__})"
        ) from error


def deduplicate_by_identity[T](objects: Iterable[T]) -> list[T]:
    """Return the distinct ``objects``, compared by identity."""
    return list({id(obj): obj for obj in objects}.values())


def require(condition: bool, expectation: str) -> None:
    """Raise :class:`UnreadableFileError` unless ``condition`` is true."""
    if not condition:
        raise UnreadableFileError(f"wrong shape: expected {expectation}")


def is_text(value) -> bool:
    """Return whether ``value`` is a string that can be encoded as UTF-8 (no lone surrogates)."""
    return isinstance(value, str) and (
        value.isascii() or value == value.encode(errors="replace").decode()
    )


def all_text_or_none(values: Iterable) -> bool:
    """Return whether every value is a valid string or ``None``."""
    return all(
        value is None or is_text(value) for value in deduplicate_by_identity(values)
    )


def size_of(values: Iterable) -> int:
    """Estimate the size, in characters, of the scalar ``values`` in a row."""
    return 8 + sum(8 + len(value) if isinstance(value, str) else 8 for value in values)


def chunks[T](
    sized_values: Iterable[tuple[T, int]], target_size: int
) -> Iterator[tuple[list[T], int]]:
    """Group ``(value, size)`` pairs into chunks, ending each once it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for value, size in sized_values:
        chunk.append(value)
        chunk_size += size
        if chunk_size >= target_size:
            yield chunk, chunk_size
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk, chunk_size


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with their ``path``, ``modificationTime``, ``version`` and ``content``.

    The version is a hash of the file's length and modification time.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(folder)
    root = Folder(spark, folder)
    # Spark skips empty and hidden files. Read the hidden ones from copies with non-hidden names.
    if skipped_files := [
        file for file in root.walk() if not file.length or _is_hidden(file.name)
    ]:
        scratch_folder = Folder(spark, new_scratch_folder(spark))
        scratch_folder.create()
        rows = []
        for index, file in enumerate(skipped_files):
            if file.length:
                root.copy(file, scratch_folder / str(index))
            rows.append(
                (
                    f"{scratch_folder.uri}/{index}",
                    file.path,
                    file.length,
                    file.changed_ms,
                )
            )
        skipped_df = spark.createDataFrame(
            rows, "copy string, path string, length long, changed long"
        )
        contents_df = reader.load(scratch_folder.uri).selectExpr(
            "path AS copy", "content"
        )
        skipped_df = skipped_df.withColumn(
            "modificationTime", timestamp_millis("changed")
        )
        files_df = files_df.union(
            skipped_df.join(contents_df, "copy", "left").select(files_df.columns)
        )
    return files_df.withColumn("version", xxhash64("length", "modificationTime"))


def _is_hidden(relative_path: str) -> bool:
    return any(
        part.startswith(".")
        or part.endswith("._COPYING_")
        or (part.startswith("_") and "=" not in part)
        for part in relative_path.split("/")
    )


def decode_files(
    files_df: DataFrame,
    unpack_fn: UnpackFn,
    item_type: str,
    load_fn: Callable = load_plain,
) -> DataFrame:
    """Decode ``files_df`` into rows of ``file_id``, ``path``, ``reason`` and ``item``.

    Each file produces one header row with a null ``item``; its ``reason`` is null if the file is
    readable. A readable file also produces one row per item that ``unpack_fn`` yields.
    """
    schema = StructType.fromDDL(
        f"file_id bigint, path string, reason string, item {item_type}"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_sized_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, int]]:
        for file_row in chain.from_iterable(zip(*batch.columns) for batch in batches):
            file_id, path, content = (field.as_py() for field in file_row)
            try:
                reason, items = None, unpack_fn(load_fn(content))
            except UnreadableFileError as error:
                reason, items = str(error), []
            header_size = size_of([path, reason])
            for item, size in chain([(None, 0)], items):
                yield (file_id, path, reason, item), header_size + size

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in chunks(iter_sized_rows(batches), _BATCH_CHARS):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    files_df = files_df.select("file_id", "path", "content")
    # Decoding costs far more per byte than Spark assumes when it sizes input splits.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism:
        files_df = files_df.repartition(parallelism, "file_id")
    return files_df.mapInArrow(decode_batches, schema)
