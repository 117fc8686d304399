"""Test that uploads cannot execute code, exhaust a worker or fail a job. All inputs are synthetic."""

import os
import pickle
import tracemalloc
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hintlens.sources import cluster_files, log_files
from hintlens.sources.uploads import UnreadableFileError, load_plain
from tests import samples
from tests.compare import collect_sorted_tuples

ENTRY = ["2024-03-04 10:00:00", "1+1", "0", "3"]
LOG = {("5", "1", "1"): {("1", "u1"): [ENTRY]}}


class MkdirPayload:
    """Payload that creates a directory on unrestricted unpickling, to detect code execution."""

    def __init__(self, path):
        self.path = str(path)

    def __reduce__(self):
        return os.mkdir, (self.path,)


def _make_doubling_list(depth: int) -> list:
    nested_list = ["x"]
    for _ in range(depth):
        nested_list = [nested_list, nested_list]
    return nested_list


@pytest.mark.parametrize("protocol", range(pickle.HIGHEST_PROTOCOL + 1))
def test_plain_data_loads_in_every_protocol(protocol):
    data = {"1": defaultdict(list, {"é": [("a", 1.5, None, [])]})}
    assert load_plain(pickle.dumps(data, protocol)) == data


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (None, "no content"),
        (pickle.dumps(LOG)[:-1], "not a complete pickle"),
        (b"cbuiltins\neval\n.", "forbidden global"),
        (b"(ibuiltins\ndict\n.", "not plain data"),
        (b"\x80\x04\x8c\x08builtins\x8c\x0blist.append\x93.", "forbidden global"),
        (b"cbuiltins\nlist\n}b.", "not plain data"),
        (b"\x80\x05\x96" + (1 << 40).to_bytes(8, "little"), "not plain data"),
        (b"})" + b"\x85" * 500_000 + b"Ns.", "tuple inside a tuple"),
        (b"(" + b"N" * 7 + b"t.", "short tuples"),
        (b"cbuiltins\nlist\n]\x85R.", "not plain data"),
        (b"(cbuiltins\nlist\n]o.", "not plain data"),
        (b"cbuiltins\nlist\n)\x81.", "not plain data"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_rejects_malicious_or_corrupt_content(content, reason):
    with pytest.raises(UnreadableFileError, match=reason):
        load_plain(content)


@pytest.mark.parametrize(
    "unpack", [log_files._iter_log_chunks, cluster_files._iter_records]
)
@pytest.mark.parametrize(
    "content",
    [b"]2a.", pickle.dumps(_make_doubling_list(80))],
    ids=["cycle", "doubled"],
)
def test_cyclic_or_exponential_nesting_fails_structure_validation(unpack, content):
    with pytest.raises(UnreadableFileError, match="wrong shape"):
        unpack(load_plain(content))


def _measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_rejects_repeated_list_copies_with_bounded_memory():
    content = (
        b"cbuiltins\nlist\nq\x00]("
        + b"N" * 10_000
        + b"e\x85q\x01"
        + b"h\x00h\x01R" * 2000
    )
    assert (
        _measure_peak_bytes(
            lambda: pytest.raises(UnreadableFileError, load_plain, content + b".")
        )
        < 1 << 20
    )


def test_file_expanding_to_terabytes_is_validated_quickly_and_streamed_in_chunks():
    wide_entry = ["x" * 100_000] * 100_000
    students = dict.fromkeys(
        ((str(n), "u") for n in range(1000)), [ENTRY, wide_entry] * 1000
    )
    content = pickle.dumps(
        dict.fromkeys(((str(n), "1", "1") for n in range(1000)), students)
    )
    chunk_sizes = (size for _, size in log_files._iter_log_chunks(load_plain(content)))
    assert max(next(chunk_sizes) for _ in range(50)) < 3 * log_files.CHUNK_CHARS


def test_preserves_heavily_repeated_entries_and_records(spark):
    long_entry = [ENTRY[0], "1+" * 1500 + "1", "0", "3"]
    newer_log = {
        ("5", "1", "1"): {("1", "u1"): [long_entry] * 5000, ("2", "u2"): [ENTRY]}
    }
    older_log = {("5", "1", "1"): {("1", "u1"): [long_entry] * 6000}}
    rows = [
        (2, "a.pkl", pickle.dumps(newer_log)),
        (1, "b.pkl", pickle.dumps(older_log)),
    ]
    log_df = log_files.read_attempt_log(samples.table(spark, "log_files", rows))
    assert sorted(collect_sorted_tuples(log_df, "student_id", "seq")) == [
        *((1, n) for n in range(5000)),
        (2, 0),
    ]

    cluster_content = pickle.dumps({"1": {"Digits": [("1", long_entry[1])] * 5000}})
    files_df = samples.table(
        spark, "cluster_files", [(1, "Week1_1_cluster.pkl", cluster_content)]
    )
    assert cluster_files.read_answer_clusters(files_df).count() == 5000


def test_large_memo_index_does_not_exhaust_memory():
    assert load_plain(b"}r\xff\xff\xff\x7f.") == {}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 150), st.binary(max_size=4), st.sampled_from([0, 2, 3]))
def test_fuzzed_pickle_loads_or_raises_unreadable_file_error(position, noise, protocol):
    content = pickle.dumps(LOG, protocol)
    try:
        load_plain(content[:position] + noise + content[position + 1 :])
    except UnreadableFileError as error:
        assert str(error)


def test_jobs_flag_unreadable_files_without_executing_code_or_failing(spark, tmp_path):
    marker_dir = tmp_path / "ran"
    payloads = [
        {("5", "1", "1"): MkdirPayload(marker_dir)},
        {("5", "1", "\ud800"): {}},
        {},
    ]
    payloads.append({("5", "1", "1"): {("1", "u1"): _make_doubling_list(80)}})
    rows = [
        (n, "Week1_1_cluster.pkl", pickle.dumps(payload))
        for n, payload in enumerate(payloads)
    ]
    files_df = samples.table(spark, "log_files", rows)
    for audit_df in (
        log_files.audit_log_files(log_files.decode_log_files(files_df)),
        cluster_files.audit_cluster_files(cluster_files.decode_cluster_files(files_df)),
    ):
        audit_rows = collect_sorted_tuples(audit_df, "file_id", "readable", "records")
        assert audit_rows == [
            (0, False, None),
            (1, False, None),
            (2, True, 0),
            (3, False, None),
        ]
    assert not marker_dir.exists()
