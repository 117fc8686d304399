"""Tests shared across the corpus queries: physical plans, model broadcasting and the CLI."""

import runpy
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa
import pytest

from hintlens.llm import queries
from hintlens.llm.batches import broadcast_kernel
from hintlens.llm.decontamination import ItemIndex
from tests.llm import samples


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.shard_manifest, queries.rule_verdicts]
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, small_data, monkeypatch, query
):
    def checkpoint_spy(df):
        plans.append(samples.get_executed_plan(df))
        return original_checkpoint(df)

    dataframe_cls = type(spark.range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    plans.append(samples.get_executed_plan(query(spark, small_data)))
    assert len(plans) > 1
    for forbidden_operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert forbidden_operator not in "".join(plans)


def test_broadcast_model_works_without_library_installed(tmp_path):
    payloads = []
    index = ItemIndex(pa.table({"item_id": [7], "text": ["a b c d e"]}), 0.8, 19)
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(broadcast=payloads.append)
    )
    broadcast_kernel(fake_spark, index.search)
    script = (
        "import pickle, sys, pyarrow; sys.modules['hintlens'] = None\n"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c d e']))[0][0]['item_id'])"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payloads[0], cwd=tmp_path
    )
    assert int(output) == 7


def test_cli_saves_query_result(spark, small_data, tmp_path, monkeypatch):
    output_path = str(tmp_path / "sequences")
    monkeypatch.setattr(
        sys, "argv", ["llm", "training_sequences", small_data, "--save", output_path]
    )
    runpy.run_module("hintlens.llm", run_name="__main__")
    packed_ids = {
        n for row in spark.read.parquet(output_path).collect() for n in row.doc_ids
    }
    assert packed_ids == {row[0] for row in samples.load(small_data, "documents")}
