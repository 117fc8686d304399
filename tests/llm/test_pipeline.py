"""Each pipeline stage drops exactly the documents it targets. The low-quality text is synthetic."""

import pytest

import corpus_pipeline
from hintlens.session import materialize
from tests.llm import samples

DOCUMENTS = f"{samples.DOCUMENTS_SCHEMA}, n_chars BIGINT"
BENCHMARK_ITEM = samples.make_random_text(900, 30)


def save_tables(data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    samples.save(data_dir, "documents", docs, DOCUMENTS)
    samples.save(data_dir, "labels", labels, "doc_id BIGINT, quality INT")
    samples.save(
        data_dir, "benchmark", [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {n: samples.make_random_text(n, 150 + n) for n in range(60)}
    low_quality = {
        n: samples.make_random_text(n, 50 + n).replace(" ", "$$$ ")
        for n in range(100, 120)
    }
    unique_text = samples.make_random_text(201, 100)
    injected = {
        200: texts[0],
        201: f"{unique_text}\n{texts[1]}",
        202: samples.edited(texts[2], 0, 2),
        203: f"{samples.make_random_text(203, 150)} {BENCHMARK_ITEM}",
    }
    texts |= {
        n: f"{samples.make_random_text(n, 100)}\n{samples.make_random_text(n + 500, 150)}"
        for n in range(60, 80)
    }
    docs = [
        (n, text, "en", "web", len(text))
        for n, text in (texts | low_quality | injected).items()
    ]
    data_dir = save_tables(
        tmp_path, docs, [(n, int(n in texts)) for n in [*texts, *low_quality] if n % 4]
    )

    df, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {
        row[0] for row in docs
    }
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {200}, {202}, {203}]
    ):
        df, expected_ids = (
            materialize(stage(spark, df, data_dir)),
            expected_ids - dropped_ids,
        )
        rows = {row.doc_id: row for row in df.collect()}
        assert (
            rows.keys() == expected_ids
            and df.dtypes == samples.table(spark, [], DOCUMENTS).dtypes
        )
    assert (rows[201].text, rows[201].n_chars) == (unique_text, len(unique_text))
    assert all(rows[n].text == text for n, text in texts.items())
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == expected_ids


def test_drops_contaminated_document_after_line_dedup_removes_part_of_item(
    spark, tmp_path
):
    lines = [
        samples.make_random_text(910, 20),
        samples.make_random_text(911, 30),
        samples.make_random_text(912, 6),
    ]
    item = "\n".join(lines)
    texts = [
        f"{samples.make_random_text(n, 80)} {item} {samples.make_random_text(n + 10, 80)}"
        for n in range(2)
    ]
    texts.append(samples.make_random_text(2, 160))
    docs = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    data_dir = save_tables(tmp_path, docs, [])
    samples.save(tmp_path, "benchmark", [(1, item)], "item_id BIGINT, text STRING")

    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, samples.table(spark, docs, DOCUMENTS), data_dir
    )
    assert f"{lines[0]}\n{lines[2]}" in deduped_df.filter("doc_id = 1").first().text
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {2}


@pytest.mark.parametrize(("stage", "lost"), [(0, 0), (1, 1), (2, 3), (3, 0)])
def test_filtering_stages_handle_edge_case_rows(spark, odd, tmp_path, stage, lost):
    filtered_df = corpus_pipeline.STAGES[stage][1](
        spark, odd, save_tables(tmp_path, [], [])
    )
    rows = filtered_df.collect()
    assert (
        filtered_df.dtypes == odd.dtypes
        and len(rows) == len(samples.make_edge_case_documents()) - lost
    )
    assert {row[name] for row in rows for name in samples.CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_packing_stage_handles_edge_case_rows(spark, odd):
    pieces_df = corpus_pipeline.pack_sequences(spark, odd, "")
    assert pieces_df.filter("piece = 0").count() == len(
        samples.make_edge_case_documents()
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, save_tables(tmp_path, [], [])).count() == 0
