from collections import Counter

import corpus_pipeline
from lapwright.llm.queries import read_corpus_table
from lapwright.sources.scratch import stage
from tests.llm.support import (
    WORD_PATTERN,
    mutate_text,
    remove_spans,
    find_duplicate_spans,
    table,
)


def run_stages(spark, docs_df, data_dir):
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir))
        yield name, docs_df


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    source_df = read_corpus_table(spark, data_dir, "documents")
    labelled_rows = (
        source_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean_rows = [
        row for row in labelled_rows if row.quality == 1 and row.n_chars > 1500
    ]
    reversed_texts = [" ".join(reversed(row.text.split(" "))) for row in clean_rows]
    texts = [
        clean_rows[0].text,
        mutate_text(clean_rows[1].text, 0, 2),
        f"{reversed_texts[0]} {clean_rows[2].text[:600]}",
        None,
        "",
    ]
    rows = [(2000 + i, text, None, None, None) for i, text in enumerate(texts)]
    rows += [
        (None, reversed_texts[1], "en", "src1", 1),
        *[(2010, "\n".join(reversed_texts[2:]), "en", "src1", 1)] * 2,
    ]
    edge_cases_df = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df = source_df.union(edge_cases_df).selectExpr(
        "*", *(f"7 AS {name}" for name in ("score", "kept", "size", "row", "offset"))
    )

    results = dict(run_stages(spark, docs_df, data_dir))
    assert all(
        result.dtypes == docs_df.dtypes for result in list(results.values())[:-1]
    )
    filtered, doc_deduped, passage_deduped, mixed, packed = (
        result.collect() for result in results.values()
    )

    accepted_ids = {row.doc_id for row in filtered}
    assert all(row.doc_id in accepted_ids for row in clean_rows)
    assert (
        sum(row.doc_id in accepted_ids for row in labelled_rows if row.quality == 0)
        <= 1
    )
    deduped_counts = Counter(row.doc_id for row in doc_deduped)
    assert set(deduped_counts) <= accepted_ids
    assert [deduped_counts[doc_id] for doc_id in (2000, 2001, 2002, 2010, None)] == [
        0,
        0,
        1,
        1,
        1,
    ]

    sorted_rows = sorted(doc_deduped, key=lambda row: (row.doc_id is None, row.doc_id))
    text_by_id = {row.doc_id: row.text for row in passage_deduped}
    for row, spans in zip(
        sorted_rows, find_duplicate_spans([row.text for row in sorted_rows], 100)
    ):
        assert (text_by_id.get(row.doc_id) or "") == remove_spans(
            row.text, spans
        ).decode(errors="ignore")
    assert clean_rows[2].text[100:500] not in text_by_id[2002]

    word_counts = [
        sum(len(WORD_PATTERN.findall(row.text or "")) for row in stage_rows)
        for stage_rows in (passage_deduped, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 11
    assert all(
        text_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed
    )
    assert all(row[5:] == (7,) * 5 for row in mixed)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_produces_no_sequences(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, str(data_root / "sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns


def test_cli_writes_token_id_sequences(spark, data_root, tmp_path):
    corpus_pipeline.main([str(data_root / "sf0.001"), str(tmp_path)])
    lengths = [len(row.ids) // 4 for row in spark.read.parquet(str(tmp_path)).collect()]
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)
