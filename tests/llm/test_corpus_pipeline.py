import corpus_pipeline
from folioscope.llm.piece_lattice import load_piece_model
from folioscope.llm.piece_sampling import decode_pieces
from folioscope.sources.workspace import local_table, materialize
from tests.llm.support import (
    make_documents_df,
    sorted_tuples,
    edge_case_documents,
    random_text,
)

ITEM = random_text(700, 25)
PASSAGE = random_text(701, 60)


def write_tables(spark, folder, records, labels):
    documents = make_documents_df(spark, records).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    items = local_table(spark, [(1, ITEM), (None, None)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return documents


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, random_text(n, 50)) for n in range(60)]
    # The toxic text is synthetic. Document 100 is a near-duplicate of 60, and is kept because 60 is dropped as toxic.
    toxic = [(n, f"{random_text(n, 50)} idiot") for n in range(60, 80)]
    injected = [
        (100, random_text(60, 50)),
        (101, random_text(1, 50).upper()),
        (102, random_text(2, 51)),
    ]
    injected += [(103, f"{random_text(103, 20)} {ITEM}")]
    injected += [
        (104, f"{random_text(104, 50)}:{PASSAGE}"),
        (105, f"{random_text(105, 50)};{PASSAGE}"),
    ]
    labels = [(n, int(n >= 60)) for n in range(78)]
    docs = input_docs = write_tables(
        spark, tmp_path, clean + toxic + injected + edge_case_documents(), labels
    )

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in before.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
        if len(dropped_ids) == 1:
            assert docs.filter("doc_id is null").count() == 2
    assert dropped_ids == [list(range(60, 80)), [101, 102, 9007], [9006], [103]]
    output_rows = docs.collect()
    assert (104, f"{random_text(104, 50)}:", len(random_text(104, 50)) + 1) in {
        (row.doc_id, row.text, row.n_chars) for row in output_rows
    }

    encoded = corpus_pipeline.encoding(spark, docs, str(tmp_path)).filter(
        "sample_no = 1 and round_trip"
    )
    decoded = encoded.select(
        "doc_id", decode_pieces("piece_ids", load_piece_model())
    ).collect()
    assert sorted_tuples(decoded) == sorted_tuples(
        (row.doc_id, row.text or "") for row in output_rows
    )


def test_run_on_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "piece_ids" in result.columns and result.count() == 0
